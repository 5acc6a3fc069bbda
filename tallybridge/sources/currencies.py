"""Currency codes accepted by validation."""

from pyspark.sql import DataFrame

# ISO 4217 codes of national currencies, for callers without a custom currency list.
ISO_CURRENCIES = tuple("""
    AED AFN ALL AMD ANG AOA ARS AUD AWG AZN BAM BBD BDT BGN BHD BIF BMD BND BOB BRL BSD BTN BWP BYN
    BZD CAD CDF CHF CLP CNY COP CRC CUP CVE CZK DJF DKK DOP DZD EGP ERN ETB EUR FJD FKP GBP GEL GHS
    GIP GMD GNF GTQ GYD HKD HNL HTG HUF IDR ILS INR IQD IRR ISK JMD JOD JPY KES KGS KHR KMF KPW KRW
    KWD KYD KZT LAK LBP LKR LRD LSL LYD MAD MDL MGA MKD MMK MNT MOP MRU MUR MVR MWK MXN MYR MZN NAD
    NGN NIO NOK NPR NZD OMR PAB PEN PGK PHP PKR PLN PYG QAR RON RSD RUB RWF SAR SBD SCR SDG SEK SGD
    SHP SLE SOS SRD SSP STN SVC SYP SZL THB TJS TMT TND TOP TRY TTD TWD TZS UAH UGX USD UYU UZS VES
    VND VUV WST XAF XCD XCG XOF XPF YER ZAR ZMW ZWG
    """.split())

# Number of possible three-letter codes.
_MAX_CODES = 26**3


def accepted_currencies(currency_codes: DataFrame) -> list[str]:
    """Collect the codes in ``currency_codes`` into a sorted list for use in validation rules."""
    rows = currency_codes.select("code").take(_MAX_CODES + 1)
    if len(rows) > _MAX_CODES:
        raise ValueError(
            "currency_codes has more rows than there are three-letter codes"
        )
    return sorted(row.code for row in rows)
