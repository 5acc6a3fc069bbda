"""Column expressions for identifying account holders and transaction types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybridge.functions.amounts import total

# Payouts have no bank, so reports list them under this placeholder provider.
MISSING_PROVIDER = "nan"

# A register account is the client's name followed by a suffix such as "_USD".
ACCOUNT_SUFFIX_LENGTH = 4


def account_holder(
    account: Column | str = "account_name", suffix: int = ACCOUNT_SUFFIX_LENGTH
) -> Column:
    """Strip a register account's suffix to get the client name; empty if nothing remains."""
    return F.left(account, F.length(account) - suffix)


def parent_client(client: Column | str) -> Column:
    """Return the name before the first underscore, mapping ``Name_branch`` to ``Name``."""
    return F.substring_index(client, "_", 1)


def provider_or_default(default: str = MISSING_PROVIDER) -> Column:
    """Return an entry's provider, or ``default`` if it is null."""
    return F.coalesce("provider_name", F.lit(default))


def is_credit() -> Column:
    """Check whether a posting is a credit (money in)."""
    return F.col("credit") > 0


def is_debit() -> Column:
    """Check whether a posting is a debit (money out)."""
    return F.col("debit") > 0


def is_income() -> Column:
    """Check whether an entry is a deposit."""
    return F.col("operation_type") == "income"


def is_outcome() -> Column:
    """Check whether an entry is a payout or an account fee."""
    return F.col("operation_type") == "outcome"


def is_company_provider(company: str) -> Column:
    """Check whether an entry's provider is the company, which marks an account fee. Never null."""
    return F.col("provider_name").eqNullSafe(company)


def is_payout(company: str) -> Column:
    """Check whether an entry is a payout to a client."""
    return is_outcome() & ~is_company_provider(company)


def register_totals(company: str) -> list[Column]:
    """Return the ``deposits``, ``payouts`` and earned ``commissions`` aggregates for entries."""
    return [
        total("amount", is_income()).alias("deposits"),
        total("amount", is_payout(company)).alias("payouts"),
        total("commission", is_outcome()).alias("commissions"),
    ]
