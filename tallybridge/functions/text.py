"""Feature extraction from the free-text fields of postings and entries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PAYMENT_NUMBER = r"[0-9]{4,}"


def extract_payment_numbers(text_col: str) -> Column:
    """Extract all runs of four or more digits, which are usually invoice or order numbers."""
    return F.regexp_extract_all(
        F.coalesce(text_col, F.lit("")), F.lit(_PAYMENT_NUMBER), 0
    )


def extract_distinct_words(text_col: str) -> Column:
    """Extract all distinct words from the text, excluding numbers."""
    return F.array_distinct(
        F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(r"\p{L}+"), 0)
    )
