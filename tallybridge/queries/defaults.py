"""Default settings for the built-in queries."""

from pyspark.sql import SparkSession

from tallybridge.plans.storage import scratch_folder
from tallybridge.sources.currencies import accepted_currencies
from tallybridge.sources.tables import read_table

# Name of the company being reconciled, as it appears in provider names and tariffs.
COMPANY = "Ovrelune"

# Start date (inclusive) of the latest load, whose rows the incremental jobs merge.
LATEST_LOAD = "2025-06-01"

# Training cutoff: models train on rows before this date and score the rest.
LEARN_BEFORE = "2025-03-01"


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a new directory path in shared storage."""
    return output_dir or scratch_folder(spark, "output")


def read_accepted_currencies(spark: SparkSession, data_dir: str) -> list[str]:
    """Read the accepted currencies from the ``currency_codes`` table in ``data_dir``."""
    return accepted_currencies(read_table(spark, data_dir, "currency_codes"))
