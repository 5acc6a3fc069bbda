"""Explicit schemas for all inputs. The library never uses schema inference."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Use decimals for all monetary values so that sums do not depend on partitioning.
MONEY = DecimalType(20, 6)
TOTAL = DecimalType(38, 6)
CENTS = DecimalType(38, 2)
RATE = DecimalType(9, 6)
TEXT = StringType()
TIME = TimestampNTZType()
ID = LongType()


def schema_of(**fields: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


STATEMENT_FIELDS = {
    "account_name": TEXT,
    "datetime": TIME,
    "transaction_id": TEXT,
    "provider_name": TEXT,
    "client_name": TEXT,
    "currency": TEXT,
    "credit": MONEY,
    "debit": MONEY,
    "commission": MONEY,
    "description": TEXT,
}

REGISTER_FIELDS = {
    "account_name": TEXT,
    "datetime": TIME,
    "transaction_id": TEXT,
    "provider_id": TEXT,
    "provider_name": TEXT,
    "operation_type": TEXT,
    "currency": TEXT,
    "amount": MONEY,
    "commission": MONEY,
    "commentary": TEXT,
}

TABLES = {
    "bank_postings": schema_of(posting_id=ID, **STATEMENT_FIELDS, loaded_at=TIME),
    "register_entries": schema_of(entry_id=ID, **REGISTER_FIELDS, loaded_at=TIME),
    "payout_orders": schema_of(payout_id=ID, **REGISTER_FIELDS, loaded_at=TIME),
    "statement_archives": schema_of(
        archive_id=ID, archive_name=TEXT, received_at=TIME, zip_bytes=BinaryType()
    ),
    "statement_files": schema_of(
        file_id=ID, file_name=TEXT, sender=TEXT, received_at=TIME, csv_text=TEXT
    ),
    "statement_records": schema_of(
        batch_id=ID, record_no=ID, cells=MapType(TEXT, TEXT)
    ),
    "register_files": schema_of(
        export_id=ID, file_name=TEXT, received_at=TIME, csv_text=TEXT
    ),
    "match_reviews": schema_of(
        review_id=ID, posting_id=ID, entry_id=ID, raised_at=TIME, is_same=BooleanType()
    ),
    "tariffs": schema_of(
        bank=TEXT,
        currency=TEXT,
        price_per_month=MONEY,
        min_deposit=MONEY,
        payout_price=RATE,
        payin_price=RATE,
    ),
    "currency_codes": schema_of(code=TEXT),
}
