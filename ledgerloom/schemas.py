"""Declared schemas of the sources and the warehouse tables.

Timestamps are UTC wall-clock values without a zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TS = TimestampNTZType()
MONEY = DecimalType(15, 2)
RATE = DecimalType(10, 2)
STR = StringType()


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, nullable) for name, dtype, nullable in fields])


# Exported user documents: one JSON text line per document, stamped with the export time.
USER_DOCS = _schema(("snapshot_at", TS, False), ("body", STR, False))

# Row images of the relational sources; the current source row per key is the latest image.
PLAN_COLUMNS = [
    ("plan_id", STR, False),
    ("product_type", STR, True),
    ("customer_uid", STR, True),
    ("amount", MONEY, True),
    ("frequency", STR, True),
    ("start_date", DateType(), True),
    ("end_date", DateType(), True),
    ("status", STR, True),
    ("created_at", TS, True),
    ("updated_at", TS, True),
    ("deleted_at", TS, True),
]
TXN_COLUMNS = [
    ("txn_id", STR, False),
    ("plan_id", STR, True),
    ("amount", MONEY, True),
    ("currency", STR, True),
    ("side", STR, True),
    ("rate", RATE, True),
    ("txn_timestamp", TS, True),
    ("updated_at", TS, True),
    ("deleted_at", TS, True),
]
PLAN_HISTORY = _schema(*PLAN_COLUMNS, ("committed_at", TS, False))
TXN_HISTORY = _schema(*TXN_COLUMNS, ("committed_at", TS, False))

# Landed (raw) tables: the source columns plus the extraction time.
RAW_SAVINGS_PLAN = _schema(*PLAN_COLUMNS, ("extracted_at", TS, True))
RAW_SAVINGSTRANSACTION = _schema(*TXN_COLUMNS, ("extracted_at", TS, True))
RAW_USERS = _schema(
    ("uid", STR, False),
    ("first_name", STR, True),
    ("last_name", STR, True),
    ("occupation", STR, True),
    ("state", STR, True),
    ("record_hash", STR, True),
    ("extracted_at", TS, True),
    ("updated_at", TS, True),
)

# Extraction checkpoints, one row per source.
CDC_METADATA = _schema(
    ("source_name", STR, False),
    ("last_extracted_timestamp", TS, True),
    ("last_extraction_status", STR, True),
    ("records_extracted", LongType(), True),
    ("updated_at", TS, True),
)

STG_USERS = _schema(
    ("user_id", STR, True),
    ("first_name", STR, True),
    ("last_name", STR, True),
    ("occupation", STR, True),
    ("state_code", STR, True),
    ("record_timestamp", TS, True),
)
STG_SAVINGS_PLAN = _schema(
    ("plan_id", STR, True),
    ("user_id", STR, True),
    ("plan_type", STR, True),
    ("target_amount", MONEY, True),
    ("start_date", DateType(), True),
    ("end_date", DateType(), True),
    ("frequency", STR, True),
    ("status", STR, True),
    ("created_at", TS, True),
    ("updated_at", TS, True),
    ("extracted_at", TS, True),
)
STG_SAVINGS_TRANSACTIONS = _schema(
    ("txn_id", STR, True),
    ("plan_id", STR, True),
    ("user_id", STR, True),
    ("amount", MONEY, True),
    ("side", STR, True),
    ("currency", STR, True),
    ("rate", RATE, True),
    ("txn_timestamp", TS, True),
    ("updated_at", TS, True),
    ("deleted_at", TS, True),
    ("is_deleted", BooleanType(), True),
)
DIM_USERS = _schema(
    ("user_key", STR, True),
    ("user_id", STR, True),
    ("first_name", STR, True),
    ("last_name", STR, True),
    ("occupation", STR, True),
    ("state_code", STR, True),
    ("effective_start_date", TS, True),
    ("effective_end_date", DateType(), True),
    ("is_current", BooleanType(), True),
)
DIM_DATE = _schema(
    ("date_day", DateType(), True),
    ("year", IntegerType(), True),
    ("month", IntegerType(), True),
    ("day", IntegerType(), True),
    ("day_name", STR, True),
    ("month_name", STR, True),
)
FACT_SAVINGS_TRANSACTIONS = _schema(
    ("txn_id", STR, True),
    ("user_key", STR, True),
    ("plan_id", STR, True),
    ("amount", MONEY, True),
    ("currency", STR, True),
    ("side", STR, True),
    ("rate", RATE, True),
    ("txn_timestamp", TS, True),
    ("transaction_date", DateType(), True),
)
PARSED_USER_DOCS = _schema(
    ("snapshot_at", TS, True),
    ("is_object", BooleanType(), True),
    ("oid", STR, True),
    ("uid", STR, True),
    ("first_name", STR, True),
    ("last_name", STR, True),
    ("occupation", STR, True),
    ("state", STR, True),
    ("has_state", BooleanType(), True),
    ("extra_fields", ArrayType(STR), True),
)


def columns(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
