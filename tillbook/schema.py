"""Names and schemas of the transaction tables."""

from typing import NamedTuple

from pyspark.sql.types import StringType, StructField, StructType

KEY = "transaction_id"

# Feed record fields, in CSV column order. All are read as strings so that malformed values cannot
# fail a load; they are cast when building silver.
RAW_COLUMNS = (
    "transaction_id",
    "timestamp",
    "customer_id",
    "region",
    "amount",
    "quantity",
    "category",
    "status",
)
RAW_SCHEMA = StructType([StructField(name, StringType()) for name in RAW_COLUMNS])

# Columns of a typed transaction. The stored silver table adds `processed_at`.
TYPED_COLUMNS = (
    "transaction_id",
    "event_timestamp",
    "event_date",
    "customer_id",
    "region",
    "amount",
    "quantity",
    "category",
    "status",
)

# Sort key for a transaction's versions, compared left to right; the greatest is the latest. Columns
# after the timestamp are only tie-breakers that make deduplication deterministic.
VERSION_ORDER = (
    "event_timestamp",
    "amount",
    "quantity",
    "customer_id",
    "region",
    "category",
    "status",
)

# Default names of the five tables that a pipeline run maintains.
BRONZE = "bronze_transactions"
ERRORS = "errors_transactions"
SILVER = "silver_transactions"
GOLD_REVENUE = "gold_revenue_by_category"
GOLD_UNITS = "gold_units_by_region"

# Audit columns, which record processing time rather than business data.
AUDIT_TIMESTAMP_COLUMNS = ("_ingested_at", "quarantined_at", "processed_at")


class TableNames(NamedTuple):
    """Names of the five pipeline tables in a namespace."""

    bronze: str = BRONZE
    errors: str = ERRORS
    silver: str = SILVER
    revenue: str = GOLD_REVENUE
    units: str = GOLD_UNITS
