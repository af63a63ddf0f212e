"""Silver partitioned by event month, for tables whose feeds mostly affect a few recent months.

Reports on a period benefit from partition pruning, and an upsert rewrites only the affected months.
Each partition is bucketed by id, so unchanged rows are never shuffled.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import revenue
from tillbook.functions.times import truncate_to_month
from tillbook.operators.merge import upsert_by_key
from tillbook.runtime import input_bytes
from tillbook.schema import KEY
from tillbook.sources.buckets import BucketSize, align_to_buckets
from tillbook.sources.namespace import Namespace
from tillbook.sources.partitioned import PartitionedTable
from tillbook.sources.versions import TableOptions

MONTH = "event_month"

# Bucket size is limited because a single task sorts a bucket's rows across all affected months
# before writing. The limit is twice the usual one because a bucket has a file in every partition.
_BUCKET_SIZE = BucketSize(least=2**20, most=16 * 2**20)


def monthly_silver(
    namespace: Namespace, opening: DataFrame, buckets: int | None = None
) -> PartitionedTable:
    """Return the month-partitioned silver table, seeding it from `opening` if it is new or empty.

    Rows without a date go to the null partition. The number of `buckets` is fixed at table
    creation; by default it is derived from the size of `opening`.
    """
    table = PartitionedTable(namespace, "silver_by_month", MONTH, "date")
    buckets = buckets or _BUCKET_SIZE.count(opening, input_bytes(opening))
    table.create_if_absent(opening, TableOptions(bucket_by=KEY, buckets=buckets))
    if table.read().isEmpty():
        table.replace_partitions(_prepare_incoming(table, opening))
    return table


def upsert_by_month(table: PartitionedTable, rows: DataFrame) -> set[str | None]:
    """Upsert silver rows, which must be unique by id, and return the rewritten months.

    An update may move a row to another month, so its old partition cannot be derived from the
    feed and is looked up by scanning only the stored ids. `rows` is evaluated several times, so
    materialize it first if it is expensive to compute.

    An interrupted upsert may leave a moved row in both partitions. Retrying fixes this, because it
    removes every stored copy of the incoming ids.
    """
    existing_df = table.read()
    incoming_df = _prepare_incoming(table, rows)
    affected_months = _find_affected_months(existing_df, incoming_df)
    non_null_months = [F.lit(month).cast("date") for month in affected_months if month]
    is_affected = F.col(MONTH).isin(non_null_months) | (
        F.col(MONTH).isNull() & (None in affected_months)
    )
    table.replace_partitions(
        upsert_by_key(existing_df.filter(is_affected), incoming_df, KEY)
    )
    for month, has_rows in affected_months.items():
        if not has_rows:
            table.drop_partition(month)
    return set(affected_months)


def month_totals(monthly_df: DataFrame) -> DataFrame:
    """Aggregate transaction count, revenue and units sold by event month."""
    return monthly_df.groupBy(MONTH).agg(
        F.count("*").alias("transaction_count"),
        revenue().alias("total_revenue"),
        F.sum("quantity").alias("total_units_sold"),
    )


def _prepare_incoming(table: PartitionedTable, rows: DataFrame) -> DataFrame:
    return align_to_buckets(
        rows.withColumn(MONTH, truncate_to_month("event_date")), KEY, table.buckets()
    )


def _find_affected_months(
    existing_df: DataFrame, incoming_df: DataFrame
) -> dict[str | None, bool]:
    """Map each month that gains or loses a row to whether it is non-empty after the upsert.

    The collected result is bounded by the number of calendar months. Months are returned as
    strings because a mistyped year may be outside Python's date range.
    """
    incoming_keys_df = incoming_df.select(KEY, F.lit(True).alias("is_replaced"))
    is_replaced = F.col("is_replaced").isNotNull()
    months_df = (
        existing_df.join(incoming_keys_df, KEY, "left")
        .select(MONTH, is_replaced.alias("changes"), (~is_replaced).alias("remains"))
        .union(incoming_df.select(MONTH, F.lit(True), F.lit(True)))
        .groupBy(MONTH)
        .agg(
            F.bool_or("changes").alias("changes"), F.bool_or("remains").alias("remains")
        )
    )
    return dict(
        months_df.filter("changes")
        .select(F.col(MONTH).cast("string"), "remains")
        .collect()
    )
