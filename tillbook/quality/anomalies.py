"""Anomaly detection for silver transactions that passed validation but are probably wrong."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import is_finite
from tillbook.functions.times import MICROS_PER_SECOND
from tillbook.operators.dedup import hash_prefixed_keys
from tillbook.operators.joins import join_null_safe
from tillbook.operators.quantiles import exact_quantiles
from tillbook.schema import KEY
from tillbook.sources.scratch import materialize

_BASKET_COLUMNS = ["customer_id", "category", "quantity", "amount"]


def find_duplicate_baskets(
    silver_df: DataFrame, max_gap_seconds: int = 300
) -> DataFrame:
    """Find transactions that duplicate a recent transaction's basket under a different id.

    Identical baskets are sessionized into bursts, with at most `max_gap_seconds` between
    consecutive events. All but the first row of each burst are returned, with the first row's id
    and the burst size.

    Events are binned into time slots of `max_gap_seconds`. A basket's rows in one slot always
    belong to the same burst, so they are pre-aggregated before the shuffle. The sessionization
    window therefore holds at most one row per slot, however many transactions share the basket.
    """
    events_df = (
        silver_df.filter(is_finite("amount") & (F.col("amount") > 0))
        .select(KEY, *_BASKET_COLUMNS, "event_timestamp")
        .dropna()
        .withColumn("at", F.unix_micros("event_timestamp"))
        .withColumn(
            "slot", F.floor(F.unix_seconds("event_timestamp") / max_gap_seconds)
        )
    )
    slots_df = events_df.groupBy(*hash_prefixed_keys(*_BASKET_COLUMNS, "slot")).agg(
        F.min(F.struct("at", KEY)).alias("first"),
        F.max("at").alias("last_at"),
        F.count("*").alias("rows"),
    )

    slots_df = slots_df.withColumn("basket_hash", F.xxhash64(*_BASKET_COLUMNS))
    basket_window = Window.partitionBy("basket_hash", *_BASKET_COLUMNS)
    gap_micros = F.col("first.at") - F.lag("last_at").over(
        basket_window.orderBy("slot")
    )
    burst_start_id = F.when(gap_micros <= max_gap_seconds * MICROS_PER_SECOND, None)
    burst_window = Window.partitionBy("basket_hash", *_BASKET_COLUMNS, "first_id")
    bursts_df = (
        slots_df.withColumn("opener", burst_start_id.otherwise(F.col("first")[KEY]))
        .withColumn(
            "first_id",
            F.last("opener", ignorenulls=True).over(basket_window.orderBy("slot")),
        )
        .select(
            *_BASKET_COLUMNS,
            "slot",
            "first_id",
            F.sum("rows").over(burst_window).alias("burst_size")
        )
        .filter(F.col("burst_size") > 1)
    )
    return (
        events_df.join(materialize(bursts_df), [*_BASKET_COLUMNS, "slot"])
        .filter(F.col(KEY) != F.col("first_id"))
        .select(KEY, "customer_id", "amount", "first_id", "burst_size")
    )


def find_price_outliers(silver_df: DataFrame, factor: float = 10) -> DataFrame:
    """Find transactions whose unit price is more than `factor` times above or below the median.

    The baseline is the exact median per category, which is robust to the outliers themselves.
    """
    amount = F.col("amount")
    quantity = F.col("quantity")
    price = F.col("unit_price")
    median = F.col("median_price")
    prices_df = silver_df.filter(
        is_finite(amount) & (amount > 0) & (quantity > 0)
    ).select(KEY, "category", F.try_divide(amount, quantity).alias("unit_price"))
    medians_df = exact_quantiles(prices_df, ["category"], "unit_price", parts=2)
    medians_df = materialize(medians_df.select("category", price.alias("median_price")))
    direction = F.when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        join_null_safe(prices_df, medians_df, ["category"])
        .withColumn("direction", direction)
        .filter(F.col("direction").isNotNull())
    )
