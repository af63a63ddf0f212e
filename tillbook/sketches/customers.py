"""Approximate distinct customer counts from losslessly mergeable HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.sources.scratch import materialize

# 2**14 registers: at most 16 KB per sketch, for a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14

# Names of the region and category grouping sets, indexed by Spark's grouping id.
_GROUPING_LEVELS = ["region_category", "region", "category"]


def _build_customer_sketches(silver: DataFrame, *group_by: str) -> DataFrame:
    return (
        silver.filter(F.col("customer_id").isNotNull())
        .groupBy(*group_by)
        .agg(
            F.count("*").alias("transaction_count"),
            F.hll_sketch_agg("customer_id", _HLL_LG_CONFIG_K).alias("customers"),
        )
    )


def _estimate_distinct_count(sketches: Column | str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketches))


def estimate_distinct_customers(silver: DataFrame) -> DataFrame:
    """Estimate distinct customers per region and category, per region, per category and overall.

    Sketches are built from silver once, then merged for the subtotals and grand total.
    """
    sketches = materialize(_build_customer_sketches(silver, "region", "category"))
    metrics = (
        F.zeroifnull(F.sum("transaction_count")).alias("transaction_count"),
        _estimate_distinct_count("customers").alias("customer_estimate"),
    )
    dimensions = ["region", "category"]
    level = F.get(F.lit(_GROUPING_LEVELS), F.grouping_id().cast("int")).alias("level")
    grouping_sets = [dimensions, ["region"], ["category"]]
    by_dimension = sketches.groupingSets(grouping_sets, *dimensions).agg(
        level, *metrics
    )
    # Unlike a grouping set, a global aggregate returns a row even if there are no customers.
    grand_total = sketches.agg(F.lit("all").alias("level"), *metrics)
    return by_dimension.unionByName(grand_total, allowMissingColumns=True).select(
        "level", *dimensions, "transaction_count", "customer_estimate"
    )


def build_daily_sketches(silver: DataFrame) -> DataFrame:
    """Return one row per day with its transaction count and a `customers` sketch."""
    return _build_customer_sketches(
        silver.filter(F.col("event_date").isNotNull()), "event_date"
    )


def estimate_rolling_customers(daily_sketches: DataFrame, days: int = 28) -> DataFrame:
    """Estimate distinct customers per day and over the rolling window of `days` ending on that day.

    Requires only the output of `build_daily_sketches`.
    """
    is_current_day = F.col("age") == 0
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
        )
        .groupBy(F.date_add("event_date", F.col("age")).alias("event_date"))
        .agg(
            F.sum(F.when(is_current_day, F.col("transaction_count"))).alias(
                "transaction_count"
            ),
            _estimate_distinct_count(F.when(is_current_day, F.col("customers"))).alias(
                "customers_1_day"
            ),
            _estimate_distinct_count("customers").alias(f"customers_{days}_days"),
        )
        .filter(F.col("transaction_count").isNotNull())
    )
