"""Predefined approximate queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.text import is_blank
from tillbook.schema import KEY
from tillbook.sketches.customers import (
    estimate_distinct_customers,
    build_daily_sketches,
    estimate_rolling_customers,
)
from tillbook.sketches.distributions import amount_quantiles, frequent_values
from tillbook.sketches.membership import store_bloom_filter, with_maybe_stored
from tillbook.sources.dataset import raw_transactions, stored_silver
from tillbook.sources.namespace import scratch_namespace

ID_FILTER = "silver_id_filter"


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per region and category, with subtotals and a grand total."""
    return estimate_distinct_customers(stored_silver(spark, data_dir))


def approx_rolling_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches and use them to estimate daily and 28-day active customers."""
    daily_sketches_df = build_daily_sketches(stored_silver(spark, data_dir))
    return estimate_rolling_customers(
        scratch_namespace(spark).store("daily_customers", daily_sketches_df)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of the amount in each category."""
    return amount_quantiles(stored_silver(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot transaction and customer ids, such as those of a stuck retry or a shared account."""
    return frequent_values(raw_transactions(spark, data_dir), [KEY, "customer_id"])


def approx_known_id_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify archive ids as definitely new or possibly stored, using a Bloom filter of silver."""
    namespace = scratch_namespace(spark)
    store_bloom_filter(namespace, ID_FILTER, stored_silver(spark, data_dir), KEY)
    ids_df = (
        raw_transactions(spark, data_dir)
        .select(KEY)
        .filter(~is_blank(F.col(KEY)))
        .distinct()
    )
    return with_maybe_stored(namespace, ID_FILTER, ids_df, KEY)
