"""Gold aggregations: revenue by category and units by region."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import amount_cents, revenue, to_money

REVENUE_SUMMARY = "revenue_by_category"
UNITS_SUMMARY = "units_by_region"


def subtotals(silver_df: DataFrame) -> DataFrame:
    """Pre-aggregate by category and region. Both summaries can be derived from the result."""
    return silver_df.groupBy("category", "region").agg(
        F.sum(amount_cents()).alias("cents"),
        F.sum("quantity").alias("quantity"),
        F.count("*").alias("transactions"),
    )


def category_revenue(silver_df: DataFrame, from_subtotals: bool = False) -> DataFrame:
    """Aggregate revenue and transaction count by category.

    Amounts are already totals, not unit prices. All statuses are included.
    """
    total_revenue = to_money(F.sum("cents")) if from_subtotals else revenue()
    return silver_df.groupBy("category").agg(
        total_revenue.alias("total_revenue"), _transaction_count(from_subtotals)
    )


def region_units(silver_df: DataFrame, from_subtotals: bool = False) -> DataFrame:
    """Aggregate units and transaction count by region, including negative quantities."""
    return silver_df.groupBy("region").agg(
        F.sum("quantity").alias("total_units_sold"), _transaction_count(from_subtotals)
    )


def rank_summary(summary_df: DataFrame, measure_col: str, rank_col: str) -> DataFrame:
    """Rank and sort a summary by `measure_col` descending, with nulls last.

    The window is unpartitioned, so use this on summaries with one row per label, not fact tables.
    """
    sort_order = F.desc_nulls_last(measure_col)
    rank = F.rank().over(Window.orderBy(sort_order))
    return summary_df.withColumn(rank_col, rank).orderBy(
        sort_order, summary_df.columns[0]
    )


def union_summaries(category_df: DataFrame, region_df: DataFrame) -> DataFrame:
    """Union both summaries with a `summary` discriminator. Totals that do not apply are null."""

    def label_summary(
        summary_df: DataFrame, dimension_col: str, name: str
    ) -> DataFrame:
        return summary_df.withColumnRenamed(dimension_col, "label").withColumn(
            "summary", F.lit(name)
        )

    return (
        label_summary(category_df, "category", REVENUE_SUMMARY)
        .unionByName(
            label_summary(region_df, "region", UNITS_SUMMARY), allowMissingColumns=True
        )
        .select(
            "summary", "label", "total_revenue", "total_units_sold", "transaction_count"
        )
    )


def _transaction_count(from_subtotals: bool) -> Column:
    return (F.sum("transactions") if from_subtotals else F.count("*")).alias(
        "transaction_count"
    )
