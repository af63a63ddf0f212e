"""Publish both gold summaries atomically, so dashboards always see a consistent pair.

Both summaries are stored in one release table, and the two gold tables are views over it. A single
catalog operation therefore replaces both, and a query that reads both sees the same release.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillbook.operators.summaries import REVENUE_SUMMARY, UNITS_SUMMARY, union_summaries
from tillbook.sources.namespace import Namespace
from tillbook.sources.versions import TableOptions


def write_gold(
    namespace: Namespace,
    category_df: DataFrame,
    region_df: DataFrame,
    comment: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> tuple[int, int]:
    """Atomically overwrite both gold tables and return their row counts."""
    tables = namespace.tables
    observation = Observation()
    views = {
        tables.revenue: _summary_view_sql(REVENUE_SUMMARY, "category", "total_revenue"),
        tables.units: _summary_view_sql(UNITS_SUMMARY, "region", "total_units_sold"),
    }
    counts = (
        F.count_if(F.col("summary") == s).alias(s)
        for s in (REVENUE_SUMMARY, UNITS_SUMMARY)
    )
    release_df = union_summaries(category_df, region_df).observe(observation, *counts)
    options = TableOptions(comment, properties or {}, views=views)
    namespace.overwrite(f"{tables.revenue}_release", release_df, options)
    return observation.get[REVENUE_SUMMARY], observation.get[UNITS_SUMMARY]


def stored_gold(namespace: Namespace) -> DataFrame:
    """Read both gold tables in a single query, as dashboards should for a consistent snapshot."""
    revenue_table, units_table = map(
        namespace.qualified, (namespace.tables.revenue, namespace.tables.units)
    )
    return namespace.spark.sql(
        f"SELECT '{REVENUE_SUMMARY}' AS summary, category AS label, total_revenue,"
        f" NULL AS total_units_sold, transaction_count FROM {revenue_table} UNION ALL"
        f" SELECT '{UNITS_SUMMARY}', region, NULL, total_units_sold, transaction_count FROM {units_table}"
    )


def _summary_view_sql(summary_name: str, dimension_col: str, measure_col: str) -> str:
    columns = f"label AS {dimension_col}, {measure_col}, transaction_count"
    return f"SELECT {columns} FROM {{table}} WHERE summary = '{summary_name}'"
