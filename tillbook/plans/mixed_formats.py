"""Ingest multiple file formats in one load, tracking the source file of each row."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.cleanse import standardize_valid_rows
from tillbook.operators.dedup import latest_per_key
from tillbook.operators.gate import to_quarantine_rows, filter_rejected_rows
from tillbook.runtime import run_concurrently, session_defaults
from tillbook.schema import KEY, VERSION_ORDER
from tillbook.sources.feeds import LOAD_SETTINGS, read_feed_with_file_ids, stamp_lineage
from tillbook.sources.namespace import Namespace


def latest_with_origin(bronze_df: DataFrame) -> DataFrame:
    """Return the latest valid version of each transaction, with its `source_format` and `file_id`.

    Ties between duplicates of the same version are broken by preferring CSV over JSON, then the
    lowest `file_id`.
    """
    tiebreakers = {
        "_is_csv": F.col("source_format") == "csv",
        "_earliness": F.bitwise_not("file_id"),
    }
    standardized_df = standardize_valid_rows(
        bronze_df, "source_format", "file_id"
    ).withColumns(tiebreakers)
    return latest_per_key(standardized_df, [KEY], [*VERSION_ORDER, *tiebreakers]).drop(
        *tiebreakers
    )


def ingest_formats(
    namespace: Namespace,
    paths_by_format: Mapping[str, str],
    run_time: datetime | None = None,
) -> None:
    """Overwrite bronze, errors and silver from the source directories in `paths_by_format`."""
    spark = namespace.create().spark
    tables = namespace.tables
    source_dfs = (
        read_feed_with_file_ids(spark, path, file_format)
        .withColumn("source_format", F.lit(file_format))
        .transform(stamp_lineage, path, run_time)
        for file_format, path in paths_by_format.items()
    )
    combined_df = reduce(DataFrame.union, source_dfs).hint("rebalance")
    with session_defaults(spark, LOAD_SETTINGS):
        bronze_df = namespace.store(tables.bronze, combined_df)
    run_concurrently(
        spark,
        lambda: namespace.overwrite(
            tables.errors, to_quarantine_rows(filter_rejected_rows(bronze_df), run_time)
        ),
        lambda: namespace.overwrite(tables.silver, latest_with_origin(bronze_df)),
    )
