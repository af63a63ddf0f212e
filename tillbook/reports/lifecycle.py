"""Transaction status transitions, derived from the version history before deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.times import MICROS_PER_HOUR
from tillbook.operators.cleanse import select_with_pushdown_barrier
from tillbook.operators.dedup import latest_per_key
from tillbook.operators.running import (
    ROWS_PER_SLICE,
    previous_non_null,
    with_running_measures,
)
from tillbook.schema import KEY, VERSION_ORDER
from tillbook.sources.scratch import materialize


def summarize_status_transitions(
    typed: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Compute the count, distinct transactions and mean duration of each status transition.

    Versions with the same id and timestamp are deduplicated first, using `VERSION_ORDER`.
    """
    time_column, *tie_breakers = VERSION_ORDER
    versions = select_with_pushdown_barrier(typed, KEY, *VERSION_ORDER).dropna(
        subset=[time_column, "status"]
    )
    status_events = materialize(
        latest_per_key(versions, [KEY, time_column], tie_breakers).select(
            KEY, F.unix_micros(time_column).alias("at"), "status"
        )
    )
    measures = {"before": previous_non_null(F.struct("at", "status"))}
    elapsed_micros = (F.col("at") - F.col("before.at")).cast("decimal(20)")
    return (
        with_running_measures(status_events, [KEY], ["at"], measures, rows_per_slice)
        .filter(F.col("before.status") != F.col("status"))
        .groupBy(
            F.col("before.status").alias("from_status"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transition_count"),
            F.count_distinct(KEY).alias("transaction_count"),
            (
                F.sum(elapsed_micros).cast("double") / F.count("*") / MICROS_PER_HOUR
            ).alias("mean_hours"),
        )
    )
