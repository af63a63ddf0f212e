"""Estimate the typical range of amounts per category using iterative sigma clipping."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import is_finite
from tillbook.operators.joins import join_null_safe
from tillbook.sources.scratch import IterationCheckpointer, materialize, scratch_folder

# Scaling by a power of two loses no precision and prevents overflow when summing amounts.
_DOWNSCALE_FACTOR = 2.0**-64


@dataclass(frozen=True)
class SigmaClippingConfig:
    """Each iteration drops amounts more than `deviations` * stddev + `margin` from the mean."""

    deviations: float = 4.0
    margin: float = 0.001
    max_passes: int = 20


def compute_amount_limits(
    silver_df: DataFrame, config: SigmaClippingConfig = SigmaClippingConfig()
) -> DataFrame:
    """Compute the range and mean of the finite amounts in each category after sigma clipping.

    `rounds` counts the iterations that removed at least one value.

    Silver is scanned once to build a histogram of amounts. The retained amounts always form a
    contiguous range, so the only state between iterations is one row of statistics per category.
    These are materialized before each join so that Spark can tell whether to broadcast them.
    """
    amount = F.col("amount")
    kept_count = F.col("kept_count")
    rounds = F.col("rounds")
    in_range = amount.between(F.col("lowest_kept"), F.col("highest_kept"))
    within_threshold = F.abs(
        amount / F.col("scale") - F.col("mean_kept") / F.col("scale")
    ) <= F.col("reach")

    checkpointer = IterationCheckpointer()
    with scratch_folder(silver_df.sparkSession, "histogram") as scratch_dir:
        counts_df = (
            silver_df.filter(is_finite(amount)).groupBy("category", amount).count()
        )
        histogram_df = materialize(counts_df, inside=scratch_dir)
        initial_df = _with_clipping_threshold(
            checkpointer.store(_summarize_histogram(histogram_df)), histogram_df, config
        )
        limits_df = checkpointer.store(
            initial_df.withColumns({"rounds": F.lit(0), "total": kept_count})
        )
        for iteration in range(1, config.max_passes + 1):
            inliers_df = join_null_safe(histogram_df, limits_df, ["category"]).filter(
                in_range & within_threshold
            )
            stats_df = _summarize_histogram(
                inliers_df.withColumn("kept_before", kept_count),
                "total",
                "rounds",
                "kept_before",
            )
            clipped_flag = (kept_count < F.col("kept_before")).cast("int")
            stats_df = stats_df.withColumn("rounds", rounds + clipped_flag).drop(
                "kept_before"
            )
            limits_df = checkpointer.store(
                _with_clipping_threshold(
                    checkpointer.store(stats_df), histogram_df, config
                )
            )
            if limits_df.filter(rounds == iteration).isEmpty():
                break
    removed_count = (F.col("total") - kept_count).alias("removed_count")
    return limits_df.select(
        "category",
        rounds,
        kept_count,
        removed_count,
        "lowest_kept",
        "highest_kept",
        "mean_kept",
    )


def _summarize_histogram(
    histogram_df: DataFrame, *passthrough_columns: str
) -> DataFrame:
    mean = (
        F.sum(F.col("amount") * _DOWNSCALE_FACTOR * F.col("count"))
        / F.sum("count")
        / _DOWNSCALE_FACTOR
    )
    return histogram_df.groupBy("category", *passthrough_columns).agg(
        F.sum("count").alias("kept_count"),
        F.min("amount").alias("lowest_kept"),
        F.max("amount").alias("highest_kept"),
        F.least(F.greatest(mean, F.min("amount")), F.max("amount")).alias("mean_kept"),
    )


def _with_clipping_threshold(
    stats_df: DataFrame, histogram_df: DataFrame, config: SigmaClippingConfig
) -> DataFrame:
    """Add the allowed distance from the mean, in units of `scale` so squaring cannot overflow."""
    amount, scale = F.col("amount"), F.col("scale")
    max_magnitude = F.greatest(F.abs("lowest_kept"), F.abs("highest_kept"), F.lit(1.0))
    stats_df = stats_df.withColumn(
        "scale", F.pow(2, F.floor(F.log2(max_magnitude)) - 1)
    )
    distance = amount / scale - F.col("mean_kept") / scale
    stddev = F.sqrt(F.sum(distance * distance * F.col("count")) / F.col("kept_count"))
    return (
        join_null_safe(histogram_df, stats_df, ["category"])
        .filter(amount.between(F.col("lowest_kept"), F.col("highest_kept")))
        .groupBy(*stats_df.columns)
        .agg((stddev * config.deviations + config.margin / scale).alias("reach"))
    )
