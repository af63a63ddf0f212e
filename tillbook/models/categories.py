"""Prediction of a transaction's category from its price.

The model is a lookup table of the most frequent category in each narrow unit price bucket. Buckets
with too few sales, and rows without a unit price, fall back to a coarser feature.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import is_finite

_MIN_SALES = 30


def _feature_buckets() -> dict[str, Column]:
    """Return each feature's bucket expression, most predictive first. The last is a catch-all."""

    def bucketize(value: Column, bins_per_log_unit: int) -> Column:
        return F.when(is_finite(value), F.floor(F.log(value) * bins_per_log_unit))

    unit_price = F.abs(F.try_divide("amount", "quantity"))
    return {
        "narrow_price": bucketize(unit_price, 40),
        "wide_price": bucketize(unit_price, 5),
        "amount": bucketize(F.col("amount"), 3),
        "nothing": F.lit(0).cast("long"),
    }


def train_category_model(silver_df: DataFrame) -> DataFrame:
    """Return the most frequent category per feature (`clue`) and bucket (`band`).

    Ties go to the first category in code point order.
    """
    buckets = _feature_buckets()
    counts_df = (
        silver_df.filter(F.col("category").isNotNull())
        .select("category", *(bucket.alias(name) for name, bucket in buckets.items()))
        .unpivot("category", list(buckets), "clue", "band")
        .dropna()
        .groupBy("clue", "band", "category")
        .count()
    )
    top_category = F.min(F.struct(-F.col("count"), "category"))["category"]
    return (
        counts_df.groupBy("clue", "band")
        .agg(top_category.alias("guess"), F.sum("count").alias("sales"))
        .filter((F.col("sales") >= _MIN_SALES) | (F.col("clue") == "nothing"))
        .drop("sales")
    )


def with_predicted_category(model_df: DataFrame, silver_df: DataFrame) -> DataFrame:
    """Add `predicted_category`, which is null only if the model had no labelled training data."""
    joined_df, prediction_columns = silver_df, []
    for feature, bucket in _feature_buckets().items():
        prediction_columns.append(f"_guess_by_{feature}")
        lookup_df = model_df.filter(F.col("clue") == feature).select("band", "guess")
        # Safe to broadcast: the range of a double bounds the bucket count regardless of the data.
        lookup_df = F.broadcast(lookup_df.toDF("_band", prediction_columns[-1]))
        joined_df = joined_df.join(lookup_df, bucket == F.col("_band"), "left").drop(
            "_band"
        )
    return joined_df.select(
        *silver_df.columns, F.coalesce(*prediction_columns).alias("predicted_category")
    )
