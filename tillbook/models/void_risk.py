"""Logistic regression model for the probability that a transaction is voided."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import is_finite

_NUM_HASH_FEATURES = 2048
_BINS_PER_LOG_UNIT = 8


def void_label() -> Column:
    """Return true if voided, false if settled or returned, and null if the outcome is unknown."""
    status = F.col("status")
    return F.when(status.isin("voided", "settled", "returned"), status == "voided")


def _features() -> dict[str, Column]:
    """Build non-null features. Numeric values are log-binned so similar rows can be aggregated."""
    features = {
        f"_{name}": F.coalesce(F.concat(F.lit("="), name), F.lit("unknown"))
        for name in ("region", "category")
    }
    for name in ("amount", "quantity"):
        value = F.col(name).cast("double")
        is_usable = F.coalesce(is_finite(value) & (value > 0), F.lit(False))
        log_bin = F.rint(F.log1p(value) * _BINS_PER_LOG_UNIT) / _BINS_PER_LOG_UNIT
        features[f"_log_{name}"] = F.when(is_usable, log_bin).otherwise(0.0)
        features[f"_has_{name}"] = is_usable
    return features


def train_void_model(silver_df: DataFrame) -> PipelineModel:
    """Fit the model to the rows of `silver_df` whose outcome is known."""
    features = _features()
    input_columns = ["region", "category", "amount", "quantity"]
    labelled_df = silver_df.select(
        *input_columns, void_label().cast("double").alias("label")
    ).dropna(subset="label")
    # Add one example with null inputs per class as a prior, so single-class data can still be fit.
    prior_df = silver_df.sparkSession.range(2, numPartitions=1).select(
        F.col("id").alias("label")
    )
    training_df = (
        labelled_df.unionByName(prior_df, allowMissingColumns=True)
        .withColumns(features)
        .groupBy(*features, "label")
        .count()
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=_NUM_HASH_FEATURES
    )
    regression = LogisticRegression(
        weightCol="count", regParam=0.003, maxIter=30, tol=1e-5
    )
    return Pipeline(stages=[hasher, regression]).fit(training_df)


def score_void_risk(model: PipelineModel, silver_df: DataFrame) -> DataFrame:
    """Return each transaction's label, if known, and a `void_probability` predicted without it."""
    scored_df = model.transform(silver_df.withColumns(_features()))
    # Round because the last digits depend on task completion order during training.
    probability = F.round(vector_to_array(F.col("probability"))[1], 6)
    return scored_df.select(
        "transaction_id",
        void_label().alias("is_voided"),
        probability.alias("void_probability"),
    )
