"""Predefined queries that train on the earlier part of 2025 and predict the rest."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.models.categories import train_category_model, with_predicted_category
from tillbook.models.forecast import DateRange, forecast_units
from tillbook.models.segments import segment_customers
from tillbook.models.void_risk import score_void_risk, train_void_model
from tillbook.schema import KEY
from tillbook.sources.dataset import stored_silver
from tillbook.sources.namespace import scratch_namespace
from tillbook.sources.scratch import scratch_folder

HOLDOUT_START_DATE = date(2025, 11, 1)
FORECAST_TRAINING_PERIOD = DateRange(date(2025, 1, 1), date(2025, 12, 3))
FORECAST_HORIZON = DateRange(date(2025, 12, 4), date(2025, 12, 31))


def void_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the void risk model, then reload it and score the holdout set."""
    silver_df = stored_silver(spark, data_dir)
    event_date = F.col("event_date")
    model_path = (scratch_folder(spark, "models") / "void_risk").path
    train_void_model(silver_df.filter(event_date < HOLDOUT_START_DATE)).save(model_path)
    return score_void_risk(
        PipelineModel.load(model_path),
        silver_df.filter(event_date >= HOLDOUT_START_DATE),
    )


def category_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store predicted categories for rows missing one and, for evaluation, the holdout set."""
    namespace = scratch_namespace(spark)
    silver_df = stored_silver(spark, data_dir)
    event_date = F.col("event_date")
    category = F.col("category")
    model_df = train_category_model(silver_df.filter(event_date < HOLDOUT_START_DATE))
    model_df = namespace.store("category_model", model_df)
    scoring_df = silver_df.filter(
        category.isNull() | (event_date >= HOLDOUT_START_DATE)
    )
    predictions_df = with_predicted_category(model_df, scoring_df).select(
        KEY, category.alias("known_category"), "predicted_category"
    )
    return namespace.store("category_proposals", predictions_df)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the customers into five segments by their orders, spend and units."""
    return segment_customers(stored_silver(spark, data_dir))


def daily_units_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily units per region for the last four weeks of 2025."""
    return forecast_units(
        stored_silver(spark, data_dir), FORECAST_TRAINING_PERIOD, FORECAST_HORIZON
    )
