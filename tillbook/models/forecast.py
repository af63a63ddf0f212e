"""Daily units forecast: the overall trend and weekly seasonality, scaled by each region's share.

Daily data for a single region is too noisy to fit a trend, so all regions share one.
"""

from dataclasses import dataclass
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import join_null_safe
from tillbook.sources.scratch import materialize


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date

    def days(self) -> list[date]:
        return [
            self.first + timedelta(n) for n in range((self.last - self.first).days + 1)
        ]

    def holds(self, day: Column) -> Column:
        return day.between(self.first, self.last)


def forecast_units(
    silver_df: DataFrame, training_period: DateRange, horizon: DateRange
) -> DataFrame:
    """Return forecast and actual units per `horizon` day and region seen in `training_period`."""
    event_date = F.col("event_date")
    daily_df = materialize(
        silver_df.filter(training_period.holds(event_date) | horizon.holds(event_date))
        .groupBy("region", event_date)
        .agg(F.zeroifnull(F.sum("quantity")).alias("units"))
    )
    training_df = daily_df.filter(training_period.holds(event_date))
    units_by_date = dict(training_df.groupBy(event_date).agg(F.sum("units")).collect())
    shares = _daily_shares(
        [units_by_date.get(d, 0) for d in training_period.days()],
        training_period,
        horizon,
    )

    forecast_df = (
        training_df.groupBy("region")
        .agg(F.greatest(F.sum("units"), F.lit(0)).alias("past_units"))
        .select("*", F.posexplode(F.lit(shares)).alias("ahead", "share"))
        .withColumn("event_date", F.date_add(F.lit(horizon.first), F.col("ahead")))
    )
    return join_null_safe(
        forecast_df, daily_df, ["region", "event_date"], "left"
    ).select(
        "region",
        event_date,
        F.zeroifnull("units").alias("actual_units"),
        (F.col("past_units") * F.col("share")).alias("forecast_units"),
    )


def _daily_shares(
    units: list[int], training_period: DateRange, horizon: DateRange
) -> list[float]:
    """Forecast each day's units as a fraction of the total units in the training period."""
    training_units = np.array(units, dtype=float)
    training_days = np.arange(len(units))
    forecast_days = np.array(
        [(day - training_period.first).days for day in horizon.days()]
    )
    if training_units.sum() <= 0 or len(units) < 14:
        return [1 / len(units)] * len(forecast_days)

    trend = np.polynomial.Polynomial.fit(training_days, training_units, deg=1)
    expected = np.bincount(training_days % 7, np.maximum(trend(training_days), 0))
    observed = np.maximum(np.bincount(training_days % 7, training_units), 0)
    seasonality = np.divide(observed, expected, out=np.ones(7), where=expected > 0)
    return (
        np.maximum(trend(forecast_days), 0)
        * seasonality[forecast_days % 7]
        / training_units.sum()
    ).tolist()
