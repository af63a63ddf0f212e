"""Revenue reports by period and dimension."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import amount_cents, to_money
from tillbook.functions.text import fold_spelling
from tillbook.functions.times import truncate_to_month

_CUBE_DIMENSIONS = ("event_month", "region", "category", "status")


def build_revenue_cube(silver: DataFrame) -> DataFrame:
    """Build a cube of revenue, units and transaction counts over month, region, category and status.

    `rolled_up` is the grouping id, which distinguishes subtotals from null dimension values. Its
    bits 8, 4, 2 and 1 mark the rolled-up dimensions, in that order. The sixteen grouping sets are
    computed from a finest-grain pre-aggregation to avoid expanding every silver row.
    """
    pre_aggregated = (
        silver.withColumn("event_month", truncate_to_month("event_date"))
        .groupBy(*_CUBE_DIMENSIONS)
        .agg(
            F.sum(amount_cents()).alias("cents"),
            F.sum("quantity").alias("units"),
            F.count("*").alias("rows"),
        )
    )
    metrics = {
        "total_revenue": to_money(F.sum("cents")),
        "total_units_sold": F.sum("units"),
        "transaction_count": F.sum("rows"),
    }
    cube = pre_aggregated.cube(*_CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    return cube.select("rolled_up", *_CUBE_DIMENSIONS, *metrics)


def revenue_by_normalized_category(silver: DataFrame) -> DataFrame:
    """Aggregate revenue per category after normalizing case, whitespace and Unicode form.

    Each category is labelled with its most frequent spelling. `misspelt_revenue` is the portion the
    gold table reports under other spellings. Normalization runs after aggregation, once per spelling.
    """
    spellings = silver.groupBy("category").agg(
        F.count("*").alias("rows"), F.sum(amount_cents()).alias("cents")
    )
    canonical = F.min(F.struct(-F.col("rows"), "category", "cents"))
    misspelt_cents = F.zeroifnull(F.sum("cents")) - F.zeroifnull(canonical["cents"])
    spellings = spellings.withColumn("folded", fold_spelling(F.col("category")))
    category_totals = spellings.groupBy("folded").agg(
        canonical["category"].alias("category"),
        F.count("*").alias("spelling_count"),
        to_money(F.sum("cents")).alias("total_revenue"),
        to_money(misspelt_cents).alias("misspelt_revenue"),
        F.sum("rows").alias("transaction_count"),
    )
    return category_totals.drop("folded")


def daily_trend(silver: DataFrame) -> DataFrame:
    """Compute daily revenue per category with rolling 7-day, month-to-date and week-ago values.

    The windows use calendar-day ranges over daily totals, so days without sales do not shift them.
    """
    daily_totals = (
        silver.filter(F.col("event_date").isNotNull())
        .groupBy("category", "event_date")
        .agg(
            F.count("*").alias("transaction_count"),
            F.sum(amount_cents()).alias("cents"),
        )
    )
    date_window = Window.partitionBy("category").orderBy(F.unix_date("event_date"))
    month_window = Window.partitionBy(
        "category", truncate_to_month("event_date")
    ).orderBy("event_date")
    windows = {
        "revenue_7_days": date_window.rangeBetween(-6, Window.currentRow),
        "revenue_month_to_date": month_window,
        "revenue_week_before": date_window.rangeBetween(-7, -7),
    }
    return daily_totals.select(
        "category",
        "event_date",
        "transaction_count",
        to_money(F.col("cents")).alias("total_revenue"),
        *(
            to_money(F.sum("cents").over(window)).alias(name)
            for name, window in windows.items()
        ),
    )
