"""Predefined report queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.cleanse import standardize_valid_rows
from tillbook.reports.customers import (
    account_groups,
    category_lift,
    purchase_history,
    retention,
    rfm_scores,
    top_customers,
)
from tillbook.reports.lifecycle import summarize_status_transitions
from tillbook.reports.revenue import (
    daily_trend,
    revenue_by_normalized_category,
    build_revenue_cube,
)
from tillbook.sources.dataset import raw_transactions, stored_silver
from tillbook.sources.namespace import scratch_namespace

SCORING_DATE = date(2026, 1, 1)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store revenue and units by month, region, category and status, with all subtotals."""
    cube = build_revenue_cube(stored_silver(spark, data_dir))
    return scratch_namespace(spark).store("gold_revenue_cube", cube)


def revenue_by_usual_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report revenue per normalized category and the portion recorded under variant spellings."""
    return revenue_by_normalized_category(stored_silver(spark, data_dir))


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue per category with rolling 7-day, month-to-date and week-ago values."""
    return daily_trend(stored_silver(spark, data_dir))


def top_customers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue in each region."""
    return top_customers(stored_silver(spark, data_dir))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every customer on recency, frequency and spend, as of the end of 2025."""
    return rfm_scores(stored_silver(spark, data_dir), SCORING_DATE)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly retention for customer cohorts, defined by first purchase month."""
    return retention(stored_silver(spark, data_dir))


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's transactions with their sequence number and running spend."""
    return purchase_history(stored_silver(spark, data_dir))


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category pairs bought by the same customers and compute their lift."""
    return category_lift(stored_silver(spark, data_dir))


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are linked by transactions resent under another account."""
    return account_groups(standardize_valid_rows(raw_transactions(spark, data_dir)))


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and mean duration of each status transition."""
    return summarize_status_transitions(
        standardize_valid_rows(raw_transactions(spark, data_dir))
    )
