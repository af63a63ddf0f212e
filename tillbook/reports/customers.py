"""Customer reports. A shared guest account can heavily skew the transactions per customer."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.money import amount_cents, revenue, to_money
from tillbook.functions.numbers import is_finite
from tillbook.functions.times import truncate_to_month, utc_date
from tillbook.operators.cleanse import select_with_pushdown_barrier
from tillbook.operators.components import connected_components
from tillbook.operators.quantiles import exact_quantiles
from tillbook.operators.running import (
    ROWS_PER_SLICE,
    previous_non_null,
    running_sum,
    with_running_measures,
)
from tillbook.schema import KEY
from tillbook.sources.scratch import materialize

_NUM_SCORE_BINS = 5


def top_customers(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top customers by revenue in each region, breaking ties by lowest customer id.

    Spark applies the rank limit within each task before the shuffle, so no task gets a whole region.
    """
    totals = (
        silver.filter(F.col("customer_id").isNotNull() & is_finite("amount"))
        .groupBy("region", "customer_id")
        .agg(revenue().alias("total_revenue"), F.count("*").alias("transaction_count"))
    )
    rank_window = Window.partitionBy("region").orderBy(
        F.desc("total_revenue"), "customer_id"
    )
    return (
        totals.withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
        .select(
            "region", "position", "customer_id", "total_revenue", "transaction_count"
        )
    )


def rfm_scores(silver: DataFrame, as_of: date) -> DataFrame:
    """Score customers from 1 to 5 on recency, frequency and monetary value before `as_of`.

    A score is 1 plus the number of full quintiles of customers that rank strictly lower. This
    equals the number of quintile boundaries below the customer's value, so twelve exact boundaries
    replace three global rankings.
    """
    customers = materialize(
        silver.filter(F.col("customer_id").isNotNull() & (F.col("event_date") < as_of))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("event_date")).alias("recency_days"),
            F.count("*").alias("frequency"),
            F.zeroifnull(revenue()).alias("monetary"),
        )
    )
    metrics = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("frequency"),
        "monetary_score": F.col("monetary"),
    }
    metric_values = customers.select(
        *(metric.alias(name) for name, metric in metrics.items())
    )
    metric_values = metric_values.unpivot([], list(metrics), "score", "merit")
    boundaries = exact_quantiles(
        metric_values, ["score"], "merit", _NUM_SCORE_BINS
    ).collect()

    def compute_score(name: str) -> Column:
        comparisons = (
            metrics[name] > row.merit for row in boundaries if row.score == name
        )
        return sum((is_above.cast("int") for is_above in comparisons), F.lit(1))

    return customers.withColumns({name: compute_score(name) for name in metrics})


def retention(silver: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for customer cohorts, defined by first purchase month."""
    active_months = (
        silver.dropna(subset=["customer_id", "event_date"])
        .groupBy("customer_id", truncate_to_month("event_date").alias("month"))
        .agg(F.sum(amount_cents()).alias("cents"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    years, months = (
        date_part("month") - date_part("cohort_month")
        for date_part in (F.year, F.month)
    )
    cohort_totals = active_months.groupBy(
        "cohort_month", (years * 12 + months).alias("months_since")
    ).agg(
        F.count("*").alias("active_customers"),
        to_money(F.sum("cents")).alias("total_revenue"),
    )
    # Every customer is active in the cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_totals.withColumn("cohort_size", cohort_size).select(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
        "total_revenue",
    )


def purchase_history(
    silver: DataFrame, rows_per_slice: int = ROWS_PER_SLICE
) -> DataFrame:
    """Compute each order's sequence number, days since the previous one and running spend per customer."""
    event_date = utc_date("event_timestamp")
    orders = silver.select(KEY, "customer_id", "event_timestamp", "amount").dropna(
        subset=["customer_id", "event_timestamp"]
    )
    measures = {
        "order_number": running_sum(F.lit(1)),
        "previous_day": previous_non_null(event_date),
        "cents": running_sum(amount_cents()),
    }
    order_by = ["event_timestamp", KEY]
    return with_running_measures(
        orders, ["customer_id"], order_by, measures, rows_per_slice
    ).select(
        KEY,
        "customer_id",
        "order_number",
        F.datediff(event_date, "previous_day").alias("days_since_previous"),
        to_money(F.col("cents")).alias("running_spend"),
    )


def category_lift(silver: DataFrame) -> DataFrame:
    """Compute the lift for each pair of categories with customers in common.

    Customers are first aggregated by the set of categories they bought. Pairs are then generated
    per distinct set, so their number depends on the variety of categories rather than on the
    number of customers or transactions.
    """
    customer_categories = silver.select("customer_id", "category").dropna().distinct()
    category_sets = materialize(
        customer_categories.groupBy("customer_id")
        .agg(F.sort_array(F.collect_list("category")).alias("categories"))
        .groupBy("categories")
        .agg(F.count("*").alias("customers"))
    )
    exploded = category_sets.select(
        "*", F.posexplode("categories").alias("place", "category_a")
    )
    remaining_categories = F.slice(
        "categories", F.col("place") + 2, F.size("categories")
    )
    pair_counts = (
        # Rebalance to distribute the pairs of a very large set across many tasks.
        exploded.select("category_a", remaining_categories.alias("later"), "customers")
        .hint("rebalance")
        .select("category_a", F.explode("later").alias("category_b"), "customers")
        .groupBy("category_a", "category_b")
        .agg(F.sum("customers").alias("customers_both"))
    )
    category_counts = exploded.groupBy("category_a").agg(
        F.sum("customers").alias("customers_a")
    )
    total_customers = category_sets.agg(F.sum("customers").cast("double")).scalar()
    marginal_product = F.col("customers_a").cast("double") * F.col("customers_b")
    return (
        pair_counts.join(category_counts, "category_a")
        .join(category_counts.toDF("category_b", "customers_b"), "category_b")
        .select(
            "category_a", "category_b", "customers_a", "customers_b", "customers_both"
        )
        .withColumn(
            "lift", F.col("customers_both") * total_customers / marginal_product
        )
    )


def account_groups(typed: DataFrame) -> DataFrame:
    """Group customers that are linked, directly or transitively, by shared transaction ids.

    `group_id` is the group's lowest customer id. Each customer on a transaction is linked to that
    transaction's lowest customer id, which gives the same connected components as linking all pairs.
    """
    transaction_customers = materialize(
        select_with_pushdown_barrier(typed, KEY, "customer_id").dropna().distinct()
    )
    shared_ids = materialize(
        transaction_customers.groupBy(KEY)
        .agg(
            F.min("customer_id").alias("lowest"), F.max("customer_id").alias("highest")
        )
        .filter(F.col("lowest") < F.col("highest"))
        .drop("highest")
    )
    components = connected_components(
        transaction_customers.join(shared_ids, KEY).select("customer_id", "lowest")
    )
    customers = transaction_customers.select("customer_id").distinct()
    return customers.join(
        components, F.col("customer_id") == F.col("node"), "left"
    ).select(
        "customer_id",
        F.coalesce("component", "customer_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )
