"""Silver change history across feeds, computed for the entire archive in one batch.

Feeds are first deduplicated to one version per transaction and feed. A transaction's window
partition therefore holds at most one row per feed, regardless of duplicates. Existing rows whose
ID appears in no feed bypass the window.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.functions.times import truncate_to_month
from tillbook.operators.cleanse import get_latest_versions_per_feed
from tillbook.operators.totals import revenue_from_totals, to_signed_rows, signed_totals
from tillbook.schema import KEY, TYPED_COLUMNS


def feed_changes(stored: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the changes from upserting the feeds into `stored` in order.

    There is one row per feed and transaction. The `new` struct is the feed's version, and `old` is
    the row it replaces, or null for an insert.
    """
    matched_df = stored.join(_distinct_archive_ids(archive), KEY, "left_semi")
    states_df = _to_state_rows(matched_df, F.lit(None)).union(
        _to_state_rows(get_latest_versions_per_feed(archive), F.col("feed_date"))
    )
    changes_df = states_df.withColumn(
        "old", F.lag("new").over(_history_window("feed_date"))
    )
    return changes_df.filter(F.col("feed_date").isNotNull()).drop("_hash")


def build_change_log(stored: DataFrame, archive: DataFrame) -> DataFrame:
    """Classify each transaction upsert as insert, update or unchanged.

    `is_stale` flags upserts that replace a non-null event timestamp with an older or null one.
    """
    old, new = F.col("old"), F.col("new")
    old_time = old["event_timestamp"]
    new_time = new["event_timestamp"]
    action = (
        F.when(old.isNull(), "insert").when(old == new, "unchanged").otherwise("update")
    )
    return feed_changes(stored, archive).select(
        "feed_date",
        KEY,
        action.alias("action"),
        old_time.alias("old_event_timestamp"),
        new_time.alias("new_event_timestamp"),
        old["amount"].alias("old_amount"),
        new["amount"].alias("new_amount"),
        (old_time.isNotNull() & (new_time.isNull() | (new_time < old_time))).alias(
            "is_stale"
        ),
    )


def build_initial_history(stored: DataFrame) -> DataFrame:
    """Initialize an SCD Type 2 history with each stored row as version 1 and an unknown start date."""
    null_date = F.lit(None).cast("date")
    return stored.select(*TYPED_COLUMNS).withColumns(
        {"version": F.lit(1), "valid_from": null_date, "valid_to": null_date}
    )


def extend_history(history: DataFrame, archive: DataFrame) -> DataFrame:
    """Merge the archived feeds into the SCD Type 2 history of silver.

    A version is valid from its feed date (inclusive) to that of the next version (exclusive).
    Unchanged states do not create new versions, so reloading the same feeds is idempotent.
    """
    archive_ids_df = _distinct_archive_ids(archive)
    matched_df, unmatched_df = (
        history.join(archive_ids_df, KEY, how) for how in ("left_semi", "left_anti")
    )
    existing_df = _to_state_rows(matched_df, F.col("valid_from")).withColumn(
        "is_loaded", F.lit(False)
    )
    incoming_df = _to_state_rows(
        get_latest_versions_per_feed(archive), F.col("feed_date")
    )
    window = _history_window("feed_date", "is_loaded")
    return (
        existing_df.union(incoming_df.withColumn("is_loaded", F.lit(True)))
        .withColumn(
            "is_reloaded", F.lead("feed_date").over(window) == F.col("feed_date")
        )
        .filter(~F.col("is_reloaded").eqNullSafe(True))
        .withColumn("old", F.lag("new").over(window))
        .filter(~F.equal_null("old", "new"))
        .select(
            KEY,
            "new.*",
            F.row_number().over(window).alias("version"),
            F.col("feed_date").alias("valid_from"),
            F.lead("feed_date").over(window).alias("valid_to"),
        )
        .unionByName(unmatched_df)
    )


def silver_as_of(history: DataFrame, as_of_date: Column) -> DataFrame:
    """Return a snapshot of silver after the `as_of_date` feed, for reproducing historical reports."""
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of_date)
    not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > as_of_date)
    return history.filter(has_started & not_expired).select(*TYPED_COLUMNS)


def find_restated_months(stored: DataFrame, archive: DataFrame) -> DataFrame:
    """Find previously reported months whose transaction count or revenue was changed by a feed.

    Silver is aggregated once as a baseline, and each feed then contributes only its delta.
    """
    month = truncate_to_month("event_date").alias("event_month")
    baseline_df = stored.withColumns(
        {"sign": F.lit(1), "feed_date": F.lit(None).cast("date")}
    )
    signed_changes_df = to_signed_rows(feed_changes(stored, archive), "feed_date")
    deltas_df = signed_totals(baseline_df, "feed_date", month).union(
        signed_totals(signed_changes_df, "feed_date", month)
    )

    window = Window.partitionBy("event_month").orderBy("feed_date")

    def sum_before_feed(total_col: str) -> Column:
        return F.sum(total_col).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def sum_through_feed(total_col: str) -> Column:
        return F.sum(total_col).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    metrics_df = deltas_df.filter(F.col("event_month").isNotNull()).select(
        "feed_date",
        "event_month",
        sum_before_feed("transactions").alias("count_before"),
        sum_through_feed("transactions").alias("count_after"),
        revenue_from_totals(sum_before_feed).alias("revenue_before"),
        revenue_from_totals(sum_through_feed).alias("revenue_after"),
    )
    same_count = F.col("count_before") == F.col("count_after")
    same_revenue = F.equal_null("revenue_before", "revenue_after")
    return metrics_df.filter((F.col("count_before") > 0) & ~(same_count & same_revenue))


def _distinct_archive_ids(archive: DataFrame) -> DataFrame:
    return archive.select(KEY).distinct()


def _to_state_rows(df: DataFrame, feed_date: Column) -> DataFrame:
    state = F.struct(*(name for name in TYPED_COLUMNS if name != KEY))
    # The hash sorts faster than the ID. Projecting it lets successive windows share one shuffle.
    key_hash = F.xxhash64(KEY).alias("_hash")
    return df.select(
        key_hash, KEY, feed_date.cast("date").alias("feed_date"), state.alias("new")
    )


def _history_window(*order: str) -> WindowSpec:
    """Build a chronological window per transaction. The stored state (null feed date) sorts first."""
    return Window.partitionBy("_hash", KEY).orderBy(*order)
