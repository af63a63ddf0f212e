"""Reliability drills that verify the jobs' guarantees on real data in a dedicated namespace.

Run them against any new storage system or catalog before using it for production tables.
"""

import threading
from collections.abc import Callable, Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import revenue
from tillbook.operators.compare import count_row_differences, fingerprint
from tillbook.operators.summaries import REVENUE_SUMMARY
from tillbook.plans.gold_release import stored_gold
from tillbook.plans.incremental import run_rows, setup_namespace, silver_table
from tillbook.runtime import run_concurrently, create_small_dataframe
from tillbook.schema import AUDIT_TIMESTAMP_COLUMNS, KEY
from tillbook.sources.keyed import MissingColumnError, DuplicateKeyError
from tillbook.sources.namespace import Namespace

CRASH_POINTS = ("during_write", "during_commit")

_INJECTED_CRASH_MESSAGE = "stopped on purpose by the crash drill"
_SECONDS_BETWEEN_READS = 0.2

_ATTEMPT_COLUMNS = (
    "attempt int, outcome string, source_rows bigint, repeated_ids bigint, silver_rows bigint,"
    " total_revenue double, total_units_sold bigint"
)
_RELEASE_COLUMNS = (
    "release int, revenue_categories bigint, regions bigint, total_revenue double,"
    " total_units_sold bigint, transaction_count bigint, torn_reads bigint, was_read boolean"
)


def reopen_namespace(namespace: Namespace) -> Namespace:
    """Reopen the namespace from persisted state only, simulating a job restart."""
    return setup_namespace(_namespace_for_session(namespace.spark, namespace))


def run_idempotency_drill(
    namespace: Namespace, raw_df: DataFrame, source: str
) -> DataFrame:
    """Process a feed twice and count differing rows per table, ignoring audit timestamps."""
    snapshots = []
    for _ in range(2):
        run_rows(namespace, raw_df, source)
        snapshots.append(
            [
                namespace.read(table).drop(*AUDIT_TIMESTAMP_COLUMNS)
                for table in namespace.tables
            ]
        )
    comparisons = (
        count_row_differences(first_df, second_df).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table, first_df, second_df in zip(namespace.tables, *snapshots)
    )
    return reduce(DataFrame.union, comparisons)


def run_crash_recovery_drill(
    namespace: Namespace, updates_df: DataFrame, crash_point: str
) -> DataFrame:
    """Crash an upsert of `updates_df` into silver, recover, retry the upsert and return silver.

    Raises RuntimeError if the recovered table matches neither the pre- nor the post-upsert state.
    """
    original_df = silver_table(namespace).read()
    simulate_upsert_crash(namespace, updates_df, crash_point)

    silver = silver_table(reopen_namespace(namespace))
    recovered_df = silver.read()
    original_fingerprint, recovered_fingerprint, _ = run_concurrently(
        namespace.spark,
        lambda: _compute_fingerprint(original_df),
        lambda: _compute_fingerprint(recovered_df),
        lambda: silver.upsert(updates_df),
    )
    if (
        recovered_fingerprint != original_fingerprint
        and recovered_fingerprint != _compute_fingerprint(silver.read())
    ):
        raise RuntimeError(f"Silver was neither old nor new after a stop {crash_point}")
    return silver.read()


def simulate_upsert_crash(
    namespace: Namespace, updates_df: DataFrame, crash_point: str
) -> None:
    """Start an upsert into silver and simulate a crash at `crash_point`."""
    if crash_point not in CRASH_POINTS:
        raise ValueError(
            f"An upsert stops {' or '.join(CRASH_POINTS)}, not {crash_point!r}"
        )
    silver = silver_table(namespace)
    changes_df = silver.upserted(updates_df)
    if crash_point == "during_commit":
        # Fully stage the changes without committing them to the catalog.
        silver.stage(changes_df)
        return

    # Fail the task that processes one of the incoming keys, which aborts the entire write.
    should_fail = F.col(KEY) == F.lit(updates_df.agg(F.max(KEY)).first()[0])
    failing_amount = F.when(
        should_fail, F.raise_error(_INJECTED_CRASH_MESSAGE)
    ).otherwise(F.col("amount"))
    try:
        silver.stage(changes_df.withColumn("amount", failing_amount))
    except Exception as error:
        if _INJECTED_CRASH_MESSAGE not in str(error):
            raise


def run_source_validation_drill(
    namespace: Namespace, source_dfs: Iterable[DataFrame]
) -> DataFrame:
    """Try to upsert each source into silver, reporting the `outcome` and resulting silver metrics."""
    silver, attempts = silver_table(namespace), []
    for attempt, source_df in enumerate(source_dfs, start=1):
        try:
            silver.upsert(source_df)
            outcome = "applied"
        except MissingColumnError:
            outcome = "missing_column"
        except DuplicateKeyError:
            outcome = "repeated_key"
        source_aggs = F.zeroifnull(F.sum("count")), F.count_if(F.col("count") > 1)
        metrics = run_concurrently(
            namespace.spark,
            source_df.groupBy(KEY).count().agg(*source_aggs).first,
            silver.read().agg(F.count("*"), revenue(), F.sum("quantity")).first,
        )
        attempts.append((attempt, outcome, *metrics[0], *metrics[1]))
    return create_small_dataframe(namespace.spark, attempts, _ATTEMPT_COLUMNS)


def run_concurrent_read_drill(
    namespace: Namespace, releases: Iterable[object], num_readers: int = 2
) -> DataFrame:
    """Iterate over `releases`, each of which overwrites gold, while concurrent readers poll it.

    Each reader runs plain SQL in its own session. Returns the totals of each non-empty release.
    `was_read` is true if any reader saw the release. `torn_reads` counts reads that started while
    it was current but matched neither it nor a later release. Any failed read fails the drill.
    """
    published: list[Row] = []
    reads: list[tuple[int, Row]] = []
    read_condition = threading.Condition()
    stop_event = threading.Event()

    def publish_releases() -> None:
        for release_index, _ in enumerate(releases):
            published.append(_gold_totals(namespace))
            with read_condition:
                read_condition.wait_for(
                    lambda: stop_event.is_set() or release_index in dict(reads)
                )

    def poll_gold() -> None:
        reader_namespace = _namespace_for_session(
            namespace.spark.newSession(), namespace
        )
        while not stop_event.wait(_SECONDS_BETWEEN_READS):
            if published:
                read = len(published) - 1, _gold_totals(reader_namespace)
                with read_condition:
                    reads.append(read)
                    read_condition.notify_all()

    def run_and_signal_stop(action: Callable[[], None]) -> None:
        try:
            action()
        finally:
            stop_event.set()
            with read_condition:
                read_condition.notify_all()

    actions = (
        partial(run_and_signal_stop, action)
        for action in (publish_releases, *[poll_gold] * num_readers)
    )
    run_concurrently(namespace.spark, *actions)

    def summarize_release(release_index: int, release: Row) -> tuple:
        torn_reads = sum(
            observed not in published[start:]
            for start, observed in reads
            if start == release_index
        )
        return (
            release_index,
            *release[:-1],
            torn_reads,
            any(observed == release for _, observed in reads),
        )

    results = [
        summarize_release(*entry) for entry in enumerate(published) if entry[1].regions
    ]
    return create_small_dataframe(namespace.spark, results, _RELEASE_COLUMNS)


def _namespace_for_session(spark: SparkSession, namespace: Namespace) -> Namespace:
    return Namespace(
        spark, namespace.name, retention=namespace.retention, tables=namespace.tables
    )


def _compute_fingerprint(df: DataFrame) -> Row:
    return df.agg(fingerprint(*df.columns)).first()


def _gold_totals(namespace: Namespace) -> Row:
    gold_df = stored_gold(namespace)
    is_revenue = F.col("summary") == REVENUE_SUMMARY
    return gold_df.agg(
        F.count_if(is_revenue),
        F.count_if(~is_revenue).alias("regions"),
        F.round(F.sum("total_revenue"), 2),
        F.sum("total_units_sold"),
        F.sum(F.when(is_revenue, F.col("transaction_count"))),
        fingerprint(*gold_df.columns),
    ).first()
