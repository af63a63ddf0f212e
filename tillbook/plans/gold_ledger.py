"""Maintain gold incrementally from silver changes, without a full shuffle or re-aggregation."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.totals import (
    TOTAL_COLUMNS,
    merge_totals,
    revenue_from_totals,
    to_signed_rows,
    signed_totals,
    units_from_totals,
)
from tillbook.plans.gold_release import write_gold
from tillbook.runtime import run_concurrently
from tillbook.sources.keyed import KeyedTable
from tillbook.sources.namespace import Namespace
from tillbook.sources.scratch import materialize
from tillbook.sources.statements import sql_name

LEDGER = "gold_ledger"

_DIMENSIONS = ("category", "region")


def compute_gold_deltas(changes_df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate silver changes (`old` and `new` structs) into deltas by category and region."""
    return signed_totals(
        to_signed_rows(changes_df, *group_cols), *group_cols, *_DIMENSIONS
    )


@dataclass(frozen=True)
class GoldLedger:
    """Persisted totals by category and region, used to derive both gold summaries.

    Each update has a strictly increasing step number. It is committed in the same table version as
    the totals, which makes retries after a crash idempotent.
    """

    namespace: Namespace

    def exists(self) -> bool:
        return self.namespace.exists(LEDGER)

    def open(self, silver_df: DataFrame) -> None:
        """Initialize the totals from `silver_df`. This is the ledger's only full scan of silver."""
        self._store(
            signed_totals(silver_df.withColumn("sign", F.lit(1)), *_DIMENSIONS),
            step=None,
        )

    def post(self, deltas_df: DataFrame, step: int) -> bool:
        """Apply the output of `compute_gold_deltas`. Returns False if `step` was already posted."""
        ledger_df = self.namespace.read(LEDGER)
        if not ledger_df.filter(F.col("step") >= step).isEmpty():
            return False
        combined_df = ledger_df.select(*_DIMENSIONS, *TOTAL_COLUMNS).union(
            deltas_df.select(*_DIMENSIONS, *TOTAL_COLUMNS)
        )
        self._store(
            merge_totals(combined_df, *_DIMENSIONS).filter(F.col("transactions") != 0),
            step,
        )
        return True

    def summaries(self) -> tuple[DataFrame, DataFrame]:
        """Return revenue by category and units by region, matching a full rebuild from silver."""
        ledger_df = self.namespace.read(LEDGER)
        transaction_count = F.col("transactions").alias("transaction_count")
        category_df = merge_totals(ledger_df, "category")
        region_df = merge_totals(ledger_df, "region")
        return (
            category_df.select(
                "category",
                revenue_from_totals().alias("total_revenue"),
                transaction_count,
            ),
            region_df.select(
                "region",
                units_from_totals().alias("total_units_sold"),
                transaction_count,
            ),
        )

    def _store(self, totals_df: DataFrame, step: int | None) -> None:
        self.namespace.overwrite(
            LEDGER, totals_df.withColumn("step", F.lit(step).cast("bigint"))
        )


def upsert_with_gold(
    table: KeyedTable, updates_df: DataFrame, step: int, precedence: Sequence[str] = ()
) -> None:
    """Upsert transactions and apply the resulting changes to both gold tables.

    The ledger must already be initialized from the table, which is scanned once. Without
    `precedence`, `updates_df` is scanned twice. An interrupted step must be retried before the
    next one runs.
    """
    namespace = table.namespace
    ledger = GoldLedger(table.namespace)
    with namespace.work_folder() as work_dir:
        changes_df, upsert_df = table.changes(updates_df, precedence), updates_df
        if precedence:
            changes_df = materialize(changes_df, inside=work_dir)
            upsert_df = changes_df.select(sql_name(table.key), "new.*")
        # Update the ledger first. On retry it can detect an already posted step, whereas the
        # changes cannot be recomputed once the upsert has been committed.
        ledger.post(compute_gold_deltas(changes_df), step)
        run_concurrently(
            namespace.spark,
            lambda: table.upsert(upsert_df),
            lambda: write_gold(namespace, *ledger.summaries()),
        )
