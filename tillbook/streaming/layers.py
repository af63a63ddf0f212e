"""Streaming jobs that incrementally update silver and gold.

The stored silver table serves as the state, so these jobs hold no per-transaction state in memory
and never drop late data. Each micro-batch writes only the rows it changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillbook.operators.cleanse import (
    validate_then_deduplicate,
    get_last_delivered_versions,
)
from tillbook.plans.gold_ledger import GoldLedger, upsert_with_gold
from tillbook.plans.gold_release import write_gold
from tillbook.plans.incremental import silver_table
from tillbook.runtime import create_small_dataframe
from tillbook.schema import KEY, VERSION_ORDER
from tillbook.sources.buckets import BucketSize
from tillbook.sources.keyed import KeyedTable
from tillbook.streaming.ingest import start_quarantine
from tillbook.streaming.runner import StreamRunner

COUNTED_TRANSACTIONS_TABLE = "counted_transactions"

# The first batch sets the bucket count: at least one per core, with headroom for later batches.
_COUNTED_BUCKET_SIZE = BucketSize(least=1, most=4 * 2**20)


def start_silver(runner: StreamRunner, raw: DataFrame) -> list[StreamingQuery]:
    """Upsert incoming rows into silver and append invalid rows to the errors table.

    The result matches one batch run per feed, even if micro-batches split or mix feeds. To achieve
    this, silver gains a `feed_date` column, which is null for rows that predate the stream. A row
    is superseded by one from a later feed, or by a later version from the same feed.
    """
    silver = silver_table(runner.namespace)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        silver.upsert(
            get_last_delivered_versions(batch_df),
            precedence=["feed_date", *VERSION_ORDER],
        )

    return [
        runner.for_each_batch(raw, silver.name, upsert_batch),
        start_quarantine(runner, raw),
    ]


def start_gold(runner: StreamRunner, raw: DataFrame) -> list[StreamingQuery]:
    """Maintain both gold tables as aggregates of each transaction's latest valid version.

    A newer version retracts the contribution of the one it supersedes. Only streamed rows are
    aggregated, so the job needs a namespace in which no batch run writes gold.
    """
    namespace = runner.namespace
    counted_table = KeyedTable(
        namespace, COUNTED_TRANSACTIONS_TABLE, KEY, _COUNTED_BUCKET_SIZE
    )
    ledger = GoldLedger(namespace)
    if not ledger.exists():
        ledger.open(
            create_small_dataframe(
                namespace.spark, [], validate_then_deduplicate(raw).schema.toDDL()
            )
        )
        write_gold(namespace, *ledger.summaries())

    def update_gold(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = validate_then_deduplicate(batch_df)
        counted_table.create_if_absent(like=latest_df)
        upsert_with_gold(counted_table, latest_df, batch_id, VERSION_ORDER)

    return [runner.for_each_batch(raw, "gold", update_gold)]
