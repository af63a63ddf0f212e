"""Test that operators that materialize intermediate tables are unaffected by task failures."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, local, fail_first_task_attempt
from tests.llm.corpora import apply_random_edits, make_docs_df, generate_text
from tillbook.llm.exact_dedup import mark_exact_copies
from tillbook.llm.groups import with_duplicate_key_aggregates
from tillbook.llm.near_dedup import group_near_copies
from tillbook.llm.packing import pack_chunks
from tillbook.llm.queries import build_training_chunks
from tillbook.llm.substring_dedup import remove_repeats


def pack(docs):
    return pack_chunks(build_training_chunks(docs), 1000)


@pytest.mark.parametrize(
    "operator", [mark_exact_copies, group_near_copies, remove_repeats, pack]
)
def test_operators_tolerate_task_failures_and_read_from_checkpoint_dir(
    spark, checkpoint_dir, operator
):
    docs = make_docs_df(
        spark,
        [apply_random_edits(generate_text(n % 9, 90), n, n % 3) for n in range(40)],
    )
    result = operator(fail_first_task_attempt(docs))
    assert_same_rows(result.drop("removed_spans"), operator(docs).drop("removed_spans"))
    assert all(
        local(path).is_relative_to(checkpoint_dir) for path in result.inputFiles()
    )


def test_skewed_key_is_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    skewed_df = session.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, -1, id) AS key"
    )
    result = with_duplicate_key_aggregates(
        skewed_df, ["key"], F.max("doc_id").alias("last")
    )
    partition_stats = (
        result.groupBy(F.spark_partition_id(), "group_size", "last").count().collect()
    )
    assert {(row.group_size, row.last) for row in partition_stats} == {(10_000, 29_997)}
    counts = [row["count"] for row in partition_stats]
    assert sum(counts) == 10_000 and max(counts) < 2000
