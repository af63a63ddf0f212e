import pytest
from pyspark.sql import functions as F

from tests.helpers import get_physical_plan, collect_rows
from tillbook.llm.bloom import BlockedBloomFilter, rows_with_keys, rows_without_keys


def make_keys_df(spark, end):
    return spark.range(end).selectExpr("id", "concat('key ', id) AS key")


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.of(make_keys_df(spark, 20_000).select("key"))
    candidates_df = bloom.probe(
        make_keys_df(spark, 120_000), F.col("key"), "maybe"
    ).filter("maybe")
    assert candidates_df.filter("id < 20000").count() == 20_000
    assert candidates_df.filter("id >= 20000").count() < 200
    assert BlockedBloomFilter.of(spark.range(5000), max_blocks=4).blocks.count() == 4


@pytest.mark.parametrize(
    "join, expected",
    [(rows_with_keys, range(3000)), (rows_without_keys, range(3000, 20_000))],
)
def test_joins_are_exact_and_filter_before_shuffle(spark, join, expected):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    keys_df = make_keys_df(session, 3000).select("key")
    result = join(make_keys_df(session, 20_000), F.col("key"), keys_df.union(keys_df))
    # The physical plan lists downstream operators first.
    assert get_physical_plan(result).index(
        "Exchange hashpartitioning"
    ) < get_physical_plan(result).rindex("getbit")
    assert sorted(n for (n,) in collect_rows(result, "id")) == list(expected)
