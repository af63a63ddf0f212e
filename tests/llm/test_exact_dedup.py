from collections import Counter

from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_text,
    run_sql,
    uses_python_udf,
    with_conflicting_columns,
    write_corpus,
)
from tillbook.llm.definitions import EXACT_DEDUP_SQL
from tillbook.llm.exact_dedup import drop_exact_duplicates, mark_exact_copies
from tillbook.llm.queries import exact_copy_groups


def test_query_matches_reference_sql(spark, medium_data):
    assert_same_rows(
        exact_copy_groups(spark, medium_data), run_sql(EXACT_DEDUP_SQL, medium_data)
    )


def test_distinguishes_nearly_identical_texts(spark, tmp_path):
    long_text = generate_text(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "a\t\n b",
        "a\xa0b",
        " a b",
        "b a",
        *(long_text + suffix for suffix in "xyx"),
    ]
    corpus = write_corpus(tmp_path, texts + ["hot text"] * 500)
    result = exact_copy_groups(spark, corpus)
    assert_same_rows(result, run_sql(EXACT_DEDUP_SQL, corpus))
    assert not uses_python_udf(result)


def test_handles_duplicate_rows_null_ids_and_duplicate_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (None, "a"),
        (None, "b"),
        (2, "c"),
        (3, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(make_docs_df(spark, *reversed(list(zip(*rows)))))
    marked_rows = collect_rows(
        mark_exact_copies(docs), "doc_id", "text", "keep_id", "group_size", "kept"
    )
    assert Counter(marked_rows) == {
        (1, "a", 1, 4, True): 2,
        (2, "a", 1, 4, False): 1,
        (None, "a", 1, 4, False): 1,
        (None, "b", None, 1, True): 1,
        (2, "c", 2, 1, True): 1,
        (3, None, 3, 2, True): 1,
        (4, "", 3, 2, False): 1,
    }
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(1, "a"), (None, "b"), (2, "c"), (3, None)],
    )


def test_custom_normalization(spark):
    marked_df = mark_exact_copies(
        make_docs_df(spark, ["a b", "a  b", "a b"]), normalize=lambda text: text
    )
    assert collect_by_id(marked_df, "keep_id") == {0: 0, 1: 1, 2: 0}


def test_handles_empty_input(spark):
    assert mark_exact_copies(make_docs_df(spark, [])).count() == 0
