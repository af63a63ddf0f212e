"""End-to-end tests for the five-stage pipeline. All PII and low-quality texts are synthetic."""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.helpers import assert_same_rows, local, collect_rows
from tests.llm.corpora import (
    apply_random_edits,
    make_docs_df,
    generate_text,
    with_conflicting_columns,
    write_corpus,
)
from tillbook.llm.queries import build_training_chunks


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [generate_text(n, 80) for n in range(200)]
    low_quality = [
        " ".join(f"{word}###" for word in generate_text(-n, 80).split())
        for n in range(1, 6)
    ]
    pii_text = f"{generate_text(500, 80)} born 1/2/1990 mail ann@example.com"
    rejected = [*low_quality, None, "", "too short", "again and " * 50]
    duplicates = [clean[0].replace(" ", "  "), apply_random_edits(clean[1], 1, 1)]
    texts = [*clean, *rejected, *duplicates, pii_text, generate_text(501, 9000)]
    corpus = write_corpus(tmp_path, texts, [1] * 200 + [0] * 5)

    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    null_id_df = make_docs_df(spark, [generate_text(502, 80)], [None])
    docs = docs.union(docs.filter("doc_id = 5")).unionByName(
        null_id_df, allowMissingColumns=True
    )
    docs = with_conflicting_columns(docs)
    input_dtypes, ids_by_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, corpus).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(
            sorted(-1 if n is None else n for (n,) in collect_rows(docs, "doc_id"))
        )

    retained_ids = [-1, *range(200), 211, 212]
    assert ids_by_stage == [
        sorted([*retained_ids, 5, 209, 210]),
        sorted([*retained_ids, 210]),
        retained_ids,
        retained_ids,
    ]
    assert set(collect_rows(docs, "kept", "row", "pseudonyms", "a.b")) == {
        ("extra",) * 4
    }
    changed = [
        row for row in docs.dropna(subset="doc_id").collect() if row.text not in texts
    ]
    assert [row.doc_id for row in changed] == [211]
    assert "ann@" not in changed[0].text and changed[0].n_chars == len(changed[0].text)

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, corpus)
    chunks = build_training_chunks(docs)
    assert_same_rows(packed_df.select(*chunks.columns), chunks)
    assert packed_df.filter("doc_id = 212").count() > 1


def test_pipeline_retains_most_documents_and_packs_efficiently(
    spark, small_data, checkpoint_dir
):
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    packed_df = corpus_pipeline.run(spark, small_data)
    new_files = set(checkpoint_dir.rglob("*.parquet")) - existing_files
    assert new_files == set(map(local, packed_df.inputFiles()))
    aggregates = (
        F.countDistinct("doc_id"),
        F.countDistinct("sequence_id"),
        F.sum("length"),
    )
    n_documents, n_sequences, n_tokens = packed_df.select(*aggregates).first()
    assert 130 < n_documents < 190 and n_sequences <= n_tokens // 4096 + 2


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0
