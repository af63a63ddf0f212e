"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory. All stages
except the last preserve the input schema. Cheaper filters run first, and PII is pseudonymized only
in the documents that remain.

Null and empty texts are dropped in the first stage, and duplicate rows in the second. Nulls in
other columns pass through, as do extra columns of any name. An empty corpus yields no sequences.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.exact_dedup import drop_exact_duplicates
from tillbook.llm.near_dedup import drop_near_duplicates
from tillbook.llm.packing import pack_chunks
from tillbook.llm.pseudonyms import pseudonymize
from tillbook.llm.quality_rules import apply_quality_rules, compute_text_metrics
from tillbook.llm.queries import (
    MAX_SEQUENCE_LENGTH,
    get_pseudonym_secret,
    build_training_chunks,
)
from tillbook.llm.storage import (
    read_table,
    storage_scope,
    materialize,
    create_temp_workspace,
)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, with thresholds calibrated on corpus labels."""
    metrics_df = compute_text_metrics(
        docs.select("doc_id", "lang", "text", F.struct("*").alias("row"))
    )
    evaluated_df = apply_quality_rules(
        metrics_df.drop("text"), read_table(spark, sf_dir, "labels")
    )
    return evaluated_df.filter("kept").select("row.*")


def keep_first_exact_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the lowest `doc_id`."""
    return drop_exact_duplicates(docs)


def keep_first_near_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest `doc_id` in each group."""
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII in `text` and adjust `n_chars`, if present, by the change in length."""
    nested_df = docs.select("text", F.struct("*").alias("row"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length_delta = F.coalesce(F.length("text") - F.length("row.text"), F.lit(0))
        row = row.withField("n_chars", F.col("row.n_chars") + length_delta)
    return (
        pseudonymize(nested_df, get_pseudonym_secret(spark))
        .select(row.alias("row"))
        .select("row.*")
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a training sequence."""
    packed_df = pack_chunks(build_training_chunks(docs), MAX_SEQUENCE_LENGTH)
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("exact_dedup", keep_first_exact_copy),
    ("near_dedup", keep_first_near_copy),
    ("pii", replace_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is materialized as Parquet under `spark.checkpoint.dir` and read by the next
    stage. It is deleted once the next output has been written, so only the final result remains.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_workspace = None
    for _, stage in STAGES:
        workspace = create_temp_workspace(docs)
        with storage_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), workspace)
        if previous_workspace:
            previous_workspace.remove()
        previous_workspace = workspace
    return docs
