"""Predefined jobs over a corpus directory containing the Parquet tables `documents` and `labels`.

`documents` has `doc_id`, `text` and `lang`. `labels` assigns some documents a `quality` of 0 or 1.
When an operator returns full texts or token ids, its job reports their digests, so that results
can be compared across runs or implementations.
"""

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import byte_bpe
from tillbook.llm.classifier import train_classifier
from tillbook.llm.columns import text_or_empty
from tillbook.llm.exact_dedup import mark_exact_copies, squeeze_white_space
from tillbook.llm.licenses import scan_licenses
from tillbook.llm.near_dedup import group_near_copies
from tillbook.llm.packing import tokenize_and_chunk, pack_chunks
from tillbook.llm.pseudonyms import pseudonymize
from tillbook.llm.quality_rules import apply_quality_rules, compute_text_metrics
from tillbook.llm.storage import read_table
from tillbook.llm.substring_dedup import remove_repeats
from tillbook.llm.wordwise import get_tokenizer_path

MAX_SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT_ID = 1

SECRET_CONF_KEY = "spark.tillbook.pseudonyms.secret"
# Insecure default for trial runs only: anyone can reverse pseudonyms generated with it.
_PUBLIC_SECRET = "tillbook trial run"


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Read the secret from the Spark config, falling back to the public default with a warning."""
    secret = spark.conf.get(SECRET_CONF_KEY, _PUBLIC_SECRET)
    if secret == _PUBLIC_SECRET:
        warnings.warn(
            f"Anyone can undo these pseudonyms: set {SECRET_CONF_KEY}", stacklevel=2
        )
    return secret


def build_training_chunks(docs: DataFrame) -> DataFrame:
    """Tokenize documents into chunks that fit in one sequence, adding an `ids_crc32` checksum."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    chunks = tokenize_and_chunk(
        docs, tokenizer_path, END_OF_DOCUMENT_ID, MAX_SEQUENCE_LENGTH
    )
    return chunks.withColumn("ids_crc32", F.crc32("token_ids"))


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text with realistic pseudonyms and list the replacements."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_replaced = F.size("pseudonyms").cast("long").alias("n_replaced")
    return pseudonymize(docs, get_pseudonym_secret(spark)).select(
        "doc_id", "text", n_replaced, "pseudonyms"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token training sequences and return each chunk's position."""
    chunks = build_training_chunks(read_table(spark, data_dir, "documents"))
    return pack_chunks(chunks.drop("token_ids"), MAX_SEQUENCE_LENGTH)


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document and flatten the highest-coverage match into columns."""
    scanned = scan_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    max_coverage = F.array_max("licenses.coverage")
    best_match = F.get(
        F.filter("licenses", lambda match: match["coverage"] == max_coverage), 0
    )
    return scanned.select(
        "doc_id",
        F.size("licenses").cast("long").alias("n_matches"),
        best_match["license"].alias("license"),
        best_match["coverage"].alias("coverage"),
        best_match["start"].alias("span_start"),
        best_match["end"].alias("span_end"),
        "licenses",
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group (0.75 similarity on five-word shingles)."""
    return group_near_copies(read_table(spark, data_dir, "documents"))


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, normalizing whitespace."""
    digest = F.sha2(squeeze_white_space(text_or_empty()), 256).alias("text_sha256")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", digest)
    return mark_exact_copies(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 100+ bytes and report per-document counts and a digest."""
    deduplicated = remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics and quality rule results, calibrated per language."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    labels = read_table(spark, data_dir, "labels")
    results = apply_quality_rules(compute_text_metrics(docs).drop("text"), labels)
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    failed_rules = F.array_join("failed_rules", ", ").alias("failed_rules")
    return results.select("doc_id", *metric_cols, "base_failed", "kept", failed_rules)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each text with a byte-level BPE vocabulary and decode it again.

    `last_offset` is the end offset of the last token, which must equal the length of the text.
    """
    vocabulary = byte_bpe.Vocabulary.from_file(
        get_tokenizer_path("byte_bpe_50k.tiktoken")
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return byte_bpe.round_trip(docs, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
        F.zeroifnull(F.try_element_at("token_ends", F.lit(-1))).alias("last_offset"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a classifier trained without the `held_out` third of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_classifier(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    held_out = _is_held_out().alias("held_out")
    return model.score(docs).select("doc_id", held_out, "score", "predicted")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
