"""Exact document deduplication in stages: by length, prefix hash, then full-text hash."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.bloom import BlockedBloomFilter, rows_with_keys, rows_without_keys
from tillbook.llm.columns import text_or_empty
from tillbook.llm.groups import with_duplicate_key_aggregates
from tillbook.llm.storage import materialize, create_temp_workspace

Normalizer = Callable[[Column], Column]


def squeeze_white_space(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space, skipping runs that already are one."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]+|(?<!\x20))", " ")


def mark_exact_copies(
    docs: DataFrame,
    normalize: Normalizer = squeeze_white_space,
    prefix_chars: int = 256,
) -> DataFrame:
    """Flag exact duplicates by adding `keep_id`, `group_size` and `kept` to every row.

    Texts are duplicates if they are identical after `normalize`. Each group keeps its smallest
    `doc_id`, with nulls ordered last. Null and empty texts are equal. Every occurrence of a
    repeated row counts towards `group_size` and gets the same result.

    Candidates are narrowed down by length, then by a hash of their first `prefix_chars` characters.
    Only the remaining candidates are read again and grouped by the SHA-256 of their full text.
    These stages shuffle no text and support groups of any size.
    """
    duplicates = _find_duplicates(docs, normalize, prefix_chars)
    # Temporarily store the join keys in the output columns to avoid column name collisions.
    lookup = duplicates.select(
        F.struct("document", "keep_id", "group_size").alias("kept")
    )
    keyed_docs = docs.drop("kept").withColumn("keep_id", _document_key())
    joined = keyed_docs.join(lookup, F.col("keep_id") == F.col("kept.document"), "left")
    keep_id = F.coalesce("kept.keep_id", "doc_id")
    return joined.withColumns(
        {
            "keep_id": keep_id,
            "group_size": F.coalesce("kept.group_size", F.lit(1)),
            "kept": keep_id.eqNullSafe(F.col("doc_id")),
        }
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalize: Normalizer = squeeze_white_space,
    prefix_chars: int = 256,
) -> DataFrame:
    """Return the rows that `mark_exact_copies` keeps, unchanged. Repeated rows appear once."""
    duplicates = _find_duplicates(docs, normalize, prefix_chars)
    is_kept = F.col("keep_id").eqNullSafe(F.col("document.doc_id"))
    is_repeated = F.col("repetitions") > 1
    excluded_keys = duplicates.filter(~is_kept | is_repeated).select("document")
    unique_docs = rows_without_keys(docs, _document_key(), excluded_keys)
    repeated_keys = duplicates.filter(is_kept & is_repeated).select("document")
    if repeated_keys.isEmpty():
        return unique_docs
    deduplicated = rows_with_keys(docs, _document_key(), repeated_keys).dropDuplicates(
        ["doc_id", "text"]
    )
    return unique_docs.union(deduplicated)


def _document_key() -> Column:
    """Build a composite key that identifies a document even if its id is null or not unique."""
    return F.struct("doc_id", F.xxhash64("text").alias("variant"))


def _find_duplicates(
    docs: DataFrame, normalize: Normalizer, prefix_chars: int
) -> DataFrame:
    """Return each `document` with duplicates, plus `keep_id`, `group_size` and `repetitions`."""
    texts = docs.select("doc_id", "text")
    normalized_text = normalize(text_or_empty())
    with create_temp_workspace(docs) as workspace:
        length = F.octet_length(normalized_text).alias("length")
        prefix_hash = F.xxhash64(F.substring(normalized_text, 1, prefix_chars)).alias(
            "prefix"
        )
        fingerprints = materialize(
            texts.select("doc_id", length, prefix_hash), workspace
        )
        same_length = materialize(
            with_duplicate_key_aggregates(fingerprints, ["length"]).drop("group_size"),
            workspace,
        )
        same_prefix = materialize(
            with_duplicate_key_aggregates(same_length, ["length", "prefix"]).select(
                "doc_id"
            ),
            workspace,
        )

        # A Bloom filter selects the candidates, including null ids, without a shuffle.
        # False positives only cause a few extra rows to be hashed.
        null_safe_id = F.struct("doc_id")
        candidates, _ = BlockedBloomFilter.of(same_prefix.select(null_safe_id)).split(
            texts, null_safe_id
        )
        digest = F.unhex(F.sha2(normalized_text, 256)).alias("digest")
        digests = materialize(
            candidates.select("doc_id", _document_key().alias("document"), digest),
            workspace,
        )
        duplicates = with_duplicate_key_aggregates(
            digests, ["digest"], F.min("doc_id").alias("keep_id")
        )
        by_document = duplicates.groupBy("document", "keep_id", "group_size")
        return materialize(by_document.agg(F.count("*").alias("repetitions")))
