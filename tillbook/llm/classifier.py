"""A text classifier over averaged subword embeddings (Joulin et al., 2017)."""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import map_batches, map_bytes, iter_rows
from tillbook.llm.columns import text_or_empty, with_struct_fields
from tillbook.llm.hashing import GOLDEN, hash_ngrams, hash_words, mix64
from tillbook.llm.storage import materialize, create_temp_workspace

# Matches about 64 KB of text, extended to the end of a word.
_TEXT_CHUNK_PATTERN = re.compile(rb"(?s).{1,65536}\S*")


@dataclass(frozen=True)
class SubwordFeaturizer:
    """Hashes text features into 2^`bits` buckets.

    The features are word unigrams, word bigrams, character n-grams of length `shortest` to
    `longest` within each word (including its boundaries), and a bias feature that is present even
    for empty text. Averaging hides repetition, so each bigram is also counted in a recency bucket
    based on the distance to its previous occurrence.
    """

    bits: int = 18
    shortest: int = 3
    longest: int = 5

    def features(self, text: bytes) -> Iterator[np.ndarray]:
        """Yield the bucket indices of all features in `text`, one chunk at a time."""
        yield np.zeros(1, np.int64)
        last_word = np.empty(0, np.uint64)
        for chunk in _TEXT_CHUNK_PATTERN.finditer(text):
            if words := chunk[0].split():
                unigrams = hash_words(words)
                bigrams = hash_ngrams(np.concatenate((last_word, unigrams)), 2)
                hashes = np.concatenate(
                    (unigrams, bigrams, *self._character_grams(words))
                )
                buckets = (hashes >> (64 - self.bits)).view(np.int64)
                yield np.concatenate(
                    (buckets, _compute_recency_buckets(bigrams) % 2**self.bits)
                )
                last_word = unigrams[-1:]

    def bag(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct feature buckets of `text` and their relative frequencies."""
        chunks = self.features(text)
        buckets, counts = np.unique(
            np.concatenate([*islice(chunks, 2)]), return_counts=True
        )
        for chunk in chunks:
            buckets, inverse = np.unique(
                np.concatenate((buckets, chunk)), return_inverse=True
            )
            counts = np.bincount(inverse, np.concatenate((counts, np.ones(len(chunk)))))
        return buckets, (counts / counts.sum()).astype(np.float32)

    def _character_grams(self, words: list[bytes]) -> Iterator[np.ndarray]:
        padded_text = b" ".join([b"", *words, b""]).decode(errors="replace")
        code_points = np.frombuffer(padded_text.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        ngrams = mix64(code_points)
        within_word = np.ones(len(code_points), bool)
        for length in range(1, self.longest + 1):
            if length >= self.shortest:
                yield ngrams[within_word]
            if length > 1:
                within_word = within_word & (code_points[length - 1 :] != 0x20)
            ngrams = (ngrams[:-1] + code_points[length:]) * GOLDEN
            within_word = within_word[:-1]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training on up to `max_examples` labelled documents, sampled by id hash.

    In each of the `rounds`, stochastic gradient descent runs independently on each of the `shards`
    and the resulting weights are averaged. Small shards run for as many epochs as needed to reach
    `min_steps`. The learning rate decays linearly to zero.
    """

    max_examples: int = 20_000
    dimensions: int = 8
    shards: int = 4
    rounds: int = 3
    min_steps: int = 500
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True, eq=False)
class SubwordClassifier:
    """A binary classifier: one embedding per bucket and a linear layer over the mean embedding."""

    subwords: SubwordFeaturizer
    embeddings: np.ndarray
    output: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score` (the softmax probability of label 1) and `predicted` (the most likely label).

        Reads only `text`. Null text is scored as empty text, and ties predict 1. Does not
        shuffle.
        """
        # Averaging and the output layer are both linear, so logits can be precomputed per bucket.
        subwords = self.subwords
        margins = self.embeddings @ (self.output[:, 1] - self.output[:, 0])

        def score_text(text: bytes) -> dict:
            partial_sums = [
                (margins[buckets].sum(dtype=float), len(buckets))
                for buckets in subwords.features(text)
            ]
            total, count = np.sum(partial_sums, axis=0)
            score = float(_softmax(np.array([0, total / count]))[1])
            return {"score": score, "predicted": int(score >= 0.5)}

        def score_batch(texts: list[bytes]) -> list[dict]:
            return [score_text(text) for text in texts]

        scores = map_bytes(F.col("text"), score_batch, "score double, predicted int")
        return with_struct_fields(docs, scores)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    subwords: SubwordFeaturizer = SubwordFeaturizer(),
    training: TrainingConfig = TrainingConfig(),
) -> SubwordClassifier:
    """Train a classifier on the 0/1 column `label` of `labels`, joined to `docs` on `doc_id`.

    Other label values and null ids are ignored. A document contributes one example per distinct
    label. If several texts share an id, the lexicographically smallest is used. With no examples,
    every score is 0.5. Training is deterministic regardless of input partitioning.
    """
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((2**subwords.bits, training.dimensions), np.float32)
    init_std = training.dimensions**-0.5
    output = rng.normal(0, init_std, (training.dimensions, 2)).astype(np.float32)
    model = SubwordClassifier(subwords, embeddings, output)
    with create_temp_workspace(docs) as workspace:
        examples = materialize(
            _sample_training_examples(docs, labels, label, training), workspace
        )
        shard_size = math.ceil(examples.count() / training.shards)
        for round_index in range(training.rounds if shard_size else 0):
            train_shard = partial(_run_sgd, training, round_index, shard_size)
            model = _run_training_round(model, examples, train_shard, training.shards)
    return model


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, label: str, training: TrainingConfig
) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col(label).alias("label")).filter(
        "label IN (0, 1)"
    )
    sample_hash = F.xxhash64("doc_id", "label", F.lit(training.seed))
    hashed_labels = valid_labels.dropna().distinct().withColumn("draw", sample_hash)
    sample = hashed_labels.orderBy("draw").limit(training.max_examples)
    return (
        docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
        .join(F.broadcast(sample), "doc_id")
        .groupBy("draw", F.col("label").cast("int").alias("label"))
        .agg(F.min("text").alias("text"))
    )


def _run_training_round(
    model: SubwordClassifier, examples: DataFrame, train_shard: Callable, n_shards: int
) -> SubwordClassifier:
    """Train each shard from `model`, then average on the executors to collect only one model."""
    broadcast_model = examples.sparkSession.sparkContext.broadcast(model)
    shards = (
        examples.repartitionById(n_shards, F.pmod("draw", F.lit(n_shards)).cast("int"))
        .sortWithinPartitions("draw")
        .select("label", "text")
    )
    shard_weights = map_batches(
        shards,
        partial(train_shard, broadcast_model),
        "part int, steps long, weights binary",
    )
    by_part = shard_weights.repartitionById(n_shards + 1, "part").sortWithinPartitions(
        "part", "weights"
    )
    averaged_weights = map_batches(
        by_part, _average_weights, "part int, weights binary"
    ).collect()
    broadcast_model.destroy()
    output, *embeddings = (
        np.frombuffer(weights, np.float32) for _, weights in sorted(averaged_weights)
    )
    return SubwordClassifier(
        model.subwords,
        np.concatenate(embeddings).reshape(model.embeddings.shape),
        output.reshape(model.output.shape),
    )


def _average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for part, rows in groupby(iter_rows(batches), itemgetter(0)):
        _, steps, weights = zip(*rows)
        mean = np.average(
            [np.frombuffer(buffer, np.float32) for buffer in weights], 0, steps
        )
        yield {"part": [part], "weights": [mean.astype(np.float32).tobytes()]}


def _run_sgd(
    training: TrainingConfig,
    number: int,
    size: int,
    start: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    """Run SGD round `number`, streaming over a shard of about `size` examples.

    Yields the output layer as part 0, followed by the embeddings in `training.shards` parts.
    """
    model = start.value
    embeddings = model.embeddings.copy()
    output = model.output.copy()
    examples = (
        (label, *model.subwords.bag(text)) for label, text in iter_rows(batches)
    )
    epochs = math.ceil(training.min_steps / size)
    step = 0
    for step, (label, buckets, freqs) in enumerate(
        list(examples) * epochs if epochs > 1 else examples, 1
    ):
        progress = (number + min(step / (size * epochs), 1)) / training.rounds
        lr = training.learning_rate * (1 - progress)
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = freqs @ vectors
        error = _softmax(mean_embedding @ output)
        error[label] -= 1
        # Scale the update so the change in the mean embedding is independent of text length.
        embeddings[buckets] = vectors - np.outer(
            freqs / (freqs @ freqs), lr * output @ error
        )
        output -= lr * np.outer(mean_embedding, error)
    if step:
        for part, weights in enumerate(
            [output, *np.array_split(embeddings, training.shards)]
        ):
            yield {"part": [part], "steps": [step], "weights": [weights.tobytes()]}


def _compute_recency_buckets(hashes: np.ndarray) -> np.ndarray:
    """Return 1 for each new hash, else 2 + floor(log2(distance to its previous occurrence))."""
    order = np.argsort(hashes, kind="stable")
    distances = np.zeros(len(hashes))
    distances[order[1:]] = np.diff(order) * (np.diff(hashes[order]) == 0)
    return np.frexp(distances)[1].astype(np.int64) + 1


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max())
    return weights / weights.sum()
