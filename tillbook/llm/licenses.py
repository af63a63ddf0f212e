"""Fuzzy detection of license texts and notices in documents."""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import map_bytes
from tillbook.llm.columns import with_struct_fields
from tillbook.llm.hashing import hash_ngrams, hash_words
from tillbook.llm.license_texts import get_standard_templates

# Fingerprints are word trigram hashes, and winnowing indexes the minimum of each window of three.
# Any text that shares five consecutive words with a template is therefore guaranteed a hit.
_NGRAM_SIZE = 3
_WINNOW_WIDTH = 3
_MATCH, _MISMATCH, _GAP = 2, -1, -1
# The index is shipped to every executor. This limit keeps it to about 50 MB.
_MAX_TEMPLATE_WORDS = 1_000_000

# Words are runs of ASCII letters and digits, compared in lower case.
_NORMALIZATION_TABLE = bytes(
    ord(chr(b).lower()) if bytes([b]).isalnum() else 0x20 for b in range(256)
)


@dataclass(frozen=True)
class _Template:
    license: str
    words: np.ndarray
    essential: frozenset[int]

    @classmethod
    def parse(cls, license_id: str, text: str) -> "_Template":
        words: list[bytes] = []
        required_positions: list[int] = []
        for i, part in enumerate(re.split(r"\[([^\]]*)\]", text)):
            part_words = part.encode().translate(_NORMALIZATION_TABLE).split()
            if i % 2:
                required_positions += range(len(words), len(words) + len(part_words))
            words += part_words
        if len(words) < _NGRAM_SIZE:
            raise ValueError(
                f"A template of {license_id} has fewer than {_NGRAM_SIZE} words"
            )
        return cls(license_id, hash_words(words), frozenset(required_positions))


@dataclass(frozen=True)
class _Match:
    license: str
    score: int
    coverage: float
    first_word: int
    last_word: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_coverage: float = 0.8,
    band: int = 16,
) -> DataFrame:
    """Add a `licenses` column with the `license`, `coverage`, `start` and `end` of each match.

    `templates` holds (license ID, text) pairs and defaults to `get_standard_templates()`. Each word
    trigram of a document is looked up in an inverted index of winnowed template fingerprints. When
    enough hits cluster within `band` words of a diagonal, the document and template are aligned
    word by word within that band. The threshold is a quarter of the hits expected for a match at
    exactly `min_coverage`: one hit for a short notice, but more than common phrases would produce
    for a full license. Case, punctuation and line breaks are ignored.

    `coverage` is the fraction of template words matched. A match must reach `min_coverage` and
    include all words in square brackets. `start` and `end` are zero-based code point offsets, with
    `end` exclusive. Overlaps are resolved by alignment score, then coverage, then license name.
    Matches are listed in text order.

    Null or empty text has no matches. No shuffle is required.
    """
    if not 0 < min_coverage <= 1 or band < 0:
        raise ValueError(
            "The coverage must be above 0 and at most 1, and the band not negative"
        )
    raw_templates = get_standard_templates() if templates is None else templates
    scanner = _LicenseScanner(
        [_Template.parse(*entry) for entry in raw_templates], min_coverage, band
    )

    def scan_batch(texts: list[bytes]) -> list[dict]:
        return [{"licenses": scanner.scan(text)} for text in texts]

    schema = (
        "licenses array<struct<license string, coverage double, start long, end long>>"
    )
    return with_struct_fields(docs, map_bytes(F.col("text"), scan_batch, schema))


def winnow(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the positions of the rightmost minimum in each sliding window of `width` hashes."""
    windows = sliding_window_view(hashes, min(width, len(hashes)))
    last_offset = windows.shape[1] - 1
    return np.unique(
        np.arange(len(windows)) + last_offset - windows[:, ::-1].argmin(axis=1)
    )


def align(
    template: np.ndarray, words: np.ndarray, min_diagonal: int, max_diagonal: int
) -> tuple[int, list[tuple[int, int]]]:
    """Find the best local alignment using banded Smith-Waterman.

    Template word i may align with text words i + `min_diagonal` through i + `max_diagonal`.
    Returns the score and the (template position, text position) pairs of the matching words.
    """
    width = max_diagonal - min_diagonal + 1
    text_positions = np.arange(len(template))[:, None] + np.arange(
        min_diagonal, max_diagonal + 1
    )
    is_match = (template[:, None] == words.take(text_positions, mode="clip")) & (
        text_positions >= 0
    )
    is_match &= text_positions < len(words)
    match_scores = np.where(is_match, _MATCH, _MISMATCH)

    # Each column is a diagonal. Skipping text words moves right, which a running maximum handles.
    scores = np.zeros((len(template) + 1, width + 1), np.int64)
    gap_penalties = _GAP * np.arange(width)
    for row, row_match_scores in enumerate(match_scores):
        prev_row = scores[row]
        best_scores = np.maximum(
            np.maximum(prev_row[:-1] + row_match_scores, prev_row[1:] + _GAP), 0
        )
        scores[row + 1, :-1] = (
            np.maximum.accumulate(best_scores - gap_penalties) + gap_penalties
        )

    row, column = map(int, np.unravel_index(scores.argmax(), scores.shape))
    pairs = []
    while scores[row, column] > 0:
        if (
            scores[row, column]
            == scores[row - 1, column] + match_scores[row - 1, column]
        ):
            row -= 1
            if is_match[row, column]:
                pairs.append((row, row + min_diagonal + column))
        elif scores[row, column] == scores[row - 1, column + 1] + _GAP:
            row, column = row - 1, column + 1
        else:
            column -= 1
    return int(scores.max()), pairs[::-1]


class _LicenseScanner:
    def __init__(
        self, templates: list[_Template], min_coverage: float, band: int
    ) -> None:
        if sum(len(template.words) for template in templates) > _MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"The templates may have {_MAX_TEMPLATE_WORDS} words in all"
            )
        self._templates = templates
        self._min_coverage = min_coverage
        self._band = band
        self._postings: dict[int, list[tuple[int, int]]] = {}
        self._hits_needed: list[int] = []
        for template_idx, template in enumerate(templates):
            ngrams = hash_ngrams(template.words, _NGRAM_SIZE)
            positions = winnow(ngrams, _WINNOW_WIDTH).tolist()
            for position in positions:
                self._postings.setdefault(int(ngrams[position]), []).append(
                    (template_idx, position)
                )
            self._hits_needed.append(
                math.ceil(len(positions) * min_coverage**_NGRAM_SIZE / 4)
            )

    def scan(self, text: bytes) -> list[dict]:
        normalized = text.translate(_NORMALIZATION_TABLE)
        words = hash_words(normalized.split())
        matches = [
            match
            for template_idx, hits in self._hits(words).items()
            for match in self._matches(template_idx, words, hits)
        ]
        return (
            _resolve_match_offsets(
                _drop_overlapping_matches(matches, len(words)), text, normalized
            )
            if matches
            else []
        )

    def _hits(self, words: np.ndarray) -> dict[int, Counter[int]]:
        """Count hits per template and diagonal (the word offset where the template would start)."""
        ngrams = hash_ngrams(words, _NGRAM_SIZE).tolist()
        hits = defaultdict(Counter)
        if not self._postings.keys().isdisjoint(ngrams):
            for text_pos, ngram in enumerate(ngrams):
                for template_idx, template_pos in self._postings.get(ngram, ()):
                    hits[template_idx][text_pos - template_pos] += 1
        return hits

    def _matches(
        self, template_idx: int, words: np.ndarray, hits: Counter[int]
    ) -> Iterator[_Match]:
        template = self._templates[template_idx]
        # Keep the band narrower than the template so back-to-back occurrences align separately.
        band = min(self._band, len(template.words) // 2)
        for diagonal in _find_candidate_diagonals(
            hits, band, self._hits_needed[template_idx]
        ):
            score, pairs = align(
                template.words, words, diagonal - band, diagonal + band
            )
            coverage = len(pairs) / len(template.words)
            if (
                coverage >= self._min_coverage
                and template.essential <= dict(pairs).keys()
            ):
                yield _Match(
                    template.license, score, coverage, pairs[0][1], pairs[-1][1]
                )


def _find_candidate_diagonals(
    hits: Counter[int], band: int, min_hits: int
) -> Iterator[int]:
    """Yield diagonals with at least `min_hits` in their band and `min_hits` / band width of their own."""
    for diagonal, hit_count in sorted(hits.items()):
        neighbors = range(diagonal - band, diagonal + band + 1)
        if (
            hit_count * len(neighbors) >= min_hits
            and sum(hits.get(d, 0) for d in neighbors) >= min_hits
        ):
            yield diagonal


def _drop_overlapping_matches(matches: list[_Match], n_words: int) -> list[_Match]:
    is_covered, selected = np.zeros(n_words, bool), []
    for match in sorted(
        matches, key=lambda m: (-m.score, -m.coverage, m.license, m.first_word)
    ):
        span = is_covered[match.first_word : match.last_word + 1]
        if not span.any():
            span[:] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match.first_word)


def _resolve_match_offsets(
    matches: list[_Match], text: bytes, normalized: bytes
) -> list[dict]:
    in_word = np.frombuffer(normalized, np.uint8) != 0x20
    word_boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    cumulative_chars = np.cumsum(np.frombuffer(text, np.uint8) & 0xC0 != 0x80)
    return [
        {
            "license": match.license,
            "coverage": match.coverage,
            "start": int(cumulative_chars[word_boundaries[2 * match.first_word]]) - 1,
            "end": int(cumulative_chars[word_boundaries[2 * match.last_word + 1] - 1]),
        }
        for match in matches
    ]
