"""Quality filters with cutoffs calibrated to statistically bound the false rejection rate."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.columns import WORD_PATTERN, bind, text_or_empty, with_struct_fields
from tillbook.llm.storage import materialize, create_temp_workspace

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
_REPEAT_WINDOW = 8
_SYMBOL_PATTERN = "[#*$%&|<>]"
# Broadcast the cutoffs table for up to this many strata (about 10 MB).
_MAX_BROADCAST_STRATA = 100_000


@dataclass(frozen=True)
class Rule:
    """A rule that rejects a document when the SQL expression `measure` exceeds a cutoff.

    The cutoff is selected from `candidates`, which must be fixed before any label is seen. `risk`
    is the maximum fraction of a stratum's good documents that this rule may reject.
    """

    name: str
    measure: str
    candidates: tuple[float, ...]
    risk: float

    def __post_init__(self) -> None:
        if not self.candidates or not 0 < self.risk < 1:
            raise ValueError(
                f"Rule {self.name} needs candidates and a risk between 0 and 1"
            )


def _build_cutoff_grid(start: float, end: float, step: float) -> tuple[float, ...]:
    return tuple(
        round(start + i * step, 6) for i in range(round((end - start) / step) + 1)
    )


# Combined, these rules reject at most 5% of the good documents in each stratum.
STANDARD_RULES = (
    Rule(
        "symbols",
        "try_divide(n_symbols, word_chars)",
        _build_cutoff_grid(0.01, 0.5, 0.01),
        risk=0.03,
    ),
    Rule(
        "repeated_lines",
        "try_divide(n_dup_lines, n_lines)",
        _build_cutoff_grid(0.1, 0.9, 0.05),
        risk=0.01,
    ),
    Rule(
        "long_words",
        "try_divide(word_chars, n_words)",
        _build_cutoff_grid(8, 30, 0.5),
        risk=0.01,
    ),
)


def apply_quality_rules(
    metrics: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[Rule] = STANDARD_RULES,
    confidence: float = 0.95,
) -> DataFrame:
    """Calibrate cutoffs on the labelled rows of `metrics` and apply them to all rows.

    `metrics` is the output of `compute_text_metrics`. It is materialized first, so drop any columns
    that are not needed downstream before calling.
    """
    metrics = materialize(metrics)
    return apply_cutoffs(
        metrics,
        calibrate_cutoffs(metrics, labels, stratum_col, rules, confidence),
        stratum_col,
        rules,
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Add text quality metrics to every row. Words are delimited by ASCII whitespace.

    * `n_words` and `word_chars`: the number of words and their total length in code points;
    * `n_symbols`: occurrences of the characters `#*$%&|<>`;
    * `n_lines` and `n_dup_lines`: non-blank lines, and those that duplicate an earlier line;
    * `n_repeat_words`: words covered by an 8-gram that occurs more than once;
    * `base_failed`: true if there are under 20 words, or over 30% of them are in repeated 8-grams.

    Null or empty text has zero for every count and fails the base rules.
    """
    text = text_or_empty()

    def build_metrics_struct(words: Column, lines: Column) -> Column:
        metric_exprs = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metric_exprs.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    metrics_struct = bind(
        all_words,
        lambda words: bind(
            non_blank_lines, lambda lines: build_metrics_struct(words, lines)
        ),
    )
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | too_repetitive
    return with_struct_fields(docs, metrics_struct).withColumn(
        "base_failed", base_failed
    )


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[Rule] = STANDARD_RULES,
    confidence: float = 0.95,
    false_rejection_cost: float = 4,
) -> DataFrame:
    """Select a cutoff for each stratum and rule using the labelled documents.

    `labels` must be a random sample with columns `doc_id` and `quality` (1 = good, 0 = bad). Other
    values and null ids are ignored. Each document counts once, and is good if any of its labels
    is 1. Documents that failed the base rules are excluded.

    A candidate is certified if an exact binomial test rejects the hypothesis that its false
    rejection rate exceeds the rule's risk. The significance level `1 - confidence` is
    Bonferroni-corrected across all strata and rules. A rule's candidates reject nested sets, so
    testing them from lenient to strict needs no further correction. All certified cutoffs therefore
    meet their risk bounds simultaneously at the given `confidence`, and any of them may be used.
    The selected cutoff maximizes the gain, `bad_rejected - false_rejection_cost * good_rejected`.

    Returns `stratum`, `rule`, `cutoff`, `n_good`, `good_allowed`, `good_rejected` and
    `bad_rejected`. A (stratum, rule) pair is omitted if it has too few labels to certify a cutoff,
    or if no certified cutoff has a positive gain.
    """
    if not rules or not 0 < confidence < 1:
        raise ValueError("Give at least one rule, and a confidence between 0 and 1")
    with create_temp_workspace(metrics) as workspace:
        histogram = materialize(
            _build_holdout_histogram(metrics, labels, stratum_col, rules), workspace
        )
        n_tests = max(histogram.select("stratum", "rule").distinct().count(), 1)
        # Window partitions are small: at most one row per candidate cutoff.
        rule_window = Window.partitionBy("stratum", "rule")
        cumulative_window = rule_window.orderBy(F.desc_nulls_last("cutoff"))
        max_false_rejections = max_allowed_failures(
            F.col("n_good"), F.col("risk"), (1 - confidence) / n_tests
        )
        gain = F.col("bad_rejected") - false_rejection_cost * F.col("good_rejected")
        candidates = histogram.select(
            "stratum",
            "rule",
            "cutoff",
            "risk",
            F.sum("good").over(rule_window).alias("n_good"),
            F.sum("good").over(cumulative_window).alias("good_rejected"),
            F.sum("bad").over(cumulative_window).alias("bad_rejected"),
        ).filter(F.isnotnull("cutoff") & (gain > 0))
        candidates_with_limits = candidates.withColumn(
            "good_allowed", max_false_rejections
        )
        certified = candidates_with_limits.filter("good_rejected <= good_allowed")
        rank = F.row_number().over(rule_window.orderBy(gain.desc(), F.desc("cutoff")))
        return materialize(
            certified.withColumn("place", rank)
            .filter("place = 1")
            .drop("place", "risk")
        )


def apply_cutoffs(
    metrics: DataFrame,
    cutoffs: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[Rule] = STANDARD_RULES,
) -> DataFrame:
    """Add `failed_rules` and `kept` to every row, using `cutoffs` from `calibrate_cutoffs`.

    A document is kept unless it failed the base rules or strictly exceeds a cutoff for its stratum.
    The join on stratum is null-safe. A rule without a cutoff rejects nothing.
    """
    cutoff_exprs = (
        F.max(F.when(F.col("rule") == rule.name, F.col("cutoff"))) for rule in rules
    )
    cutoffs_by_stratum = cutoffs.groupBy("stratum").agg(
        F.array(*cutoff_exprs).alias("cutoffs")
    )
    cutoff_lookup = cutoffs_by_stratum.select(
        F.struct("stratum", "cutoffs").alias("failed_rules")
    )
    if cutoffs.count() <= _MAX_BROADCAST_STRATA:
        cutoff_lookup = F.broadcast(cutoff_lookup)
    lookup_struct = F.col("failed_rules")
    failures = (
        F.when(F.expr(rule.measure) > lookup_struct["cutoffs"][i], rule.name)
        for i, rule in enumerate(rules)
    )
    return (
        metrics.drop("failed_rules")
        .join(
            cutoff_lookup,
            F.col(stratum_col).eqNullSafe(lookup_struct["stratum"]),
            "left",
        )
        .withColumn("failed_rules", F.array_compact(F.array(*failures)))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
    )


def max_allowed_failures(trials: Column, risk: Column, alpha: float) -> Column:
    """Return the largest k with P(Binomial(trials, risk) <= k) <= `alpha`, or -1 if there is none.

    The exact CDF is accumulated term by term using a recurrence in log space. The search stops at
    the mean, which is sufficient for `alpha` < 0.5.
    """

    def build_state(log_pmf: Column, cdf: Column, max_failures: Column) -> Column:
        return F.struct(
            log_pmf.alias("log_term"), cdf.alias("below"), max_failures.alias("allowed")
        )

    def add_term(acc: Column, k: Column) -> Column:
        cdf = acc["below"] + F.exp(acc["log_term"])
        next_log_pmf = acc["log_term"] + F.log(
            (trials - k) / (k + 1) * risk / (1 - risk)
        )
        return build_state(
            next_log_pmf, cdf, F.when(cdf <= alpha, k).otherwise(acc["allowed"])
        )

    initial_state = build_state(
        trials * F.log1p(-risk), F.lit(0.0), F.lit(-1).cast("long")
    )
    failure_counts = F.sequence(F.lit(0).cast("long"), F.floor(trials * risk))
    return F.aggregate(failure_counts, initial_state, add_term)["allowed"]


def _build_holdout_histogram(
    metrics: DataFrame, labels: DataFrame, stratum_col: str, rules: Sequence[Rule]
) -> DataFrame:
    """Count `good` and `bad` documents by the highest `cutoff` they exceed (null if none)."""

    def assign_bin(rule: Rule) -> Column:
        candidates = F.lit([float(candidate) for candidate in rule.candidates])
        exceeded = bind(
            F.expr(rule.measure), lambda v: F.filter(candidates, lambda c: v > c)
        )
        return F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(rule.risk).alias("risk"),
            F.array_max(exceeded).alias("cutoff"),
        )

    doc_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg((F.max("quality") == 1).alias("is_good"))
    )
    bins = F.array(*map(assign_bin, rules)).alias("places")
    eligible = metrics.filter("NOT base_failed")
    holdout = eligible.select("doc_id", F.col(stratum_col).alias("stratum"), bins)
    return (
        holdout.join(doc_labels, "doc_id")
        .distinct()
        .select("stratum", "is_good", F.inline("places"))
        .groupBy("stratum", "rule", "risk", "cutoff")
        .agg(
            F.count_if("is_good").alias("good"),
            F.count_if(~F.col("is_good")).alias("bad"),
        )
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Most texts take a fast path because their n-gram hashes are all distinct. For the rest, the
    n-grams themselves are sorted so that duplicates are adjacent.
    """

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, _REPEAT_WINDOW)

    def build_entry(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", get_ngram(start)).alias("window"), start.alias("start")
        )

    def find_duplicate_starts(entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            prev_ngram, next_ngram = (
                F.get(entries, index + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_ngram) | (entry["window"] == next_ngram)

        return F.sort_array(F.filter(entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        ngram_size = F.lit(_REPEAT_WINDOW)
        increments = F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), ngram_size)
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    n_ngrams = F.size(words) - _REPEAT_WINDOW + 1
    starts = F.sequence(F.lit(1), n_ngrams)
    hashes = F.transform(starts, lambda start: F.xxhash64(get_ngram(start)))
    exact_count = bind(
        bind(F.sort_array(F.transform(starts, build_entry)), find_duplicate_starts),
        count_covered_words,
    )
    all_distinct = F.size(F.array_distinct(hashes)) == n_ngrams
    return F.when(n_ngrams < 2, 0).when(all_distinct, 0).otherwise(exact_count)
