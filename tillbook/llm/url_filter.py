"""URL filtering based on site rules and an arbitrarily large blocklist."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.bloom import BlockedBloomFilter
from tillbook.llm.columns import ascii_lower, with_struct_fields
from tillbook.llm.storage import materialize, create_temp_workspace

# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAMETER = r"(?i)^(utm_\w*|ref|fbclid|gclid|msclkid)(=|$)"
_NUM_SALTS = 64


@dataclass(frozen=True)
class SiteRule:
    """An allow or block rule for a `path` prefix on a lowercase host and its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {self.verdict!r}")

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def extract_url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first `://` and the next `/`, `?` or `#`.

    Returns an empty string if there is no `://`.
    """
    return ascii_lower(_extract_url_part(url, r"://([^/?#]*)"))


def extract_url_path(url: Column) -> Column:
    """Extract the path between the host and `?` or `#`, or an empty string if there is no `://`."""
    return _extract_url_part(url, r"://[^/?#]*([^?#]*)")


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, credentials, `www.`, default ports, duplicate and trailing slashes, index
    file names, tracking parameters and the fragment. Sorts the remaining query parameters.
    """
    host = F.regexp_replace(
        extract_url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", ""
    )
    path = F.regexp_replace(
        extract_url_path(url), r"/(?=/)|/(index\.(html?|php))?$", ""
    )
    parameters = F.filter(
        F.split(_extract_url_part(url, r"^[^?#]*\?([^#]*)"), "&"),
        lambda parameter: (parameter != "") & ~parameter.rlike(_TRACKING_PARAMETER),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(host != "", F.concat_ws("?", F.concat(host, path), query))


def filter_urls(
    pages_df: DataFrame,
    blocklist_df: DataFrame,
    rules: Sequence[SiteRule] = (),
    bits_per_key: float = 16,
) -> DataFrame:
    """Allow or block each page (`page_id`, `url`) using `rules` and the blocklist's `url` column.

    Adds `host`, `path`, `canonical_url`, `rule`, `maybe_listed`, `listed` and `verdict`. The
    longest matching rule takes precedence, and block rules win ties. If no rule matches, a page is
    blocked when its canonical URL matches that of a blocklist entry.

    A Bloom filter rules out most pages without a shuffle. Only the candidates (`maybe_listed`) are
    hash joined with the blocklist to remove false positives. The join key is salted into 64 buckets
    by page ID to avoid skew from hot URLs.

    Returns one row per input row, including duplicates. A null URL, or one without `://`, has an
    empty host and path and is allowed. Such URLs in the blocklist are ignored, as are duplicates.
    """
    url, key = F.col("url"), F.col("canonical_url")
    url_parts = F.struct(
        extract_url_host(url).alias("host"),
        extract_url_path(url).alias("path"),
        canonicalize_url(url).alias("canonical_url"),
    )
    with create_temp_workspace(pages_df) as workspace:
        blocked_urls_df = (
            with_struct_fields(blocklist_df.select("url"), url_parts)
            .select(key)
            .dropna()
            .distinct()
        )
        blocked_urls_df = materialize(blocked_urls_df, workspace)
        bloom_filter = BlockedBloomFilter.of(blocked_urls_df, bits_per_key)
        probed_df = bloom_filter.probe(
            with_struct_fields(pages_df, url_parts), key, "maybe_listed"
        ).drop("listed")
        candidates_df = probed_df.filter("maybe_listed")
        verified_df = _verify_blocklist_matches(candidates_df, blocked_urls_df)
    unmatched_df = probed_df.filter("NOT maybe_listed").withColumn(
        "listed", F.lit(False)
    )
    return _apply_site_rules(unmatched_df.union(verified_df), rules)


def _extract_url_part(url: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))


def _verify_blocklist_matches(
    candidates_df: DataFrame, blocked_urls_df: DataFrame
) -> DataFrame:
    """Add a `listed` flag indicating whether the canonical URL is in `blocked_urls_df`."""
    salt = F.pmod(F.xxhash64("page_id"), F.lit(_NUM_SALTS)).alias("salt")
    salted_key = F.struct("canonical_url", salt)
    candidate_keys_df = candidates_df.select("canonical_url", salt).distinct()
    matches_df = candidate_keys_df.join(
        blocked_urls_df.hint("shuffle_hash"), "canonical_url", "left_semi"
    )
    matched_keys_df = materialize(
        matches_df.select(F.struct("canonical_url", "salt").alias("listed"))
    )
    joined_df = candidates_df.join(
        matched_keys_df, salted_key == F.col("listed"), "left"
    )
    return joined_df.withColumn("listed", F.isnotnull("listed"))


def _apply_site_rules(pages_df: DataFrame, rules: Sequence[SiteRule]) -> DataFrame:
    def build_verdict(rule: str | None, verdict: Column) -> Column:
        return F.struct(
            F.lit(rule).cast("string").alias("rule"), verdict.alias("verdict")
        )

    rule_verdicts = (
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            build_verdict(str(rule), F.lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(str(rule)), rule.verdict), reverse=True
        )
    )
    blocklist_verdict = build_verdict(
        None, F.when(F.col("listed"), "block").otherwise("allow")
    )
    return with_struct_fields(pages_df, F.coalesce(*rule_verdicts, blocklist_verdict))
