"""URL rules and the blocklist. All addresses are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_rows
from tests.llm.corpora import uses_python_udf, with_conflicting_columns
from tillbook.llm.url_filter import SiteRule, canonicalize_url, filter_urls
from tillbook.runtime import create_small_dataframe

RULES = [
    SiteRule("block", "net"),
    SiteRule("allow", "example.net", "/en/"),
    SiteRule("allow", "a.org", "/x/"),
    SiteRule("block", "org", "/x/y/"),
]


def make_pages_df(spark, urls):
    return create_small_dataframe(
        spark, list(enumerate(urls)), "page_id long, url string"
    )


def make_url_range_df(spark, start, end, step=1):
    url_expr = "concat('http://site', id % 7, '.test/', id) AS url"
    return spark.range(start, end, step).selectExpr("id AS page_id", url_expr)


def test_applies_longest_matching_rule_with_blocklist_fallback(spark):
    cases = {
        "https://M.Example.NET/en/1?a=/b": (
            "m.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "https://example.net?x=/en/": ("example.net", "", None, "allow"),
        "https://intranet/#/x": ("intranet", "/", None, "allow"),
        "http://a.org/x/y/z": ("a.org", "/x/y/z", "org/x/y/", "block"),
        "http://İI.test/go?to=http://a.net/": ("İi.test", "/go", None, "allow"),
        "HTTP://www.bad.test:80//p/?utm_source=x#top": (
            "www.bad.test:80",
            "//p/",
            None,
            "block",
        ),
        "http://bad.test/p?page=2": ("bad.test", "/p", None, "allow"),
        "http://long.test/"
        + "a/" * 50_000: ("long.test", "/" + "a/" * 50_000, None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist = [
        "https://bad.test/p",
        "https://bad.test/p",
        "http://example.net/en/1?a=/b",
        None,
        "",
    ]
    result = filter_urls(
        with_conflicting_columns(make_pages_df(spark, cases)),
        make_pages_df(spark, blocklist),
        RULES,
    )
    actual = collect_rows(result, "url", "host", "path", "rule", "verdict")
    assert len(actual) == len(cases) and {row[0]: row[1:] for row in actual} == cases
    assert set(collect_rows(result, "salt", "a.b")) == {("extra", "extra")}
    assert not uses_python_udf(result)


def test_equivalent_urls_have_same_canonical_form(spark):
    equivalent_urls = [
        "http://shop.test/a/b?x=1&y=2",
        "https://user:word@WWW.Shop.Test.:443/a//b/?y=2&ref=me&x=1#part",
        "https://shop.test/a/b/index.html?utm_medium=mail&x=1&&y=2",
    ]
    distinct_urls = [
        "http://shop.test/a/B?x=1&y=2",
        "http://shop.test:8080/a/b",
        "http://shop.test/a#?x=1",
    ]
    actual = collect_rows(
        make_pages_df(spark, equivalent_urls + distinct_urls).select(
            canonicalize_url(F.col("url"))
        )
    )
    expected = ["shop.test/a/b?x=1&y=2"] * 3 + [
        "shop.test/a/B?x=1&y=2",
        "shop.test:8080/a/b",
    ]
    assert [url for (url,) in actual] == [*expected, "shop.test/a"]


def test_join_removes_false_positives_from_undersized_filter(spark):
    pages_df = make_url_range_df(spark, 0, 6000)
    blocklist_df = make_url_range_df(spark, 0, 6000, 3)
    result = filter_urls(pages_df, blocklist_df, bits_per_key=3)
    actual = collect_rows(result, "page_id", "maybe_listed", "verdict")
    assert sorted(page_id for page_id, _, verdict in actual if verdict == "block") == [
        *range(0, 6000, 3)
    ]
    assert (
        len(actual) == 6000
        and 2200 < sum(maybe_listed for _, maybe_listed, _ in actual) < 6000
    )


def test_preserves_row_count_with_duplicate_rows_null_ids_and_skewed_url(spark):
    pages_df = spark.range(900).selectExpr(
        "nullif(id % 300, 0) AS page_id", "'http://h.test/' AS url"
    )
    result = filter_urls(pages_df, make_pages_df(spark, ["http://h.test"]))
    assert collect_rows(result, "verdict") == [("block",)] * 900


def test_handles_empty_input(spark):
    empty_df = make_pages_df(spark, [])
    single_page_df = make_pages_df(spark, ["http://a.test/"])
    assert filter_urls(empty_df, single_page_df, RULES).count() == 0
    assert collect_rows(filter_urls(single_page_df, empty_df), "verdict") == [
        ("allow",)
    ]


def test_site_rule_rejects_invalid_action():
    with pytest.raises(ValueError):
        SiteRule("deny", "net")
