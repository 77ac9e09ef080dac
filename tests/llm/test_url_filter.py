from collections import Counter

import pytest
from pyspark.sql import functions as F

from chatledger.llm.jobs import SITE_RULES
from chatledger.llm.url_filter import (
    BlockedBloomFilter,
    canonicalize_url,
    classify_urls,
)
from tests.llm.corpus import preserves_extra_columns, with_extra_columns
from tests.support import (
    NO_BROADCAST_CONF,
    collect_multiset,
    get_executed_plan,
    rows,
    settings,
    table,
)


def make_urls_df(spark, urls):
    return table(spark, "url string", [(url,) for url in urls])


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    expected = [
        ("http://a.net/x", "a.net", "/x", "net/", False, "block"),
        ("http://a.net?x/", "a.net", "", None, False, "allow"),
        (
            "HTTP://WWW.Example.NET/en/1?a#b",
            "www.example.net",
            "/en/1",
            "example.net/en/",
            True,
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", False, "block"),
        ("http://myexample.com/de/", "myexample.com", "/de/", None, False, "allow"),
        (
            "http://example.com/de/a\nb",
            "example.com",
            "/de/a\nb",
            "example.com/de/",
            False,
            "block",
        ),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, False, "allow"),
        ("://org/fr/?to=http://a.net/", "org", "/fr/", "org/fr/", False, "allow"),
        ("http://É.example/bad/", "É.example", "/bad/", None, True, "block"),
        (
            "http://a.example/" + "x" * 70_000,
            "a.example",
            "/" + "x" * 70_000,
            None,
            False,
            "allow",
        ),
        *((url, "", "", None, False, "allow") for url in (None, None, "", "a.net/x")),
    ]
    blocklist_df = make_urls_df(
        spark,
        ["https://É.example/bad", "http://example.net/en/1?a", None, "", "a.net/x"],
    )
    classified_df = classify_urls(
        make_urls_df(spark, [row[0] for row in expected]), blocklist_df, SITE_RULES
    )
    assert collect_multiset(classified_df) == Counter(expected)


def test_canonicalizes_url_variants(spark):
    expected = {
        # The credentials are dummy test values.
        "https://u:p@WWW.A.example.:443//p//q/?b=2&utm_source=x&&a=1#top": "a.example/p/q?a=1&b=2",
        "http://a.example/?ref=x": "a.example",
        "http://a.example:8080/P?refs=1": "a.example:8080/P?refs=1",
        "http://awww.example/#a?b": "awww.example",
        "file:///p": None,
    }
    assert (
        dict(rows(make_urls_df(spark, expected).select("url", canonicalize_url("url"))))
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(100_000).select(
        "id", F.col("id").cast("string").alias("canonical")
    )
    probed_df = BlockedBloomFilter.build(keys_df.filter("id < 3200"), blocks=100).probe(
        keys_df
    )
    hit_counts = dict(
        rows(probed_df.filter("may_be_listed").groupBy(F.col("id") < 3200).count())
    )
    assert hit_counts[True] == 3200 and hit_counts[False] < 300


@pytest.mark.parametrize("max_blocks", [1, 1000])
def test_join_removes_false_positives_even_with_saturated_filter(spark, max_blocks):
    blocked_urls = [f"http://a.example/{n}" for n in range(0, 3000, 3)]
    urls = [f"http://a.example/{n}" for n in range(1000)] + [blocked_urls[1]] * 500
    with settings(spark, NO_BROADCAST_CONF):
        classified_df = classify_urls(
            make_urls_df(spark, urls),
            make_urls_df(spark, blocked_urls * 2),
            max_blocks=max_blocks,
        )
        plan = get_executed_plan(classified_df)
    assert collect_multiset(classified_df.select("url", "listed")) == Counter(
        (url, url in blocked_urls) for url in urls
    )
    assert "ShuffledHashJoin" in plan and "Python" not in plan


def test_preserves_extra_columns_and_handles_empty_inputs(spark):
    urls_df = make_urls_df(spark, ["http://a.example/"])
    classified_df = classify_urls(
        with_extra_columns(urls_df, "canonical", "block", "word_0", "verdict"), urls_df
    )
    assert preserves_extra_columns(classified_df, "canonical", "block", "word_0")
    assert classified_df.first().verdict == "block"
    assert classify_urls(urls_df, make_urls_df(spark, [])).first().verdict == "allow"
    assert rows(classify_urls(make_urls_df(spark, []), urls_df)) == []
