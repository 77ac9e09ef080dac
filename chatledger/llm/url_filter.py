"""URL filtering by site rules and a blocklist of any size, using built-in DataFrame functions.

A blocked Bloom filter of bounded size is built from the blocklist and broadcast. URLs that the
filter rules out need no shuffle. Only candidate matches are shuffled into a hash join with the
full blocklist, which removes the false positives.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil
from operator import and_
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatledger.llm.columns import restore_columns, stash_columns
from chatledger.operators.skew import HotKeys
from chatledger.runtime.scratch import materialize, materialize_measured

# Query parameters that identify the traffic source rather than the page.
_TRACKING_PARAMETER_PATTERN = r"^(utm_[a-z]+|ref|fbclid|gclid|msclkid)(=|$)"

# A block is eight 64-bit words (one cache line), and a URL sets one bit in each word.
_BLOOM_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
# This load gives a false positive rate of about 0.1%.
_URLS_PER_BLOCK = 32
# A 32 MiB filter, enough for 16 million URLs at that load.
MAX_BLOCKS = 1 << 19


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on ``host`` or its subdomains with the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host followed by the path, e.g. ``example.org/private/``."""
        return self.host + self.path


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    url_column: str = "url",
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule``, ``listed`` flag and ``verdict``.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches,
    a URL is blocked if it equals a ``url`` in ``blocklist`` after `canonicalize_url` is applied to
    both, and allowed otherwise. A blocklist too large for ``max_blocks`` sends more URLs into the
    join but doesn't change the results.

    A URL that is null or lacks ``://`` has an empty host and path, is never listed, and is allowed;
    such blocklist entries are ignored. URLs are never truncated. Each input row produces exactly
    one output row, even with duplicates in either table. Either table may be empty.
    """
    entries = (
        blocklist.select(canonicalize_url("url").alias("canonical")).dropna().distinct()
    )
    entries, count = materialize_measured(entries, F.count("*"))
    bloom = BlockedBloomFilter.build(
        entries, min(ceil((count + 1) / _URLS_PER_BLOCK), max_blocks)
    )

    probed = bloom.probe(
        stash_columns(pages, url=url_column, canonical=canonicalize_url(url_column))
    )
    candidates = probed.filter("may_be_listed")
    listed = entries.withColumn("listed", F.lit(True)).hint("shuffle_hash")
    checked = HotKeys.measure(candidates, "canonical").join(
        candidates, listed, "canonical", "left"
    )
    annotated = (
        checked.unionByName(
            probed.filter(~F.col("may_be_listed")), allowMissingColumns=True
        )
        .withColumns({"host": url_host("url"), "path": url_path("url")})
        .withColumns(
            {"listed": F.isnotnull("listed"), "rule": _longest_matching_rule(rules)}
        )
    )
    blocklist_verdict = F.when(F.col("listed"), "block").otherwise("allow")
    return restore_columns(
        annotated,
        pages,
        host="host",
        path="path",
        rule="rule.name",
        listed="listed",
        verdict=F.coalesce("rule.verdict", blocklist_verdict),
    )


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter over the ``canonical`` column, stored as one row per non-empty block."""

    table: DataFrame
    blocks: int

    @classmethod
    def build(cls, entries: DataFrame, blocks: int) -> "BlockedBloomFilter":
        """Build a filter from ``entries`` with the given number of blocks."""
        words = (
            F.bit_or(_bloom_bit_mask(i)).alias(word)
            for i, word in enumerate(_BLOOM_WORD_COLUMNS)
        )
        return cls(
            materialize(entries.groupBy(_block(blocks).alias("block")).agg(*words)),
            blocks,
        )

    def probe(self, df: DataFrame) -> DataFrame:
        """Add the ``may_be_listed`` flag, which has rare false positives and no false negatives."""
        with_block = df.withColumn("block", _block(self.blocks))
        joined = with_block.join(F.broadcast(self.table), "block", "left")
        bit_checks = (
            F.col(word).bitwiseAND(_bloom_bit_mask(i)) != 0
            for i, word in enumerate(_BLOOM_WORD_COLUMNS)
        )
        might_contain = F.coalesce(reduce(and_, bit_checks), F.lit(False))
        return joined.select(*df.columns, might_contain.alias("may_be_listed"))


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; never null."""
    host = _extract_url_part(url, r"://([^/?#]*)")
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host to ``?`` or ``#``; never null."""
    return _extract_url_part(url, r"://[^/?#]*([^?#]*)")


def canonicalize_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Removes the scheme, credentials, ``www.``, default port, fragment, tracking parameters, and
    repeated or trailing slashes, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = F.regexp_replace(url_path(url), r"/(?=/|\z)", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, r"://[^?#]*\??([^#]*)"), "&"),
        lambda parameter: (parameter != "")
        & ~parameter.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = F.regexp_replace(
        F.array_join(F.sort_array(parameters), "&"), r"(?s)^(?=.)", "?"
    )
    return F.concat(F.nullif(host, F.lit("")), path, query)


def _extract_url_part(url: Column | str, pattern: str) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), pattern, 1)


def _block(blocks: int) -> Column:
    return F.pmod(F.hash("canonical"), F.lit(blocks))


def _bloom_bit_mask(word_index: int) -> Column:
    bit_position = (
        F.shiftrightunsigned(F.xxhash64("canonical"), 6 * word_index)
        .bitwiseAND(63)
        .cast("int")
    )
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return ``name`` and ``verdict`` of the longest rule matching ``host`` and ``path``, or null."""
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<name: string, verdict: string>")
    )
