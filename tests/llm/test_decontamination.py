from hashlib import sha256

import pyarrow as pa
import pytest

from chatledger.llm.decontamination import find_contamination
from chatledger.llm.jobs import benchmark_overlap
from chatledger.llm.words import ALPHANUMERIC, Words
from chatledger.llm.wu_manber import WuManber
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_extra_columns,
    plain_words,
    make_random_text,
    runs,
    with_extra_columns,
)
from tests.support import NO_BROADCAST_CONF, rows, settings, table

ITEMS_SCHEMA = "item_id bigint, text string"


def brute_force(texts, items):
    ngram_index = {}
    for item_id, text in items:
        if words := plain_words(text):
            for ngram in runs(words, min(len(words), 13)):
                ngram_index.setdefault(ngram, set()).add(item_id)
    lengths = set(map(len, ngram_index))
    for words in map(plain_words, texts):
        matches = [
            (start, ngram)
            for size in lengths
            for start, ngram in enumerate(runs(words, size))
            if ngram in ngram_index
        ]
        hit_positions = sorted(
            {start + offset for start, ngram in matches for offset in range(len(ngram))}
        )
        ids = sorted(
            {str(item) for _, ngram in matches for item in ngram_index[ngram] - {None}}
        )
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        yield len(words), tuple(hit_positions), len(hit_positions), tuple(
            ids
        ), is_contaminated


@pytest.mark.parametrize("part_bytes", [1 << 20, 900])
def test_hits_match_brute_force_ngram_lookup(spark, part_bytes):
    items = [(n, make_random_text(n, n)) for n in (1, 2, 3, 9, 12, 13, 14, 100)]
    items += [
        (20, make_random_text(100, 20)),
        (20, make_random_text("other", 15)),
        (30, make_random_text(30, 60, vocabulary=2)),
    ]
    items += [
        items[4],
        (None, make_random_text("nameless", 13)),
        (40, None),
        (41, "?!"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_random_text(n, 300, vocabulary=2) for n in range(10)),
    ]
    texts += [
        f"{make_random_text(0, count)} {make_random_text(13, 13)}"
        for count in (247, 248, 30_000)
    ]
    for _, text in items[:-2]:
        prefix, _, last_word = text.rpartition(" ")
        texts += [
            text,
            text,
            prefix,
            last_word,
            f"{make_random_text(text, 90)}, {text.upper().replace(' ', '_')}!",
        ]
    with settings(spark, NO_BROADCAST_CONF):
        result_df = find_contamination(
            documents(spark, texts),
            table(spark, ITEMS_SCHEMA, items),
            part_bytes=part_bytes,
        )
        assert [row[2:] for row in sorted(rows(result_df))] == list(
            brute_force(texts, items)
        )


def test_matcher_skips_most_positions_in_unrelated_text(monkeypatch):
    source, text = (
        Words.split(pa.array([make_random_text(seed, 5000)]), ALPHANUMERIC)
        for seed in (1, 2)
    )
    matcher = WuManber(source, source.run_starts(13), 13)
    visited = []
    original_lookup = matcher._suffix_slots
    monkeypatch.setattr(
        matcher,
        "_suffix_slots",
        lambda words, positions: visited.extend(positions)
        or original_lookup(words, positions),
    )
    matcher.stops(text)
    assert len(visited) < len(text) / 8


def test_hash_collisions_do_not_match():
    source, text = (
        Words.split(pa.array([value]), ALPHANUMERIC) for value in ("a b c", "a x c")
    )
    text.hashes[:] = source.hashes
    matcher = WuManber(source, source.run_starts(3), 3)
    assert matcher.stops(text).tolist() == [0] and not len(matcher.search(text)[0])


def test_preserves_extra_columns_and_handles_empty_inputs(spark):
    docs = with_extra_columns(
        documents(spark, ["a"]), "fingerprint", "item_id", "n_hit"
    )
    result_df = find_contamination(docs, table(spark, ITEMS_SCHEMA, []))
    assert (
        preserves_extra_columns(result_df, "fingerprint", "item_id")
        and result_df.first().n_hit == 0
    )
    assert (
        rows(
            find_contamination(
                documents(spark, []), table(spark, ITEMS_SCHEMA, [(1, "a")])
            )
        )
        == []
    )


def test_benchmark_overlap_hashes_matched_item_ids(spark, sample_dir):
    docs, items = (
        sorted(rows(spark.read.parquet(f"{sample_dir}/{name}.parquet")))
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            num_words,
            num_hits,
            len(ids),
            sha256(",".join(ids).encode()).hexdigest(),
            is_contaminated,
        )
        for num_words, _, num_hits, ids, is_contaminated in brute_force(
            [doc[1] for doc in docs], items
        )
    ]
    assert any(row[-1] for row in expected)
    assert [
        row[1:] for row in sorted(rows(benchmark_overlap(spark, sample_dir)))
    ] == expected
