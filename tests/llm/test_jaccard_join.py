import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from chatledger.llm import set_links
from chatledger.llm.arrays import counts_to_offsets
from chatledger.llm.blocks import SharedHashQuery
from chatledger.llm.jaccard_join import drop_near_duplicates, find_jaccard_components
from chatledger.llm.partenum import ShingleSets, Signatures
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    blank_words,
    documents,
    replace_random_words,
    preserves_extra_columns,
    ascii_lower,
    make_random_text,
    runs,
    with_extra_columns,
)
from tests.support import NO_BROADCAST_CONF, collect_multiset, rows, settings, table


def brute_force(texts, shingle_size, threshold_percent):
    tokenized = [blank_words(ascii_lower(text)) for text in texts]
    shingles = [
        set(runs(words, min(shingle_size, len(words)))) if words else set()
        for words in tokenized
    ]
    components = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        overlap = len(shingles[i] & shingles[j])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[i]) + len(shingles[j]) - overlap
        ):
            min_id, max_id = sorted([components[i], components[j]])
            components = [
                min_id if component == max_id else component for component in components
            ]
    return [(n, len(shingles[n]), components[n]) for n in range(len(texts))]


@pytest.mark.parametrize("percent", [30, 80, 85, 99, 100])
@pytest.mark.parametrize("crowded", [False, True])
def test_sets_at_threshold_share_candidate_signature(percent, crowded):
    rng = np.random.default_rng(percent)
    pairs = []
    for union_size in [*range(1, 120), 500, 3000] * 8:
        overlap = -(-union_size * percent // 100)
        elements = rng.integers(1, 1 << 64, union_size, np.uint64)
        if crowded:
            # Worst case: the entire intersection falls into a single cell.
            elements[:overlap] >>= 20
        split = overlap + rng.choice([0, rng.integers(union_size - overlap + 1)])
        pairs += [
            np.sort(elements[:split]),
            np.sort(np.append(elements[:overlap], elements[split:])),
        ]
    signatures = Signatures(
        ShingleSets(np.concatenate(pairs), counts_to_offsets(list(map(len, pairs)))),
        percent,
    )
    query = SharedHashQuery(signatures.hashes, signatures.owners)
    candidates = signatures.promising(query.resolve(np.zeros(len(query.hashes), bool)))
    signatures_by_owner = [set() for _ in pairs]
    for owner, signature in zip(
        signatures.owners[candidates], signatures.hashes[candidates].tolist()
    ):
        signatures_by_owner[owner].add(signature)
    assert all(
        left & right
        for left, right in zip(signatures_by_owner[0::2], signatures_by_owner[1::2])
    )


@pytest.mark.parametrize(
    "length, percent, options", [(4, 85, NO_BROADCAST_CONF), (5, 80, {})]
)
def test_components_match_all_pairs_comparison(spark, length, percent, options):
    base = make_random_text("base", 150)
    passage = make_random_text("passage", 80)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "X",
        "a b",
        "A\nb",
        "a b b b",
        "É",
        "é",
    ]
    texts += [make_random_text("copy", 40)] * 100
    texts += [replace_random_words(base, seed, 1 + seed % 4) for seed in range(40)]
    texts += [
        f"{passage} {make_random_text(seed, 3 + seed // 2)}" for seed in range(40)
    ]
    texts += [
        make_random_text("long", 20_000),
        replace_random_words(make_random_text("long", 20_000), 0, 300),
    ]
    for seed in range(12):
        texts.append(
            replace_random_words(
                texts[-1] if seed else make_random_text("chain", 150), seed, 2
            )
        )
    random.Random(0).shuffle(texts)
    with settings(spark, options):
        result_df = find_jaccard_components(
            documents(spark, texts), length, percent, block_bytes=20_000
        )
    assert sorted(rows(result_df)) == brute_force(texts, length, percent)


def test_large_candidate_pools_are_split_into_tiles(spark, monkeypatch):
    monkeypatch.setattr(set_links, "TILE_SHINGLES", 500)
    # With no rare words to prune on, similar sets can only be found by direct comparison.
    rng = random.Random(1)
    texts = [" ".join(map(str, rng.sample(range(24), 18))) for _ in range(70)]
    expected = brute_force(texts, 1, 85)
    assert 10 < len({component for *_, component in expected}) < 70
    assert (
        sorted(rows(find_jaccard_components(documents(spark, texts), 1, 85)))
        == expected
    )


def test_handles_null_and_duplicate_ids(spark):
    records = [
        (2, "a b"),
        (2, "a b"),
        (5, "A B"),
        (None, "a b"),
        (7, "c"),
        (7, "d"),
        (9, "d"),
    ]
    assert collect_multiset(
        find_jaccard_components(table(spark, DOCS_SCHEMA, records))
    ) == Counter(
        [
            (2, 1, 2),
            (2, 1, 2),
            (5, 1, 2),
            (None, None, None),
            (7, 1, 7),
            (7, 1, 7),
            (9, 1, 7),
        ]
    )


def test_deduplication_keeps_lowest_id_and_preserves_columns(spark):
    texts = [
        replace_random_words(make_random_text(0, 200), 0, 1),
        None,
        make_random_text(0, 200),
        None,
        make_random_text(1, 200),
        make_random_text(1, 200),
    ]
    deduped_df = drop_near_duplicates(
        with_extra_columns(documents(spark, texts), "id", "component_id")
    )
    assert sorted(rows(deduped_df.select("doc_id"))) == [(0,), (1,), (3,), (4,)]
    assert preserves_extra_columns(deduped_df, "id", "component_id")


def test_empty_input_has_no_components(spark):
    assert rows(find_jaccard_components(documents(spark, []))) == []


def test_large_near_duplicate_cluster_needs_few_comparisons_per_document(
    spark, monkeypatch
):
    comparison_counts = []
    original_compare = set_links._links_to_pivots

    def count_comparisons(pools_df, *args):
        comparison_counts.append(pools_df.count())
        return original_compare(pools_df, *args)

    monkeypatch.setattr(set_links, "_links_to_pivots", count_comparisons)
    base = make_random_text("base", 200)
    records = [
        *((n, replace_random_words(base, n, 1)) for n in range(2000)),
        (2000, base),
        (2000, base),
    ]
    result_df = find_jaccard_components(table(spark, DOCS_SCHEMA, records))
    assert collect_multiset(result_df.select("component_id")) == {(0,): 2002}
    assert comparison_counts[0] < 5 * len(records)
