from math import floor, inf, nan

import numpy as np
import pytest

from chatledger.llm.bit_slices import BitSlicedIndex
from chatledger.llm.top_k import top_k_inner_product
from tests.llm.corpus import with_extra_columns
from tests.support import rows, stages_run, table

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force(queries, vectors, k):
    for query_id, query in sorted(queries.items()):
        scores = {
            n: sum(a * b for a, b in zip(query, vector))
            for n, vector in vectors.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda n: (-scores[n], n))[:k]
        yield from ((query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1))


@pytest.mark.parametrize("largest", [0, 1, 40, 10**8])
@pytest.mark.parametrize("count, k", [(1, 3), (64, 100), (200, 1), (200, 20)])
def test_bit_sliced_search_matches_brute_force(largest, count, k):
    rng = np.random.default_rng(count)
    ids = rng.permutation(count) - 5
    vectors = rng.integers(-largest, largest + 1, (count, 7))
    actual = (
        BitSlicedIndex.build(ids, vectors).search(ids[:30], vectors[:30], k).tolist()
    )
    vectors_by_id = dict(zip(ids.tolist(), vectors.tolist()))
    expected = brute_force({n: vectors_by_id[n] for n in ids[:30]}, vectors_by_id, k)
    assert sorted(actual) == sorted(
        [query_id, vec_id, score] for query_id, _, vec_id, score in expected
    )


@pytest.mark.parametrize("block_cells", [100, 1 << 19])
def test_blocked_top_k_matches_brute_force(spark, block_cells):
    rng = np.random.default_rng(0)
    valid_vectors = {
        n: rng.normal(0, 0.1, 4).tolist() if n % 3 else [0.1, -0.2, 0.3, 0.0]
        for n in range(-20, 280)
    }
    valid_vectors |= {300: [], 305: [0.5], 310: [0.1] * 6}
    invalid_records = [
        (400, None),
        (405, [None]),
        (410, [nan]),
        (415, [inf]),
        (420, [1e30]),
        (None, [9.0]),
    ]
    records = [
        *valid_vectors.items(),
        *invalid_records,
        (5, valid_vectors[5]),
        (305, [0.25]),
    ]
    vectors_df = with_extra_columns(
        table(spark, VECTORS_SCHEMA, records), "id", "block", "score", "rank"
    )
    top_k_df = top_k_inner_product(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 20, block_cells=block_cells
    )
    quantised = {
        n: [floor(64 * x) for x in vector] for n, vector in valid_vectors.items()
    }
    queries = {n: vector for n, vector in quantised.items() if n % 5 == 0}
    assert sorted(rows(top_k_df)) == list(brute_force(queries, quantised, 20))


def test_returns_fewer_than_k_results_for_small_or_empty_input(spark):
    small_df = table(spark, VECTORS_SCHEMA, [(1, [1.0]), (2, [-1.0])])
    empty_df = table(spark, VECTORS_SCHEMA, [])
    assert sorted(rows(top_k_inner_product(small_df, small_df, 5))) == [
        (1, 1, 2, -4096),
        (2, 1, 1, -4096),
    ]
    assert (
        rows(top_k_inner_product(small_df, empty_df, 5))
        == rows(top_k_inner_product(empty_df, small_df, 5))
        == []
    )


def test_high_dimensional_outliers_do_not_inflate_shuffle(spark):
    rng = np.random.default_rng(0)
    quantised = {
        n: rng.integers(-9, 9, 1000 if n < 2 else 4).tolist() for n in range(400)
    }
    vectors_df = table(
        spark, VECTORS_SCHEMA, [(n, [x / 64 for x in v]) for n, v in quantised.items()]
    )
    with stages_run(spark) as stages:
        top_k_df = top_k_inner_product(
            vectors_df.filter("vec_id % 4 = 0"), vectors_df, 3, block_cells=1000
        )
        ranking = sorted(rows(top_k_df))
    queries = {n: vector for n, vector in quantised.items() if n % 4 == 0}
    assert ranking == list(brute_force(queries, quantised, 3))
    assert (
        sum(stage.shuffleWriteRecords() for stage in stages)
        < len(queries) * len(quantised) / 10
    )
