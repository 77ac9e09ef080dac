import random
from collections import Counter

import pytest

from chatledger.llm.substring_dedup import difference_cover, remove_repeated_passages
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    blank_words,
    documents,
    preserves_extra_columns,
    make_random_text,
    runs,
    with_extra_columns,
)
from tests.support import (
    collect_multiset,
    get_executed_plan,
    max_task_shuffle_records,
    rows,
    stages_run,
    table,
)


def brute_force(records, window):
    ranks = [(doc_id is None, doc_id or 0) for doc_id, _ in records]
    min_rank = {}
    for rank, (_, text) in zip(ranks, records):
        for ngram in runs(blank_words(text), window):
            min_rank[ngram] = min(min_rank.get(ngram, rank), rank)
    for rank, (doc_id, text) in zip(ranks, records):
        words = blank_words(text)
        starts = [
            start
            for start, ngram in enumerate(runs(words, window))
            if min_rank[ngram] < rank
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        yield doc_id, len(words), len(removed), tuple(
            w for n, w in enumerate(words) if n not in removed
        )


@pytest.mark.parametrize("period", range(1, 70))
def test_difference_cover_generates_all_residues(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= (2 * period) ** 0.5 + 1


@pytest.mark.parametrize("window, period", [(13, None), (13, 13), (5, 1), (50, None)])
def test_dedup_matches_brute_force(spark, window, period):
    rng = random.Random(window)
    texts = [
        *EDGE_CASE_TEXTS,
        *[make_random_text("copy", 60)] * 30,
        make_random_text("long", 30_000, vocabulary=3),
    ]
    texts += [make_random_text(seed, 200, vocabulary=2) for seed in range(10)]
    # For each pair of offsets, repeat a passage whose length is within one word of the window size.
    for first_offset in range(14):
        for second_offset in range(14):
            passage = make_random_text(
                f"{first_offset} {second_offset}", window + rng.choice([-1, 0, 0, 1])
            )
            texts += [
                f"{make_random_text(rng.random(), n)} {passage}\n{make_random_text(rng.random(), n % 3)}"
                for n in (first_offset, second_offset)
            ]
    records = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    records += [
        records[7],
        (records[8][0], texts[-1]),
        (None, texts[-3]),
        (None, make_random_text("own", 60)),
    ]
    deduped_df = remove_repeated_passages(
        table(spark, DOCS_SCHEMA, records), window, period, block_bytes=4000
    )
    actual = [
        (r.doc_id, r.n_words, r.n_removed, tuple(blank_words(r.text)))
        for r in deduped_df.collect()
    ]
    assert Counter(actual) == Counter(brute_force(records, window))


def test_preserves_whitespace_in_remaining_text(spark):
    texts = ["a b c", " X\ta  b\nc \nY\n\nZ a b c ", "a b c", "A b c\n", None]
    assert sorted(
        rows(remove_repeated_passages(documents(spark, texts), window=3))
    ) == [
        (0, "a b c", 3, 0, ()),
        (1, " X\tY\n\nZ ", 9, 6, ((1, 4), (6, 9))),
        (2, "", 3, 3, ((0, 3),)),
        (3, "A b c\n", 3, 0, ()),
        (4, None, 0, 0, ()),
    ]


def test_scans_input_once_across_all_passes(spark, tiny_dir):
    docs_df = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    assert get_executed_plan(remove_repeated_passages(docs_df)).count("FileScan") == 1


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs_df = with_extra_columns(
        documents(spark, ["a b", "a b"]), "id", "block", "n_words"
    )
    deduped_df = remove_repeated_passages(docs_df, window=2)
    assert preserves_extra_columns(deduped_df, "id", "block")
    assert sorted(rows(deduped_df.select("n_words", "n_removed"))) == [(2, 0), (2, 2)]
    assert rows(remove_repeated_passages(documents(spark, []))) == []


def test_rejects_period_larger_than_window(spark):
    with pytest.raises(ValueError, match="period"):
        remove_repeated_passages(documents(spark, []), window=5, period=6)


def test_preserves_columns_of_any_type(spark):
    docs_df = documents(spark, ["a", None]).selectExpr(
        "*",
        "timestamp_seconds(doc_id) AS at",
        "array(named_struct('at', timestamp_seconds(1), 'n', 1.50)) AS nested",
        "NULL AS nothing",
        "1 AS twice",
        "2 AS twice",
    )
    actual = [
        row[: len(docs_df.columns)]
        for row in remove_repeated_passages(docs_df).collect()
    ]
    assert sorted(actual) == sorted(map(tuple, docs_df.collect()))


def test_heavily_duplicated_row_does_not_skew_tasks(spark):
    docs_df = spark.range(24_000).selectExpr(
        "least(id, 1) AS doc_id", "'a b c' AS text"
    )
    with stages_run(spark) as stages:
        actual = collect_multiset(
            remove_repeated_passages(docs_df, window=2).select("doc_id", "n_removed")
        )
    assert actual == {(0, 0): 1, (1, 3): 23_999}
    assert max_task_shuffle_records(spark, stages) < 4000
