from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from chatledger.llm.blocks import Blocks, EarlierOwnerQuery, SharedHashQuery
from chatledger.llm.workers import ship_package
from tests.support import rows, table

HASHES_SCHEMA = "block int, owner bigint, hash bigint"


def make_hash_records(count, distinct):
    rng = np.random.default_rng(count)
    hashes = rng.integers(-(1 << 63), 1 << 63, distinct)[
        rng.permutation(count) % distinct
    ]
    return [(owner % 3, owner, value) for owner, value in enumerate(hashes.tolist())]


def make_blocks(spark, records, buckets):
    ship_package(spark)
    return Blocks(table(spark, HASHES_SCHEMA, records), buckets, partitions=2)


# With millions of buckets (as used for 100 TB of text), each message contains a single hash.
@pytest.mark.parametrize("buckets", [1, 13, 8_000_000])
def test_query_results_are_independent_of_bucket_count(spark, buckets):
    def build_queries(block):
        hashes = block["hash"].to_numpy().view(np.uint64)
        owners = block["owner"].to_numpy()
        return SharedHashQuery(hashes, owners), EarlierOwnerQuery(
            hashes, ~hashes, owners
        )

    def resolve_queries(block, *replies):
        resolved = [
            query.resolve(reply) for query, reply in zip(build_queries(block), replies)
        ]
        return pa.table([block["owner"], *resolved], ["owner", "shared", "later"])

    records = make_hash_records(400, distinct=300)
    owners_by_hash = defaultdict(list)
    for _, owner, value in records:
        owners_by_hash[value].append(owner)
    blocks = make_blocks(spark, records, buckets)
    result_df = blocks.apply(
        resolve_queries,
        "owner bigint, shared boolean, later boolean",
        blocks.ask(lambda block: build_queries(block)[0], SharedHashQuery.answer),
        blocks.ask(lambda block: build_queries(block)[1], EarlierOwnerQuery.answer),
    )
    assert sorted(rows(result_df)) == [
        (owner, len(owners_by_hash[value]) > 1, owner > owners_by_hash[value][0])
        for _, owner, value in records
    ]


def test_replies_only_to_messages_with_shared_hash(spark):
    def build_query(block):
        return SharedHashQuery(
            block["hash"].to_numpy().view(np.uint64), block["owner"].to_numpy()
        )

    records = [*make_hash_records(200, distinct=200), (0, 200, 7), (1, 201, 7)]
    replies_df = make_blocks(spark, records, 8_000_000).ask(
        build_query, SharedHashQuery.answer
    )
    assert sorted(rows(replies_df.select("block"))) == [(0,), (1,)]
