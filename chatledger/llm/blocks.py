"""Corpus-wide lookups of text hashes that shuffle only a few bytes per hash.

Texts are hash-partitioned once into *blocks* of bounded size. Each block deduplicates its hashes
and packs them into one request per *bucket*, a range of hash values. A bucket receives requests
from all blocks and responds with one bit per hash; requests with no matches get no response. The
block then recomputes its hashes, which is cheaper than storing them, and identifies the matches
by index.

A large corpus has more buckets than a block has hashes, which produces many tiny messages. They
are therefore serialized and deserialized as whole arrays, never individually.

This limits skew: a hash found in a third of all texts is sent once per block, not once per text.
Every step is a deterministic function of the block contents, so failed tasks are safe to retry.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import ceil
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatledger.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    unpack_binary_array,
    concat_ranges,
    run_start_mask,
    hashes_to_buckets,
)
from chatledger.llm.workers import ship_package
from chatledger.runtime.session import get_shuffle_partitions

# Worker memory usage is about twenty times the block size.
BLOCK_BYTES = 6 << 20

# Blocks shrink so that every shuffle partition gets one, down to this fraction of the target size.
_MIN_BLOCK_FRACTION = 1 / 32
_ROW_OVERHEAD_BYTES = 64
_BLOCKS_PER_BUCKET = 2

_REQUEST_SCHEMA = "block int, bucket int, first int, records binary"
_RESPONSE_SCHEMA = "block int, first int, bits binary"


class HashQuery(Protocol):
    """A block's request payload: sorted, distinct ``hashes`` and one record per hash."""

    hashes: np.ndarray
    records: np.ndarray


class SharedHashQuery:
    """Check whether each hash also occurs under a different owner.

    Buckets compare only 32 bits beyond those used for bucketing, so roughly one hash in several
    thousand may be a false positive. There are no false negatives.
    """

    def __init__(self, hashes: np.ndarray, owners: np.ndarray):
        self._order = np.argsort(hashes)
        hashes = hashes[self._order]
        self._owners = owners[self._order]
        self._heads = run_start_mask(hashes)
        self.hashes = hashes[self._heads]
        self.records = self.hashes.astype("<u4")

    @staticmethod
    def answer(payload: bytes) -> np.ndarray:
        """Return a mask of the records that occur more than once in a bucket."""
        records = np.frombuffer(payload, "<u4").astype(np.uint64)
        # Sorting values packed with their index is several times faster than argsort.
        sorted_records = np.sort(
            records << 32 | np.arange(len(records), dtype=np.uint64)
        )
        duplicate_indices = np.flatnonzero(~run_start_mask(sorted_records >> 32))
        is_shared = np.zeros(len(records), bool)
        is_shared[
            sorted_records[np.append(duplicate_indices - 1, duplicate_indices)].astype(
                np.uint32
            )
        ] = True
        return is_shared

    def resolve(self, matched_indices: np.ndarray) -> np.ndarray:
        """Combine bucket responses with block-local matches into a mask over the input hashes."""
        inverse = np.cumsum(self._heads) - 1
        is_shared = _indices_to_mask(matched_indices, len(self.hashes))
        is_shared[inverse[run_start_mask(self._owners) & ~self._heads]] = True
        return _restore_order(is_shared[inverse], self._order)


class EarlierOwnerQuery:
    """Check whether each key also has a lower owner id. Keys are hash pairs (over 96 bits used)."""

    _RECORD = np.dtype([("hash", "<u4"), ("check", "<u8"), ("owner", "<i8")])

    def __init__(
        self, hashes: np.ndarray, check_hashes: np.ndarray, owners: np.ndarray
    ):
        self._distinct, key_indices, min_owners = _min_owner_per_key(
            hashes, check_hashes, owners
        )
        self._is_later = owners > min_owners[self._distinct]
        self.hashes = hashes[key_indices]
        self.records = np.rec.fromarrays(
            [self.hashes, check_hashes[key_indices], min_owners], dtype=self._RECORD
        )

    @classmethod
    def answer(cls, payload: bytes) -> np.ndarray:
        """Return a mask of the records in a bucket whose key also occurs with a lower owner id."""
        records = np.frombuffer(payload, cls._RECORD)
        inverse, _, min_owners = _min_owner_per_key(
            records["check"], records["hash"], records["owner"]
        )
        return records["owner"] > min_owners[inverse]

    def resolve(self, matched_indices: np.ndarray) -> np.ndarray:
        """Combine bucket responses with block-local matches into a mask over the input keys."""
        return (
            _indices_to_mask(matched_indices, len(self.hashes))[self._distinct]
            | self._is_later
        )


@dataclass(frozen=True)
class Blocks:
    """Rows with a ``text`` column, each assigned a ``block`` id.

    All passes over the blocks that feed one result reuse a single shuffle of the rows.
    """

    rows: DataFrame
    buckets: int
    partitions: int

    @classmethod
    def deal(
        cls,
        df: DataFrame,
        key_columns: list[str],
        total_bytes: int | None,
        block_bytes: int,
    ) -> "Blocks":
        """Hash-partition rows into blocks of up to about ``block_bytes``.

        ``total_bytes`` is the sum of `estimate_row_bytes`. Avoid heavily skewed ``key_columns``.
        """
        ship_package(df.sparkSession)
        required_blocks = (total_bytes or 1) / block_bytes
        num_partitions = min(
            get_shuffle_partitions(df.sparkSession),
            ceil(required_blocks / _MIN_BLOCK_FRACTION),
        )
        blocks_per_partition = ceil(required_blocks / num_partitions)
        block_id = F.pmod(
            F.xxhash64(*key_columns), F.lit(blocks_per_partition * num_partitions)
        ).cast("int")
        num_buckets = ceil(blocks_per_partition / _BLOCKS_PER_BUCKET) * num_partitions
        return cls(df.withColumn("block", block_id), num_buckets, num_partitions)

    def apply(
        self,
        func: Callable[..., pa.Table],
        schema: StructType | str,
        *replies: DataFrame,
    ) -> DataFrame:
        """Call ``func(block, *matched_indices)`` on each block, with one index array per reply."""
        grouped_blocks = self._grouped(self.rows, "block")
        if not replies:
            return grouped_blocks.applyInArrow(lambda block: func(block), schema)
        reply_ids = range(len(replies))
        tagged_replies = (
            replies[reply_id].withColumn("reply", F.lit(reply_id))
            for reply_id in reply_ids
        )

        def apply_with_replies(block: pa.Table, block_replies: pa.Table) -> pa.Table:
            reply_tables = (
                block_replies.filter(pc.field("reply") == reply_id)
                for reply_id in reply_ids
            )
            return func(block, *map(_get_matched_indices, reply_tables))

        grouped_replies = self._grouped(
            reduce(DataFrame.union, tagged_replies), "block"
        )
        return grouped_blocks.cogroup(grouped_replies).applyInArrow(
            apply_with_replies, schema
        )

    def ask(
        self,
        build_query: Callable[..., HashQuery],
        match_records: Callable[[bytes], np.ndarray],
        *replies: DataFrame,
    ) -> DataFrame:
        """Return bucket responses to ``build_query(block, *matched_indices)`` for a later pass."""
        num_buckets = self.buckets

        def build_block_requests(
            block: pa.Table, *matched_indices: np.ndarray
        ) -> pa.Table:
            return _build_requests(
                block["block"][0], build_query(block, *matched_indices), num_buckets
            )

        grouped_requests = self._grouped(
            self.apply(build_block_requests, _REQUEST_SCHEMA, *replies), "bucket"
        )
        return grouped_requests.applyInArrow(
            lambda requests: _build_responses(requests, match_records), _RESPONSE_SCHEMA
        )

    def _grouped(self, df: DataFrame, id_column: str) -> GroupedData:
        # Assigning ids round-robin balances the partitions better than hashing them.
        return df.repartitionById(self.partitions, F.col(id_column)).groupBy(id_column)


def estimate_row_bytes() -> Column:
    """Estimate a row's size in a block as its ``text`` bytes plus a fixed overhead."""
    return F.zeroifnull(F.octet_length("text")).cast("bigint") + _ROW_OVERHEAD_BYTES


def _build_requests(
    block_id: pa.Scalar, query: HashQuery, num_buckets: int
) -> pa.Table:
    """Build one request per bucket; ``first`` is the index of its first record in the query."""
    bucket_ids = hashes_to_buckets(query.hashes, num_buckets)
    records = query.records
    starts = np.flatnonzero(run_start_mask(bucket_ids))
    offsets = np.append(starts, len(records)) * records.itemsize
    return pa.table(
        {
            "block": pa.repeat(block_id, len(starts)),
            "bucket": pa.array(bucket_ids[starts], pa.int32()),
            "first": pa.array(starts, pa.int32()),
            "records": to_binary_array(offsets, records.tobytes()),
        }
    )


def _build_responses(
    requests: pa.Table, match_records: Callable[[bytes], np.ndarray]
) -> pa.Table:
    """Build a bitmap with one bit per record for each request that has at least one match."""
    offsets, payload = unpack_binary_array(requests["records"])
    is_match = match_records(payload)
    offsets //= len(payload) // len(is_match)
    counts = np.diff(offsets)
    has_match = np.logical_or.reduceat(is_match, offsets[:-1])
    byte_offsets = counts_to_offsets((counts[has_match] + 7) // 8)
    bits = np.zeros(8 * byte_offsets[-1], bool)
    bits[concat_ranges(8 * byte_offsets[:-1], counts[has_match])] = is_match[
        np.repeat(has_match, counts)
    ]
    response_keys = requests.select(["block", "first"]).filter(has_match)
    return response_keys.append_column(
        "bits", to_binary_array(byte_offsets, np.packbits(bits))
    )


def _get_matched_indices(replies: pa.Table) -> np.ndarray:
    """Decode response bitmaps into the indices of the matched records in a block's query."""
    offsets, bits = unpack_binary_array(replies["bits"])
    indices = concat_ranges(replies["first"].to_numpy(), 8 * np.diff(offsets))
    return indices[np.unpackbits(np.frombuffer(bits, np.uint8)).view(bool)]


def _min_owner_per_key(
    hashes: np.ndarray, check_hashes: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return inverse indices, plus an input index and the minimum owner per sorted distinct key."""
    order = np.argsort(hashes)
    is_run_start = run_start_mask(hashes[order])
    if np.any(run_start_mask(check_hashes[order]) & ~is_run_start):
        # The slower sort on both hashes is only needed when distinct keys collide on the first.
        order = np.lexsort((check_hashes, hashes))
        is_run_start = run_start_mask(hashes[order], check_hashes[order])
    min_owners = np.minimum.reduceat(owners[order], np.flatnonzero(is_run_start))
    return (
        _restore_order(np.cumsum(is_run_start) - 1, order),
        order[is_run_start],
        min_owners,
    )


def _indices_to_mask(indices: np.ndarray, size: int) -> np.ndarray:
    mask = np.zeros(size, bool)
    mask[indices] = True
    return mask


def _restore_order(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    restored = np.empty_like(values)
    restored[order] = values
    return restored
