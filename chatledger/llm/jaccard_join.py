"""Cluster near-duplicate documents with an exact Jaccard similarity join on word shingles.

Identical texts are deduplicated into one *node*. PartEnum signatures generate candidates with no
false negatives, and `set_links` compares only nodes that share a signature. The output is the
connected components, so a cluster of near-duplicates is never expanded into all of its pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatledger.llm.arrays import counts_to_offsets, to_list_array
from chatledger.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    SharedHashQuery,
    estimate_row_bytes,
)
from chatledger.llm.columns import fingerprint, restore_columns, stash_columns
from chatledger.llm.partenum import ShingleSets, Signatures
from chatledger.llm.set_links import find_links
from chatledger.operators.graphs.components import (
    find_component_roots,
    replace_with_parent,
)
from chatledger.operators.lookups import Lookup
from chatledger.operators.skew import HotKeys
from chatledger.runtime.scratch import Scratch, materialize

_NODE_SCHEMA = """
    fingerprint binary, node bigint, size bigint, oddity double,
    signatures array<bigint>, shingles array<bigint>
"""


def find_jaccard_components(
    docs_df: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id`` (the minimum id in its component).

    Each text becomes a set of ``shingle_words``-word shingles, split on ASCII whitespace with A-Z
    lowercased; a shorter text is a single shingle. Shingles are compared by 64-bit hash. Two texts
    are connected if their Jaccard similarity is at least ``percent`` percent.

    A null, empty or blank text has no shingles and forms its own component; long texts are not
    truncated. Duplicate rows get the same result. Different texts with the same minimum id are
    treated as connected. Rows with a null id are excluded from matching and get null results.
    Empty input produces empty output.
    """
    if not (0 < percent <= 100 and shingle_words > 0):
        raise ValueError(
            "percent must lie between 1 and 100, and shingle_words be positive"
        )
    texts_df = docs_df.select(F.col(id_column).cast("bigint"), text_column).toDF(
        "id", "text"
    )
    texts_df = texts_df.withColumn(
        "fingerprint", F.when(F.isnotnull("id"), fingerprint("text"))
    )
    with Scratch(docs_df.sparkSession) as scratch:
        sized_df = texts_df.select(
            "id", "fingerprint", estimate_row_bytes().alias("bytes")
        )
        fingerprints_df, total_bytes = scratch.save_measured(sized_df, F.sum("bytes"))
        deduplicated_df = _drop_exact_duplicates(texts_df, fingerprints_df, scratch)
        blocks = Blocks.deal(deduplicated_df, ["fingerprint"], total_bytes, block_bytes)
        nodes_df = scratch.save(_compute_signatures(blocks, shingle_words, percent))
        edges_df = find_links(
            nodes_df.filter(F.size("signatures") > 0), percent, scratch
        )
        root_lookup = Lookup.of_size(
            *find_component_roots(edges_df, scratch), nodes_df, ["node"]
        )
        labelled_df = replace_with_parent(
            nodes_df.select("fingerprint", "node", "size"), "node", root_lookup
        )
        joined_df = HotKeys.measure(fingerprints_df, "fingerprint").join(
            fingerprints_df, labelled_df, "fingerprint", "left"
        )
        component_id = F.when(F.col("size") > 0, F.col("node")).otherwise(F.col("id"))
        result_df = joined_df.select("id", "size", component_id)
        return materialize(result_df.toDF(id_column, "n_shingles", "component_id"))


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the lowest-id document in each `find_jaccard_components` cluster, preserving the schema.

    Rows with a null id or no words are kept. Rows that share an id are kept or dropped together.
    """
    components_df = find_jaccard_components(
        docs_df, shingle_words, percent, id_column, text_column
    )
    duplicate_ids_df = components_df.filter(
        F.col(id_column) > F.col("component_id")
    ).select(id_column)
    stashed_df = stash_columns(docs_df, id=F.col(id_column).cast("bigint"))
    return restore_columns(
        Lookup.prepare(duplicate_ids_df, stashed_df, ["id"]).join(
            stashed_df, "id", "left_anti"
        ),
        docs_df,
    )


def _drop_exact_duplicates(
    texts_df: DataFrame, fingerprints_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Keep only the rows with the minimum id for each distinct text."""
    counts_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("id").alias("least"), F.count("id").alias("n")
    )
    duplicates_df = counts_df.filter(F.col("n") > 1).drop("n")
    lookup = Lookup.prepare(duplicates_df, fingerprints_df, ["fingerprint"], scratch)
    joined_df = lookup.join(texts_df, "fingerprint", "left")
    canonical_df = joined_df.filter(F.col("id") == F.coalesce("least", "id")).drop(
        "least"
    )
    # Identical rows are deduplicated within their block, so only hot keys need an extra shuffle.
    return (
        canonical_df.distinct()
        if HotKeys.measure(fingerprints_df.dropna(), "id")
        else canonical_df
    )


def _compute_signatures(blocks: Blocks, shingle_words: int, percent: int) -> DataFrame:
    """Compute each text's shingle count and, if it may match, its candidate signatures and shingles."""

    def compute_block_signatures(
        block: pa.Table,
    ) -> tuple[pa.Table, ShingleSets, Signatures, SharedHashQuery]:
        block = block.take(
            np.unique(block["fingerprint"].to_numpy(), return_index=True)[1]
        )
        shingle_sets = ShingleSets.of(block["text"], shingle_words)
        signatures = Signatures(shingle_sets, percent)
        return (
            block,
            shingle_sets,
            signatures,
            SharedHashQuery(signatures.hashes, signatures.owners),
        )

    def build_nodes(block: pa.Table, matched_indices: np.ndarray) -> pa.Table:
        block, shingle_sets, signatures, query = compute_block_signatures(block)
        is_shared = query.resolve(matched_indices)
        is_candidate = signatures.promising(is_shared)
        owners = signatures.owners[is_candidate]
        hashes = signatures.hashes[is_candidate][np.argsort(owners, kind="stable")]
        counts = np.bincount(owners, minlength=len(block))
        shingles = shingle_sets.hashes[np.repeat(counts > 0, shingle_sets.sizes)].view(
            np.int64
        )
        return pa.table(
            {
                "fingerprint": block["fingerprint"],
                "node": block["id"],
                "size": shingle_sets.sizes,
                "oddity": signatures.oddities(is_shared),
                "signatures": to_list_array(
                    counts_to_offsets(counts), hashes.view(np.int64)
                ),
                "shingles": to_list_array(
                    counts_to_offsets(shingle_sets.sizes * (counts > 0)), shingles
                ),
            }
        )

    replies_df = blocks.ask(
        lambda block: compute_block_signatures(block)[-1], SharedHashQuery.answer
    )
    return blocks.apply(build_nodes, _NODE_SCHEMA, replies_df)
