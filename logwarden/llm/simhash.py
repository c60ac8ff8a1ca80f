"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints.

When two fingerprints within distance ``k`` are split into ``k // 2 + 1`` segments, at least one
segment differs in at most one bit. Each segment is therefore indexed once per bit, with that bit
as a wildcard, and an equi-join on these variants finds all candidates (Zhang et al., "HmSearch",
2013).

Three techniques handle skew from arbitrarily large groups. Exact duplicates share a fingerprint,
which is searched only once. The join runs on distinct segment values, so each join key has one row
per side. The fingerprints for each pair of values are compared in tiles of bounded size, which
emit a spanning forest instead of every near-duplicate pair.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logwarden.llm.rows import (
    annotate,
    limit_arrow_batch_size,
    document_key,
    sanitize_text,
    temp_column_name,
)
from logwarden.operators import bloom
from logwarden.operators.components import connected_components
from logwarden.operators.frames import (
    materialize,
    materialize_and_measure,
    ensure_rereadable,
)
from logwarden.operators.skew import skew_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_EDGE_BATCH_SIZE = 1 << 20
_EDGE_SCHEMA = "node bigint, parent bigint"

_Edges = tuple[np.ndarray, np.ndarray]


def compute_fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash from the bits set in over half of the shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.encode().lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(words[offset:] for offset in range(width)), strict=False)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Fingerprints within ``max_distance`` bits are connected. ``component_id`` is the smallest id in
    the connected component, or null if all its ids are null. Texts with no words, including nulls,
    are clustered like any other. Duplicate input rows each produce an output row.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    component_ids = materialize(
        members.groupBy("root").agg(F.min("doc.id").alias("component_id"))
    )
    clustered = skew_join(members, component_ids, ["root"], spread_by=["doc"])
    return clustered.select(
        F.col("doc.id").alias("doc_id"), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per cluster, choosing the smallest id (nulls last).

    A Bloom filter lets rows in singleton clusters skip the shuffle. The remaining rows are
    shuffled once.
    """
    docs = ensure_rereadable(docs)
    join_key = temp_column_name()
    members = _assign_components(docs, shingle_words, max_distance)
    representatives = members.groupBy("root").agg(
        F.min("doc").alias("doc"), F.count("*").alias("size")
    )
    singletons = representatives.filter(F.col("size") == 1).hint("merge")
    duplicates = members.select("doc").distinct().join(singletons, "doc", "left_anti")
    duplicate_ids = materialize(duplicates.select(F.col("doc.id").alias("doc_id")))
    candidates, unique = bloom.split(docs, "doc_id", duplicate_ids)

    # Cast the key to string so its type matches on both sides and the join reuses the dedup shuffle.
    deduplicated = candidates.withColumn(
        join_key, document_key().cast("string")
    ).dropDuplicates([join_key])
    representative_keys = representatives.select(
        F.col("doc").cast("string").alias(join_key)
    ).hint("merge")
    return unique.union(
        deduplicated.join(representative_keys, join_key, "left_semi").drop(join_key)
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's document key, fingerprint, and its component's ``root`` fingerprint."""
    hashed = annotate(
        docs.select(document_key().alias("doc"), "text"),
        lambda text: (compute_fingerprint(text, shingle_words),),
        "fingerprint bigint",
        sanitize_text(),
    )
    fingerprints = materialize(hashed.drop("text"))
    components = connected_components(find_spanning_edges(fingerprints, max_distance))
    components = materialize(components.withColumnRenamed("node", "fingerprint"))
    joined = skew_join(
        fingerprints, components, ["fingerprint"], "left", spread_by=["doc"]
    )
    root = F.coalesce("component", "fingerprint").alias("root")
    return materialize(joined.select("doc", "fingerprint", root))


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE, tile_side: int = 512
) -> DataFrame:
    """Return ``fingerprint`` edges that preserve the near-duplicate graph's connected components.

    Each task compares about ``tile_side`` by ``tile_side`` fingerprints at a time.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}")
    segments = _split_into_segments(
        fingerprints.select("fingerprint").distinct(), max_distance // 2 + 1
    )
    groups = materialize(
        segments.groupBy("mask", "value").agg(
            F.count("*").alias("size"),
            F.ceil(F.count("*") / tile_side).cast("int").alias("blocks"),
            F.bit_and("fingerprint").alias("always"),
            F.bit_or("fingerprint").alias("ever"),
        )
    )
    tiles = _build_tiles(
        _find_candidate_group_pairs(groups, max_distance),
        _partition_into_blocks(segments, groups),
    )

    def verify_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[_Edges]:
        for batch in batches:
            for tile in zip(*batch.columns, strict=True):
                left, right = (side.values.to_numpy() for side in tile)
                distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                left_idx, right_idx = np.nonzero(distances <= max_distance)
                yield left[left_idx], right[right_idx]

    def read_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[_Edges]:
        for batch in batches:
            yield batch["node"].to_numpy(), batch["parent"].to_numpy()

    limit_arrow_batch_size(tiles)
    verified = tiles.mapInArrow(
        lambda batches: _contract_edges(verify_candidates(batches)), _EDGE_SCHEMA
    )
    edges, stats = materialize_and_measure(verified, count=F.count("*"))
    # Forests from different tiles overlap. Merge as many as fit in a task to save global iterations.
    coalesced = edges.coalesce(max(1, math.ceil(stats["count"] / _EDGE_BATCH_SIZE)))
    return coalesced.mapInArrow(
        lambda batches: _contract_edges(read_edges(batches)), _EDGE_SCHEMA
    )


def _split_into_segments(fingerprints: DataFrame, n_segments: int) -> DataFrame:
    """Explode each fingerprint into one row per segment, with its ``mask`` and masked ``value``."""
    boundaries = [_BITS * i // n_segments for i in range(n_segments + 1)]
    masks = np.array(
        [(1 << high) - (1 << low) for low, high in pairwise(boundaries)], np.uint64
    )
    mask_array = F.array(
        *(F.lit(mask).cast("bigint") for mask in masks.view(np.int64).tolist())
    )
    exploded = fingerprints.withColumn("mask", F.explode(mask_array))
    return exploded.withColumn("value", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _find_candidate_group_pairs(groups: DataFrame, max_distance: int) -> DataFrame:
    """Find pairs of segment values, equal or one bit apart, whose groups may hold near duplicates.

    Bits set in every fingerprint of one group and in none of the other give a lower bound on the
    Hamming distance, which prunes most false positives during the join.
    """
    bits = F.array(*(F.shiftleft(F.lit(1).cast("bigint"), i) for i in range(_BITS)))
    variants = (
        groups.withColumn("wildcard", F.explode(bits))
        .filter(F.col("wildcard").bitwiseAND(F.col("mask")) != 0)
        .withColumn("variant", F.col("value").bitwiseOR(F.col("wildcard")))
    )
    is_bit_set = F.col("value") == F.col("variant")
    bit_unset = variants.filter(~is_bit_set).select(
        "variant", "wildcard", "always", "ever", "blocks"
    )
    bit_set = variants.filter(is_bit_set).select(
        "variant",
        "wildcard",
        "mask",
        *(F.col(name).alias(f"other_{name}") for name in ("always", "ever", "blocks")),
    )
    distance_lower_bound = F.expr(
        "bit_count((always & ~other_ever) | (other_always & ~ever))"
    )
    one_bit_pairs = (
        bit_unset.join(bit_set, ["variant", "wildcard"])
        .filter(distance_lower_bound <= max_distance)
        .selectExpr("mask", "variant ^ wildcard", "blocks", "variant", "other_blocks")
    )
    self_pairs = groups.filter(F.col("size") > 1).selectExpr(
        "mask", "value", "blocks", "value AS other_value", "blocks AS other_blocks"
    )
    return self_pairs.union(one_bit_pairs)


def _partition_into_blocks(segments: DataFrame, groups: DataFrame) -> DataFrame:
    """Hash-partition the fingerprints of each segment value into that group's number of blocks."""
    large_groups = groups.filter(F.col("blocks") > 1).select("mask", "value", "blocks")
    joined = skew_join(
        segments, large_groups, ["mask", "value"], "left", spread_by=["fingerprint"]
    )
    block_id = F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1))).cast(
        "int"
    )
    return joined.groupBy("mask", "value", block_id.alias("block")).agg(
        F.collect_list("fingerprint").alias("members")
    )


def _build_tiles(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Build all block pairs (tiles) for each candidate pair of segment values.

    The sides are exploded one at a time with a shuffle in between, so even the tiles for a single
    pair of values are distributed across many tasks.
    """
    join_keys = ["mask", "value", "block"]
    left = pairs.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    start_block = F.when(
        F.col("value") == F.col("other_value"), F.col("block")
    ).otherwise(0)
    block_pairs = left.join(blocks, join_keys).select(
        "mask",
        F.col("other_value").alias("value"),
        F.explode(F.sequence(start_block, F.col("other_blocks") - 1)).alias("block"),
        F.col("members").alias("others"),
    )
    return block_pairs.join(blocks, join_keys).select("others", "members")


def _contract_edges(edge_batches: Iterable[_Edges]) -> Iterator[pa.RecordBatch]:
    """Reduce a stream of edges to spanning forests, buffering a bounded number of edges."""
    buffer, n_edges = [], 0
    for edges in edge_batches:
        if len(edges[0]):
            buffer.append(np.stack(edges))
            n_edges += len(edges[0])
        if n_edges >= _EDGE_BATCH_SIZE:
            yield _build_spanning_forest(np.hstack(buffer))
            buffer, n_edges = [], 0
    if buffer:
        yield _build_spanning_forest(np.hstack(buffer))


def _build_spanning_forest(edges: np.ndarray) -> pa.RecordBatch:
    """Map each non-root node in a ``(2, n)`` edge array to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = nodes[roots] != nodes
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )
