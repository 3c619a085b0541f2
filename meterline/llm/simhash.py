"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002).

Fingerprints within a Hamming distance of ``radius`` share an edge, and each connected component
is a duplicate group. The edge search is exact and has three steps:

1. Fingerprints are deduplicated, so a text with a million copies is compared once.
2. The 64 bits are split into ``radius + 2`` blocks. Near-duplicates match on at least two blocks
   (Manku, Jain and Das Sarma, 2007), so only fingerprints sharing a pair of blocks are compared.
3. Each such bucket is sorted by popcount and split into tiles, which numpy compares with XOR and
   popcount. Tile pairs whose popcounts differ by more than ``radius`` are pruned.

A task compares two tiles at a time and emits only a spanning forest of their edges, so a large
bucket is distributed across the cluster and a large group does not expand into all its pairs.
"""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    struct,
    to_json,
    xxhash64,
)

from meterline.llm.batches import apply_text_udf
from meterline.operators.components import connected_components
from meterline.operators.joins import lookup_join
from meterline.operators.ordered import running_totals
from meterline.operators.ranking import first_row_per_key
from meterline.sources.scratch import materialize

SHINGLE_WORDS = 3
RADIUS = 3
TILE_SIZE = 1024
HASH_SEED = 42

_SHINGLES_PER_CHUNK = 2**15


def fingerprint(text: bytes, shingle_size: int = SHINGLE_WORDS) -> int:
    """Compute a text's SimHash: the bitwise majority of its shingles' XXH64 hashes.

    Repeated shingles count every time. A-Z are lower-cased and words are split on ASCII whitespace.
    A text with fewer than ``shingle_size`` words is one shingle, and one with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_size, len(words)))))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little"
    )


def compute_simhash(shingle_size: int = SHINGLE_WORDS) -> Column:
    """Return the ``fingerprint`` of the ``text`` column as a signed integer."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        values = [
            fingerprint(text, shingle_size)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return apply_text_udf(fingerprint_batch, pa.int64()).alias("fingerprint")


def group_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    radius: int = RADIUS,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and two identifiers of its duplicate group.

    ``component`` is one of the group's fingerprints, and ``component_id`` is its smallest id, which
    is null only if all its ids are. Null texts and texts without words have fingerprint zero and
    are matched like any other. Duplicate rows are kept, in the same group. Empty input returns no
    rows, and other input columns are ignored.
    """
    fingerprints = materialize(docs.select("doc_id", compute_simhash(shingle_size)))
    return group_fingerprints(fingerprints, radius, tile_size)


def group_fingerprints(
    fingerprints: DataFrame, radius: int = RADIUS, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Like ``group_near_duplicates``, for a materialized table of ``doc_id`` and ``fingerprint``."""
    aggregates = (F.min("doc_id").alias("first_id"), count("*").alias("copies"))
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(*aggregates)
    )
    components = connected_components(
        find_spanning_edges(distinct_fingerprints, radius, tile_size)
    )
    members = materialize(
        distinct_fingerprints.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first_id", "coalesce(component, fingerprint) AS component"
        )
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = lookup_join(members, component_ids, ["component"]).drop(
        "first_id"
    )
    return lookup_join(
        fingerprints, component_lookup, ["fingerprint"], "left"
    ).selectExpr(
        "doc_id",
        "fingerprint",
        "coalesce(component, fingerprint) AS component",
        "coalesce(component_id, doc_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep exactly one unchanged row per duplicate group: the one with the smallest id, nulls last.

    Ties are broken by text. Texts are shuffled only if there are too many dropped ids to broadcast.
    """
    key = struct("doc_id").alias("key")
    groups = group_near_duplicates(docs, shingle_size, radius).select(
        key, "fingerprint", "component", expr("doc_id <=> component_id AS leads")
    )
    id_stats = groups.groupBy("key").agg(
        bool_or("leads").alias("leads"), count("*").alias("n")
    )
    excluded_ids = materialize(id_stats.filter("NOT leads OR n > 1"))
    keyed_docs = docs.select(key, struct("*").alias("row"))
    deduplicated = lookup_join(
        keyed_docs, excluded_ids.select("key"), ["key"], "left_anti"
    )

    # When several rows share an id, only their fingerprints identify which ones represent a group.
    shared_ids = excluded_ids.filter("leads").select("key")
    if not shared_ids.isEmpty():
        representatives = lookup_join(
            groups.filter("leads"), shared_ids, ["key"], "left_semi"
        ).distinct()
        candidates = lookup_join(keyed_docs, shared_ids, ["key"], "left_semi").select(
            "*", "row.text"
        )
        fingerprinted = candidates.select("*", compute_simhash(shingle_size))
        matched = lookup_join(fingerprinted, representatives, ["key", "fingerprint"])
        first_rows = first_row_per_key(matched, ["component"], ["text", to_json("row")])
        deduplicated = deduplicated.union(first_rows.select("key", "row"))
    return deduplicated.select("row.*")


def find_spanning_edges(
    distinct_fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return edges (a, b) that yield the same components as all pairs within ``radius`` would."""

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = [
                _spanning_forest(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
                for left, right in zip(batch["left"], batch["right"])
            ]
            edges = np.concatenate([np.empty((2, 0), np.int64), *forests], axis=1)
            yield pa.record_batch(list(edges), names=["a", "b"])

    pairs = tile_pairs(_build_tiles(distinct_fingerprints, radius, tile_size), radius)
    return pairs.mapInArrow(compare_tiles, "a long, b long").distinct()


def tile_pairs(tiles: DataFrame, radius: int) -> DataFrame:
    """Return the ``left`` and ``right`` members of each same-bucket tile pair that may have an edge.

    Tiles are paired on their popcount bounds alone, and their members are joined in afterwards.
    """
    split_tiles = tiles.filter("is_split")
    left_bounds = split_tiles.selectExpr("bucket", "tile AS left_tile", "most_bits")
    right_bounds = split_tiles.selectExpr("bucket", "tile AS right_tile", "fewest_bits")
    pairs = left_bounds.join(right_bounds, "bucket").filter(
        f"left_tile < right_tile AND fewest_bits - most_bits <= {radius}"
    )
    for side in ("left", "right"):
        members = split_tiles.select("bucket", "tile", "members").toDF(
            "bucket", f"{side}_tile", side
        )
        pairs = pairs.join(members.hint("merge"), ["bucket", f"{side}_tile"])
    self_pairs = tiles.select(
        col("members").alias("left"), col("members").alias("right")
    )
    return self_pairs.union(pairs.select("left", "right"))


def _build_tiles(
    distinct_fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Bucket the fingerprints and split every bucket with more than one of them into tiles."""
    num_blocks = radius + 2
    block_masks = [
        sum(1 << bit for bit in range(offset, 64, num_blocks))
        for offset in range(num_blocks)
    ]
    pair_masks = np.array(
        [a | b for a, b in combinations(block_masks, 2)], np.uint64
    ).view(np.int64)
    fingerprint_col = col("fingerprint")
    buckets = (
        xxhash64(lit(mask), fingerprint_col.bitwiseAND(mask))
        for mask in pair_masks.tolist()
    )
    bucketed = distinct_fingerprints.select(
        explode(array(*buckets)).alias("bucket"),
        bit_count(fingerprint_col).alias("bits"),
        fingerprint_col,
        lit(1).alias("count"),
    )
    ranked = running_totals(bucketed, ["bucket"], ["bits", "fingerprint"], ["count"])
    return materialize(
        ranked.filter("total_count > 1")
        .groupBy("bucket", expr(f"(running_count - 1) DIV {tile_size}").alias("tile"))
        .agg(
            collect_list(fingerprint_col).alias("members"),
            F.min("bits").alias("fewest_bits"),
            F.max("bits").alias("most_bits"),
            (F.max("total_count") > tile_size).alias("is_split"),
        )
    )


def _spanning_forest(left: np.ndarray, right: np.ndarray, radius: int) -> np.ndarray:
    """Compare two tiles and connect each matched fingerprint to the smallest in its component."""
    distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
    left_indices, right_indices = np.nonzero((distances <= radius) & (distances > 0))
    if not len(left_indices):
        return np.empty((2, 0), np.int64)
    nodes, node_indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    src = node_indices[left_indices]
    dst = node_indices[len(left) + right_indices]
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    has_parent = roots != np.arange(len(nodes))
    return np.stack([nodes[roots[has_parent]], nodes[has_parent]])
