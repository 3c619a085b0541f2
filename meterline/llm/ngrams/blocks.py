"""Integer tables serialized as compressed blocks for Spark shuffles and storage.

Within a task, a table is a columnar int64 array of shape ``(num_columns, num_rows)``. In a
DataFrame, it is stored as rows of ``part`` (the table name), ``shard`` and ``block``.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from meterline.session import session_defaults

BLOCK_SCHEMA = "part string, shard int, block binary"

_ARROW_SCHEMA = pa.schema(
    [("part", pa.string()), ("shard", pa.int32()), ("block", pa.binary())]
)
_BLOCK_ROWS = 2**17
_CHUNK_ROWS = 2**20
_MERGE_ROWS = 2**21
# At this load factor, about one in nine distinct rows has a slot collision.
_SLOTS_PER_ROW = 4
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
# Minimum size at which a byte plane is worth entropy coding separately.
_OWN_CODE_BYTES = 512
# Shuffle files are safe to delete once the resulting table has been written.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Block = tuple[str, int, np.ndarray]


def encode_block(table: np.ndarray) -> bytes:
    """Compress a table as zigzag varints, delta-encoding any sorted columns.

    Each column is split into byte planes: the first byte of every varint, then the second, and so
    on. Each plane has its own distribution, which Zstandard compresses close to its entropy.
    """
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    sorted_flags = (table[:, 1:] >= table[:, :-1]).all(axis=1)
    chunks = [
        compressor.compress(
            np.array(table.shape, "<u4").tobytes() + sorted_flags.tobytes()
        )
    ]
    for column, is_sorted in zip(table, sorted_flags):
        signed = np.diff(column, prepend=0) if is_sorted else column
        remaining = (signed << 1 ^ signed >> 63).view(np.uint64)
        while len(remaining):
            has_more = remaining > 127
            chunks.append(
                compressor.compress(
                    remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
                )
            )
            if len(remaining) >= _OWN_CODE_BYTES:
                chunks.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
            remaining = remaining.compress(has_more) >> 7
    return b"".join([*chunks, compressor.flush()])


def decode_block(block: bytes) -> np.ndarray:
    data = np.frombuffer(
        zstandard.ZstdDecompressor().decompressobj().decompress(block), np.uint8
    )
    width, num_rows = data[:8].view("<u4").tolist()
    table = np.empty((width, num_rows), np.int64)
    offset = 8 + width
    for column, is_sorted in zip(table, data[8:offset]):
        plane = data[offset : (offset := offset + num_rows)]
        column[:], signs = plane >> 1 & 63, (plane & 1).view(np.int8)
        pending, shift = np.flatnonzero(plane > 127), 6
        while len(pending):
            plane = data[offset : (offset := offset + len(pending))]
            np.add.at(column, pending, (plane & 127).astype(np.int64) << shift)
            pending = pending.compress(plane > 127)
            shift = shift + 7
        if signs.any():
            column ^= -signs
        if is_sorted:
            np.cumsum(column, out=column)
    return table


def deal(part: str, table: np.ndarray, shard_ids: np.ndarray | int) -> pa.RecordBatch:
    """Partition a table by shard into encoded blocks, preserving row order within each shard."""
    num_rows = table.shape[1]
    shard_ids = np.broadcast_to(shard_ids, num_rows)
    shard_ids = shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0)))
    if (shard_ids[1:] < shard_ids[:-1]).any():
        sort_order = np.argsort(shard_ids, kind="stable")
        table, shard_ids = table.take(sort_order, axis=1), shard_ids.take(sort_order)
    starts = sorted(
        {*_find_group_starts(shard_ids[None]), *range(0, num_rows, _BLOCK_ROWS)}
    )
    blocks = [
        encode_block(table[:, start:end])
        for start, end in pairwise([*starts, num_rows])
    ]
    return pa.record_batch(
        [[part] * len(starts), shard_ids[starts].tolist(), blocks], schema=_ARROW_SCHEMA
    )


def iter_decoded_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Lazily decode each block, yielding ``(part, shard, table)``."""
    for batch in batches:
        for part, shard, block in zip(batch["part"], batch["shard"], batch["block"]):
            yield part.as_py(), shard.as_py(), decode_block(block.as_py())


def chunk_blocks(
    blocks: Iterable[Block], size: int = _CHUNK_ROWS
) -> Iterator[list[Block]]:
    """Group blocks into chunks of about ``size`` rows, by default as many as a task partitions at once."""
    chunk, num_rows = [], 0
    for block in blocks:
        chunk.append(block)
        num_rows += block[2].shape[1]
        if num_rows >= size:
            yield chunk
            chunk, num_rows = [], 0
    if chunk:
        yield chunk


def concat_by_part(blocks: Iterable[Block]) -> dict[str, np.ndarray]:
    """Concatenate decoded blocks into one table per part."""
    tables_by_part = defaultdict(list)
    for part, _, table in blocks:
        tables_by_part[part].append(table)
    return {
        part: np.concatenate(tables_by_part.pop(part), axis=1)
        for part in list(tables_by_part)
    }


def hash_rows(columns: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash per row for use within a task. Rows with equal hashes are treated as equal.

    This must differ from the hash in ``hash_to_buckets``, whose leading bits are shared by all
    words in a shard.
    """
    hashes = columns[0].view(np.uint64) * _GOLDEN_RATIO
    for column in columns[1:]:
        hashes ^= hashes >> 32
        hashes += column.view(np.uint64)
        hashes *= _GOLDEN_RATIO
    return hashes


def hash_to_buckets(values: np.ndarray, count: np.ndarray | int) -> np.ndarray:
    """Deterministically hash each value to a uniformly distributed bucket in ``[0, count)``."""
    hashes = values.view(np.uint64) + _GOLDEN_RATIO
    for shift, multiplier in _SPLITMIX_STEPS:
        hashes ^= hashes >> shift
        hashes *= np.uint64(multiplier)
    return (hashes >> 32).view(np.int64) * count >> 32


class RowIndex:
    """Hash index over a table of unique rows.

    Most lookups hit a slot array addressed by the leading bits of the hash. Only collisions fall
    back to pandas, which incurs a cache miss on every key once its table outgrows the CPU cache.
    """

    def __init__(self, columns: np.ndarray):
        hashes = hash_rows(columns)
        self._slots, slot_owners = _build_hash_table(hashes)
        collisions = np.flatnonzero(slot_owners != np.arange(len(hashes)))
        self._others = pd.Index(hashes[collisions])
        # Append sentinels so that index -1 represents a missing row.
        self._keys = np.append(hashes, np.uint64(0))
        self._displaced = np.append(collisions, -1)

    def places(self, columns: np.ndarray) -> np.ndarray:
        """Return the index of each row in the table, or -1 if it is missing."""
        hashes = hash_rows(columns)
        indices = self._slots.take(_keys_to_slots(hashes, len(self._slots))).astype(
            np.int64
        )
        collisions = np.flatnonzero(
            (self._keys.take(indices) != hashes) & (indices >= 0)
        )
        indices[collisions] = self._displaced.take(
            self._others.get_indexer(hashes[collisions])
        )
        return indices


def _keys_to_slots(keys: np.ndarray, num_slots: int) -> np.ndarray:
    scaled = keys >> 32
    scaled *= num_slots
    scaled >>= 32
    return scaled.view(np.int64)


def _build_hash_table(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row that owns each slot (-1 if empty) and the owner of each row's slot.

    On a collision, any one of the colliding rows owns the slot.
    """
    slots = np.full(_SLOTS_PER_ROW * len(keys) + 1, -1, np.int32)
    row_slots = _keys_to_slots(keys, len(slots))
    slots[row_slots] = np.arange(len(keys), dtype=np.int32)
    return slots, slots.take(row_slots).astype(np.int64)


def factorize_rows(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's group ID and one representative row per group, in table order."""
    hashes = hash_rows(columns)
    representatives = _build_hash_table(hashes)[1]
    collisions = np.flatnonzero(hashes.take(representatives) != hashes)
    overflow_group_ids, overflow_hashes = pd.factorize(hashes[collisions])
    overflow_representatives = np.empty(len(overflow_hashes), np.int64)
    overflow_representatives[overflow_group_ids] = collisions
    representatives[collisions] = overflow_representatives[overflow_group_ids]
    is_representative = representatives == np.arange(len(hashes))
    return (np.cumsum(is_representative) - 1).take(representatives), columns.compress(
        is_representative, axis=1
    )


def summed(table: np.ndarray, keys: int) -> np.ndarray:
    """Group by the first ``keys`` columns and sum the remaining columns."""
    group_ids, distinct_keys = factorize_rows(table[:keys])
    sums = np.zeros((len(table) - keys, distinct_keys.shape[1]), np.int64)
    for total, column in zip(sums, table[keys:]):
        np.add.at(total, group_ids, column)
    return np.concatenate([distinct_keys, sums])


def summed_neighbours(table: np.ndarray, keys: int) -> np.ndarray:
    """Like ``summed``, but aggregate only consecutive rows with equal keys, avoiding hash lookups."""
    starts = _find_group_starts(table[:keys])
    sums = table.take(starts, axis=1)
    ends = np.append(starts, table.shape[1])[1:] - 1
    sums[keys:] = np.diff(np.cumsum(table[keys:], axis=1).take(ends, axis=1), prepend=0)
    return sums


def _find_group_starts(columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_start = np.ones(columns.shape[1], bool)
    is_start[1:] = (columns[:, 1:] != columns[:, :-1]).any(axis=0)
    return np.flatnonzero(is_start)


def sum_tables_by_key(
    tables: Iterable[np.ndarray], keys: int, width: int
) -> np.ndarray:
    """Apply ``summed`` to a stream of tables, using memory proportional to the distinct keys."""
    buffer = [np.empty((width, 0), np.int64)]
    num_rows = 0
    merge_threshold = _MERGE_ROWS
    for table in tables:
        buffer.append(table)
        num_rows += table.shape[1]
        if num_rows > merge_threshold:
            buffer = [summed(np.concatenate(buffer, axis=1), keys)]
            num_rows = buffer[0].shape[1]
            merge_threshold = max(merge_threshold, 2 * num_rows)
    buffer = np.concatenate(buffer, axis=1)
    return summed(buffer, keys)


def sort_by_column(table: np.ndarray, column: int) -> np.ndarray:
    """Sort rows by ``column``, which makes that column compress very well."""
    return table.take(np.argsort(table[column]), axis=1)


def sort_by_column_pair(table: np.ndarray, primary: int, secondary: int) -> np.ndarray:
    """Sort rows by the ``primary`` column, then by ``secondary``, whose large values are clipped and tie.

    Both sort keys are packed into one integer with the row index, since sorting values is much
    cheaper than an argsort. The secondary key gets the remaining bits, at least 21 for two million
    rows.
    """
    ranks, distinct_values = pd.factorize(table[primary], sort=True)
    index_bits = len(ranks).bit_length()
    secondary_bits = 63 - index_bits - len(distinct_values).bit_length()
    sort_keys = ranks << secondary_bits | table[secondary].clip(
        0, 2**secondary_bits - 1
    )
    sort_order = (
        np.sort(sort_keys << index_bits | np.arange(len(ranks))) & 2**index_bits - 1
    )
    return table.take(sort_order, axis=1)


def repartition_by_shard(blocks_df: DataFrame, num_shards: int) -> DataFrame:
    """Shuffle blocks so that each partition holds exactly one shard."""
    return blocks_df.repartitionById(num_shards, "shard")


def store(blocks_df: DataFrame, path: str) -> DataFrame:
    """Write blocks to a new Parquet directory partitioned by ``part``, then read them back."""
    spark = blocks_df.sparkSession
    with session_defaults(spark, SHUFFLE_CLEANUP_CONF):
        blocks_df.write.partitionBy("part").parquet(path, compression="none")
    return read_blocks(spark, path)


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.schema(BLOCK_SCHEMA).parquet(path).select("part", "shard", "block")
    )
