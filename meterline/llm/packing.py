"""Pack ordered documents into fixed-length token sequences.

Splitting the token stream every 1,024 tokens needs no padding but breaks sentences; starting a new
sequence for each document preserves sentences but produces mostly padding. This module uses dynamic
programming to find the minimum-cost splits, where each padding token costs one and each split
inside a document incurs a penalty.

Documents are range-partitioned by the sort keys, and each task streams through one partition. Texts
are shuffled once and tokenised once.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from meterline.llm.batches import iter_slices
from meterline.llm.corpus import text_or_empty
from meterline.llm.token_ids import Encoder, default_tokenizer_file

_PIECE_INT_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "doc_tokens",
    "sequence_id",
    "offset",
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _PIECE_INT_COLUMNS), ("ids", pa.binary())]
)
# Splits are optimal within a window of this size. Trailing sequences are replanned in the next one.
_LOOKAHEAD_BYTES = 24 * 2**20
_REPLANNED_SEQUENCES = 64


@dataclass(frozen=True)
class PackingConfig:
    """Sequence ``length``, end-of-document token id, and penalties measured in padding tokens.

    Only sentences longer than ``longest_sentence`` may be split, at intervals of ``stride`` tokens.
    """

    length: int = 1024
    end_id: int = 0
    split_penalty: int = 8
    truncation_penalty: int = 64
    longest_sentence: int = 128
    stride: int = 16


def find_optimal_splits(
    positions: Sequence[int], penalties: Sequence[int], length: int
) -> list[int]:
    """Select the minimum-cost splits from ascending ``positions``, at most ``length`` apart.

    The first and last positions are always included. The token count is fixed, so each extra
    sequence adds ``length`` padding tokens. The best cost at a position is therefore its penalty,
    plus ``length``, plus the minimum cost over the preceding ``length`` tokens. A monotonic queue
    tracks this sliding-window minimum, so the search takes linear time. Ties go to the later position.
    """
    costs, predecessors, queue = [0], [0], deque([0])
    for index in range(1, len(positions)):
        while positions[queue[0]] < positions[index] - length:
            queue.popleft()
        cost = costs[queue[0]] + length + penalties[index]
        costs.append(cost)
        predecessors.append(queue[0])
        while costs[queue[-1]] >= cost:
            queue.pop()
        queue.append(index)

    split_indices = [len(positions) - 1]
    while split_indices[-1]:
        split_indices.append(predecessors[split_indices[-1]])
    return [positions[index] for index in reversed(split_indices)]


def find_split_candidates(
    document_ends: np.ndarray, sentence_ends: np.ndarray, packing: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate split positions, starting at 0, and their penalties."""
    boundaries = _sorted_union([0], document_ends, sentence_ends)
    stride = min(packing.stride, packing.length)
    long_sentences = np.flatnonzero(
        np.diff(boundaries) > min(packing.longest_sentence, packing.length)
    )
    positions = _sorted_union(
        boundaries,
        *(np.arange(boundaries[i], boundaries[i + 1], stride) for i in long_sentences),
    )
    penalties = np.full(len(positions), packing.truncation_penalty)
    penalties[np.searchsorted(positions, sentence_ends)] = packing.split_penalty
    penalties[np.searchsorted(positions, document_ends)] = 0
    return positions, penalties


def pack_documents(
    docs: DataFrame,
    order_by: Sequence[str | Column] = ("doc_id",),
    packing: PackingConfig = PackingConfig(),
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    Every token belongs to exactly one piece. A piece holds ``length`` tokens of document ``doc_id``
    (``doc_tokens`` in total), beginning at ``start``, and is placed at ``offset`` in
    ``sequence_id``. Its ``ids`` are little-endian unsigned 32-bit integers. Sequence ids increase
    with ``order_by`` but are not consecutive across partitions. Spark resamples the partition
    boundaries on each run, so write the result to storage before reusing it.

    Null or empty texts produce only the end-of-document token, and long texts span as many
    sequences as needed. Nulls sort first and ties are broken by ``doc_id``; null ids are preserved.
    Duplicate rows are each packed. Empty input produces no pieces, and other columns are ignored.
    """
    if packing.length < 1 or min(packing.split_penalty, packing.truncation_penalty) < 0:
        raise ValueError(
            "a sequence needs a positive length, and penalties cannot be negative"
        )
    encoder = Encoder(tokenizer_file or default_tokenizer_file())

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = None
        for batch in batches:
            for row_slice in iter_slices(batch["text"], _LOOKAHEAD_BYTES):
                stream = stream or _TokenStream(
                    encoder, packing, batch["range"][0].as_py() << 32
                )
                stream.append(batch["doc_id"][row_slice], batch["text"][row_slice])
                yield stream.take_sequences(leave=_REPLANNED_SEQUENCES)
        if stream:
            yield stream.take_sequences(leave=0)

    sort_keys = [col(key) if isinstance(key, str) else key for key in order_by]
    keys_by_alias = {f"key_{index}": key for index, key in enumerate(sort_keys)}
    return (
        docs.select(
            *(key.alias(name) for name, key in keys_by_alias.items()), "doc_id", "text"
        )
        .repartitionByRange(*keys_by_alias, "doc_id")
        .sortWithinPartitions(*keys_by_alias, "doc_id", "text")
        .select(
            spark_partition_id().alias("range"),
            col("doc_id").cast("long"),
            text_or_empty().alias("text"),
        )
        .mapInArrow(pack_partition, from_arrow_schema(_PIECE_SCHEMA))
    )


def assemble_sequences(
    pieces: DataFrame, length: int = PackingConfig.length
) -> DataFrame:
    """Return the zero-padded ``ids``, piece ``offsets`` and token count for each ``sequence_id``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    concatenated_ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return pieces.groupBy("sequence_id").agg(
        rpad(concatenated_ids, 4 * length, lit(b"\0")).alias("ids"),
        sorted_pieces["offset"].alias("offsets"),
        F.sum("length").alias("tokens"),
    )


class _TokenStream:
    """Buffer of a partition's token ids awaiting packing, and the documents they belong to."""

    def __init__(
        self, encoder: Encoder, packing: PackingConfig, first_sequence_id: int
    ):
        self._encoder = encoder
        self._packing = packing
        self._sequence = first_sequence_id
        self._ids = np.empty(0, "<u4")
        self._doc_ids = pa.array([], pa.int64())
        # Document boundary offsets; the first is negative if that document is partially packed.
        self._bounds = np.zeros(1, np.int64)

    def append(self, doc_ids: pa.Array, texts: pa.Array) -> None:
        ids, counts = self._encoder.encode(texts)
        self._bounds = np.append(self._bounds, len(self._ids) + np.cumsum(counts + 1))
        self._ids = np.append(
            self._ids, np.insert(ids, np.cumsum(counts), self._packing.end_id)
        )
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])

    def take_sequences(self, leave: int) -> pa.RecordBatch:
        """Pack the buffer and return the pieces, holding back the last ``leave`` sequences."""
        bounds = self._bounds
        sentence_ends = self._encoder.sentence_ends(self._ids)
        positions, penalties = find_split_candidates(
            bounds[1:], sentence_ends, self._packing
        )
        planned_splits = find_optimal_splits(
            positions.tolist(), penalties.tolist(), self._packing.length
        )
        splits = np.array(planned_splits[: max(len(planned_splits) - leave, 1)])
        end = splits[-1]

        piece_bounds = _sorted_union(splits, bounds[(bounds > 0) & (bounds < end)])
        starts = piece_bounds[:-1]
        doc_indices = np.searchsorted(bounds, starts, "right") - 1
        sequence_indices = np.searchsorted(splits, starts, "right") - 1
        buffers = [None, pa.py_buffer(piece_bounds * 4), pa.py_buffer(self._ids)]
        columns = [
            self._doc_ids.take(doc_indices),
            starts - bounds[doc_indices],
            np.diff(piece_bounds),
            np.diff(bounds)[doc_indices],
            self._sequence + sequence_indices,
            starts - splits[sequence_indices],
            pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
                pa.binary()
            ),
        ]

        num_packed_docs = np.searchsorted(bounds, end, "right") - 1
        self._doc_ids, self._bounds = (
            self._doc_ids[num_packed_docs:],
            bounds[num_packed_docs:] - end,
        )
        self._ids = self._ids[end:].copy()
        self._sequence += len(splits) - 1
        return pa.record_batch(columns, schema=_PIECE_SCHEMA)


def _sorted_union(*positions: Sequence[int]) -> np.ndarray:
    merged = np.sort(np.concatenate(positions))
    return merged[np.diff(merged, prepend=-1) > 0]
