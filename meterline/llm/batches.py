"""Helpers for processing Arrow batches of text within a task, with bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from meterline.llm.corpus import text_or_empty

SLICE_BYTES = 4 * 2**20


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of a batch of about ``slice_bytes`` each. A single text is never split."""
    slice_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // slice_bytes
    )
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    yield from (slice(start, stop) for start, stop in pairwise([*starts, len(texts)]))
    # Arrow's pool retains freed memory. Release it so numpy can use it in this worker's next task.
    pa.default_memory_pool().release_unused()


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF, in slices and with nulls as empty strings."""

    def apply(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[row_slice]).cast(return_type) for row_slice in iter_slices(texts)
        ]
        return pa.concat_arrays([pa.array([], return_type), *results])

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    return arrow_udf(apply, from_arrow_type(return_type)).asNondeterministic()(
        text_or_empty()
    )


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded words of a batch, in order: each word's row and index into ``distinct``."""

    rows: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def split_words(texts: pa.Array) -> TokenizedBatch:
    """Split on ASCII whitespace and dictionary-encode, so later steps run once per distinct word."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty_mask = pc.not_equal(words, "")
    encoded = words.filter(non_empty_mask).dictionary_encode()
    row_indices = pc.list_parent_indices(word_lists).filter(non_empty_mask)
    return TokenizedBatch(
        row_indices.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the XXH64 hash of each string as a signed integer."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded), np.uint64, len(encoded)
    ).view(np.int64)
