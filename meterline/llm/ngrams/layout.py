"""Encode texts as integer n-grams and assign each n-gram to a shard.

A text is tokenized into ASCII-lowercased words followed by one boundary token, which also pads the
context of its first words. N-grams are stored in reverse: column 0 is the predicted word and column
1 the previous word, so the first n columns form the lower-order n-gram used for backoff.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, floor, log2

from meterline.llm.batches import hash_strings, iter_slices, split_words
from meterline.llm.ngrams.blocks import SHUFFLE_CLEANUP_CONF, hash_to_buckets
from meterline.session import session_defaults, get_shuffle_partitions
from meterline.sources.files import temporary_folder
from meterline.sources.scratch import get_scratch_root

BOUNDARY = 0
TOKENS_PER_SHARD = 1_600_000
# The most frequent words are encoded by rank, which compresses well, and the rest by a 62-bit hash.
# No words are dropped or merged, so this limit does not affect counts or scores.
SHORT_CODES = 2**21


@dataclass(frozen=True)
class ShardLayout:
    """Word encoding and shard assignment for n-grams.

    ``code_book`` holds sorted word hashes and their codes, and ``splits`` the shard count per code.

    To avoid skew, a frequent word's higher-order n-grams are split across several shards by the
    preceding word. Its bigrams, at most one per vocabulary word, are replicated to each of them.
    """

    order: int
    shards: int
    code_book: Broadcast
    lists_every_word: bool
    splits: np.ndarray

    def ngrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return, for each token, the index of its text and the n-gram ending at that token."""
        words = split_words(pc.ascii_lower(texts))
        padding = self.order - 1
        tokens = np.full(len(words.rows) + padding * len(texts) + 1, BOUNDARY, np.int64)
        positions = np.arange(len(words.rows)) + padding * (words.rows + 1)
        tokens[positions] = self._codes(words.distinct)[words.codes]

        text_indices = np.repeat(
            np.arange(len(texts)), np.bincount(words.rows, minlength=len(texts)) + 1
        )
        starts = np.arange(len(text_indices)) + (padding - 1) * text_indices
        ngrams = np.empty((self.order, len(text_indices)), np.int64)
        for lag, column in enumerate(ngrams):
            tokens[padding - lag :].take(starts, out=column, mode="clip")
        return text_indices, ngrams

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        base_shards = hash_to_buckets(ngrams[1], self.shards)
        if self.order == 2:
            return base_shards
        return (
            base_shards + hash_to_buckets(ngrams[2], self._splits_of(ngrams[1]))
        ) % self.shards

    def copied_to_shards(
        self, table: np.ndarray, column: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replicate each row to every shard of the word in ``column``, returning rows and shard IDs."""
        splits = self._splits_of(table[column])
        row_indices = np.repeat(np.arange(len(splits)), splits)
        offsets = (
            np.arange(len(row_indices)) - (np.cumsum(splits) - splits)[row_indices]
        )
        shard_ids = (
            hash_to_buckets(table[column], self.shards)[row_indices] + offsets
        ) % self.shards
        return table.take(row_indices, axis=1), shard_ids

    def _splits_of(self, codes: np.ndarray) -> np.ndarray:
        return self.splits.take(codes, mode="clip")

    def _codes(self, words: pa.Array) -> np.ndarray:
        known_hashes, codes = self.code_book.value
        hashes = hash_strings(words)
        # If the code book covers the whole vocabulary, all out-of-vocabulary words can share a code.
        fallback_codes = (
            len(known_hashes) + 1
            if self.lists_every_word
            else hashes & (2**62 - 1) | 2**62
        )
        if not len(known_hashes):
            return np.broadcast_to(fallback_codes, len(hashes))
        # Search in ascending order to keep the code book in the CPU cache.
        sort_order = np.argsort(hashes)
        indices = np.empty(len(hashes), np.int64)
        indices[sort_order] = np.searchsorted(known_hashes[:-1], hashes[sort_order])
        return np.where(known_hashes[indices] == hashes, codes[indices], fallback_codes)


def plan_layout(
    texts: DataFrame, order: int, max_short_codes: int = SHORT_CODES
) -> ShardLayout:
    """Build a layout from the word counts of ``texts``, ranking frequent words and sizing the shards."""
    if order < 2:
        raise ValueError("an n-gram model needs an order of 2 or more")
    spark = texts.sparkSession
    with _temporary_word_counts(texts) as counts_df:
        magnitude = floor(log2("count")).alias("magnitude")
        histogram = (
            counts_df.groupBy(magnitude).agg(count("*"), F.sum("count")).collect()
        )
        remaining_codes, min_magnitude = max_short_codes, 64
        for bin_magnitude, num_words, _ in sorted(histogram, reverse=True):
            remaining_codes -= num_words
            min_magnitude = bin_magnitude if remaining_codes >= 0 else min_magnitude
        frequent_words = (
            counts_df.filter(magnitude >= min_magnitude).toArrow().sort_by("word")
        )

    num_tokens = sum(row[2] for row in histogram)
    num_shards = max(
        get_shuffle_partitions(spark), math.ceil(num_tokens / TOKENS_PER_SHARD)
    )
    frequencies = frequent_words["count"].to_numpy()
    rank_order = np.argsort(-frequencies, kind="stable")
    codes = (np.argsort(rank_order) + 1).astype(np.int32)
    splits = np.ceil(
        frequencies[rank_order] * (2 * num_shards / max(num_tokens, 1))
    ).astype(np.int64)
    hot_word_splits = np.minimum(splits[splits > 1], num_shards) if order > 2 else []
    code_book = spark.sparkContext.broadcast((frequent_words["word"].to_numpy(), codes))
    return ShardLayout(
        order,
        num_shards,
        code_book,
        remaining_codes >= 0,
        np.array([1, *hot_word_splits, 1]),
    )


@contextmanager
def _temporary_word_counts(texts: DataFrame) -> Iterator[DataFrame]:
    """Yield a temporary table of word counts, leaving no data or shuffle files on disk after exit."""
    spark = texts.sparkSession
    partial_df = texts.mapInArrow(_count_words, "word long, count long")
    counts_df = partial_df.groupBy("word").agg(F.sum("count").alias("count"))
    with temporary_folder(spark, get_scratch_root(spark)) as temp_dir:
        with session_defaults(spark, SHUFFLE_CLEANUP_CONF):
            counts_df.write.parquet(f"{temp_dir}/words")
        yield spark.read.schema(counts_df.schema).parquet(f"{temp_dir}/words")


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text_slice in iter_slices(batch["text"], 16 * 2**20):
            words = split_words(pc.ascii_lower(batch["text"][text_slice]))
            counts = np.bincount(words.codes, minlength=len(words.distinct))
            yield pa.record_batch(
                [hash_strings(words.distinct), counts], names=["word", "count"]
            )
