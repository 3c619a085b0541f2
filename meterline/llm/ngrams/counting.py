"""Exact n-gram counts for a corpus, up to a maximum order and sharded by a ``ShardLayout``.

Only the highest-order n-grams are counted from the texts, with map-side aggregation before the
shuffle. Each lower order is derived from the order above it.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterline.llm.batches import iter_slices
from meterline.llm.ngrams.blocks import (
    BLOCK_SCHEMA,
    deal,
    factorize_rows,
    iter_decoded_blocks,
    hash_to_buckets,
    sort_by_column,
    sort_by_column_pair,
    store,
    summed,
    sum_tables_by_key,
    summed_neighbours,
)
from meterline.llm.ngrams.lanes import ShardReplicas, plan_replicas
from meterline.llm.ngrams.layout import BOUNDARY, ShardLayout
from meterline.llm.ngrams.routes import ShuffleRoute, plan_route

# Counts at or above this cap share the last bin of the frequency spectrum.
COUNT_CAP = 7

_SPECTRUM_PART = "spectrum"


def ngram_part(order: int) -> str:
    return f"{order}-grams"


@dataclass(frozen=True)
class FrequencySpectrum:
    """Counts of counts for each n-gram order.

    ``types[n][c]`` is the number of distinct n-grams with count c, capped at ``COUNT_CAP``.
    ``total[n]`` is the sum of all counts of order n.
    """

    types: np.ndarray
    total: np.ndarray

    @property
    def vocabulary(self) -> int:
        return int(self.types[1].sum())


def count_ngrams(
    texts_df: DataFrame,
    layout: ShardLayout,
    use_continuation_counts: bool,
    output_dir: str,
) -> tuple[DataFrame, FrequencySpectrum]:
    """Return blocks of all n-grams and their counts, stored in ``output_dir``, and their spectrum.

    Bigrams carry the count of their predicted word as a third column, since that word belongs to a
    different shard. With ``use_continuation_counts``, a lower-order n-gram's count is the number of
    distinct words that precede it, unless it starts a text.
    """
    replicas = plan_replicas(texts_df, layout)
    route = plan_route(layout.shards)
    counter = _NgramCounter(layout, replicas, route, use_continuation_counts)
    is_spectrum, is_bigram = (
        col("part") == part for part in (_SPECTRUM_PART, ngram_part(2))
    )

    partial_df = replicas.route.deliver(
        texts_df.mapInArrow(counter.count_longest, BLOCK_SCHEMA)
    )
    merged_df = store(
        partial_df.mapInArrow(counter.merge_longest, BLOCK_SCHEMA),
        f"{output_dir}/by-context",
    )
    higher_order_df = merged_df.filter(~is_bigram)
    bigrams_df = route.deliver(merged_df.filter(is_bigram))
    lower_order_df = store(
        bigrams_df.mapInArrow(counter.merge_bigrams, BLOCK_SCHEMA),
        f"{output_dir}/by-word",
    )
    counts_df = higher_order_df.filter(~is_spectrum).union(
        route.relay(lower_order_df.filter(~is_spectrum))
    )
    return counts_df, _merge_spectra(
        higher_order_df.union(lower_order_df).filter(is_spectrum), layout.order
    )


@dataclass(frozen=True)
class _NgramCounter:
    layout: ShardLayout
    lanes: ShardReplicas
    route: ShuffleRoute
    continuations: bool

    def count_longest(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_slices(batch["text"]):
                text_indices, ngrams = self.layout.ngrams(batch["text"][text_slice])
                table = summed(
                    np.vstack([ngrams, np.ones_like(text_indices)]), len(ngrams)
                )
                shard_ids = self.layout.shard_of(table)
                yield self.lanes.deal(
                    ngram_part(len(ngrams)), table, shard_ids, salts=table[0]
                )

    def merge_longest(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Finalize counts for orders three and up, and repartition bigrams by predicted word."""
        table = self._merged(batches, self.layout.order)
        # All rows in a task belong to the same shard.
        shard_id = self.layout.shard_of(table[:, :1])
        for order in range(self.layout.order, 2, -1):
            yield deal(ngram_part(order), table, shard_id)
            yield _build_spectrum_batch(order, table[-1])
            lower_ngrams = table[: order - 1]
            counts = table[-1]
            if self.continuations:
                counts = np.where(lower_ngrams[-1] == BOUNDARY, counts, 1)
            # Most duplicate bigrams are adjacent, and the next stage aggregates the rest.
            aggregate = summed if order > 3 else summed_neighbours
            table = aggregate(np.vstack([lower_ngrams, counts]), order - 1)
        yield self.route.deal(
            ngram_part(2), table, hash_to_buckets(table[0], self.route.shards)
        )

    def merge_bigrams(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Finalize bigram and unigram counts for the predicted words in this partition."""
        predicted_words, previous_words, counts = self._merged(batches, 2)
        group_ids, words = factorize_rows(predicted_words[None])
        word_counts = np.bincount(
            group_ids, None if self.continuations else counts
        ).astype(np.int64)
        unigrams = sort_by_column(np.vstack([words, word_counts]), 0)
        bigrams = np.stack(
            [predicted_words, previous_words, word_counts[group_ids], counts]
        )
        for order, table in enumerate((unigrams, bigrams), 1):
            yield _build_spectrum_batch(order, table[-1])
            replicated, shard_ids = self.layout.copied_to_shards(table, order - 1)
            yield self.route.deal(ngram_part(order), replicated, shard_ids)

    def _merged(self, batches: Iterator[pa.RecordBatch], order: int) -> np.ndarray:
        tables = (table for _, _, table in iter_decoded_blocks(batches))
        merged = sum_tables_by_key(tables, order, order + 1)
        # Sort by previous word, then predicted word, so that both columns compress well.
        return sort_by_column_pair(merged, 1, 0)


def _build_spectrum_batch(order: int, counts: np.ndarray) -> pa.RecordBatch:
    histogram = np.bincount(np.minimum(counts, COUNT_CAP), minlength=COUNT_CAP + 1)
    return deal(_SPECTRUM_PART, np.array([order, counts.sum(), *histogram])[:, None], 0)


def _merge_spectra(spectra_df: DataFrame, max_order: int) -> FrequencySpectrum:
    columns = ["order", "total", *(f"count_{count}" for count in range(COUNT_CAP + 1))]

    def decode_spectra(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(table), names=columns)
            for _, _, table in iter_decoded_blocks(batches)
        )

    decoded_df = spectra_df.mapInArrow(
        decode_spectra, ", ".join(f"`{name}` long" for name in columns)
    )
    sums = np.zeros((max_order + 1, len(columns) - 1), np.int64)
    for order, *values in decoded_df.groupBy("order").sum(*columns[1:]).collect():
        sums[order] = values
    return FrequencySpectrum(sums[:, 1:], sums[:, 0])
