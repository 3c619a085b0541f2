"""Estimate a backoff model from n-gram counts, one shard at a time, with pluggable smoothing.

The model stores a probability for each retained n-gram and a backoff weight for each context. The
probability of any other n-gram is that weight times the probability of its lower-order n-gram.
Interpolated models also fit this form, since a stored probability can include the lower-order term.

Log values are stored in fixed point, so their sums do not depend on summation order.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterline.llm.corpus import text_or_empty
from meterline.llm.ngrams.blocks import (
    BLOCK_SCHEMA,
    Block,
    RowIndex,
    concat_by_part,
    deal,
    factorize_rows,
    iter_decoded_blocks,
    sort_by_column,
    store,
    repartition_by_shard,
)
from meterline.llm.ngrams.counting import FrequencySpectrum, count_ngrams, ngram_part
from meterline.llm.ngrams.layout import SHORT_CODES, ShardLayout, plan_layout
from meterline.sources.files import temporary_folder
from meterline.sources.scratch import new_scratch_path, get_scratch_root

LOG_UNIT = 2.0**-24


def backoff_part(order: int) -> str:
    return f"{order}-gram-backoffs"


def to_fixed_point_log(values: np.ndarray, unit: float = LOG_UNIT) -> np.ndarray:
    return np.rint(np.log10(values) / unit).astype(np.int64)


class Smoothing(Protocol):
    def word_probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities for these counts. Count 0 represents all unknown words combined."""

    def level(
        self,
        order: int,
        context_ids: np.ndarray,
        counts: np.ndarray,
        lower_order_probs: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return n-gram probabilities, a mask of n-grams to keep, and per-context backoff weights.

        The input covers every n-gram of the given contexts. ``lower_order_probs`` holds the
        probabilities that they back off to.
        """


@dataclass(frozen=True)
class BackoffModel:
    """A sharded backoff model: persisted ``tables`` of blocks plus the global metadata shards need.

    Unigrams store a count and a log probability. Higher-order n-grams store their *lift*, the log
    ratio of their probability to the unigram probability of the predicted word.

    If ``smoothing`` is set, the tables still hold raw counts, which take half the space, and each
    task computes the estimates when it loads its shard.
    """

    layout: ShardLayout
    tables: DataFrame
    spectrum: FrequencySpectrum
    unknown_probability: float
    smoothing: Smoothing | None = None


def train_model(
    docs_df: DataFrame,
    order: int,
    smoothing_factory: Callable[[FrequencySpectrum], Smoothing],
    continuations: bool,
    short_codes: int = SHORT_CODES,
) -> BackoffModel:
    """Train a model on ``docs_df`` and write its tables to a new directory under the scratch root."""
    spark = docs_df.sparkSession
    texts_df = docs_df.select(text_or_empty().alias("text"))
    layout = plan_layout(texts_df, order, short_codes)
    with temporary_folder(spark, get_scratch_root(spark)) as temp_dir:
        counts_df, spectrum = count_ngrams(texts_df, layout, continuations, temp_dir)
        tables_df = store(counts_df, new_scratch_path(spark, "ngram-model"))
    smoothing = smoothing_factory(spectrum)
    unknown_probability = smoothing.word_probabilities(np.zeros(1, np.int64))[0]
    return BackoffModel(
        layout, tables_df, spectrum, float(unknown_probability), smoothing
    )


def load_shard(
    blocks: Iterable[Block], smoothing: Smoothing | None
) -> dict[str, np.ndarray]:
    """Build one shard's estimated tables from all of its blocks, applying ``smoothing`` if given."""
    tables = concat_by_part(blocks)
    return dict(_estimate_shard(tables, smoothing)) if smoothing else tables


def estimate_tables(model: BackoffModel) -> DataFrame:
    """Return the model's blocks with smoothing already applied."""
    smoothing = model.smoothing
    if smoothing is None:
        return model.tables

    def estimate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            shard_id = batches[0]["shard"][0].as_py()
            count_tables = concat_by_part(iter_decoded_blocks(batches))
            for part in count_tables:
                count_tables[part] = sort_by_column(
                    count_tables[part], 0 if part == ngram_part(1) else 1
                )
            for part, table in _estimate_shard(count_tables, smoothing):
                yield deal(part, table, shard_id)

    return repartition_by_shard(model.tables, model.layout.shards).mapInArrow(
        estimate_partition, BLOCK_SCHEMA
    )


def _estimate_shard(
    count_tables: dict[str, np.ndarray], smoothing: Smoothing
) -> Iterator[tuple[str, np.ndarray]]:
    unigrams = count_tables.pop(ngram_part(1))
    yield ngram_part(1), np.vstack(
        [unigrams, to_fixed_point_log(smoothing.word_probabilities(unigrams[1]))]
    )

    ngrams = probs = unigram_probs = None
    for order in range(2, len(count_tables) + 2):
        table = count_tables.pop(ngram_part(order))
        if order == 2:
            lower_order_probs = unigram_probs = smoothing.word_probabilities(table[2])
        else:
            indices = RowIndex(ngrams).places(table[: order - 1])
            lower_order_probs = probs[indices]
            unigram_probs = unigram_probs[indices]
        ngrams = table[:order]
        context_ids, contexts = factorize_rows(ngrams[1:])
        probs, keep_mask, backoff_weights = smoothing.level(
            order, context_ids, table[-1], lower_order_probs
        )
        yield ngram_part(order), _append_log_column(
            ngrams, probs / unigram_probs, keep_mask
        )
        yield backoff_part(order), _append_log_column(
            contexts, backoff_weights, backoff_weights != 1
        )


def _append_log_column(
    columns: np.ndarray, values: np.ndarray, keep_mask: np.ndarray
) -> np.ndarray:
    table = np.vstack([columns, to_fixed_point_log(values)])
    return table if keep_mask.all() else table.compress(keep_mask, axis=1)
