"""Score documents by joining their n-grams with a sharded model.

Each token's n-gram is shuffled to its shard once, along with its document ID. The receiving task
loads the shard, streams through the lookup requests, and emits partial sums per document. The model
is never broadcast, and texts and tokens are never regrouped by document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif

from meterline.llm.batches import iter_slices
from meterline.llm.corpus import text_or_empty
from meterline.llm.ngrams.blocks import (
    BLOCK_SCHEMA,
    RowIndex,
    concat_by_part,
    chunk_blocks,
    iter_decoded_blocks,
    hash_to_buckets,
    sort_by_column,
    sum_tables_by_key,
    repartition_by_shard,
)
from meterline.llm.ngrams.counting import FrequencySpectrum, ngram_part
from meterline.llm.ngrams.lanes import ShardReplicas, replicate_blocks, plan_replicas
from meterline.llm.ngrams.layout import ShardLayout
from meterline.llm.ngrams.model import (
    LOG_UNIT,
    BackoffModel,
    Smoothing,
    backoff_part,
    to_fixed_point_log,
    load_shard,
)
from meterline.llm.ngrams.passes import PASSES, run_in_passes
from meterline.llm.ngrams.routes import ShuffleRoute, plan_route
from meterline.session import get_shuffle_partitions
from meterline.sources.scratch import new_scratch_path

_REQUESTS, _SUMS = "requests", "sums"
_NULL_ID = -(2**63)
_BASE_UNIT = 2.0**-32
# Blocks shrink as the shard count grows, so they are coalesced to this many rows before lookup.
_LOOKUP_ROWS = 2**16


def score_documents(
    model: BackoffModel,
    docs_df: DataFrame,
    base_pseudocount: float | None = None,
    save_disk: bool = False,
) -> DataFrame:
    """Return ``n_tokens``, ``n_known`` and the log10 probability ``score`` for each ``doc_id``.

    Tokens are the words plus one end token, so a null or empty text has one token. ``n_known``
    counts the in-vocabulary tokens. Given a pseudocount k, ``base_score`` is the log10 probability
    under the add-k unigram model (c + k) / (N + k (V + 1)), using the model's word counts.

    Rows with the same ID, including null, are treated as one document and their metrics are summed.
    Empty input produces no rows, and other input columns are ignored.

    The shuffled n-grams are larger than the compressed texts. With ``save_disk``, the same scores
    are computed eagerly in several passes, each of which rereads the texts and the model.
    """
    spark = docs_df.sparkSession
    non_null_id = coalesce(col("doc_id").cast("long"), lit(_NULL_ID))
    texts_df = docs_df.select(
        non_null_id.alias("doc_id"), text_or_empty().alias("text")
    )
    replicas = plan_replicas(texts_df, model.layout)
    result_route = plan_route(get_shuffle_partitions(spark))
    scorer = _Scorer(
        model.layout,
        model.spectrum,
        model.unknown_probability,
        model.smoothing,
        base_pseudocount,
        replicas,
        result_route,
    )

    def score_texts(df: DataFrame) -> DataFrame:
        requests_df = replicas.route.relay(df.mapInArrow(scorer.ask, BLOCK_SCHEMA))
        colocated_df = repartition_by_shard(
            replicate_blocks(model.tables, replicas).union(requests_df),
            replicas.route.shards,
        )
        colocated_df = colocated_df.sortWithinPartitions(col("part") == _REQUESTS)
        return result_route.deliver(
            colocated_df.mapInArrow(scorer.answer, BLOCK_SCHEMA)
        ).mapInArrow(
            _sum_document_scores,
            "doc_id long, n_tokens long, n_known long, score double, base_score double",
        )

    if save_disk:
        # Each shuffle hop keeps its own copy of the requests until the pass ends.
        num_passes = PASSES * len(replicas.route.spans)
        scores_df = run_in_passes(
            texts_df, score_texts, num_passes, new_scratch_path(spark, "ngram-scores")
        )
    else:
        scores_df = score_texts(texts_df)
    scores_df = scores_df.withColumn("doc_id", nullif("doc_id", lit(_NULL_ID)))
    return scores_df if base_pseudocount else scores_df.drop("base_score")


class _Lookup:
    """Key-value lookup over a table, keyed by its first ``keys`` columns."""

    def __init__(
        self, table: np.ndarray | None, keys: int, defaults: tuple[int, ...] = (0,)
    ):
        table = (
            np.empty((keys + len(defaults), 0), np.int64) if table is None else table
        )
        self._index = RowIndex(table[:keys])
        self._values = np.column_stack([table[keys:], defaults])

    def get(self, lookup_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values for ``lookup_keys`` and the indices of misses, which get the defaults."""
        indices = self._index.places(lookup_keys)
        return self._values.take(indices, axis=1), np.flatnonzero(indices < 0)


class _Shard:
    """In-memory lookups for one shard. Pops each table from ``tables`` to free it once indexed."""

    def __init__(
        self, tables: dict[str, np.ndarray], order: int, unknown_probability: float
    ):
        unknown_defaults = (0, to_fixed_point_log(unknown_probability))
        self.words = _Lookup(tables.pop(ngram_part(1), None), 1, unknown_defaults)
        orders = range(2, order + 1)
        self._lifts = {n: _Lookup(tables.pop(ngram_part(n), None), n) for n in orders}
        self._backoffs = {
            n: _Lookup(tables.pop(backoff_part(n), None), n - 1) for n in orders
        }

    def lifts(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's stored lift, or else its backoff weight plus the lower-order lift."""
        order = len(ngrams)
        if order == 1:
            return np.zeros(ngrams.shape[1], np.int64)
        (lifts,), missing = self._lifts[order].get(ngrams)
        unseen_ngrams = ngrams.take(missing, axis=1)
        (backoff_weights,), _ = self._backoffs[order].get(unseen_ngrams[1:])
        lifts[missing] = backoff_weights + self.lifts(unseen_ngrams[:-1])
        return lifts


@dataclass(frozen=True)
class _Scorer:
    layout: ShardLayout
    spectrum: FrequencySpectrum
    unknown_probability: float
    smoothing: Smoothing | None
    base_pseudocount: float | None
    lanes: ShardReplicas
    back: ShuffleRoute

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_slices(batch["text"]):
                text_indices, ngrams = self.layout.ngrams(batch["text"][text_slice])
                doc_ids = batch["doc_id"][text_slice].to_numpy()[text_indices]
                shard_ids = self.layout.shard_of(ngrams)
                yield self.lanes.deal(
                    _REQUESTS, np.vstack([doc_ids, ngrams]), shard_ids, salts=doc_ids
                )

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Score lookup requests against a shard. Model blocks must precede any request blocks."""
        order = self.layout.order
        unknown_probability = self.unknown_probability
        shard = _Shard({}, order, unknown_probability)
        for is_request, blocks in groupby(
            iter_decoded_blocks(batches), lambda block: block[0] == _REQUESTS
        ):
            if not is_request:
                shard = _Shard(
                    load_shard(blocks, self.smoothing), order, unknown_probability
                )
                continue
            requests = (
                concat_by_part(chunk)[_REQUESTS]
                for chunk in chunk_blocks(blocks, _LOOKUP_ROWS)
            )
            for chunk in chunk_blocks(
                (_SUMS, 0, self._sums(shard, table)) for table in requests
            ):
                partial_sums = sort_by_column(concat_by_part(chunk)[_SUMS], 0)
                yield self.back.deal(
                    _SUMS,
                    partial_sums,
                    hash_to_buckets(partial_sums[0], self.back.shards),
                )

    def _sums(self, shard: _Shard, requests: np.ndarray) -> np.ndarray:
        """Aggregate requests per document into ID, token count, unknown count, score and base score.

        A token's score is its unigram log probability plus its lift. This shard holds the unigram
        for the *previous* word, so that probability is added instead. The total over a whole text
        is the same, because the boundary token both precedes and ends the text.
        """
        doc_ids, ngrams = requests[0], requests[1:]
        (counts, unigram_log_probs), _ = shard.words.get(ngrams[1:2])
        base_scores = np.zeros_like(doc_ids)
        if pseudocount := self.base_pseudocount:
            denominator = self.spectrum.total[1] + pseudocount * (
                self.spectrum.vocabulary + 1
            )
            base_scores = to_fixed_point_log(
                (counts + pseudocount) / denominator, _BASE_UNIT
            )
        metrics = np.stack(
            [
                np.ones_like(doc_ids),
                counts == 0,
                unigram_log_probs + shard.lifts(ngrams),
                base_scores,
            ]
        )
        starts = np.append(0, np.flatnonzero(doc_ids[1:] != doc_ids[:-1]) + 1)
        return np.vstack([doc_ids[starts], np.add.reduceat(metrics, starts, axis=1)])


def _sum_document_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tables = (table for _, _, table in iter_decoded_blocks(batches))
    doc_ids, token_counts, unknown_counts, scores, base_scores = sum_tables_by_key(
        tables, keys=1, width=5
    )
    yield pa.record_batch(
        {
            "doc_id": doc_ids,
            "n_tokens": token_counts,
            "n_known": token_counts - unknown_counts,
            "score": scores * LOG_UNIT,
            "base_score": base_scores * _BASE_UNIT,
        }
    )
