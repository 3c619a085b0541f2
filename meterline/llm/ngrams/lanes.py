"""Mitigate data skew by salting hot shards across several tasks.

Splitting by the preceding word does not help when a single *pair* of words dominates the corpus.
Such a shard gets several replicas, and its n-grams are salted by their last word for counting and
by their document ID for lookups.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, get, sequence

from meterline.functions.values import array_literal
from meterline.llm.batches import iter_slices
from meterline.llm.ngrams.blocks import hash_to_buckets
from meterline.llm.ngrams.layout import ShardLayout
from meterline.llm.ngrams.routes import ShuffleRoute, plan_route
from meterline.session import get_shuffle_partitions

# Fraction of documents sampled to estimate shard load. Does not affect counts or scores.
_LOAD_SAMPLE = 0.02
_LOAD_NOISE = 20


@dataclass(frozen=True)
class ShardReplicas:
    """Maps shard s to tasks ``[first_tasks[s], first_tasks[s + 1])``, reached through ``route``."""

    first_tasks: np.ndarray
    route: ShuffleRoute

    def deal(
        self, part: str, table: np.ndarray, shard_ids: np.ndarray, salts: np.ndarray
    ) -> pa.RecordBatch:
        """Partition rows across replicas by salt alone, so that task retries are deterministic."""
        replica_counts = np.diff(self.first_tasks)
        task_ids = self.first_tasks.take(shard_ids)
        hot_rows = np.flatnonzero((replica_counts > 1).take(shard_ids))
        task_ids[hot_rows] += hash_to_buckets(
            salts[hot_rows], replica_counts[shard_ids[hot_rows]]
        )
        return self.route.deal(part, table, task_ids)


def replicate_blocks(blocks_df: DataFrame, lanes: ShardReplicas) -> DataFrame:
    first_tasks = array_literal(lanes.first_tasks.tolist(), "array<int>")
    shard = col("shard")
    task_ids = sequence(get(first_tasks, shard), get(first_tasks, shard + 1) - 1)
    return blocks_df.withColumn("shard", explode(task_ids))


def plan_replicas(texts: DataFrame, layout: ShardLayout) -> ShardReplicas:
    """Allocate enough replicas that none gets over twice its fair share of the tokens in ``texts``."""

    def count_shard_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in iter_slices(batch["text"]):
                shard_ids = layout.shard_of(layout.ngrams(batch["text"][text_slice])[1])
                yield pa.record_batch(
                    list(np.unique_counts(shard_ids)), names=["shard", "tokens"]
                )

    load_df = texts.sample(_LOAD_SAMPLE, seed=0).mapInArrow(
        count_shard_tokens, "shard long, tokens long"
    )
    token_counts = np.zeros(layout.shards, np.int64)
    for shard_id, count in load_df.groupBy("shard").sum("tokens").collect():
        token_counts[shard_id] = count
    fair_share = token_counts.sum() // max(
        layout.shards, get_shuffle_partitions(texts.sparkSession)
    )
    first_tasks = np.append(
        0, np.cumsum(token_counts // (2 * fair_share + _LOAD_NOISE) + 1)
    )
    return ShardReplicas(first_tasks, plan_route(int(first_tasks[-1])))
