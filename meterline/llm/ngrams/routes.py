"""Multi-hop shuffle that keeps blocks large when there are many shards.

Partitioning a million rows across a hundred thousand shards produces ten-row blocks, which compress
poorly and are dominated by overhead. Each task therefore writes to at most ``FAN_OUT`` partitions.
With more shards than that, a row is first sent to an intermediate task in its shard's group, which
combines rows from many upstream tasks and repartitions them within the group.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from meterline.llm.ngrams.blocks import (
    BLOCK_SCHEMA,
    concat_by_part,
    deal,
    chunk_blocks,
    iter_decoded_blocks,
    repartition_by_shard,
)

FAN_OUT = 512


@dataclass(frozen=True)
class ShuffleRoute:
    """A multi-hop shuffle plan. ``spans`` holds the size of the shard groups targeted by each hop."""

    shards: int
    spans: tuple[int, ...]

    def deal(
        self, part: str, table: np.ndarray, shard_ids: np.ndarray, hop: int = 0
    ) -> pa.RecordBatch:
        """Partition rows into blocks for one hop.

        On intermediate hops, an extra column holds the offset of each row's shard within its group.
        """
        span = self.spans[hop]
        if span == 1:
            return deal(part, table, shard_ids)
        shard_offsets = shard_ids % span
        task_offset = TaskContext.get().partitionId() % span
        return deal(
            part,
            np.vstack([table, shard_offsets]),
            shard_ids - shard_offsets + task_offset,
        )

    def relay(self, blocks_df: DataFrame) -> DataFrame:
        """Shuffle blocks through all but the last hop, leaving each labeled with its final shard."""
        for hop, span in enumerate(self.spans[:-1]):
            num_tasks = math.ceil(self.shards / span) * span
            blocks_df = repartition_by_shard(blocks_df, num_tasks).mapInArrow(
                partial(self._deal_on, hop), BLOCK_SCHEMA
            )
        return blocks_df

    def deliver(self, blocks_df: DataFrame) -> DataFrame:
        """Shuffle blocks through all hops, producing one partition per shard."""
        return repartition_by_shard(self.relay(blocks_df), self.shards)

    def _deal_on(
        self, hop: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_blocks(iter_decoded_blocks(batches)):
            _, task_id, _ = chunk[0]
            first_shard = task_id - task_id % self.spans[hop]
            for part, table in concat_by_part(chunk).items():
                yield self.deal(part, table[:-1], first_shard + table[-1], hop + 1)


def plan_route(num_shards: int) -> ShuffleRoute:
    num_hops = max(math.ceil(math.log(num_shards, FAN_OUT)), 1)
    fan_out = math.ceil(num_shards ** (1 / num_hops))
    return ShuffleRoute(
        num_shards, tuple(fan_out**hop for hop in reversed(range(num_hops)))
    )
