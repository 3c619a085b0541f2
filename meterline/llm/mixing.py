"""Interleaving of sources at target weights using Pfair scheduling.

Each source is shuffled and split into blocks. For weight w, block k (zero-based) is released at
slot floor(k / w) and is due before slot ceil((k + 1) / w). Each slot is assigned to the released
block with the earliest deadline. No deadline is missed, so after any t slots a source's block count
differs from w * t by less than one (Baruah, Cohen, Plaxton and Varvel, "Proportionate progress",
1996).

Slot assignment is sequential, but with weights of the form quota / period the schedule is periodic.
Only one period is computed, and each document's slot is derived arithmetically from that small
lookup table. Weights finer than 1 / ``PERIOD`` are rounded for slot assignment, but not when
deciding how much of each source to include.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate, chain
from statistics import median_high

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, greatest, lit, struct, xxhash64

from meterline.errors import JobError
from meterline.operators.ordered import running_totals
from meterline.session import get_shuffle_partitions
from meterline.sources.scratch import materialize

BLOCK_SIZE = 4
# Weights that need a longer period are rounded to this resolution. Also caps the number of sources.
PERIOD = 100_000

Weights = Mapping[str | None, float]

_SOURCE_PLAN_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "quota": pa.int64(),
        "first_turn": pa.int64(),
        "allotment": pa.int64(),
    }
)


def tempered_weights(sizes: Mapping[str | None, int], exponent: float = 0.5) -> Weights:
    """Return weights that downsample large sources without oversampling any source.

    A source x times the median size gets x ** exponent times the median weight. Smaller sources are
    weighted by their actual size, so that a tiny source does not truncate the whole mix.
    """
    median_size = median_high(sizes.values()) if sizes else 0
    return {
        source: min(size, math.ceil(median_size * (size / median_size) ** exponent))
        for source, size in sizes.items()
    }


def earliest_deadline_first(quotas: Sequence[int]) -> list[list[int]]:
    """Return each source's slots in a period of ``sum(quotas)``. Ties go to the earlier source."""
    period = sum(quotas)
    source_slots: list[list[int]] = [[] for _ in quotas]
    releases = defaultdict(list, {0: list(range(len(quotas)))})
    ready_queue: list[tuple[int, int]] = []
    for slot in range(period):
        for source in releases.pop(slot, ()):
            deadline = -(-(len(source_slots[source]) + 1) * period // quotas[source])
            heapq.heappush(ready_queue, (deadline, source))
        _, source = heapq.heappop(ready_queue)
        source_slots[source].append(slot)
        releases[
            max(len(source_slots[source]) * period // quotas[source], slot + 1)
        ].append(source)
    return source_slots


def build_schedule(
    docs: DataFrame,
    weights: Weights | None = None,
    block_size: int = BLOCK_SIZE,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Assign each document a position in the mix, ordered by ``slot`` and ``offset``.

    The per-source ``weights`` need not sum to 1 and default to ``tempered_weights``. Weights and
    ``block_size`` are measured in documents, or in units of ``size`` (such as tokens) if given. A
    document belongs to the block in which it starts. The result has ``doc_id``, ``source``, the
    source's ``weight``, the document's ``offset`` in its shuffled source, its ``block`` with
    ``release``, ``deadline`` and ``slot``, and ``in_mix``. ``in_mix`` flags the longest mix that
    satisfies the weights without repeating a document. Unflagged documents are the surplus from
    sources that exceed their share.

    Null sources and ids are treated like any other value. Sources without a positive weight are
    excluded from the mix and get null slots. Rows with the same id and source are merged and their
    sizes summed. A size that is null or below 1 counts as 1. Empty input gives an empty schedule.
    """
    row_size = lit(1) if size is None else greatest(size.cast("long"), lit(1))
    doc_sizes = docs.groupBy("doc_id", "source").agg(F.sum(row_size).alias("size"))
    doc_sizes = materialize(doc_sizes.withColumn("lot", xxhash64(lit(seed), "doc_id")))
    sizes = dict(doc_sizes.groupBy("source").sum("size").take(PERIOD + 1))
    if len(sizes) > PERIOD:
        raise JobError(f"cannot mix more than {PERIOD} sources; group them first")
    source_plan, slot_lookup = _plan_sources(
        sizes, tempered_weights(sizes) if weights is None else weights
    )
    period = slot_lookup.num_rows

    source_plan, slot_lookup = map(
        docs.sparkSession.createDataFrame, (source_plan, slot_lookup)
    )
    source_plan = source_plan.withColumn("key", struct("source")).drop("source")
    return (
        running_totals(doc_sizes, ["source"], ["lot", "doc_id"], ["size"])
        .selectExpr(
            "doc_id", "source", "struct(source) AS key", "running_size - size AS offset"
        )
        .join(broadcast(source_plan), "key", "left")
        .withColumn("block", expr(f"offset DIV {block_size}"))
        .withColumn("turn", expr("first_turn + block % quota"))
        .join(broadcast(slot_lookup), "turn", "left")
        .selectExpr(
            "doc_id",
            "source",
            f"zeroifnull(try_divide(quota, {period})) AS weight",
            "offset",
            "block",
            f"block * {period} DIV quota AS release",
            f"((block + 1) * {period} + quota - 1) DIV quota AS deadline",
            f"block DIV quota * {period} + slot_in_period AS slot",
            "(offset < allotment) IS TRUE AS in_mix",
        )
    )


def interleave(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` flagged ``in_mix``, unchanged and in ``schedule`` order."""
    join_key = struct("doc_id", "source").alias("key")
    selected = materialize(schedule.filter("in_mix").select(join_key, "slot", "offset"))
    # Slots are evenly filled, so range partition boundaries are known without sampling the join.
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    n_slots = selected.agg(F.max("slot") + 1).first()[0]
    return (
        docs.select(join_key, struct("*").alias("row"))
        .join(selected, "key")
        .repartitionById(
            n_partitions, expr(f"CAST(slot * {n_partitions} DIV {n_slots or 1} AS int)")
        )
        .sortWithinPartitions("slot", "offset")
        .select("row.*")
    )


def _plan_sources(
    sizes: Mapping[str | None, int], weights: Weights
) -> tuple[pa.Table, pa.Table]:
    """Return each weighted source's ``quota`` and ``allotment``, and a turn-to-slot lookup table.

    Both tables are bounded: at most ``PERIOD`` sources and ``2 * PERIOD`` turns.
    """
    if not all(math.isfinite(weight) and weight >= 0 for weight in weights.values()):
        raise ValueError("weights must be finite and not negative")
    names = [name for name in sizes if weights.get(name, 0) > 0]
    names.sort(key=lambda name: (name is not None, name))
    exact_weights = [Fraction(str(weights[name])) for name in names]
    total = sum(exact_weights)
    shares = [weight / total for weight in exact_weights]
    resolution = min(math.lcm(*(share.denominator for share in shares)), PERIOD)
    quotas = [math.ceil(share * resolution) for share in shares]
    mix_size = min(
        (sizes[name] / share for name, share in zip(names, shares)), default=0
    )
    allotments = [math.ceil(share * mix_size) for share in shares]
    first_turns = list(accumulate(quotas, initial=0))[:-1]
    slots = np.fromiter(chain.from_iterable(earliest_deadline_first(quotas)), np.int64)
    return (
        pa.table([names, quotas, first_turns, allotments], schema=_SOURCE_PLAN_SCHEMA),
        pa.table({"turn": np.arange(len(slots)), "slot_in_period": slots}),
    )
