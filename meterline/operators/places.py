"""Row indexing for wide tables, ordered by an integer id, without sorting the full rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dense_rank, expr, lit

from meterline.operators.joins import broadcast_if_small
from meterline.operators.ordered import running_totals
from meterline.sources.scratch import materialize

# Runs are split at block boundaries, which bounds both the window size and the join fan-out per row.
_IDS_PER_BLOCK = 2048
# Spark sizes tasks by shuffle bytes, but id-only rows need far more memory than that to sort.
_IDS_PER_TASK = 250_000


def with_row_index(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Add ``_place``, a zero-based index of the ``row_count`` rows ordered by ``key``.

    Within a run of consecutive ids, the index is a constant offset from the id. So only the ids are
    shuffled to find the runs, and each row looks up its run's start index. If there are too many
    runs to broadcast, a shuffled hash join builds on the runs and streams the rows unbuffered.
    """
    with_block = df.withColumn("_block", expr(f"{key} DIV {_IDS_PER_BLOCK}"))
    run_id = col(key) - dense_rank().over(Window.partitionBy("_block").orderBy(key))
    runs = materialize(
        with_block.select("_block", key)
        .repartition(row_count // _IDS_PER_TASK + 1, "_block")
        .withColumn("_run", run_id)
        .groupBy("_block", "_run")
        .agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
        .selectExpr("_block", "_first", "_last", "_last - _first + 1 AS ids")
    )
    run_count, id_count = runs.agg(count("*"), F.sum("ids")).first()
    if id_count != row_count:
        # Some ids are null or duplicated, so the id alone does not determine a row's index.
        numbered = running_totals(df.withColumn("one", lit(1)), [], [key], ["one"])
        return numbered.select(*df.columns, expr("running_one - 1 AS _place"))

    run_offsets = running_totals(runs, [], ["_first"], ["ids"]).selectExpr(
        "_block", "_first", "_last", "running_ids - ids AS _start"
    )
    return (
        with_block.join(
            broadcast_if_small(run_offsets.hint("shuffle_hash"), run_count), "_block"
        )
        .filter(f"{key} BETWEEN _first AND _last")
        .select(*df.columns, expr(f"_start + ({key} - _first) AS _place"))
    )
