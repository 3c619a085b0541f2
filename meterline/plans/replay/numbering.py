"""Assign sequential 1-based trip ids to history rows, ordered by file name and row position."""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number

from meterline.errors import JobError
from meterline.operators.joins import broadcast_if_small
from meterline.operators.ordered import running_totals
from meterline.sources.scratch import materialize

# Small blocks balance the load across tasks. Large clusters process more trips at a time, so they
# need larger blocks to keep the block table small enough to broadcast.
MIN_BLOCK_POSITIONS = 4096
BLOCK_POSITIONS_PER_CORE = 8

_BLOCK_KEY = ["source_file", "block"]


class TripNumbering:
    """Sequential trip ids for a history whose rows are unique by ``source_file`` and ``source_row``.

    Each file is split into blocks of consecutive positions, which bounds the block size regardless
    of file size. A running total of the block sizes gives each block its first id, and rows are
    then numbered within their block. This avoids a global sort of the history, and also avoids
    shuffling it when its positions have no gaps, as in plain files.

    ``blocks`` has ``source_file``, ``block``, ``first_id`` and ``last_id``; ``trips`` is the row
    count, which is also the highest id.
    """

    def __init__(self, history: DataFrame, positions_per_block: int | None = None):
        num_cores = history.sparkSession.sparkContext.defaultParallelism
        block_width = positions_per_block or max(
            MIN_BLOCK_POSITIONS, BLOCK_POSITIONS_PER_CORE * num_cores
        )
        self._history = history.withColumn(
            "block", expr(f"source_row DIV {block_width}")
        )
        block_sizes = self._history.groupBy(*_BLOCK_KEY).agg(
            count("*").alias("size"),
            F.min("source_row").alias("first_row"),
            F.max("source_row").alias("last_row"),
        )
        self.blocks = materialize(
            running_totals(block_sizes, [], _BLOCK_KEY, ["size"]).selectExpr(
                *_BLOCK_KEY,
                "first_row",
                "last_row",
                "running_size - size + 1 AS first_id",
                "running_size AS last_id",
            )
        )
        self._summary = self.blocks.selectExpr(
            "count(*) AS blocks",
            "coalesce(max(last_id), 0) AS trips",
            "max(struct(source_file, last_row)) AS last_source",
            "bool_or(source_file IS NULL OR block IS NULL) AS has_unplaced",
            "bool_or(last_row - first_row != last_id - first_id) AS has_gaps",
        ).first()
        if self._summary.has_unplaced:
            raise JobError("some rows of the history have no source_file or source_row")
        self.trips: int = self._summary.trips

    def rows(self, first_id: int = 1, last_id: int | None = None) -> DataFrame:
        """Return the history with ``trip_id``, reading only the blocks in the given id range."""
        last_id = self.trips if last_id is None else last_id
        history = self._history
        blocks = self.blocks
        block_count = self._summary.blocks
        if (first_id, last_id) != (1, self.trips):
            blocks = blocks.filter(f"last_id >= {first_id} AND first_id <= {last_id}")
            block_count, start, end = blocks.selectExpr(
                "count(*)",
                "min(struct(source_file AS file, first_row AS row))",
                "max(struct(source_file AS file, last_row AS row))",
            ).first()
            history = history.filter(
                _position_range_filter(start, end) if block_count else "false"
            )
        block_starts = blocks.select(*_BLOCK_KEY, "first_id", "first_row")
        if self._summary.has_gaps:
            row_offset = (
                row_number().over(Window.partitionBy(*_BLOCK_KEY).orderBy("source_row"))
                - 1
            )
        else:
            row_offset = col("source_row") - col("first_row")
        return (
            history.join(broadcast_if_small(block_starts, block_count), _BLOCK_KEY)
            .withColumn("trip_id", col("first_id") + row_offset)
            .filter(f"trip_id BETWEEN {first_id} AND {last_id}")
            .drop("block", "first_id", "first_row")
        )

    def with_source_file(self, df: DataFrame) -> DataFrame:
        """Add ``source_file`` to ``df``, dropping rows whose ``trip_id`` is not in this history.

        The file is looked up from the blocks' id ranges, so the history is not scanned. The range
        join is bucketed by the average block size, so each row is compared with only a few ranges.
        """
        block_count = self._summary.blocks
        bucket_width = self.trips // max(block_count, 1) + 1
        buckets_sql = f"explode(sequence(first_id DIV {bucket_width}, last_id DIV {bucket_width})) AS bucket"
        id_ranges = self.blocks.selectExpr(
            "source_file", "first_id", "last_id", buckets_sql
        )
        return (
            df.withColumn("bucket", expr(f"trip_id DIV {bucket_width}"))
            .join(broadcast_if_small(id_ranges, 2 * block_count), "bucket")
            .filter("trip_id BETWEEN first_id AND last_id")
            .select(*df.columns, "source_file")
        )

    def source_of(self, trip_id: int) -> tuple[str, int] | None:
        """Return the source file and row for ``trip_id``, or None if it is out of range."""
        if not 1 <= trip_id <= self.trips:
            return None
        if trip_id == self.trips:
            return tuple(self._summary.last_source)
        return tuple(
            self.rows(trip_id, trip_id).select("source_file", "source_row").first()
        )


def _position_range_filter(start: Row, end: Row) -> Column:
    """Build an inclusive (file, row) range filter that supports Parquet predicate pushdown."""
    file = col("source_file")
    row = col("source_row")
    return (
        file.between(start.file, end.file)
        & ((file > start.file) | (row >= start.row))
        & ((file < end.file) | (row <= end.row))
    )
