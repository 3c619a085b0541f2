"""A merge-on-read Parquet table with one row per key that supports upserts without a rewrite."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.types import StructType

from meterline.errors import JobError
from meterline.operators.ranking import first_row_per_key
from meterline.schemas import BIGINT, layout
from meterline.sources import files
from meterline.sources.tables import empty_dataframe

IDS_PER_BUCKET = 2**20
TRIP_ID_BUCKET_EXPR = f"trip_id DIV {IDS_PER_BUCKET}"

_ALL_PARTITION_GLOBS = ("shelf=*",)


class _Segment(NamedTuple):
    """A directory covering versions ``first`` through ``last``, both encoded in its name."""

    first: int
    last: int


@dataclass(frozen=True)
class KeyedTable:
    """A versioned table stored as segments under ``path``, where the latest write wins per key.

    Each write atomically publishes a new segment without modifying existing ones. Its cost thus
    depends only on the rows written, a failure leaves the table intact, and concurrent readers are
    unaffected. Tiered compaction keeps the segment count low: every ``fan_in`` writes are merged
    into one segment, as are every ``fan_in`` of those, so a row is rewritten only a few times even
    in a long-running stream. Only one writer at a time is supported.

    ``bucket`` is an integer SQL expression whose value must never change for a key. Each segment is
    partitioned by it, with 1,000 buckets per parent ``shelf`` partition to keep directories small.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    bucket: str | None = None
    rows_per_file: int | None = None
    fan_in: int = 16

    def version(self) -> int | None:
        """Return the latest version, or None if nothing has been written."""
        return max((segment.last for segment in self._folders()), default=None)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current snapshot, or the snapshot preceding version ``before``."""
        return self._latest_rows(self._live_folders(before))

    def read_near(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but prune the scan to the buckets present in ``df``, however many."""
        segments = self._live_folders(before)
        partitions = (
            df.selectExpr(*self._place()).distinct().collect() if segments else []
        )
        return self._latest_rows(
            segments, [f"shelf={shelf}/bucket={bucket}" for shelf, bucket in partitions]
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Insert or replace the rows in ``df``, which must be unique by key.

        A stream can pass its batch id as ``version`` so that a retried batch is skipped.
        """
        next_version = self._next_version()
        version = next_version if version is None else version
        if version < next_version - 1:
            raise JobError(
                f"{self.path} is past version {version}; is this another checkpoint?"
            )
        if version >= next_version:
            self._publish(df, _Segment(version, version))
        compaction_span = 1
        while version and version % (compaction_span * self.fan_in) == 0:
            compaction_span *= self.fan_in
        if compaction_span > 1:
            self.compact(since=version - compaction_span + 1)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must be unique by key."""
        self._publish(df, _Segment(0, self._next_version()))

    def compact(self, since: int = 0) -> None:
        """Merge the live segments from version ``since`` onwards (all by default) into one."""
        segments = [
            segment for segment in self._live_folders() if segment.last >= since
        ]
        if len(segments) > 1:
            self._publish(
                self._latest_rows(segments),
                _Segment(segments[0].first, segments[-1].last),
            )

    def superseded_folders(self) -> list[str]:
        """Return the paths of segments no longer needed for reads or for retrying the last write."""
        retained_segments = {
            *self._live_folders(),
            *self._live_folders(before=self.version()),
        }
        return [
            self._path_of(segment)
            for segment in self._folders()
            if segment not in retained_segments
        ]

    def _next_version(self) -> int:
        latest_version = self.version()
        return 0 if latest_version is None else latest_version + 1

    def _path_of(self, segment: _Segment) -> str:
        return f"{self.path}/{segment.first:012}-{segment.last:012}"

    def _folders(self) -> list[_Segment]:
        names = files.list_names(self.spark, self.path, "[0-9]*[0-9]-[0-9]*[0-9]")
        return [_Segment(*map(int, name.split("-"))) for name in names]

    def _live_folders(self, before: int | None = None) -> list[_Segment]:
        """Return the segments not covered by another segment's version range, oldest first."""
        live_segments: list[_Segment] = []
        for segment in sorted(
            self._folders(), key=lambda segment: (segment.first, -segment.last)
        ):
            is_covered = bool(live_segments) and segment.last <= live_segments[-1].last
            if not is_covered and (before is None or segment.last < before):
                live_segments.append(segment)
        return live_segments

    def _place(self) -> tuple[str, str]:
        return f"({self.bucket}) DIV 1000 AS shelf", f"{self.bucket} AS bucket"

    def _publish(self, df: DataFrame, segment: _Segment) -> None:
        versioned_df = df.selectExpr(*self.schema.names, f"{segment.last}L AS _version")
        options = (
            {"maxRecordsPerFile": self.rows_per_file} if self.rows_per_file else {}
        )
        if self.bucket:
            versioned_df = versioned_df.selectExpr("*", *self._place()).hint(
                "rebalance", "bucket"
            )
            options["partition_by"] = ["shelf", "bucket"]
        files.publish_parquet(versioned_df, self._path_of(segment), **options)

    def _latest_rows(
        self,
        segments: list[_Segment],
        partition_globs: Sequence[str] = _ALL_PARTITION_GLOBS,
    ) -> DataFrame:
        df = self._scan(segments[:1], partition_globs)
        if len(segments) > 1:
            # Only the updates are deduplicated. While they are small enough to broadcast, Spark
            # also avoids shuffling the large base segment.
            updates_df = self._scan(segments[1:], partition_globs)
            join_condition = [
                df[name].eqNullSafe(updates_df[name]) for name in self.key
            ]
            unchanged_df = df.join(updates_df, join_condition, "left_anti")
            if len(segments) > 2:
                updates_df = first_row_per_key(updates_df, self.key, [desc("_version")])
            df = unchanged_df.union(updates_df)
        return df.drop("_version")

    def _scan(
        self, segments: list[_Segment], partition_globs: Sequence[str]
    ) -> DataFrame:
        schema = StructType([*self.schema, *layout(_version=BIGINT)])
        # Part files at the root of a segment were written without bucketing and may hold any key.
        pattern = f"{{{','.join([*partition_globs, 'part-*'])}}}"
        paths_per_segment = (
            files.find(self.spark, f"{self._path_of(segment)}/{pattern}")
            for segment in segments
        )
        paths = sum(paths_per_segment, [])
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*paths) if paths else empty_dataframe(self.spark, schema)
