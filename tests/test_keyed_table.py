"""Tests for KeyedTable, the versioned Parquet table that streaming jobs upsert into."""

from pathlib import Path

import pytest

from meterline.errors import JobError
from meterline.schemas import BIGINT, TEXT, layout
from meterline.sources.keyed_table import KeyedTable
from tests.rows import make_df_from_tuples, collect_sorted_tuples

SCHEMA = layout(key=BIGINT, value=TEXT)


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], fan_in=3)


def make_table_rows(table, *rows):
    return make_df_from_tuples(table.spark, rows, SCHEMA.toDDL()).coalesce(1)


def test_upsert_keeps_latest_row_per_key_including_null_key(table):
    assert table.version() is None and table.read().isEmpty()
    table.upsert(make_table_rows(table, (None, "a"), (1, "a"), (2, "a")))
    table.upsert(make_table_rows(table, (None, "b"), (2, "b")))
    table.upsert(make_table_rows(table, (2, "c"), (3, "c")))
    assert collect_sorted_tuples(table.read()) == [
        (None, "b"),
        (1, "a"),
        (2, "c"),
        (3, "c"),
    ]
    assert collect_sorted_tuples(table.read(before=2)) == [
        (None, "b"),
        (1, "a"),
        (2, "b"),
    ]
    table.replace(make_table_rows(table, (9, "d")))
    assert collect_sorted_tuples(table.read()) == [(9, "d")]


def test_upsert_skips_existing_version_and_rejects_stale_version(table):
    table.upsert(make_table_rows(table, (1, "first try")), version=5)
    table.upsert(make_table_rows(table, (1, "second try")), version=5)
    with pytest.raises(JobError, match="another checkpoint"):
        table.upsert(make_table_rows(table, (1, "stale")), version=0)
    assert collect_sorted_tuples(table.read()) == [(1, "first try")]


def test_auto_compaction_limits_folder_count_without_rewriting_initial_load(table):
    def list_input_folders():
        return sorted({Path(path).parent.name for path in table.read().inputFiles()})

    for version in range(13):
        table.upsert(make_table_rows(table, (0, f"v{version}"), (version + 1, "own")))
    version_ranges = [tuple(map(int, name.split("-"))) for name in list_input_folders()]
    assert version_ranges == [(0, 0), (1, 9), (10, 12)]
    expected = [(0, "v12"), *((key, "own") for key in range(1, 14))]
    assert collect_sorted_tuples(table.read()) == expected

    previous_df = table.read(before=12)
    assert collect_sorted_tuples(previous_df) == [(0, "v11"), *expected[1:-1]]
    referenced_paths = " ".join(previous_df.inputFiles() + table.read().inputFiles())
    superseded = table.superseded_folders()
    assert len(superseded) == 12 and not any(
        folder in referenced_paths for folder in superseded
    )

    table.compact()
    assert (
        len(list_input_folders()) == 1
        and collect_sorted_tuples(table.read()) == expected
    )


def test_read_near_prunes_buckets_for_sparse_batch(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], bucket="key DIV 10")
    table.upsert(make_table_rows(table, *((10 * n, "a") for n in range(-10, 130))))
    table.upsert(make_table_rows(table, (0, "b"), (10, "b")))
    batch_buckets = range(-10, 130, 2)
    pruned_df = table.read_near(
        make_table_rows(table, *((10 * n, None) for n in batch_buckets))
    )
    assert collect_sorted_tuples(pruned_df) == [
        (10 * n, "a" if n else "b") for n in batch_buckets
    ]
    scanned_buckets = {Path(path).parent.name for path in pruned_df.inputFiles()}
    assert scanned_buckets == {f"bucket={n}" for n in batch_buckets}
    assert table.read_near(make_table_rows(table)).isEmpty()


def test_read_near_finds_rows_written_without_buckets(table):
    table.upsert(make_table_rows(table, (1, "a")))
    bucketed_table = KeyedTable(
        table.spark, table.path, SCHEMA, ["key"], bucket="key DIV 10"
    )
    assert collect_sorted_tuples(
        bucketed_table.read_near(make_table_rows(table, (1, None)))
    ) == [(1, "a")]
