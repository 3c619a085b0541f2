"""Tests that compare the sweep-line reports with the equivalent all-pairs joins."""

import random

import pytest

from meterline.catalog import QUERIES
from tests.compare import assert_same_table, compute_expected_table
from tests.hostile import write_tables
from tests.rows import make_timestamp, make_raw_row


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write near-duplicate trips around midnight, many exactly or almost exactly a minute apart."""
    rng = random.Random(0)

    def random_timestamp(hour_offset):
        return make_timestamp(
            20 * rng.randrange(100),
            hours=hour_offset,
            microseconds=rng.choice([0, 0, 1, -1]),
        )

    rows = [
        make_raw_row(
            n,
            n,
            pickup_ts=random_timestamp(13.0),
            dropoff_ts=random_timestamp(13.75),
            dolocationid=100,
        )
        for n in range(260)
    ]
    rows += [
        make_raw_row(
            n, n, pickup_ts=random_timestamp(13.75), dropoff_ts=random_timestamp(14.5)
        )
        for n in range(260, 400)
    ]
    return write_tables(tmp_path_factory.mktemp("crowded"), raw_trips=rows)


@pytest.mark.parametrize(
    "name", ["near_duplicate_groups", "trips_in_progress", "zone_car_turnaround"]
)
def test_sweep_line_matches_all_pairs_join(large, crowded_dir, name):
    assert_same_table(
        QUERIES[name](large, crowded_dir).toArrow(),
        compute_expected_table(crowded_dir, name),
    )
