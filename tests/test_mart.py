"""Tests that the star schema is published atomically and only if it passes validation."""

import pytest

from meterline.errors import JobError
from meterline.plans.analytics.mart import validate_mart, publish_mart, read_mart
from meterline.plans.cleaning.rules import clean_trips
from meterline.schemas import RAW_SCHEMA, ZONE_SCHEMA
from tests.rows import make_df, make_raw_row, collect_sorted_tuples


def test_duplicate_or_missing_dimension_key_fails_and_preserves_previous_mart(
    spark, tmp_path
):
    cleaned_df = clean_trips(make_df(spark, [make_raw_row(1, 0)], RAW_SCHEMA))
    mart_path = str(tmp_path / "mart")
    zone = {"locationid": 100, "district": "West", "zone_name": "Mill"}
    publish_mart(cleaned_df, make_df(spark, [zone], ZONE_SCHEMA), mart_path)
    with pytest.raises(JobError, match="zones has 2 members with the key 100"):
        publish_mart(cleaned_df, make_df(spark, [zone, zone], ZONE_SCHEMA), mart_path)
    actual = collect_sorted_tuples(
        read_mart(spark, mart_path), "pickup_zone_name", "dropoff_zone_name", "payment"
    )
    assert actual == [("Mill", None, "credit")]

    make_df(spark, [zone], ZONE_SCHEMA).write.parquet(
        f"{mart_path}/zones", mode="overwrite"
    )
    with pytest.raises(JobError, match="zones has no members with the key 200"):
        validate_mart(spark, mart_path)
    with pytest.raises(JobError, match="it holds mart"):
        publish_mart(cleaned_df, make_df(spark, [zone], ZONE_SCHEMA), str(tmp_path))
