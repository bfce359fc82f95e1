"""Test mapping sources to the declared schemas and reading warehouse tables."""

import uuid
from datetime import date

import pytest
from feedgauge.sources.schemas import CATALOG, FEED
from feedgauge.sources.tables import (
    SchemaError,
    Warehouse,
    to_feed_actions,
    to_message_actions,
)
from tests.tables import assert_same_rows, at, write_table


@pytest.fixture
def clicks(spark):
    rows = [
        ("1", "click", "2025-01-01 10:00:00", "x"),
        ("2", "Click", None, "y"),
        (None, None, None, "z"),
    ]
    return spark.createDataFrame(
        rows, "`visitor.id` string, kind string, ts string, extra string"
    )


def test_mapping_renames_columns_casts_types_and_maps_action_values(clicks):
    feed = to_feed_actions(
        clicks,
        {"user_id": "visitor.id", "action": "kind", "time": "ts"},
        {"click": "like"},
    )
    assert feed.dtypes == [
        ("user_id", "bigint"),
        ("action", "string"),
        ("time", "timestamp_ntz"),
    ]
    assert_same_rows(
        feed,
        [(1, "like", at("2025-01-01 10:00")), (2, "Click", None), (None, None, None)],
    )


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({}, "lacks action, time, user_id"),
        (
            {"user_id": "visitor.id", "action": "kind", "time": "ts", "os": "system"},
            "lacks system",
        ),
        ({"colour": "extra"}, "declares no column named colour"),
    ],
)
def test_missing_or_unknown_columns_raise_schema_error(clicks, columns, complaint):
    with pytest.raises(SchemaError, match=complaint):
        to_feed_actions(clicks, columns)


def test_message_log_supports_column_mapping(spark):
    source = spark.createDataFrame(
        [(1, 2, "2025-01-01 10:00:00")], "user_id int, recipient int, TIME string"
    )
    assert_same_rows(
        to_message_actions(source, {"receiver_id": "recipient"}),
        [(1, 2, at("2025-01-01 10:00"))],
    )


def test_warehouse_allows_missing_optional_tables(spark, tmp_path):
    write_table(tmp_path, FEED, [])
    warehouse = Warehouse(spark, str(tmp_path))
    assert warehouse.optional(CATALOG) is None
    assert warehouse.optional(FEED).columns == FEED.schema.names
