"""Tests for bronze ingestion: watermarks, backfills, failure handling and the database source."""

import json
import uuid
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from playlake.lakehouse import Lakehouse
from playlake.plans import ingest
from playlake.plans.ingest import FULL_HISTORY, IngestSpec, ingest_table, ingest_tables
from playlake.sinks.catalog import read_parquet_path
from playlake.sources.base import DataFrameSource
from playlake.views.extracts import incremental_filter
from playlake.views.extracts import backfill_filter
from tests.support import assert_rows, at, get_physical_plan, collect_rows, stopped_at

SPEC = IngestSpec("dbo", "events", "changed")


@pytest.fixture
def url() -> str:
    """Return the JDBC URL of an in-memory Derby database embedded in the test JVM; no port is opened."""
    return f"jdbc:derby:memory:test_{uuid.uuid4().hex}"


def make_source(df) -> DataFrameSource:
    return DataFrameSource(lambda schema, table: df)


@pytest.mark.parametrize(
    ("kind", "first", "second", "mark"),
    [
        (
            "timestamp",
            at("00:00:07.179575"),
            at("00:00:07.179576"),
            "2025-01-01T00:00:07.179576Z",
        ),
        (
            "timestamp_ntz",
            datetime(2025, 1, 1),
            datetime(2025, 1, 1, 0, 0, 0, 1),
            "2025-01-01 00:00:00.000001",
        ),
        ("date", date(1969, 1, 1), date(1969, 1, 2), "1969-01-02"),
        ("bigint", 9, 10, "10"),
    ],
)
def test_ingests_only_rows_strictly_above_watermark(
    spark, frame, tmp_path, kind, first, second, mark
):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    lake = Lakehouse(str(tmp_path))
    schema = f"changed {kind}"
    snapshots = [
        [(None,)],
        [(None,), (first,)],
        *[[(None,), (first,), (second,), (second,)]] * 2,
    ]
    results = [
        ingest_table(spark, make_source(frame(schema, *rows)), lake, SPEC)
        for rows in snapshots
    ]

    assert [result.rows for result in results] == [0, 1, 2, 0]
    assert json.loads((tmp_path / "bronze/events_cdc/cdc.json").read_text()) == {
        "cdc": mark
    }
    bronze_dir = Path(lake.bronze("events"))
    assert sorted(path.name for path in bronze_dir.iterdir()) == [
        results[1].extract,
        results[2].extract,
    ]
    assert {"".join(path.suffixes) for path in bronze_dir.glob("events_*Z/part-*")} == {
        ".snappy.parquet"
    }
    assert_rows(
        read_parquet_path(spark, str(bronze_dir)), (first,), (second,), (second,)
    )


def test_backfill_overrides_watermark_without_lowering_it(spark, frame, lake):
    def run_ingest(values: range, from_date: str) -> tuple:
        source = make_source(frame("changed int", *((value,) for value in values)))
        result = ingest_table(spark, source, lake, replace(SPEC, from_date=from_date))
        return result.rows, result.mark

    assert run_ingest(range(1, 6), "") == (5, "5")
    assert run_ingest(range(1, 4), "1") == (2, "5")
    assert run_ingest(range(1, 10), "7") == (2, "9")
    assert run_ingest(range(1, 10), FULL_HISTORY) == (9, "9")


@pytest.mark.parametrize("step", ["land", "store_mark"])
def test_interrupted_ingest_loses_no_rows(spark, frame, lake, step):
    source = make_source(frame("changed int", (1,), (2,)))
    with stopped_at(ingest, step):
        ingest_table(spark, source, lake, SPEC)
    assert ingest_table(spark, source, lake, SPEC).mark == "2"
    assert set(collect_rows(read_parquet_path(spark, lake.bronze("events")))) == {
        (1,),
        (2,),
    }


def test_failed_table_is_reported_and_retry_does_not_reingest_others(
    spark, frame, lake
):
    tables = {"events": frame("changed int", (1,))}
    outcomes = []
    source = DataFrameSource(lambda _, table: tables[table])
    specs = [replace(SPEC, table="other"), SPEC]
    with pytest.raises(RuntimeError, match="other"):
        ingest_tables(spark, source, lake, specs, outcomes.append)
    tables["other"] = frame("changed int", (5,), (6,))
    results = ingest_tables(spark, source, lake, specs, outcomes.append)

    assert [(outcome.succeeded, list(outcome.errors)) for outcome in outcomes] == [
        (False, ["other"]),
        (True, []),
    ]
    assert [(result.table, result.rows, result.mark) for result in results] == [
        ("other", 2, "6"),
        ("events", 0, "1"),
    ]


def test_rejects_duplicate_table_names(spark, lake):
    with pytest.raises(ValueError, match="once"):
        ingest_tables(
            spark, make_source(None), lake, [SPEC, replace(SPEC, schema="other")]
        )


def test_watermark_filter_is_pushed_down(spark, sample_dir):
    assert "GreaterThan(updated_at" in get_physical_plan(
        incremental_filter(spark, sample_dir)
    )


def test_empty_backfill_date_falls_back_to_watermark(spark, awkward_dir):
    def count_extracted_rows(from_date: str, watermark: str) -> int:
        return backfill_filter(spark, awkward_dir, from_date, watermark).count()

    assert (
        count_extracted_rows("", "2025-03-01")
        == count_extracted_rows("2025-03-01", "2025-01-01")
        < count_extracted_rows("2025-01-01", "2025-03-01")
    )
