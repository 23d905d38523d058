"""Tests for the silver layer: file discovery, schema evolution, rescued data and failure recovery."""

from datetime import date
from decimal import Decimal
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, isnotnull, raise_error, when
from pyspark.sql.types import StructType

from playlake import files
from playlake.operators.rescue import RESCUED_DATA_COLUMN, conform_to_schema
from playlake.plans.silver import Recipe, bronze_reader, refine_table, refine_tables
from playlake.sinks.bronze import land
from playlake.sinks.catalog import publish, read_parquet_path
from playlake.streaming.runner import append_to_table
from tests.support import assert_rows, at, append_and_read_stream, stopped_at


def silver(spark, lake, name="events"):
    return spark.table(lake.silver(name).name)


def test_table_failure_raises_without_blocking_other_tables(spark, frame, lake):
    for name in ("broken", "events"):
        land(frame("k int", (1,)), lake, name)
    with pytest.raises(ValueError, match="absent"):
        refine_tables(spark, lake, {"broken": Recipe(["k"], "absent")})
    assert silver(spark, lake).count() == 1


def test_deduplication_state_survives_schema_evolution(spark, frame, lake):
    now, recipe = at("10:00"), Recipe(["k"], "ts")
    batches = [
        frame("k int, ts timestamp, v string", (1, now, "a")),
        frame("extra int, ts timestamp, k int", (7, now, 1), (8, now, 2)),
        frame("k int, ts timestamp, V string", (3, now, "c")),
    ]
    for batch_df in batches:
        land(batch_df, lake, "events")
        assert refine_table(spark, lake, "events", recipe).rows_read == batch_df.count()
    assert silver(spark, lake).columns == ["k", "ts", "v", "extra"]
    for df in (
        silver(spark, lake),
        read_parquet_path(spark, lake.silver("events").data),
    ):
        assert_rows(df, (1, now, "a", None), (2, now, None, 8), (3, now, "c", None))


def test_handles_type_conflicts_across_pending_files(spark, frame, lake):
    land(frame("n int", (1,)), lake, "events")
    land(frame("n string", ("7",), ("x",)), lake, "events")
    land(frame("n bigint", (3,), (2**40,)), lake, "events")
    assert refine_table(spark, lake, "events").rows_read == 5
    assert refine_table(spark, lake, "events").rows_read == 0
    rescued_rows = [(None, '{"n":"x"}'), (None, f'{{"n":{2**40}}}')]
    assert_rows(silver(spark, lake), (1, None), (7, None), (3, None), *rescued_rows)
    assert (
        bronze_reader(spark, lake, "events").stored_schema().simpleString()
        == "struct<n:int>"
    )


def test_discovers_new_column_in_nested_folders(spark, frame, lake):
    for df in (frame("k int", (1,)), frame("k int, extra int", (2, 7))):
        df.write.parquet(f"{lake.bronze('events')}/2025/01", "append")
        assert refine_table(spark, lake, "events").rows_read == 1
    assert_rows(silver(spark, lake).select("k", "extra"), (1, None), (2, 7))


@pytest.mark.parametrize("name", ["by_hand", "events_20250101T000000000000Z"])
def test_handles_type_conflicts_within_one_folder(spark, frame, lake, name):
    for df in (frame("n int", (1,)), frame("n string", ("7",), ("x",))):
        df.coalesce(1).write.parquet(f"{lake.bronze('events')}/{name}", "append")
    assert (
        refine_table(
            spark, lake, "events", declared=StructType.fromDDL("n int")
        ).rescued_rows
        == 1
    )
    assert refine_table(spark, lake, "events").rows_read == 0
    assert_rows(silver(spark, lake), (1, None), (7, None), (None, '{"n":"x"}'))


def test_struct_evolution_adds_fields_and_rescues_only_mismatched_field(spark, lake):
    for fields, item_fields in (
        ("1 AS a", "1 AS a"),
        ("3 AS b, 2 AS a", "2 AS a"),
        ("'x' AS a, 4 AS b", "4 AS b"),
    ):
        land(
            spark.range(1).selectExpr(
                f"struct({fields}) AS s", f"array(struct({item_fields})) AS list"
            ),
            lake,
            "events",
        )
        refine_table(spark, lake, "events")
    flattened_df = silver(spark, lake).selectExpr(
        "s.a", "s.b", "list[0].a", "list[0].b", RESCUED_DATA_COLUMN
    )
    assert_rows(
        flattened_df,
        (1, None, 1, None, None),
        (2, 3, 2, None, None),
        (None, 4, None, 4, '{"s.a":"x"}'),
    )


def test_checks_only_new_extracts_and_detects_late_arrival_behind_cursor(
    spark, frame, lake
):
    for key in range(3):
        land(frame("k int", (key,)), lake, "events")
    refine_table(spark, lake, "events")
    latest_extract = land(frame("k int", (3,)), lake, "events")
    with mock.patch.object(
        files, "is_finished", wraps=files.is_finished
    ) as is_finished_spy:
        assert refine_table(spark, lake, "events").rows_read == 1
    assert [call.args[1] for call in is_finished_spy.call_args_list] == [
        f"{lake.bronze('events')}/{latest_extract}"
    ]
    frame("k int", (4,)).write.parquet(
        f"{lake.bronze('events')}/events_19990101T000000000000Z"
    )
    assert refine_table(spark, lake, "events").rows_read == 1


def test_table_keeps_its_initial_file_format(spark, frame, lake):
    for key, file_format in enumerate(["orc", None]):
        land(frame("k int", (key,)), lake, "events")
        refine_table(spark, lake, "events", file_format=file_format)
    assert_rows(silver(spark, lake), (0, None), (1, None))
    assert all(path.endswith(".orc") for path in silver(spark, lake).inputFiles())
    with pytest.raises(ValueError, match="orc"):
        refine_table(spark, lake, "events", file_format="parquet")


def test_supports_special_characters_in_extract_names(spark, frame, lake):
    for key, name in enumerate(["day=1", "a,b [c]"]):
        frame("k int", (key,)).write.parquet(f"{lake.bronze('events')}/{name}")
    refine_table(spark, lake, "events")
    assert_rows(silver(spark, lake), (0, None), (1, None))


def test_preserves_new_column_from_file_landed_during_run(spark, frame, lake):
    def land_during_run(stream_df):
        land(frame("k int, extra int", (2, 7)), lake, "events")
        return stream_df

    land(frame("k int", (1,)), lake, "events")
    refine_table(spark, lake, "events", land_during_run)
    refine_table(spark, lake, "events")
    assert_rows(silver(spark, lake).select("k", "extra"), (1, None), (2, 7))


def test_skips_uncommitted_extract(spark, frame, lake):
    land(frame("k int", (1,)), lake, "events")
    uncommitted_extract = land(frame("k int", (2,)), lake, "events")
    files.make_folder(
        spark, f"{lake.bronze('events')}/{uncommitted_extract}/_temporary"
    )
    refine_table(spark, lake, "events")
    assert_rows(silver(spark, lake), (1, None))


# The values in `misfits` are synthetic and deliberately malformed.
@pytest.mark.parametrize(
    ("found", "stored", "fits", "misfits"),
    [
        (
            "string",
            "int",
            {" +7 ": 7, "-2147483648": -(2**31)},
            ["", "1.0", "2147483648", "7\n", "\t7", "٣"],
        ),
        (
            "string",
            "date",
            {" 2024-02-29": date(2024, 2, 29)},
            ["2025-02-29", "2025", "2025-1-1", "2025-01-01 x"],
        ),
        (
            "string",
            "decimal(4,2)",
            {"1.50": Decimal("1.5"), "1.500": Decimal("1.5")},
            ["1.505", "100", "."],
        ),
        ("double", "int", {2.0: 2}, [2.5, 1e12]),
        ("int", "string", {7: "7"}, []),
        ("array<int>", "int", {}, [[1]]),
    ],
)
def test_values_are_cast_losslessly_or_rescued(frame, found, stored, fits, misfits):
    df = frame(f"v {found}", *((value,) for value in [*fits, *misfits, None]))
    conformed_df = conform_to_schema(df, StructType.fromDDL(f"v {stored}")).select(
        "v", isnotnull(RESCUED_DATA_COLUMN)
    )
    assert_rows(
        conformed_df,
        *((value, False) for value in [*fits.values(), None]),
        *[(None, True)] * len(misfits),
    )


def test_retry_after_data_write_failure_creates_no_duplicates(spark, frame, lake):
    def fail_on_last_row(stream_df):
        return stream_df.withColumn(
            "k", when(col("k") < 39, col("k")).otherwise(raise_error("lost executor"))
        )

    land(frame("k int", (-1,)), lake, "events")
    refine_table(spark, lake, "events")
    land(frame("k int", *((key,) for key in range(40))), lake, "events")
    with pytest.raises(StreamingQueryException):
        refine_table(spark, lake, "events", fail_on_last_row)
    assert silver(spark, lake).count() == 1
    land(frame("k string", ("40",)), lake, "events")
    refine_table(spark, lake, "events")
    assert_rows(silver(spark, lake), *((key, None) for key in range(-1, 41)))


def test_retry_after_schema_write_failure_creates_no_duplicates(spark, frame, lake):
    land(frame("k int", (1,)), lake, "events")
    refine_table(spark, lake, "events")
    land(frame("k int", (2,)), lake, "events")
    with stopped_at(files.JobState, "write"):
        refine_table(spark, lake, "events")
    refine_table(spark, lake, "events")
    assert_rows(silver(spark, lake), (1, None), (2, None))


def test_append_rejects_column_type_mismatch(frame, lake):
    append_to_table(
        append_and_read_stream(lake.silver("numbers"), frame("v int", (1,))),
        lake.gold("target"),
    )
    with pytest.raises(TypeError, match="'v'"):
        append_to_table(
            append_and_read_stream(lake.silver("texts"), frame("v string", ("1",))),
            lake.gold("target"),
        )


def test_publish_overwrites_existing_table(frame, lake):
    publish(frame("v int, old int", (1, 1)), lake.gold("target"))
    assert_rows(publish(frame("v int, old int", (2, 2)), lake.gold("target")), (2, 2))
    assert_rows(
        publish(frame("new int, v string", (3, "3")), lake.gold("target")), (3, "3")
    )
