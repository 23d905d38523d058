"""End-to-end tests for the scheduled and manual jobs that orchestrate the bronze, silver and gold layers."""

import uuid
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, udf, when

from playlake import files
from playlake.cli import main
from playlake.config import read_config
from playlake.lakehouse import LAKE_SETTINGS, Lakehouse
from playlake.marts.listening import daily_listening_mart
from playlake.operators.scd import ChangeSpec
from playlake.plans import ingest, silver
from playlake.plans.attach import register_lake_tables
from playlake.plans.daily import run_daily
from playlake.plans.gold import FLOWS, Flow, refresh_gold
from playlake.plans.ingest import IngestSpec
from playlake.plans.rebuild import rebuild
from playlake.plans.screening import DeliveryAnomalyError, acknowledge_delivery_alerts
from playlake.plans.silver import Recipe
from playlake.sinks.batch_table import BatchTable
from playlake.sinks.catalog import publish
from playlake.sources.base import DataFrameSource
from playlake.tables import read_table
from playlake.views.history import scd2_history
from tests.comparison import assert_tables_equal, run_sql
from tests.support import (
    assert_rows,
    at,
    append_and_read_stream,
    unregister_tables,
    stopped_at,
)

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "examples" / "lake.toml"
EVENTS_SCHEMA = "k int, ts timestamp, v string"
SPEC = IngestSpec("dbo", "events", "ts")
RECIPES = {"events": Recipe(["k"], "ts", upper_case=["v"]).keeping_updates()}
FLOW = Flow(
    "events",
    "events",
    ChangeSpec(["k"], "ts"),
    scd_type=2,
    staging_rules={"has_k": "k IS NOT NULL"},
)


@pytest.fixture
def run(spark, frame):
    def run_pipeline(lake, rows, spec=SPEC, **kwargs):
        source = DataFrameSource(lambda *_: frame(EVENTS_SCHEMA, *rows).coalesce(1))
        return run_daily(spark, source, lake, [spec], RECIPES, [FLOW], **kwargs)

    return run_pipeline


def gold(spark, lake):
    return spark.table(lake.gold("events").name).select("v", "valid_to")


def test_history_is_correct_after_failure_in_each_layer(spark, lake, run):
    first_batch = [(1, at("10:00"), "a"), (None, at("10:00"), "nobody")]
    second_batch = [*first_batch, (1, at("11:00"), "b")]
    run(lake, [])
    assert_rows(gold(spark, lake))
    assert run(lake, first_batch).gold["events"].failures["has_k"] == 1
    for owner, step in (
        (ingest, "land"),
        (silver, "append_to_table"),
        (BatchTable, "append"),
    ):
        with stopped_at(owner, step, finished=True):
            run(lake, second_batch)
    run(lake, second_batch)
    assert_rows(gold(spark, lake), ("A", at("11:00")), ("B", None))

    report = run(lake, second_batch)
    assert (
        report.bronze[0].rows,
        report.silver[0].rows_read,
        report.gold["events"].rows_read,
    ) == (0, 0, 0)


def test_task_retries_do_not_affect_output_or_metrics(spark, lake):
    @udf("boolean")
    def fail_on_first_attempt(key):
        if key % 500 == 499 and TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("lost executor")
        return True

    def inject_failures(df):
        return df.withColumn("v", when(fail_on_first_attempt("k"), col("v")))

    events_df = spark.range(1_000).select(
        col("id").alias("k"), lit(at("10:00")).alias("ts"), lit("a").alias("v")
    )
    recipes = {
        "events": lambda stream_df: inject_failures(RECIPES["events"](stream_df))
    }
    spark.udf.register("survives", fail_on_first_attempt)
    flow = replace(FLOW, target_rules={"survives": "survives(k)"})
    report = run_daily(
        spark,
        DataFrameSource(lambda *_: inject_failures(events_df)),
        lake,
        [SPEC],
        recipes,
        [flow],
    )

    assert (
        report.bronze[0].rows,
        report.silver[0].rows_written,
        report.gold["events"].rows_read,
    ) == (1_000,) * 3
    assert_rows(gold(spark, lake), *[("A", None)] * 1_000)


def test_rebuild_recovers_late_backfill_and_daily_job_resumes(spark, lake, run):
    rows = [(1, at("10:00"), "b")]
    run(lake, rows)
    rows.append((1, at("01:00"), "a"))
    assert (
        run(lake, rows, replace(SPEC, from_date="2025-01-01")).silver[0].late_rows == 1
    )
    with pytest.raises(ValueError, match="in use"):
        rebuild(spark, lake, lake.generation, RECIPES, [FLOW])

    rebuilt_lake = rebuild(spark, lake, "v2", RECIPES, [FLOW])
    run(rebuilt_lake, [*rows, (1, at("12:00"), "c")])
    assert_rows(
        gold(spark, rebuilt_lake), ("A", at("10:00")), ("B", at("12:00")), ("C", None)
    )
    assert_rows(gold(spark, lake), ("B", None))


def test_anomalous_load_blocks_gold_until_acknowledged(spark, lake, run):
    def make_batch(timestamp: str, value: str | None) -> list[tuple]:
        return [(key, at(timestamp), value) for key in range(200)]

    run(lake, make_batch("10:00", "fine"), screened=["events"])
    for rows in (make_batch("11:00", None), []):
        with pytest.raises(DeliveryAnomalyError) as exc_info:
            run(lake, rows, screened=["events"])
    assert [
        (alert["check"], alert["column_name"]) for alert in exc_info.value.alerts
    ] == [("null_rate", "v")]
    assert gold(spark, lake).count() == 200

    acknowledge_delivery_alerts(spark, lake, "events")
    run(lake, [], screened=["events"])
    assert gold(spark, lake).count() == 400


def test_flows_with_same_target_require_unique_names_and_same_scd_type(spark, lake):
    with pytest.raises(ValueError, match="one flow"):
        refresh_gold(spark, lake, [FLOW, replace(FLOW, source="other")])
    with pytest.raises(ValueError, match="agree"):
        refresh_gold(spark, lake, [FLOW, replace(FLOW, name="other", scd_type=1)])


def test_one_time_flow_recovers_from_failure_and_does_not_rerun(spark, frame, lake):
    flows = [FLOW, replace(FLOW, source="archive", name="backfill", once=True)]
    append_and_read_stream(
        lake.silver("events"), frame(EVENTS_SCHEMA, (1, at("10:00"), "b"))
    )
    refresh_gold(spark, lake, flows[:1])
    append_and_read_stream(
        lake.silver("archive"), frame(EVENTS_SCHEMA, (1, at("01:00"), "a"))
    )
    with stopped_at(BatchTable, "append"):
        refresh_gold(spark, lake, flows)
    assert refresh_gold(spark, lake, flows)["events"].rows_read == 1
    append_and_read_stream(
        lake.silver("archive"), frame(EVENTS_SCHEMA, (1, at("02:00"), "too late"))
    )
    assert refresh_gold(spark, lake, flows)["events"].rows_read == 0
    assert_rows(gold(spark, lake), ("a", at("10:00")), ("b", None))


def test_overlap_requires_sufficient_watermark_delay_to_reach_gold(
    spark, frame, lake, run
):
    spec = replace(SPEC, overlap_hours=72)
    rows = [(1, at("10:00"), "b"), (1, at("01:00"), "a")]
    with pytest.raises(ValueError, match="overlap"):
        run(lake, rows, spec)
    recipes = {"events": replace(RECIPES["events"], lateness="3 days")}
    for source_rows in (rows[:1], rows):
        run_daily(
            spark,
            DataFrameSource(lambda *_: frame(EVENTS_SCHEMA, *source_rows)),
            lake,
            [spec],
            recipes,
            [FLOW],
        )
    assert_rows(gold(spark, lake), ("A", at("10:00")), ("B", None))


@pytest.mark.parametrize(
    ("query", "name"),
    [(scd2_history, "dim_artist"), (daily_listening_mart, "daily_listening")],
)
def test_rerun_replaces_published_table(
    spark, lake, awkward_dir, empty_dir, query, name
):
    spark.conf.set(f"{LAKE_SETTINGS}root", lake.root)
    spark.conf.set(f"{LAKE_SETTINGS}prefix", lake.prefix)
    assert (
        query(spark, awkward_dir).count()
        == spark.table(lake.gold(name).name).count()
        > 0
    )
    query(spark, empty_dir)
    unregister_tables(spark, lake.prefix)
    register_lake_tables(spark, lake)
    assert spark.table(lake.gold(name).name).count() == 0


def test_failed_publish_keeps_previous_version(spark, frame, lake):
    publish(frame("v int", (1,)), lake.gold("target"))
    with stopped_at(files.JobState, "write"):
        publish(frame("v int", (2,)), lake.gold("target"))
    unregister_tables(spark, lake.prefix)
    for _ in range(2):
        register_lake_tables(spark, lake)
        assert_rows(spark.table(lake.gold("target").name), (1,))


def test_cli_runs_example_config_without_persistent_catalog(
    spark, awkward_dir, tmp_path
):
    prefix = f"cli_{uuid.uuid4().hex[:8]}_"
    config_path = tmp_path / "lake.toml"
    config_path.write_text(
        EXAMPLE_CONFIG_PATH.read_text()
        .replace("hdfs:///lakes/listening", f"{tmp_path}/the team's lake")
        .replace('prefix = ""', f'prefix = "{prefix}"')
        .replace('"gold.', f'"{prefix}gold.')
        .replace("[source]", f'[source]\nfolder = "{awkward_dir}"')
    )
    for command, *args in (
        ["bronze"],
        ["silver"],
        ["gold"],
        ["maintain"],
        ["star", "named_plays"],
    ):
        unregister_tables(spark, prefix)
        main([command, str(config_path), *args])

    plays = run_sql(
        "SELECT DISTINCT stream_id FROM fact_stream WHERE stream_timestamp > '1970-01-01'",
        awkward_dir,
    )
    star_df = spark.table(f"{prefix}gold.named_plays")
    assert star_df.count() == plays.num_rows
    assert not star_df.dropna().isEmpty()

    default_lake = Lakehouse.temporary(spark)
    run_daily(
        spark,
        DataFrameSource(lambda _, table: read_table(spark, awkward_dir, table)),
        default_lake,
    )
    for flow in FLOWS:
        table_names = f"{prefix}gold.{flow.target}", default_lake.gold(flow.target).name
        assert_tables_equal(*(spark.table(name).toArrow() for name in table_names))

    unregister_tables(spark, prefix)
    with mock.patch("playlake.cli.build_session", return_value=spark):
        main(
            [
                "query",
                "marts.listening.daily_listening_mart",
                f"catalog:{prefix}gold",
                "--config",
                str(config_path),
            ]
        )
    assert_rows(
        spark.table(f"{prefix}gold.daily_listening").selectExpr("sum(plays)"),
        (plays.num_rows,),
    )


def test_cli_runs_query(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "audits.quality.expectation_metrics",
            awkward_dir,
            "--output",
            f"{tmp_path}/metrics",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/metrics").count() == 12


def test_secrets_are_read_from_environment_and_hidden_from_repr(spark, monkeypatch):
    # Dummy password used only in this test.
    monkeypatch.setenv("SOURCE_PASSWORD", "made-up")
    source = read_config(str(EXAMPLE_CONFIG_PATH)).open_source(spark)
    assert source.options == {"user": "lake_reader", "password": "made-up"}
    assert "made-up" not in repr(source)


@pytest.mark.parametrize(
    "text",
    ["", "[lake]\nrot = 'x'", "[lake]\nroot = 'x'\n[recipe.events]\ntime = 'ts'"],
)
def test_config_with_missing_or_unknown_keys_is_rejected(tmp_path, text):
    (tmp_path / "lake.toml").write_text(text)
    with pytest.raises(ValueError, match="unknown"):
        read_config(str(tmp_path / "lake.toml"))
