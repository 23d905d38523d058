"""Tests for SCD Type 1 and Type 2 tables, checked against a pure Python reference implementation."""

from itertools import groupby
from unittest import mock

import pytest
from hypothesis import given
from hypothesis import strategies as st

from playlake import files
from playlake.lakehouse import Lakehouse
from playlake.operators.scd import ChangeSpec, history
from playlake.plans.maintenance import maintain
from playlake.replays.gold import gold_maintenance
from playlake.sinks.batch_table import BatchTable
from playlake.sinks.keyed_table import HAS_KEY, HAS_SEQUENCE, ScdTable
from tests.comparison import assert_tables_equal, run_sql
from tests.support import assert_rows, get_physical_plan, collect_rows, stopped_at

CHANGES_SCHEMA = "k int, seq int, tracked string, note int"
CHANGE_SPEC = ChangeSpec(["k"], "seq", ["note"])

changes_strategy = st.lists(
    st.tuples(
        st.sampled_from([0, None, -1, 900]),
        st.sampled_from([*range(7), None]),
        st.sampled_from([None, "a"]),
    ),
    min_size=15,
    max_size=40,
).map(lambda rows: [(*row, index) for index, row in enumerate(rows)])


def reference_scd_rows(
    changes: list[tuple], scd_type: int, untracked: list[str] | None
) -> list[tuple]:
    valid_rows = sorted(
        (row for row in changes if None not in row[:2]),
        key=lambda row: (*row[:2], row[3]),
    )
    result = []
    for _, rows in groupby(valid_rows, key=lambda row: row[0]):
        versions = list({row[1]: row for row in rows}.values())
        runs = [
            list(run)
            for _, run in groupby(
                versions, key=lambda row: row[2] if untracked else row[1]
            )
        ]
        ends = [run[0][1] for run in runs[1:]] + [None]
        result += (
            [versions[-1]]
            if scd_type == 1
            else [(*run[-1], run[0][1], end) for run, end in zip(runs, ends)]
        )
    return result


@pytest.mark.parametrize(
    ("scd_type", "untracked"), [(1, None), (2, None), (2, ["note"])]
)
@given(
    changes=changes_strategy.flatmap(st.permutations), split_index=st.integers(3, 12)
)
def test_merge_is_independent_of_order_batching_and_replay(
    spark, frame, scd_type, untracked, changes, split_index
):
    target = ScdTable(
        spark,
        Lakehouse.temporary(spark).gold("target"),
        CHANGE_SPEC,
        scd_type,
        untracked,
    )
    target.merge(frame(CHANGES_SCHEMA, *changes[:split_index]))
    target.merge(frame(CHANGES_SCHEMA, *changes[split_index - 3 :]))
    assert_rows(target.read(), *reference_scd_rows(changes, scd_type, untracked))


def test_late_change_splits_version_and_correction_remerges_it(spark, frame, lake):
    target = ScdTable(spark, lake.gold("target"), CHANGE_SPEC, 2, ["note"])
    target.merge(
        frame(CHANGES_SCHEMA, (1, 1, "a", 10), (1, 3, "a", 30), (1, 4, "b", 40))
    )
    merged_rows = [(1, 3, "a", 30, 1, 4), (1, 4, "b", 40, 4, None)]
    assert_rows(target.read(), *merged_rows)
    target.merge(frame(CHANGES_SCHEMA, (1, 2, "z", 20)))
    assert_rows(
        target.read(),
        (1, 1, "a", 10, 1, 2),
        (1, 2, "z", 20, 2, 3),
        (1, 3, "a", 30, 3, 4),
        merged_rows[1],
    )
    target.merge(frame(CHANGES_SCHEMA, (1, 2, "a", 21)))
    assert_rows(target.read(), *merged_rows)


@pytest.mark.parametrize("scd_type", [1, 2])
def test_merge_prefers_incoming_row_on_tie_and_adds_new_columns(
    spark, frame, lake, scd_type
):
    target = ScdTable(spark, lake.gold("target"), ChangeSpec(["name"], "seq"), scd_type)
    target.merge(frame("name string, seq int, v int", ("x", 1, 5), ("y", 1, 5)))
    target.merge(frame("extra string, seq int, v int, name string", ("new", 1, 4, "x")))
    assert_rows(
        target.read().select("name", "v", "extra"), ("x", 4, "new"), ("y", 5, None)
    )
    with pytest.raises(TypeError, match="'v'"):
        target.merge(frame("name string, seq int, v string", ("x", 2, "text")))


def test_rejected_changes_are_counted_by_rule(spark, frame, lake):
    target = ScdTable(
        spark, lake.gold("target"), CHANGE_SPEC, rules={"positive": "note > 0"}
    )
    report = target.merge(
        frame(
            CHANGES_SCHEMA,
            (1, 1, "a", 1),
            (None, None, "a", 1),
            (2, None, "a", 1),
            (1, 2, "a", None),
        )
    )
    assert (report.rows_read, report.rows_rejected) == (4, 3)
    assert report.failures == {HAS_KEY: 1, HAS_SEQUENCE: 2, "positive": 1}
    assert_rows(target.read(), (1, 1, "a", 1))


@pytest.mark.parametrize(("scd_type", "written"), [(1, 10), (2, 20)])
@pytest.mark.parametrize("key", ["id", "md5(string(id))"], ids=["numbers", "texts"])
def test_merge_writes_only_changed_rows_and_preserves_previous_snapshot(
    spark, lake, scd_type, written, key
):
    target = ScdTable(spark, lake.gold("target"), ChangeSpec(["k"], "seq"), scd_type)
    target.merge(spark.range(1_000).selectExpr(f"{key} AS k", "1 AS seq"))
    snapshot_counts_df = target.read().groupBy("seq").count()
    target.merge(spark.range(0, 1_000, 100).selectExpr(f"{key} AS k", "2 AS seq"))

    assert target.storage.newest_rows().count() == written
    assert_rows(
        target.read().groupBy("seq").count(),
        (1, 990 if scd_type == 1 else 1_000),
        (2, 10),
    )
    assert_rows(snapshot_counts_df, (1, 1_000))


def test_merge_looks_up_stored_rows_only_when_sequences_overlap(spark, frame, lake):
    target = ScdTable(spark, lake.gold("target"), CHANGE_SPEC)
    target.merge(frame(CHANGES_SCHEMA, (1, 1, "old", 0), (2, 2, "old", 0)))
    with mock.patch.object(
        BatchTable, "rows_for", autospec=True, side_effect=BatchTable.rows_for
    ) as rows_for_spy:
        target.merge(
            frame(
                CHANGES_SCHEMA, (1, 3, "beaten", 4), (1, 3, "new", 5), (3, 3, "new", 0)
            )
        )
        assert rows_for_spy.call_count == 0
        target.merge(frame(CHANGES_SCHEMA, (1, 3, "stale", 4), (2, 9, "new", 0)))
        assert rows_for_spy.call_count == 1
    assert_rows(target.read(), (1, 3, "new", 5), (2, 9, "new", 0), (3, 3, "new", 0))


def test_read_uses_broadcast_join_and_needs_no_exchange_after_maintenance(
    spark, frame, lake
):
    target = ScdTable(spark, lake.gold("target"), CHANGE_SPEC)
    for sequence in (1, 2):
        target.merge(frame(CHANGES_SCHEMA, (1, sequence, "a", 0)))
    assert "BroadcastHashJoin" in get_physical_plan(target.read())
    maintain(spark, lake, "target")
    assert "Exchange" not in get_physical_plan(target.read())


@pytest.mark.parametrize("scd_type", [1, 2])
def test_ties_resolve_deterministically_without_tiebreaker(
    spark, frame, lake, scd_type
):
    tied_rows = [(1, 1, "a", note) for note in range(6)]
    results = []
    for name, changes in (("forwards", tied_rows), ("backwards", tied_rows[::-1])):
        target = ScdTable(spark, lake.gold(name), ChangeSpec(["k"], "seq"), scd_type)
        target.merge(frame(CHANGES_SCHEMA, *changes))
        results.append(collect_rows(target.read()))
    assert results[0] == results[1]


@pytest.mark.parametrize(
    ("scd_type", "deleted", "returned"),
    [
        (1, [], [(1, 9, "a", 0)]),
        (2, [(1, 2, "a", 0, 2, 5)], [(1, 2, "a", 0, 2, 5), (1, 9, "a", 0, 9, None)]),
    ],
)
def test_tombstone_survives_maintenance_and_late_changes(
    spark, frame, lake, scd_type, deleted, returned
):
    target = ScdTable(
        spark, lake.gold("target"), CHANGE_SPEC, scd_type, deletes="tracked = 'gone'"
    )
    target.merge(frame(CHANGES_SCHEMA, (1, 5, "gone", 0)))
    target.merge(frame(CHANGES_SCHEMA, (1, 5, "gone", 0), (2, 1, "gone", 0)))
    maintain(spark, lake, "target")
    target.merge(frame(CHANGES_SCHEMA, (1, 2, "a", 0)))
    assert_rows(target.read(), *deleted)
    target.merge(frame(CHANGES_SCHEMA, (1, 9, "a", 0)))
    assert_rows(target.read(), *returned)


@pytest.mark.parametrize(
    "finished", [False, True], ids=["before recording", "before the catalog knows"]
)
def test_interrupted_maintenance_leaves_table_intact_and_can_be_retried(
    spark, frame, lake, finished
):
    target = ScdTable(spark, lake.gold("target"), CHANGE_SPEC)
    target.merge(frame(CHANGES_SCHEMA, (1, 1, "old", 0), (2, 1, "old", 0)))
    target.merge(frame(CHANGES_SCHEMA, (1, 2, "new", 0)))
    with stopped_at(files.JobState, "write", finished):
        maintain(spark, lake, "target")
    assert_rows(target.read(), (1, 2, "new", 0), (2, 1, "old", 0))
    report = maintain(spark, lake, "target")
    assert (
        report.before.rows,
        report.after.rows,
        report.after.files,
        report.left_to_expire,
    ) == (5, 2, 1, [])
    assert_rows(target.read(), (1, 2, "new", 0), (2, 1, "old", 0))


def test_maintenance_reports_but_keeps_folders_of_other_applications(
    spark, frame, lake, monkeypatch
):
    target = ScdTable(spark, lake.gold("target"), CHANGE_SPEC)
    target.merge(frame(CHANGES_SCHEMA, (1, 1, "old", 0)))
    other_app_folders = target.storage.folders
    monkeypatch.setattr(files, "_own_folders", set())
    target.merge(frame(CHANGES_SCHEMA, (1, 2, "new", 0)))
    assert maintain(spark, lake, "target").left_to_expire == other_app_folders
    assert files.exists(spark, other_app_folders[0])


def test_maintenance_retains_exactly_the_visible_rows(spark, data_dir):
    report_df = gold_maintenance(spark, data_dir)
    expected_sql = """
        WITH changes AS (
            SELECT 'fact_stream' AS table_name, load_no, stream_id AS k, NULL AS version, stream_timestamp AS seq,
                   load_no AS tie FROM fact_stream
            UNION ALL SELECT 'dim_user', load_no, user_id, updated_at, updated_at, change_id FROM dim_user
        ), runs AS (
            SELECT * FROM (SELECT DISTINCT table_name, load_no FROM changes)
            WINDOW loads AS (PARTITION BY table_name ORDER BY load_no)
            QUALIFY row_number() OVER loads % 2 = 0 OR lead(load_no) OVER loads IS NULL
        ), standing AS (
            SELECT table_name, runs.load_no, changes.load_no AS brought_by
            FROM runs JOIN changes USING (table_name)
            WHERE changes.load_no <= runs.load_no AND k IS NOT NULL AND seq IS NOT NULL
            QUALIFY row_number() OVER (
                PARTITION BY table_name, runs.load_no, k, version ORDER BY seq DESC, tie DESC) = 1
        )
        SELECT table_name, load_no, count(*) AS gold_rows, count(*) FILTER (brought_by = load_no) AS newest_rows,
               count(*) AS stored_rows_after
        FROM standing GROUP BY ALL
    """
    assert_tables_equal(
        report_df.drop("stored_rows_before").toArrow(), run_sql(expected_sql, data_dir)
    )
    assert report_df.filter("stored_rows_before < gold_rows").isEmpty()


@pytest.mark.parametrize(
    "finished", [False, True], ids=["before recording", "before the catalog knows"]
)
def test_interrupted_merge_is_not_visible_and_can_be_retried(
    spark, frame, lake, finished
):
    target = ScdTable(spark, lake.gold("target"), CHANGE_SPEC)
    target.merge(frame(CHANGES_SCHEMA, (1, 1, "old", 0)))
    changes_df = frame(CHANGES_SCHEMA, (1, 2, "new", 0), (2**30, 2, "far away", 0))
    with stopped_at(files.JobState, "write", finished):
        target.merge(changes_df)
    assert_rows(target.read(), (1, 1, "old", 0))
    target.merge(changes_df)
    assert_rows(target.read(), (1, 2, "new", 0), (2**30, 2, "far away", 0))


def test_merge_rejects_changed_key_columns(spark, frame, lake):
    target = ScdTable(spark, lake.gold("target"), CHANGE_SPEC)
    target.merge(frame(CHANGES_SCHEMA, (1, 1, "old", 0)))
    with pytest.raises(ValueError, match="rebuild"):
        ScdTable(spark, target.table, ChangeSpec(["note"], "seq")).merge(
            frame(CHANGES_SCHEMA, (2, 2, "new", 0))
        )
    assert_rows(target.read(), (1, 1, "old", 0))


def test_rejects_invalid_scd_configuration(spark, frame, lake):
    for options in (
        {"scd_type": 3},
        {"untracked": ["note"]},
        {"rules": {HAS_KEY: "true"}},
    ):
        with pytest.raises(ValueError):
            ScdTable(spark, lake.gold("target"), CHANGE_SPEC, **options)
    with pytest.raises(ValueError, match="list"):
        ChangeSpec("k", "seq")
    with pytest.raises(ValueError, match="absent"):
        history(frame(CHANGES_SCHEMA), CHANGE_SPEC, ["absent"])
    with pytest.raises(ValueError, match="valid_to"):
        history(frame(f"{CHANGES_SCHEMA}, valid_to int"), CHANGE_SPEC)
