"""Tests that exact distinct counts scale their partition count with the input, bounding per-task hash table size."""

import re

from pyspark.sql import DataFrame

from playlake.audits.quality import column_profile
from playlake.expected import expected_sql
from playlake.marts.listeners import user_listening_summary
from playlake.marts.listening import listening_rollup
from playlake.session import ROWS_PER_TASK_SETTING
from playlake.tables import PLAYS
from tests.comparison import assert_matches_sql
from tests.support import get_physical_plan


def run_in_small_tasks(spark, data_dir, query) -> DataFrame:
    """Assert the query returns the expected rows using at least eight shuffle partitions (the session sets two)."""
    spark.conf.set(ROWS_PER_TASK_SETTING, str(PLAYS.read(spark, data_dir).count() // 8))
    original_conf = spark.conf.getAll
    result_df = query(spark, data_dir)
    assert (
        min(
            map(
                int,
                re.findall(
                    r"Exchange hashpartitioning\(.*, (\d+)\)",
                    get_physical_plan(result_df),
                ),
            )
        )
        >= 8
    )
    assert_matches_sql(result_df, expected_sql(query), data_dir)
    assert spark.conf.getAll == original_conf
    return result_df


def test_rollup_scales_partitions_with_play_count(spark, awkward_dir):
    run_in_small_tasks(spark, awkward_dir, listening_rollup)


def test_column_profile_scales_partitions_and_aggregates_columns_separately(
    spark, awkward_dir
):
    assert "Expand" not in get_physical_plan(
        run_in_small_tasks(spark, awkward_dir, column_profile)
    )


def test_user_summary_scales_partitions_and_avoids_null_track_id_skew(
    spark, awkward_dir
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_physical_plan(
        run_in_small_tasks(spark, awkward_dir, user_listening_summary)
    )
    assert re.search(
        r"Exchange hashpartitioning\(coalesce\(track_id#\w+, user_id#", plan
    )
