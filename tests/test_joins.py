"""Tests for metadata-driven joins, as-of joins and the scalability of their physical plans."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from playlake.operators.dedup import keep_latest
from playlake.operators.joins import as_of_join, lookup_join
from playlake.operators.scd import ChangeSpec
from playlake.operators.spec_join import JoinEntry, join_by_spec
from playlake.views import star
from playlake.views.cleaning import plays_by_key
from tests.support import assert_rows, get_physical_plan, collect_rows


def test_join_keeps_unmatched_facts_and_fans_out_on_duplicate_keys(frame):
    tables = {
        "facts": frame("id int, k int", (1, 7), (2, 8), (3, None)),
        "names": frame("k int, name string", (7, "a"), (7, "b"), (None, "nobody")),
    }
    entries = [
        JoinEntry("facts", "f", " f.id "),
        JoinEntry(
            "names", "n", ["n.k", "concat(n.name, ', ', f.id) AS label"], "f.k = n.k"
        ),
    ]
    joined_df = join_by_spec(entries, tables.get)
    assert joined_df.columns == ["id", "k", "label"]
    assert_rows(
        joined_df, (1, 7, "a, 1"), (1, 7, "b, 1"), (2, None, None), (3, None, None)
    )


def test_join_spec_allows_wildcards_and_duplicate_column_names(frame):
    df = frame("k int, v int", (1, 2))
    joined_df = join_by_spec(
        [JoinEntry("t", "a", "a.*"), JoinEntry("t", "b", "b.k", "a.v = b.k")],
        lambda _: df,
    )
    assert joined_df.columns == ["k", "v", "k"]
    assert [tuple(row) for row in joined_df.collect()] == [(1, 2, None)]


def test_duplicates_are_preaggregated_and_expanded_across_partitions(spark, frame):
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    tables = {
        "facts": frame(
            "id int, k long, t int", (1, 7, 0), (2, 7, 9), (3, 8, 0), (4, None, 0)
        ),
        "changes": spark.range(80_502).selectExpr(
            "if(id = 0, 8, 7) AS k", "5 AS t", "id AS unused"
        ),
    }
    changes_entry = JoinEntry(
        "changes", "c", "c.t", "f.k = c.k AND c.t > f.t", count_by=["k", "t"]
    )
    joined_df = join_by_spec(
        [JoinEntry("facts", "f", "f.id"), changes_entry], tables.get
    )
    assert_rows(
        joined_df.groupBy("id", "t").count(),
        (1, 5, 80_501),
        (2, None, 1),
        (3, 5, 1),
        (4, None, 1),
    )
    assert (
        max(
            size
            for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
        )
        < 80_501 / 6
    )


@pytest.mark.parametrize(
    "entries",
    [
        [],
        [JoinEntry("t", "a", "a.k"), JoinEntry("t", "b", "b.k")],
        [JoinEntry("t", "a", "a.k"), JoinEntry("t", "A", condition="true")],
    ],
    ids=["no columns", "no condition", "same alias"],
)
def test_rejects_invalid_join_specs(frame, entries):
    with pytest.raises(ValueError):
        join_by_spec(entries, lambda _: frame("k int"))


@pytest.mark.parametrize("condition", ["a.k < b.k", "a.k = b.k - 1 OR a.k > 9"])
def test_non_equi_join_requires_opt_in(frame, condition):
    base_entry = JoinEntry("t", "a", "a.k")
    df = frame("k int", (1,), (2,))
    with pytest.raises(ValueError, match="equality"):
        join_by_spec(
            [base_entry, JoinEntry("t", "b", "b.k AS later", condition)], lambda _: df
        )
    opt_in_entry = JoinEntry(
        "t", "b", "b.k AS later", condition, compare_all_pairs=True
    )
    assert_rows(
        join_by_spec([base_entry, opt_in_entry], lambda _: df), (1, 2), (2, None)
    )


def test_per_play_aggregation_adds_no_shuffle(spark, awkward_dir):
    plays_df = plays_by_key(spark, awkward_dir)
    per_play_df = plays_df.groupBy("stream_id").agg(F.sum("copies"))
    assert get_physical_plan(per_play_df).count("Exchange") == get_physical_plan(
        plays_df
    ).count("Exchange")


def test_as_of_join_matches_latest_change_at_or_before_event(frame):
    events = frame(
        "id int, k int, t int",
        (1, 1, 9),
        (2, 1, 10),
        (3, 1, 25),
        (4, 1, None),
        (5, None, 30),
        (6, 2, 30),
    )
    changes = frame(
        "k int, seq int, v int",
        (1, 10, 1),
        (1, 10, 2),
        (1, 20, None),
        (1, None, 8),
        (None, 0, 9),
    )
    joined_df = as_of_join(
        events, ["t", "id"], changes, ChangeSpec(["k"], "seq", ["v"]), "state"
    )
    unmatched_rows = [(event_id, None, None) for event_id in (1, 4, 5, 6)]
    assert_rows(
        joined_df.select("id", "state.seq", "state.v"),
        (2, 10, 2),
        (3, 20, None),
        *unmatched_rows,
    )


def test_skewed_partition_is_split_when_dimension_cannot_be_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    spark.conf.set("spark.sql.shuffle.partitions", "32")
    fact_df = spark.range(90_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS id", "if(id % 3 = 0, 0, id % 997) AS k"
    )
    dim_df = keep_latest(
        spark.range(2_000).selectExpr("id % 997 AS k", "id AS version"),
        ["k"],
        ["version"],
    )
    totals_df = lookup_join(fact_df, dim_df, "k").agg(count("version"), F.max("id"))
    assert totals_df.collect()[0][0] == 90_000
    assert "skew=true" in get_physical_plan(totals_df)


def test_star_join_prunes_columns_and_partially_deduplicates_before_shuffle(
    spark, sample_dir
):
    plan = get_physical_plan(star.star_join(spark, sample_dir))
    assert "device_type" not in plan and "album_name" not in plan
    assert plan.count("row_number(), 1, Partial") == 3


@pytest.mark.parametrize(
    "query",
    [
        star.star_join,
        star.snowflake_join,
        star.theta_spec_join,
        star.point_in_time_join,
    ],
)
def test_joins_need_no_broadcast_cartesian_product_or_python_udf(
    spark, sample_dir, query
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = get_physical_plan(query(spark, sample_dir))
    assert not any(
        operator in plan for operator in ("Broadcast", "Cartesian", "Python")
    )
