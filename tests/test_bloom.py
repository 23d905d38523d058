"""Tests for the Bloom filter that drops unmatched rows before a join's shuffle."""

import pytest
from pyspark.sql.functions import col, count_if, lit

from playlake.operators import bloom
from playlake.operators.bloom import might_match
from playlake.sinks.batch_table import SMALL_TABLE_BYTES_SETTING, BatchTable
from tests.support import assert_rows, get_physical_plan


@pytest.mark.parametrize(
    ("most_words", "most_others"),
    [(2**21, 800), (2**10, 40_000)],
    ids=["roomy", "overfull"],
)
def test_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, most_words, most_others
):
    monkeypatch.setattr(bloom, "_MOST_WORDS", most_words)
    df = spark.range(100_000).selectExpr(
        "id", "string(id % 7) AS name", "id % 5 = 0 AS wanted"
    )
    filtered_df = df.filter(might_match(df, df.filter("wanted").select("id", "name")))
    true_positives, false_positives = filtered_df.agg(
        count_if("wanted"), count_if(~col("wanted"))
    ).first()
    assert true_positives == 20_000 and false_positives < most_others


@pytest.mark.parametrize("keys", [[], [(None,)]], ids=["no keys", "null key"])
def test_negated_filter_keeps_unmatched_rows(frame, keys):
    df = frame("k long", (1,), (None,))
    assert_rows(df.filter(~might_match(df, frame("k long", *keys))), (1,), (None,))


@pytest.mark.parametrize(
    ("own", "other"),
    [("1", "1L"), ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE")],
)
def test_equal_values_with_different_hashes_match(spark, own, other):
    df, keys_df = (spark.range(1).selectExpr(f"{value} AS k") for value in (own, other))
    assert df.filter(might_match(df, keys_df)).count() == 1


def test_large_table_lookup_filters_before_shuffle(spark, lake):
    spark.conf.set(SMALL_TABLE_BYTES_SETTING, "0")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = BatchTable(spark, lake.gold("stored"), ["id"])
    table.append(spark.range(1_000).withColumn("version", lit(1)))
    table.append(spark.range(5).withColumn("version", lit(2)))
    matched_df = table.rows_for(spark.range(4, 6))
    assert_rows(matched_df, (4, 2), (5, 1))
    post_shuffle_plan, _, pre_shuffle_plan = get_physical_plan(matched_df).partition(
        "Exchange"
    )
    assert "xxhash64" in pre_shuffle_plan and "xxhash64" not in post_shuffle_plan
