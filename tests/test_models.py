"""Tests that compare the models with simple baselines on held-out plays and cover edge-case inputs."""

import shutil

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from playlake.audits.anomalies import load_anomaly_alerts
from playlake.marts.networks import track_transition_rank
from playlake.models.churn import churn_prediction
from playlake.models.recommendations import track_recommendations
from playlake.models.segments import DAYPART_SHARE_COLUMNS, listener_segments
from playlake.models.skips import skip_prediction
from tests.comparison import run_sql
from tests.support import collect_rows

MODELS = [churn_prediction, skip_prediction, track_recommendations, listener_segments]
CHURN_DAY = pd.Timestamp("2025-03-10", tz="UTC")
SPLIT_DAY = pd.Timestamp("2025-03-17", tz="UTC")


def load_complete_plays(data_dir: str, *required_columns: str) -> pd.DataFrame:
    latest_sql = "SELECT DISTINCT ON (stream_id) * FROM fact_stream ORDER BY stream_timestamp DESC NULLS LAST, load_no DESC"
    not_null_filter = " AND ".join(
        f"{name} IS NOT NULL" for name in ("stream_timestamp", *required_columns)
    )
    return run_sql(
        f"SELECT * FROM ({latest_sql}) WHERE {not_null_filter}", data_dir
    ).to_pandas()


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_churn_model_is_comparable_to_recency_baseline(spark, data_dir):
    scored = (
        churn_prediction(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("user_id")
        .sort_index()
    )
    plays = load_complete_plays(data_dir, "user_id")
    day_offsets = (plays.stream_timestamp - CHURN_DAY).dt.days
    last_plays = (
        plays[day_offsets.between(-42, -1)].groupby("user_id").stream_timestamp.max()
    )

    assert scored.last_play_at.to_dict() == last_plays.to_dict()
    assert list(scored.churned) == list(
        ~scored.index.isin(plays[day_offsets.between(0, 20)].user_id)
    )
    assert scored.churn_probability.between(0, 1).all()
    if len(scored) >= 500:
        baseline_auc = roc_auc(scored.churned, CHURN_DAY - scored.last_play_at)
        assert roc_auc(scored.churned, scored.churn_probability) > max(
            0.6, baseline_auc - 0.02
        )


def test_skip_model_beats_global_rate_and_is_comparable_to_user_rate(spark, data_dir):
    scored = (
        skip_prediction(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("stream_id")
        .sort_index()
    )
    plays = (
        load_complete_plays(data_dir, "listen_duration")
        .query("listen_duration >= 0")
        .set_index("stream_id")
        .sort_index()
    )
    plays["skipped"] = plays.listen_duration < 30
    train = plays[plays.stream_timestamp < SPLIT_DAY]
    holdout = plays[plays.stream_timestamp >= SPLIT_DAY]

    assert scored.skipped.equals(holdout.skipped)
    assert scored.skip_probability.between(0, 1).all()
    if len(train) >= 10_000:
        global_rate = train.skipped.mean()
        user_rate = holdout.user_id.map(train.groupby("user_id").skipped.mean()).fillna(
            global_rate
        )
        assert ((scored.skip_probability - scored.skipped) ** 2).mean() < (
            (global_rate - scored.skipped) ** 2
        ).mean()
        baseline_auc = roc_auc(scored.skipped, user_rate)
        assert roc_auc(scored.skipped, scored.skip_probability) >= baseline_auc - 0.01


def test_skip_model_has_no_label_leakage(spark, awkward_dir, tmp_path):
    modified_dir = shutil.copytree(awkward_dir, tmp_path / "altered")
    flip_labels_sql = f"""
        SELECT * REPLACE (CASE WHEN stream_timestamp >= '{SPLIT_DAY}' AND listen_duration >= 0
                               THEN if(listen_duration < 30, 100, 1) ELSE listen_duration END AS listen_duration)
        FROM fact_stream
    """
    pq.write_table(
        run_sql(flip_labels_sql, awkward_dir), modified_dir / "fact_stream.parquet"
    )
    results = (
        skip_prediction(spark, str(folder)).drop("skipped")
        for folder in (awkward_dir, modified_dir)
    )
    before, after = (dict(result.collect()) for result in results)
    assert before and after == pytest.approx(before, rel=1e-4)


@pytest.mark.parametrize(
    ("query", "since"),
    [(churn_prediction, CHURN_DAY), (track_recommendations, SPLIT_DAY)],
)
def test_predictions_have_no_temporal_leakage(
    spark, awkward_dir, tmp_path, query, since
):
    modified_dir = shutil.copytree(awkward_dir, tmp_path / "altered")
    replace_ids_sql = f"""
        SELECT * REPLACE (if(stream_timestamp >= '{since}', 100, user_id) AS user_id,
                          if(stream_timestamp >= '{since}', 200, track_id) AS track_id)
        FROM fact_stream
    """
    pq.write_table(
        run_sql(replace_ids_sql, awkward_dir), modified_dir / "fact_stream.parquet"
    )
    results = (
        collect_rows(query(spark, str(folder)).drop("churned"))
        for folder in (awkward_dir, modified_dir)
    )
    before, after = ({row[:-1]: row[-1] for row in rows} for rows in results)
    assert before and after == pytest.approx(before, rel=1e-4)


def test_recommendations_exclude_played_tracks_and_beat_popularity_baseline(
    spark, data_dir
):
    recs = (
        track_recommendations(spark, data_dir)
        .toArrow()
        .to_pandas()
        .sort_values(["user_id", "pick_rank"])
    )
    plays = load_complete_plays(data_dir, "user_id", "track_id")
    is_train = plays.stream_timestamp < SPLIT_DAY
    played_by_user = plays[is_train].groupby("user_id").track_id.agg(set)
    ranking = (
        plays[is_train]
        .groupby("track_id")
        .user_id.nunique()
        .sort_values(ascending=False, kind="stable")
        .index
    )

    assert set(recs.user_id) == {
        user for user, tracks in played_by_user.items() if len(tracks) < len(ranking)
    }
    assert np.isfinite(recs.score).all()
    for user, user_recs in recs.groupby("user_id"):
        unplayed_tracks = set(ranking) - played_by_user[user]
        assert list(user_recs.pick_rank) == list(
            range(1, min(10, len(unplayed_tracks)) + 1)
        )
        assert (
            user_recs.track_id.is_unique and set(user_recs.track_id) <= unplayed_tracks
        )
        assert user_recs.score.is_monotonic_decreasing
    if len(played_by_user) >= 500:
        holdout = set(zip(plays[~is_train].user_id, plays[~is_train].track_id))
        baseline = {
            (user, track)
            for user, tracks in played_by_user.items()
            for track in ranking[~ranking.isin(tracks)][:10]
        }
        assert len(holdout & set(zip(recs.user_id, recs.track_id))) >= 1.5 * len(
            holdout & baseline
        )


def test_segments_are_compact_clusters_of_daypart_shares(spark, data_dir):
    listeners = (
        listener_segments(spark, data_dir)
        .toArrow()
        .to_pandas()
        .set_index("user_id")
        .sort_index()
    )
    plays = load_complete_plays(data_dir, "user_id")
    shares = listeners[list(DAYPART_SHARE_COLUMNS)]
    expected_shares = pd.crosstab(
        plays.user_id, plays.stream_timestamp.dt.hour // 6, normalize="index"
    )

    assert list(listeners.index) == list(expected_shares.index)
    np.testing.assert_allclose(
        shares, expected_shares.reindex(columns=range(4), fill_value=0)
    )
    assert listeners.groupby(list(DAYPART_SHARE_COLUMNS)).segment.nunique().max() == 1
    if len(listeners) >= 500:
        centroids = shares.groupby(listeners.segment).mean()
        sq_distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
            axis=2
        )
        assigned_sq_distances = sq_distances[
            np.arange(len(listeners)), listeners.segment
        ]
        assert list(centroids.index) == [0, 1, 2, 3]
        assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
        assert (
            assigned_sq_distances.sum()
            <= ((shares - shares.mean()) ** 2).to_numpy().sum() / 2
        )


@pytest.mark.parametrize("query", [*MODELS, track_transition_rank, load_anomaly_alerts])
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0
