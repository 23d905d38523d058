"""Track recommendations based on taste clusters.

Listeners are clustered by play history using a multinomial mixture fitted with hard EM. Each cluster ranks the
whole catalogue, and listeners are recommended their cluster's top tracks that they have not played. There is no
user-track or track-track cross join, so the cost is linear in the size of the listening history.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    log,
    pmod,
    posexplode,
    row_number,
    sequence,
    when,
    zeroifnull,
)

from playlake.functions.time import instant
from playlake.marts.listeners import listener_plays
from playlake.operators.joins import lookup_join
from playlake.operators.timeline import Timeline
from playlake.scratch import materialize, materialize_with_metrics
from playlake.tables import PLAYS, TRACKS, USERS

TRAINING_CUTOFF = "2025-03-17 00:00:00"
NUM_TASTE_CLUSTERS = 12
ITERATIONS = 6
# Weight of the global popularity prior in each cluster's track distribution, relative to an average-sized cluster.
POPULARITY_WEIGHT = 0.1
# Listeners are joined to their cluster's ranking in pages of this many tracks.
PAGE_SIZE = 16


@dataclass(frozen=True)
class Tastes:
    """Cluster assignments. `members` holds (user_id, tracks, taste) per listener; `sizes` sums `tracks` per cluster."""

    members: DataFrame
    sizes: list[int]

    @classmethod
    def store(cls, members: DataFrame, num_clusters: int) -> "Tastes":
        sizes = (
            F.sum(when(col("taste") == i, col("tracks"))) for i in range(num_clusters)
        )
        materialized, metrics = materialize_with_metrics(
            members, sizes=array(*map(zeroifnull, sizes))
        )
        return cls(materialized, list(metrics["sizes"]))

    def audiences(self, history: DataFrame) -> DataFrame:
        """Count each track's listeners in total (`listeners`) and per cluster (`by_taste`)."""
        counts = array(*(count_if(col("taste") == i) for i in range(len(self.sizes))))
        return (
            self.label(history)
            .groupBy(TRACKS.key)
            .agg(count("*").alias("listeners"), counts.alias("by_taste"))
        )

    def label(self, history: DataFrame) -> DataFrame:
        return lookup_join(history, self.members, USERS.key, "inner")

    def probability(self, cluster_id: int, without_self: bool = False) -> Column:
        """Return the smoothed probability of this row's track given the cluster."""
        listeners = col("by_taste")[cluster_id]
        size = lit(self.sizes[cluster_id])
        if without_self:
            is_member = (col("taste") == cluster_id).cast("int")
            listeners = listeners - is_member
            size = size - is_member * col("tracks")
        prior_weight = POPULARITY_WEIGHT / len(self.sizes)
        return (listeners + prior_weight * col("listeners")) / (
            size + prior_weight * sum(self.sizes)
        )


def fit_taste_clusters(
    history: DataFrame,
    num_clusters: int = NUM_TASTE_CLUSTERS,
    iterations: int = ITERATIONS,
) -> Tastes:
    """Cluster users by their listening history, given as distinct (user_id, track_id) rows.

    Each iteration reassigns every listener to the cluster with the highest leave-one-out log-likelihood.
    Including their own plays would keep listeners stuck in their random initial cluster.
    """
    track_counts = history.groupBy(USERS.key).agg(count("*").alias("tracks"))
    model = Tastes.store(
        track_counts.withColumn("taste", pmod(F.hash(USERS.key), lit(num_clusters))),
        num_clusters,
    )
    for _ in range(iterations):
        log_likelihoods = array(
            *(
                F.sum(log(model.probability(i, without_self=True)))
                for i in range(num_clusters)
            )
        )
        best_cluster = (array_position("fits", array_max("fits")) - 1).cast("int")
        members = (
            lookup_join(
                model.label(history), model.audiences(history), TRACKS.key, "inner"
            )
            .groupBy(USERS.key, "tracks")
            .agg(log_likelihoods.alias("fits"))
            .select(USERS.key, "tracks", best_cluster.alias("taste"))
        )
        model = Tastes.store(members, num_clusters)
    return model


def recommend(history: DataFrame, model: Tastes, top_n: int = 10) -> DataFrame:
    """Return the `top_n` highest-scoring unplayed tracks for each listener.

    For a listener who has played k tracks, these are always within the first k + `top_n` entries of their
    cluster's ranking, so limiting the candidates to that depth gives an exact result.
    """
    scores = array(*map(model.probability, range(len(model.sizes))))
    rankings = materialize(
        model.audiences(history).select(
            TRACKS.key, posexplode(scores).alias("taste", "score")
        )
    )
    rankings = rankings.withColumn("lower_is_better", -col("score"))
    timeline = Timeline.fit(rankings, ["taste"], ["lower_is_better", TRACKS.key])
    rankings = timeline.numbered(timeline.place(rankings), "position")
    pages = model.members.select(
        USERS.key,
        "taste",
        explode(sequence(lit(1), _page_number(col("tracks") + top_n))).alias("page"),
    )
    return (
        lookup_join(
            pages,
            rankings.withColumn("page", _page_number(col("position"))),
            ["taste", "page"],
            "inner",
        )
        .join(history, [USERS.key, TRACKS.key], "left_anti")
        .withColumn(
            "pick_rank",
            row_number().over(Window.partitionBy(USERS.key).orderBy("position")),
        )
        .filter(col("pick_rank") <= top_n)
        .select(USERS.key, "pick_rank", TRACKS.key, "score")
    )


def track_recommendations(
    spark: SparkSession, data_dir: str, learn_before: str = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten unplayed tracks per listener, based on the plays before `learn_before` (UTC)."""
    plays = listener_plays(PLAYS.read(spark, data_dir)).filter(
        col(PLAYS.time) < instant(learn_before)
    )
    history = materialize(plays.select(USERS.key, TRACKS.key).dropna().distinct())
    return recommend(history, fit_taste_clusters(history))


def _page_number(position: Column) -> Column:
    return ceil(position / PAGE_SIZE).cast("int")
