"""Listener segmentation by time of day."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, floor, lit

from playlake.functions.time import utc_hour
from playlake.marts.listeners import listener_plays
from playlake.scratch import materialize_with_metrics
from playlake.tables import PLAYS, USERS

# One column per six-hour daypart, starting at midnight UTC.
DAYPART_SHARE_COLUMNS = (
    "night_share",
    "morning_share",
    "afternoon_share",
    "evening_share",
)
HOURS_PER_DAYPART = 24 // len(DAYPART_SHARE_COLUMNS)


def listener_segments(
    spark: SparkSession, data_dir: str, segments: int = 4, seed: int = 0
) -> DataFrame:
    """Compute each listener's share of plays per daypart and cluster listeners on those shares with k-means."""
    daypart = floor(utc_hour(PLAYS.time) / HOURS_PER_DAYPART)
    shares = (
        (count_if(daypart == i) / count("*")).alias(name)
        for i, name in enumerate(DAYPART_SHARE_COLUMNS)
    )
    listener_shares, metrics = materialize_with_metrics(
        listener_plays(PLAYS.read(spark, data_dir)).groupBy(USERS.key).agg(*shares),
        listeners=count("*"),
    )
    if not metrics["listeners"]:
        return listener_shares.withColumn("segment", lit(0))
    features = VectorAssembler(
        inputCols=list(DAYPART_SHARE_COLUMNS), outputCol="features"
    ).transform(listener_shares)
    model = KMeans(
        k=segments, predictionCol="segment", maxIter=50, tol=1e-3, seed=seed
    ).fit(features)
    return model.transform(features).drop("features")
