"""Graph-based marts: track reissue lineage, linked accounts and track transition PageRank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from playlake.marts.listeners import (
    continues_session,
    listener_plays,
    listening_timeline,
)
from playlake.operators.graph import find_chain_roots, connected_components, page_rank
from playlake.operators.joins import lookup_join
from playlake.scratch import materialize
from playlake.tables import APP_SESSIONS, PLAYS, TRACKS, USERS


def track_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each track's original recording by following its reissue chain to the root."""
    parents = (
        TRACKS.current(spark, data_dir)
        .select(TRACKS.key, "parent_track_id")
        .toDF("node", "parent")
    )
    return find_chain_roots(parents).select(
        col("node").alias(TRACKS.key),
        col("origin").alias("origin_track_id"),
        col("depth").cast("int"),
        "status",
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a household ID to each account with an app session, grouping accounts connected by shared devices.

    Each user of a device is linked to its lowest user ID, which connects them without generating all pairs.
    """
    sessions = APP_SESSIONS.read(spark, data_dir).dropna(subset=USERS.key)
    user_devices = materialize(sessions.select(USERS.key, "device_id").distinct())
    owners = (
        user_devices.dropna().groupBy("device_id").agg(F.min(USERS.key).alias("owner"))
    )
    edges = (
        lookup_join(user_devices, owners, "device_id", "inner")
        .select(USERS.key, "owner")
        .toDF("src", "dst")
    )
    devices_owned = (
        user_devices.select(USERS.key, lit(0).alias("devices"))
        .union(owners.select("owner", lit(1)))
        .groupBy(USERS.key)
        .agg(F.sum("devices").alias("devices"))
    )
    members = materialize(
        devices_owned.join(
            connected_components(edges).toDF(USERS.key, "component"), USERS.key, "left"
        ).withColumn("component", coalesce("component", USERS.key))
    )
    groups = members.groupBy("component").agg(
        F.min(USERS.key).alias("group_id"),
        count("*").alias("group_users"),
        F.sum("devices").alias("group_devices"),
    )
    return lookup_join(members, groups, "component", "inner").select(
        USERS.key, "group_id", "group_users", "group_devices"
    )


def track_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's PageRank over the transitions between consecutive plays in a session."""
    raw_plays = PLAYS.read(spark, data_dir)
    timeline = listening_timeline(raw_plays)
    plays = (
        listener_plays(raw_plays)
        .select(USERS.key, PLAYS.time, PLAYS.key, TRACKS.key)
        .dropna()
    )
    previous = col("previous")
    track = col(TRACKS.key)
    src_track = when(
        continues_session(previous[PLAYS.time]) & (previous[TRACKS.key] != track),
        previous[TRACKS.key],
    )
    transitions = materialize(
        timeline.with_neighbours(timeline.prepare(plays), [PLAYS.time, TRACKS.key])
        .groupBy(src_track.alias("src"), track.alias("dst"))
        .agg(count("*").alias("weight"))
    )
    nodes = transitions.select(col("dst").alias("node")).distinct()
    return page_rank(nodes, transitions.dropna()).toDF(TRACKS.key, "score")
