"""Play aggregation marts. Plays are deduplicated to the latest record per stream_id."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    isnotnull,
    least,
    lit,
    row_number,
    zeroifnull,
)

from playlake.functions.measures import (
    SKIP_BELOW_SECONDS,
    credible_seconds,
    duration_class,
)
from playlake.functions.text import label, label_or_unknown
from playlake.functions.time import utc_month, utc_week
from playlake.lakehouse import Lakehouse
from playlake.operators.joins import lookup_join
from playlake.session import get_sized_session
from playlake.sinks.catalog import publish
from playlake.tables import ARTISTS, DATES, PLAYS, TRACKS, USERS
from playlake.views.star import with_dimensions_as_of_play

CHART_LENGTH = 10
# The grain of a rollup row, indexed by the number of hierarchy columns rolled up.
GRAINS = ("track", "artist", "genre", "total")


def device() -> Column:
    """Return the normalized `device_type` column."""
    return label_or_unknown("device_type").alias("device_type")


def daily_listening_mart(
    spark: SparkSession, data_dir: str, lake: Lakehouse | None = None
) -> DataFrame:
    """Publish plays, listeners and listening time per date key and device to the gold table `daily_listening`."""
    measures = {
        "plays": count("*"),
        "listeners": count_distinct("user_id"),
        "listen_seconds": F.sum(credible_seconds(col("listen_duration"))),
    }
    dates = DATES.current(spark, data_dir).select(DATES.key, "date", "is_holiday")
    summary = (
        PLAYS.current(spark, data_dir)
        .groupBy(DATES.key, device())
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(dates, DATES.key, "left")
        .select(DATES.key, "device_type", "date", "is_holiday", *measures)
    )
    return publish(
        summary, (lake or Lakehouse.of_session(spark)).gold("daily_listening")
    )


def weekly_track_chart(
    spark: SparkSession, data_dir: str, top_n: int = CHART_LENGTH
) -> DataFrame:
    """Return the `top_n` most played tracks per week and listener country."""
    plays = PLAYS.current(spark, data_dir).dropna(subset=[PLAYS.time, TRACKS.key])
    countries = USERS.current(spark, data_dir).select(USERS.key, "country")
    # Pre-aggregate per listener to shrink the join input and avoid a distinct count.
    per_listener = plays.groupBy(
        utc_week(PLAYS.time).alias("week_start"), TRACKS.key, USERS.key
    ).count()
    rank_window = Window.partitionBy("week_start", "country").orderBy(
        desc("plays"), desc("listeners"), TRACKS.key
    )
    chart = (
        lookup_join(per_listener, countries, USERS.key)
        .groupBy("week_start", label_or_unknown("country").alias("country"), TRACKS.key)
        .agg(F.sum("count").alias("plays"), count(USERS.key).alias("listeners"))
        .withColumn("chart_rank", row_number().over(rank_window))
        .filter(col("chart_rank") <= top_n)
    )
    enriched = lookup_join(
        chart,
        TRACKS.current(spark, data_dir).select(TRACKS.key, "track_name"),
        TRACKS.key,
    )
    return enriched.select(
        "week_start",
        "country",
        "chart_rank",
        TRACKS.key,
        "track_name",
        "plays",
        "listeners",
    )


def artist_royalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute royalties per artist and month, using a point-in-time join to get each play's royalty rate."""
    raw_plays = PLAYS.read(spark, data_dir)
    payable = (
        PLAYS.latest(raw_plays)
        .filter(isnotnull(PLAYS.time) & (col("listen_duration") >= SKIP_BELOW_SECONDS))
        .select(PLAYS.key, PLAYS.time, TRACKS.key)
    )
    priced = with_dimensions_as_of_play(
        payable, raw_plays, data_dir, {TRACKS: [ARTISTS.key, "royalty_rate"]}
    )
    track = col(TRACKS.name)
    royalties = priced.groupBy(
        utc_month(PLAYS.time).alias("month_start"),
        track[ARTISTS.key].alias(ARTISTS.key),
    ).agg(
        count("*").alias("payable_plays"),
        count_if(track["royalty_rate"].isNull()).alias("unpriced_plays"),
        zeroifnull(F.sum(track["royalty_rate"])).alias("amount"),
    )
    enriched = lookup_join(
        royalties,
        ARTISTS.current(spark, data_dir).select(ARTISTS.key, "artist_name"),
        ARTISTS.key,
    )
    return enriched.select(
        "month_start",
        ARTISTS.key,
        "artist_name",
        "payable_plays",
        "unpriced_plays",
        "amount",
    )


def completion_by_duration_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completion and skip metrics by track duration class and device."""
    listen_duration = col("listen_duration")
    track_duration = col("duration_sec")
    tracks = (
        TRACKS.current(spark, data_dir)
        .filter(track_duration > 0)
        .select(TRACKS.key, track_duration)
    )
    return (
        lookup_join(
            PLAYS.current(spark, data_dir).filter(listen_duration >= 0),
            tracks,
            TRACKS.key,
            "inner",
        )
        .groupBy(duration_class(track_duration).alias("durationFlag"), device())
        .agg(
            count("*").alias("plays"),
            count_if(listen_duration >= track_duration).alias("full_plays"),
            count_if(listen_duration < SKIP_BELOW_SECONDS).alias("skips"),
            avg(least(listen_duration / track_duration, lit(1.0))).alias(
                "mean_completion"
            ),
        )
    )


def listening_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays and distinct listeners per track, per artist, per genre and in total."""
    spark = get_sized_session(PLAYS.read(spark, data_dir))
    hierarchy = ["genre", ARTISTS.key, TRACKS.key]
    track_artists = TRACKS.current(spark, data_dir).select(TRACKS.key, ARTISTS.key)
    artist_genres = ARTISTS.current(spark, data_dir).select(
        ARTISTS.key, label("genre").alias("genre")
    )
    per_listener = PLAYS.current(spark, data_dir).groupBy(TRACKS.key, USERS.key).count()
    grain = lit(list(GRAINS))[bit_count(grouping_id())]
    return (
        lookup_join(
            per_listener,
            lookup_join(track_artists, artist_genres, ARTISTS.key),
            TRACKS.key,
        )
        .rollup(*hierarchy)
        .agg(
            grain.alias("grain"),
            F.sum("count").alias("plays"),
            count_distinct(USERS.key).alias("listeners"),
        )
        .select("grain", *hierarchy, "plays", "listeners")
    )
