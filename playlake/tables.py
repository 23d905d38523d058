"""Source table definitions for the listening service: keys and version ordering.

A source table holds every loaded version of its records, so keys are not unique. The `load_no` column
identifies the load that each row arrived in.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playlake.operators.dedup import keep_latest
from playlake.operators.scd import ChangeSpec

LOAD_COLUMN = "load_no"
CATALOG_PREFIX = "catalog:"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<data_dir>/<name>.parquet`.

    A `data_dir` such as `catalog:gold` names a database instead, which lets a query run on a lakehouse layer.
    """
    if str(data_dir).startswith(CATALOG_PREFIX):
        return spark.table(f"{data_dir.removeprefix(CATALOG_PREFIX)}.{name}")
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@dataclass(frozen=True)
class SourceTable:
    """A source table whose versions of each key are ordered by the CDC column `time`, then by `tie_break`."""

    name: str
    keys: tuple[str, ...]
    time: str
    tie_break: str = LOAD_COLUMN

    @property
    def key(self) -> str:
        """The key column. Only valid for tables with a single-column key."""
        (key,) = self.keys
        return key

    @property
    def versioning(self) -> ChangeSpec:
        return ChangeSpec(self.keys, self.time, (self.tie_break,))

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return read_table(spark, data_dir, self.name)

    def latest(self, df: DataFrame) -> DataFrame:
        """Return the latest record for each key. Rows with a null `time` are treated as the oldest."""
        return keep_latest(df, self.keys, self.versioning.order)

    def current(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return the table's current snapshot: the latest record for each key across all loads."""
        return self.latest(self.read(spark, data_dir))


PLAYS = SourceTable("fact_stream", ("stream_id",), "stream_timestamp")
USERS = SourceTable("dim_user", ("user_id",), "updated_at", tie_break="change_id")
TRACKS = SourceTable("dim_track", ("track_id",), "updated_at")
ARTISTS = SourceTable("dim_artist", ("artist_id",), "updated_at")
DATES = SourceTable("dim_date", ("date_key",), "date")
APP_SESSIONS = SourceTable("app_sessions", ("session_id",), "started_at")
PLAYLISTS = SourceTable("playlist_tracks", ("playlist_id", "track_id"), "updated_at")
PLAY_FEED = SourceTable("play_feed", ("play_id",), "changed_at")

STAR_TABLES = (USERS, TRACKS, DATES, ARTISTS, PLAYS)
