"""Hourly play aggregates per device type, emitted once the watermark closes each window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from playlake.functions.measures import credible_seconds
from playlake.functions.text import label_or_unknown
from playlake.lakehouse import Table
from playlake.session import SHUFFLE_PARTITIONS
from playlake.streaming.dedup import DEFAULT_LATENESS, EXACT_WATERMARK_SETTINGS
from playlake.streaming.runner import append_to_table
from playlake.tables import PLAYS

# A final no-data batch emits the windows closed by the run's input.
_SETTINGS = {
    **EXACT_WATERMARK_SETTINGS,
    "spark.sql.streaming.noDataMicroBatches.enabled": "true",
}
# State holds only one row per open window and device type, and records are partially aggregated before reaching it.
NUM_STATE_STORES = 4


def append_closed_hours(
    plays: DataFrame, table: Table, lateness: str = DEFAULT_LATENESS
) -> None:
    """Aggregate pending plays by hour and append windows ending at least `lateness` before the latest event."""
    hourly_df = (
        plays.withWatermark(PLAYS.time, lateness)
        .groupBy(
            window(PLAYS.time, "1 hour"),
            label_or_unknown("device_type").alias("device_type"),
        )
        .agg(
            count("*").alias("records"),
            F.sum(credible_seconds(col("listen_duration"))).alias("listen_seconds"),
        )
        .select(
            col("window.start").alias("hour_start"),
            "device_type",
            "records",
            "listen_seconds",
        )
    )
    append_to_table(
        hourly_df, table, {**_SETTINGS, SHUFFLE_PARTITIONS: str(NUM_STATE_STORES)}
    )
