"""Running totals per track, where an update to a play retracts its previous contribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct

from playlake.functions.measures import credible_seconds
from playlake.lakehouse import Table
from playlake.sinks import catalog
from playlake.sinks.batch_table import PREVIOUS_COLUMN, BatchTable
from playlake.streaming.runner import for_each_batch
from playlake.tables import PLAYS

_MEASURES = ("plays", "listen_seconds")
_BATCH_ID_COLUMN = "counted_in_batch"


def update_track_totals(plays: DataFrame, table: Table) -> None:
    """Incrementally update each track's play count and listening time from the stream's pending rows.

    The `<name>_counted` table stores the version of each play included in the totals. Each batch looks up its
    plays there, upserts the newer versions, and applies the deltas to the totals. Both writes record the batch
    ID, so an interrupted batch is safe to retry.
    """
    spark = plays.sparkSession
    state_table = BatchTable(
        spark,
        table.companion("counted"),
        PLAYS.keys,
        hidden=[PREVIOUS_COLUMN, _BATCH_ID_COLUMN],
    )
    if not catalog.get_publish_state(spark, table).read():
        catalog.publish(
            spark.range(0).select(
                *(col("id").alias(name) for name in ("track_id", *_MEASURES))
            ),
            table,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if catalog.get_publish_state(spark, table).read()["batch_id"] == batch_id:
            return
        seconds = credible_seconds(col("listen_duration")).alias("seconds")
        contributions_df = batch_df.select(
            PLAYS.key, *PLAYS.versioning.order, "track_id", seconds
        )
        state_table.register(contributions_df.schema)
        upserts_df = state_table.winners(
            contributions_df, PLAYS.versioning, remembered=["track_id", "seconds"]
        )
        state_table.append(
            upserts_df.withColumn(_BATCH_ID_COLUMN, lit(batch_id)), batch_id
        )
        deltas_df = _compute_deltas(
            state_table.newest_rows().filter(col(_BATCH_ID_COLUMN) == batch_id)
        )
        combined_df = spark.table(table.name).unionByName(deltas_df)
        totals_df = combined_df.groupBy("track_id").agg(
            *(F.sum(name).alias(name) for name in _MEASURES)
        )
        catalog.publish(totals_df.filter(col("plays") > 0), table, batch_id)

    catalog.register_published(spark, table)
    for_each_batch(plays, table.checkpoint, process_batch)


def _compute_deltas(upserts_df: DataFrame) -> DataFrame:
    """Return a positive delta for each play's new version and a negative delta for its previous one, if any."""
    delta_structs = (
        struct(
            version["track_id"].alias("track_id"),
            lit(sign).cast("long").alias("plays"),
            (sign * version["seconds"]).alias("listen_seconds"),
        )
        for version, sign in (
            (struct("track_id", "seconds"), 1),
            (col(PREVIOUS_COLUMN), -1),
        )
    )
    return upserts_df.select(inline(array(*delta_structs))).filter(
        isnotnull("track_id")
    )
