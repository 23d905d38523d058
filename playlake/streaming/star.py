"""Incremental joins of streaming plays to the changing user and track dimensions."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from playlake.concurrency import run_concurrently
from playlake.lakehouse import Table
from playlake.operators.bloom import might_match
from playlake.operators.joins import lookup_join
from playlake.sinks.batch_table import PREVIOUS_COLUMN, BatchTable
from playlake.streaming.runner import for_each_batch
from playlake.tables import LOAD_COLUMN, PLAYS, TRACKS, USERS, SourceTable

_PLAY_COLUMNS = ("user_id", "track_id", "listen_duration")
_WIDE_COLUMNS = {
    PLAYS: _PLAY_COLUMNS,
    USERS: ("user_name", "tier"),
    TRACKS: ("track_name",),
}
_DIMENSIONS = (USERS, TRACKS)
_ALTERED, _KNOWN = "altered_in_batch", "was_known"


def append_enriched_plays(
    plays: DataFrame, users: DataFrame, tracks: DataFrame, table: Table
) -> None:
    """Append the stream's pending plays, enriched with the latest records in `users` and `tracks`.

    The output is append-only. Duplicates of a row arrive in the same load, and therefore the same batch,
    so deduplication needs no state.
    """
    enriched_table = BatchTable(plays.sparkSession, table)

    def enrich(batch_df: DataFrame) -> DataFrame:
        df = batch_df.select(PLAYS.key, LOAD_COLUMN, *_PLAY_COLUMNS).distinct()
        df = lookup_join(
            df, USERS.latest(users).select(USERS.key, "tier", "country"), USERS.key
        )
        df = lookup_join(
            df,
            TRACKS.latest(tracks).select(TRACKS.key, "track_name", "artist_id"),
            TRACKS.key,
        )
        return df.select(
            PLAYS.key,
            LOAD_COLUMN,
            *_PLAY_COLUMNS,
            "tier",
            "country",
            "track_name",
            "artist_id",
        )

    if not for_each_batch(
        plays,
        table.checkpoint,
        lambda batch_df, batch_id: enriched_table.append(enrich(batch_df), batch_id),
    ):
        enriched_table.register(enrich(plays).schema)


def refresh_wide_plays(
    plays: DataFrame, users: DataFrame, tracks: DataFrame, table: Table
) -> None:
    """Maintain a wide table from three streams, with one row per play and its latest user and track attributes.

    Companion tables store the current plays, users and tracks. Each batch joins the plays whose own, user or
    track output columns changed. All three streams share one checkpoint, and every table records its last
    committed batch, so an interrupted batch resumes where it stopped.
    """
    spark = plays.sparkSession
    wide_table = BatchTable(spark, table, PLAYS.keys)
    state_tables = {
        source: BatchTable(
            spark, table.companion(source.name), source.keys, [_ALTERED, _KNOWN]
        )
        for source in _WIDE_COLUMNS
    }
    wide_table.register(_denormalize_plays(plays, users, tracks).schema)

    def upsert_changes(
        source: SourceTable, changes_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Upsert the source's changes and return the rows that are new or whose output columns changed."""
        state_table = state_tables[source]
        tracked_columns = _WIDE_COLUMNS[source]
        state_table.register(
            changes_df.withColumns({_ALTERED: lit(batch_id), _KNOWN: lit(False)}).schema
        )
        previous_values = when(
            isnotnull(PREVIOUS_COLUMN),
            struct(*(col(PREVIOUS_COLUMN)[name] for name in tracked_columns)),
        )
        change_metadata = {
            _ALTERED: when(
                ~struct(*tracked_columns).eqNullSafe(previous_values), batch_id
            ),
            _KNOWN: isnotnull(PREVIOUS_COLUMN),
        }
        upserts_df = state_table.winners(
            changes_df, source.versioning, remembered=tracked_columns
        )
        state_table.append(
            upserts_df.withColumns(change_metadata).drop(PREVIOUS_COLUMN), batch_id
        )
        return state_table.newest_rows().filter(col(_ALTERED) == batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        source_dfs = {
            source: batch_df.filter(isnotnull(source.name)).select(f"{source.name}.*")
            for source in state_tables
        }
        changed_dfs = dict(
            zip(
                state_tables,
                run_concurrently(
                    spark,
                    lambda source: upsert_changes(source, source_dfs[source], batch_id),
                    state_tables,
                ),
            )
        )
        changed_plays_df = changed_dfs[PLAYS].select(*_output_columns(PLAYS))
        dimension_dfs = [state_tables[dimension].rows() for dimension in _DIMENSIONS]
        if not wide_table.folders:
            wide_table.append(
                _denormalize_plays(changed_plays_df, *dimension_dfs), batch_id
            )
            return
        unchanged_df, stale_df = _split_unchanged_and_stale(
            wide_table.rows(), changed_dfs
        )
        joined_df = _denormalize_plays(
            changed_plays_df.unionByName(stale_df), *dimension_dfs
        )
        if wide_table.is_due_for_rewrite(changed_plays_df):
            wide_table.rewrite(unchanged_df.unionByName(joined_df), batch_id)
        else:
            wide_table.append(joined_df, batch_id)

    tagged_streams = (
        stream.select(
            struct(*_output_columns(source), *source.versioning.order).alias(
                source.name
            )
        )
        for source, stream in ((PLAYS, plays), (USERS, users), (TRACKS, tracks))
    )
    combined_stream = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_streams,
    )
    for_each_batch(combined_stream, table.checkpoint, process_batch)


def _output_columns(source: SourceTable) -> list[str]:
    return [source.key, *_WIDE_COLUMNS[source]]


def _split_unchanged_and_stale(
    wide_df: DataFrame, changed_dfs: Mapping[SourceTable, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the unchanged wide rows and the stale plays to rejoin. Both exclude plays updated in this batch.

    Bloom filters split the rows without a shuffle. False positives are harmless: they rejoin to the same values.
    """
    updated_keys_df = changed_dfs[PLAYS].filter(_KNOWN).select(PLAYS.key)
    changed_key_dfs = [
        updated_keys_df,
        *(changed_dfs[dimension].select(dimension.key) for dimension in _DIMENSIONS),
    ]
    play_match, user_match, track_match = run_concurrently(
        wide_df.sparkSession,
        lambda keys_df: might_match(wide_df, keys_df),
        changed_key_dfs,
    )
    plays = wide_df.select(*_output_columns(PLAYS))
    false_positives_df = plays.filter(play_match).join(
        updated_keys_df, PLAYS.key, "left_anti"
    )
    stale_df = plays.filter(~play_match & (user_match | track_match)).unionByName(
        false_positives_df
    )
    return wide_df.filter(~(play_match | user_match | track_match)), stale_df


def _denormalize_plays(
    plays: DataFrame, users: DataFrame, tracks: DataFrame
) -> DataFrame:
    """Join plays to users and tracks. Each input must have one row per key."""
    wide_df = plays.select(*_output_columns(PLAYS))
    for dimension, dimension_df in ((USERS, users), (TRACKS, tracks)):
        match_flag = lit(True).alias(f"has_{dimension.key}")
        wide_df = lookup_join(
            wide_df,
            dimension_df.select(*_output_columns(dimension), match_flag),
            dimension.key,
        )
    is_resolved = isnotnull(f"has_{USERS.key}") & isnotnull(f"has_{TRACKS.key}")
    return wide_df.select(
        *_output_columns(PLAYS),
        *_WIDE_COLUMNS[USERS],
        *_WIDE_COLUMNS[TRACKS],
        is_resolved.alias("is_resolved"),
    )
