"""Ordered per-key window operations that tolerate data skew.

A regular window sends all rows for a key to one task. A `Timeline` samples the data, detects hot keys, and
range-partitions each of them into slices of consecutive rows. Windows then run per slice, and a small lookup
table carries over the value that each slice needs from its neighbours. Sampling affects only the slice
boundaries, never the result. If there are no hot keys, regular windows are used.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    get,
    inline,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from playlake.functions.names import column
from playlake.functions.time import MICROS_PER_SECOND, micros_between
from playlake.scratch import materialize
from playlake.session import get_shuffle_partitions

# Keys with fewer rows than this are never split.
MIN_SLICE_ROWS_SETTING = "spark.playlake.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 50_000
SLICES_PER_SHUFFLE_PARTITION = 4
SAMPLES_PER_SLICE = 32

SLICE_COLUMN = "_timeline_slice"
_KEY_LIST_COLUMN = "_timeline_key_list"
_BOUNDARIES_COLUMN = "_timeline_cuts"
_FIRST = "_timeline_first"
_LAST = "_timeline_last"
_BEFORE = "_timeline_before"
_AFTER = "_timeline_after"


@dataclass(frozen=True)
class Timeline:
    """Windows partitioned by `keys` and sorted by `order`, which should be unique within each key.

    `cuts` has one row per hot key with the sorted lower boundaries of its slices. Regardless of data size,
    there are only about SLICES_PER_SHUFFLE_PARTITION boundaries per shuffle partition. This limits the size of
    both tables that this class broadcasts: the boundaries, and the carry-over table with one row per slice.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: DataFrame | None = None
    most_cuts: int = 0

    @classmethod
    def fit(
        cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> "Timeline":
        """Compute slice boundaries from `df`, which can be any cheap proxy for the data, such as its raw form."""
        return cls.fit_each(df, [keys], order_cols)[0]

    @classmethod
    def fit_each(
        cls,
        df: DataFrame,
        key_lists: Sequence[Sequence[str]],
        order_cols: Sequence[str],
    ) -> list["Timeline"]:
        """Fit a timeline for each list of keys, sharing a single count and a single sample of `df`."""
        spark = df.sparkSession
        row_count = df.count()
        num_slices = SLICES_PER_SHUFFLE_PARTITION * get_shuffle_partitions(spark)
        min_slice_rows = int(
            spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
        )
        rows_per_slice = max(min_slice_rows, -(-row_count // num_slices))
        timelines = [cls(keys, order_cols) for keys in key_lists]
        if row_count <= rows_per_slice:
            return timelines
        stride = min(SAMPLES_PER_SLICE, rows_per_slice)
        key_names = list(dict.fromkeys(chain(*key_lists)))
        key_structs = (
            struct(
                lit(index).alias(_KEY_LIST_COLUMN),
                *(when(lit(n in keys), column(n)).alias(n) for n in key_names),
            )
            for index, keys in enumerate(key_lists)
        )
        group_cols = [col(_KEY_LIST_COLUMN), *map(column, key_names)]
        boundaries = (
            df.select(
                *map(column, key_names),
                timelines[0]._position().alias(_BOUNDARIES_COLUMN),
            )
            .sample(stride / rows_per_slice, seed=0)
            .select(inline(array(*key_structs)), _BOUNDARIES_COLUMN)
            .withColumn(
                SLICE_COLUMN,
                row_number().over(
                    Window.partitionBy(*group_cols).orderBy(_BOUNDARIES_COLUMN)
                ),
            )
            .filter(col(SLICE_COLUMN) % stride == 0)
            .groupBy(*group_cols)
            .agg(sort_array(collect_set(_BOUNDARIES_COLUMN)).alias(_BOUNDARIES_COLUMN))
        )
        # Collect once so that retried tasks always see the same boundaries.
        collected = boundaries.toArrow()
        for index, keys in enumerate(key_lists):
            if key_boundaries := collected.filter(
                pc.equal(collected[_KEY_LIST_COLUMN], index)
            ).select([*keys, _BOUNDARIES_COLUMN]):
                schema = boundaries.select(
                    *map(column, key_boundaries.column_names)
                ).schema
                max_boundaries = pc.max(
                    pc.list_value_length(key_boundaries[_BOUNDARIES_COLUMN])
                ).as_py()
                timelines[index] = cls(
                    keys,
                    order_cols,
                    spark.createDataFrame(key_boundaries, schema),
                    max_boundaries,
                )
        return timelines

    def place(self, df: DataFrame) -> DataFrame:
        """Add the SLICE_COLUMN that the window methods require. It is null for keys that are not split."""
        if self.cuts is None:
            return df
        df = self._attach(df, self.cuts, self.keys).withColumn(
            SLICE_COLUMN, when(isnotnull(_BOUNDARIES_COLUMN), 0)
        )
        # Binary search for the number of boundaries at or before the row, one bit per step.
        for bit in reversed(range(self.most_cuts.bit_length())):
            boundary_reached = (
                get(_BOUNDARIES_COLUMN, col(SLICE_COLUMN) + (2**bit - 1))
                <= self._position()
            )
            df = df.withColumn(
                SLICE_COLUMN,
                col(SLICE_COLUMN) + when(boundary_reached, 2**bit).otherwise(0),
            )
        return df.drop(_BOUNDARIES_COLUMN)

    def prepare(self, df: DataFrame) -> DataFrame:
        """Assign slices with `place`, and materialize the result if the carry-over table will read it again."""
        return df if self.cuts is None else materialize(self.place(df))

    def with_neighbours(
        self,
        df: DataFrame,
        columns: Sequence[str],
        lag_col: str = "previous",
        lead_col: str = "following",
        known: DataFrame | None = None,
    ) -> DataFrame:
        """Add two structs with `columns` from the key's previous and next rows, or null if there is no such row.

        `known` is an optional cheaper source for the carry-over table, with the same values at the same positions.
        """
        value = struct(*map(column, columns))
        window = self._window()
        result = df.withColumns(
            {lag_col: lag(value).over(window), lead_col: lead(value).over(window)}
        )
        if self.cuts is None:
            return result
        return (
            self._attach(
                result,
                self._hand_over(df if known is None else known, value),
                [*self.keys, SLICE_COLUMN],
            )
            .withColumns(
                {
                    lag_col: coalesce(lag_col, _BEFORE),
                    lead_col: coalesce(lead_col, _AFTER),
                }
            )
            .drop(_BEFORE, _AFTER)
        )

    def fill_forward(
        self, df: DataFrame, col_name: str, known: DataFrame | None = None
    ) -> DataFrame:
        """Forward-fill nulls in `col_name` with the key's most recent non-null value.

        `known` is an optional subset of `df` containing all non-null values, which avoids scanning the rest twice.
        """
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        result = df.withColumn(
            col_name, last(col_name, ignorenulls=True).over(running_window)
        )
        if self.cuts is None:
            return result
        carry_over = self._hand_over(df if known is None else known, col(col_name))
        return (
            self._attach(result, carry_over, [*self.keys, SLICE_COLUMN])
            .withColumn(col_name, coalesce(col_name, _BEFORE))
            .drop(_BEFORE, _AFTER)
        )

    def with_session_start(
        self, df: DataFrame, output_col: str, gap_seconds: int
    ) -> DataFrame:
        """Add each row's session start time. An inactivity gap of at least `gap_seconds` ends a session.

        The first `order` column is the event time. There is no need to call `place` first. Rows are sessionized per
        slice in a single sort, and only sessions at a slice boundary are then merged with earlier ones.
        """
        event_time = column(self.order[0])
        session_start = col(output_col)
        window = self._window()

        def is_within_gap(earlier: Column, later: Column) -> Column:
            return micros_between(earlier, later) < gap_seconds * MICROS_PER_SECOND

        start_marker = when(
            is_within_gap(lag(event_time).over(window), event_time), None
        ).otherwise(event_time)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        result = (
            self.place(df)
            .withColumn(output_col, start_marker)
            .withColumn(output_col, F.max(session_start).over(running_window))
        )
        if self.cuts is None:
            return result
        result = materialize(result)
        group_cols = [*map(column, self.keys), SLICE_COLUMN]
        slice_bounds = (
            result.filter(isnotnull(SLICE_COLUMN))
            .groupBy(*group_cols)
            .agg(
                F.min(event_time).alias(_FIRST),
                F.max(event_time).alias(_LAST),
                F.max(session_start).alias(output_col),
            )
        )
        preceding_slices = self._slices_passed(asc(SLICE_COLUMN))
        is_first_session = session_start == col(_FIRST)
        slice_bounds = slice_bounds.withColumn(
            _BEFORE, F.max(_LAST).over(preceding_slices)
        )
        continues_session = is_within_gap(col(_BEFORE), col(_FIRST))
        start_in_slice = when(continues_session & is_first_session, None).otherwise(
            session_start
        )
        carry_over = slice_bounds.select(
            *group_cols,
            _FIRST,
            when(continues_session, F.max(start_in_slice).over(preceding_slices)).alias(
                _BEFORE
            ),
        )
        return (
            self._attach(result, carry_over, [*self.keys, SLICE_COLUMN])
            .withColumn(
                output_col,
                coalesce(when(is_first_session, col(_BEFORE)), session_start),
            )
            .drop(SLICE_COLUMN, _FIRST, _BEFORE)
        )

    def numbered(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a 1-based row number within each key."""
        result = df.withColumn(
            output_col, row_number().over(self._window()).cast("long")
        )
        if self.cuts is None:
            return result
        keys = [column(key) for key in self.keys]
        slice_sizes = (
            df.filter(isnotnull(SLICE_COLUMN))
            .groupBy(*keys, SLICE_COLUMN)
            .agg(count("*").alias(_BEFORE))
        )
        offsets = slice_sizes.withColumn(
            _BEFORE, F.sum(_BEFORE).over(self._slices_passed(asc(SLICE_COLUMN)))
        )
        return (
            self._attach(result, offsets, [*self.keys, SLICE_COLUMN])
            .withColumn(output_col, col(output_col) + zeroifnull(_BEFORE))
            .drop(_BEFORE)
        )

    def _position(self) -> Column:
        return struct(*map(column, self.order))

    def _window(self) -> WindowSpec:
        partition_cols = self.keys if self.cuts is None else [*self.keys, SLICE_COLUMN]
        return Window.partitionBy(*map(column, partition_cols)).orderBy(
            *map(column, self.order)
        )

    def _slices_passed(self, sort_order: Column) -> WindowSpec:
        """Return a window over the key's preceding slices in `sort_order`, for a table with one row per slice."""
        window = Window.partitionBy(*map(column, self.keys)).orderBy(sort_order)
        return window.rowsBetween(Window.unboundedPreceding, -1)

    def _hand_over(self, df: DataFrame, value: Column) -> DataFrame:
        """Build the carry-over table with the nearest non-null `value` before and after each slice."""
        keys = [column(key) for key in self.keys]
        boundary_values = (
            df.filter(isnotnull(SLICE_COLUMN) & value.isNotNull())
            .groupBy(*keys, SLICE_COLUMN)
            .agg(
                min_by(value, self._position()).alias(_FIRST),
                max_by(value, self._position()).alias(_LAST),
            )
        )
        slices = self.cuts.select(
            *keys,
            explode(sequence(lit(0), size(_BOUNDARIES_COLUMN))).alias(SLICE_COLUMN),
        )
        return self._attach(slices, boundary_values, [*self.keys, SLICE_COLUMN]).select(
            *keys,
            SLICE_COLUMN,
            last(_LAST, ignorenulls=True)
            .over(self._slices_passed(asc(SLICE_COLUMN)))
            .alias(_BEFORE),
            last(_FIRST, ignorenulls=True)
            .over(self._slices_passed(desc(SLICE_COLUMN)))
            .alias(_AFTER),
        )

    @staticmethod
    def _attach(
        df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Broadcast and left-join a lookup table with at most one row per slice, using null-safe equality."""
        key_aliases = {
            name: f"_timeline_on_{index}" for index, name in enumerate(join_keys)
        }
        join_condition = reduce(
            operator.and_,
            (
                column(name).eqNullSafe(col(alias))
                for name, alias in key_aliases.items()
            ),
        )
        return df.join(
            broadcast(lookup_df.withColumnsRenamed(key_aliases)), join_condition, "left"
        ).drop(*key_aliases.values())
