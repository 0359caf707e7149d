"""Skew-resistant window functions that avoid processing a hot key in a single task.

A plain window over ``order_id`` would sort all messages of the busiest order in one partition, so only non-hot
keys use the plain window, with its single shuffle. For hot keys, duplicate rows are collapsed and the rows are
split into time slices. Windows run within each slice, a second window runs over one summary row per slice, and
its cross-slice results are joined back. Both paths give the same results.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_and,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
    zeroifnull,
)

from doorstep.operators.skew import (
    detect_hot_keys,
    get_shuffle_partitions,
    with_time_slices,
)

# Column holding the number of identical input rows that a row represents.
COPIES = "copies"
COPIES_PER_CHUNK = 10_000

_SLICE = "time_slice"

Aggregate = Callable[[Column | str], Column]
Step = Callable[[DataFrame], DataFrame]

# For each aggregate, the function that merges its within-slice and cross-slice results.
_COMBINERS: dict[Aggregate, Callable[[Column, Column], Column]] = {
    F.min: least,
    F.max: greatest,
    F.sum: lambda local, cross_slice: zeroifnull(local) + zeroifnull(cross_slice),
}


class WindowFrame(Enum):
    """The rows of the same key that a running aggregate covers.

    ``BEFORE`` and ``AFTER`` exclude the current row, so they are only suitable for data without duplicates.
    ``UNTIL_NOW`` and ``FROM_NOW`` include all rows with the current row's timestamp.
    """

    BEFORE = auto()
    AFTER = auto()
    UNTIL_NOW = auto()
    FROM_NOW = auto()

    def sort_keys(self, *names: str) -> list[Column]:
        """Return the sort expressions, descending for forward-looking frames.

        Reversing the sort avoids an unbounded following frame, which Spark recomputes for every row.
        """
        return [
            (
                desc(name)
                if self in (WindowFrame.AFTER, WindowFrame.FROM_NOW)
                else asc(name)
            )
            for name in names
        ]


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into within-slice and cross-slice parts.

    Attributes:
        near: The local result within the row's own slice. A non-hot key has all its rows in one slice.
        summary: The aggregate that summarises each slice.
        far: The window function over those summaries that computes the contribution of the other slices.
        combine: Merges ``near`` and ``far`` into the final result.
    """

    near: Column
    summary: Column
    far: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column] = coalesce


@dataclass(frozen=True)
class WindowOrdering:
    """A window partitioned by ``keys``, which must not be null, and ordered by ``time`` then ``ties``, nulls first.

    Without keys, all rows are treated as a single hot key.
    """

    keys: Sequence[str]
    time: str
    ties: Sequence[str] = ()

    def running(
        self, agg_func: Aggregate, value: Column | str, frame: WindowFrame
    ) -> WindowMeasure:
        """Build a running ``F.min``, ``F.max`` or ``F.sum`` over the rows in ``frame``.

        The sum of an empty frame is zero. If duplicates are possible, summed values must be weighted by ``COPIES``.
        """
        by_slice = Window.partitionBy(self._slice_keys)
        by_key = Window.partitionBy(*self.keys)
        if frame in (WindowFrame.BEFORE, WindowFrame.AFTER):
            window = by_slice.orderBy(
                frame.sort_keys(self.time, *self.ties)
            ).rowsBetween(Window.unboundedPreceding, -1)
        else:
            window = by_slice.orderBy(frame.sort_keys(self.time)).rangeBetween(
                Window.unboundedPreceding, 0
            )
        cross_slice_window = by_key.orderBy(frame.sort_keys(_SLICE)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return WindowMeasure(
            near=agg_func(value).over(window),
            summary=agg_func(value),
            far=lambda summary: agg_func(summary).over(cross_slice_window),
            combine=_COMBINERS[agg_func],
        )

    def overall(self, agg_func: Aggregate, value: Column | str) -> WindowMeasure:
        """Build an ``F.min`` or ``F.max`` over all rows of the key."""
        slice_window = self._rows.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return WindowMeasure(
            near=agg_func(value).over(slice_window),
            summary=agg_func(value),
            far=lambda summary: agg_func(summary).over(Window.partitionBy(*self.keys)),
            combine=lambda local, cross_slice: coalesce(cross_slice, local),
        )

    def previous(self, value: Column) -> WindowMeasure:
        """Build the lag of ``value``, relative to the first of any duplicate rows. Wrap nullable values in a struct."""
        last = F.max(self._in_order(value))["value"]
        return WindowMeasure(
            lag(value).over(self._rows),
            last,
            lambda summary: lag(summary).over(self._slices),
        )

    def following(self, value: Column) -> WindowMeasure:
        """Build the lead of ``value``, relative to the last of any duplicate rows. Wrap nullable values in a struct."""
        first = F.min(self._in_order(value))["value"]
        return WindowMeasure(
            lead(value).over(self._rows),
            first,
            lambda summary: lead(summary).over(self._slices),
        )

    def annotate(
        self, df: DataFrame, unmerge: Step | None = None, **measures: WindowMeasure
    ) -> DataFrame:
        """Add ``COPIES`` and one column per measure.

        Duplicate rows of a hot key are collapsed into one. Callers that need every duplicate can pass
        ``unmerge``, which is applied to hot key rows only; see :func:`explode_copies`.
        """
        local_cols = {name: measure.near for name, measure in measures.items()}

        def annotate_unsliced(unsliced_df: DataFrame) -> DataFrame:
            results = [
                measure.combine(col(name), lit(None)).alias(name)
                for name, measure in measures.items()
            ]
            return unsliced_df.withColumns(local_cols).select(
                *df.columns, COPIES, *results
            )

        def annotate_sliced(sliced_df: DataFrame) -> DataFrame:
            summaries = sliced_df.groupBy(self._slice_keys).agg(
                *[m.summary.alias(name) for name, m in measures.items()]
            )
            cross_slice = struct(
                *[
                    measure.far(col(name)).alias(name)
                    for name, measure in measures.items()
                ]
            )
            results = [
                m.combine(col(name), col("far")[name]).alias(name)
                for name, m in measures.items()
            ]
            annotated = (
                self._gathered(sliced_df)
                .withColumns(local_cols)
                .join(
                    summaries.select(*self._slice_keys, cross_slice.alias("far")),
                    self._slice_keys,
                    "left",
                )
                .select(*df.columns, COPIES, *results)
            )
            return unmerge(annotated) if unmerge else annotated

        return self._by_weight(df, annotate_unsliced, annotate_sliced)

    def runs(self, df: DataFrame, state_col: str) -> DataFrame:
        """Return one row per run of consecutive rows with the same ``state_col`` value (gaps and islands).

        Timestamps must not be null. Besides the keys and ``state_col``, each run has ``run_no`` (from 1 per key),
        ``started_at``, ``ended_at``, ``num_rows``, and the adjacent runs' ``previous_ended_at`` and
        ``next_started_at``.
        """

        def find_unsliced_runs(unsliced_df: DataFrame) -> DataFrame:
            numbered = self._mark_changes(unsliced_df, state_col).withColumn(
                "run_no", col("changes") + 1
            )
            return self._collapse_runs(numbered, state_col)

        def find_sliced_runs(sliced_df: DataFrame) -> DataFrame:
            marked = self._mark_changes(self._gathered(sliced_df), state_col)
            global_cols = {
                "run_no": col("first_run_no") + col("changes"),
                "previous_time": coalesce("previous_time", "time_before"),
                "next_time": coalesce("next_time", "time_after"),
            }
            numbered = marked.join(
                self._seams(marked, state_col), self._slice_keys, "left"
            ).withColumns(global_cols)
            return self._collapse_runs(numbered, state_col)

        return self._by_weight(df, find_unsliced_runs, find_sliced_runs)

    def _by_weight(
        self, df: DataFrame, unsliced_step: Step, sliced_step: Step
    ) -> DataFrame:
        """Apply ``unsliced_step`` to non-hot keys, each as a single slice, and ``sliced_step`` to hot keys."""
        df = df.withColumn(COPIES, lit(1).cast("long"))
        if not self.keys:
            return sliced_step(with_time_slices(df, self.time, _SLICE))
        is_hot_key = detect_hot_keys(df, self.keys)
        non_hot_df = df if is_hot_key is None else df.filter(~is_hot_key)
        result = unsliced_step(
            non_hot_df.repartition(*self.keys).withColumn(_SLICE, lit(0))
        )
        if is_hot_key is None:
            return result
        return result.unionByName(
            sliced_step(with_time_slices(df.filter(is_hot_key), self.time, _SLICE))
        )

    def _gathered(self, sliced_df: DataFrame) -> DataFrame:
        """Repartition by slice, collapsing duplicates first because one timestamp cannot be split across slices."""
        deduped = sliced_df.groupBy(sliced_df.drop(COPIES).columns).agg(
            F.sum(COPIES).alias(COPIES)
        )
        # The windows would trigger the same shuffle, but only after widening the rows with their input expressions.
        return deduped.repartition(*self._slice_keys)

    def _mark_changes(self, df: DataFrame, state_col: str) -> DataFrame:
        """Add the adjacent rows' timestamps and a running count of state ``changes`` within each slice."""
        adjacent_cols = {
            "previous_time": lag(self.time).over(self._rows),
            "next_time": lead(self.time).over(self._rows),
            "previous_state": lag(state_col).over(self._rows),
        }
        has_changed = col("previous_time").isNotNull() & ~col(state_col).eqNullSafe(
            col("previous_state")
        )
        running_window = self._rows.rowsBetween(Window.unboundedPreceding, 0)
        return df.withColumns(adjacent_cols).withColumn(
            "changes", count_if(has_changed).over(running_window)
        )

    def _seams(self, marked: DataFrame, state_col: str) -> DataFrame:
        """Return each slice's first run number and the timestamps immediately before and after the slice."""
        summaries = marked.groupBy(self._slice_keys).agg(
            F.max(when(col("previous_time").isNull(), col(state_col))).alias(
                "first_state"
            ),
            F.max(when(col("next_time").isNull(), col(state_col))).alias("last_state"),
            F.max("changes").alias("changes"),
            F.min(self.time).alias("first_time"),
            F.max(self.time).alias("last_time"),
        )
        adjacent_cols = {
            "time_before": lag("last_time").over(self._slices),
            "time_after": lead("first_time").over(self._slices),
            "state_before": lag("last_state").over(self._slices),
        }
        starts_new_run = col("time_before").isNull() | ~col("first_state").eqNullSafe(
            col("state_before")
        )
        first_run_no = F.sum(starts_new_run.cast("long") + col("changes")).over(
            self._slices
        ) - col("changes")
        return summaries.withColumns(adjacent_cols).select(
            *self._slice_keys,
            first_run_no.alias("first_run_no"),
            "time_before",
            "time_after",
        )

    def _collapse_runs(self, numbered: DataFrame, state_col: str) -> DataFrame:
        return numbered.groupBy(*self.keys, "run_no", state_col).agg(
            F.min(self.time).alias("started_at"),
            F.max(self.time).alias("ended_at"),
            F.sum(COPIES).alias("num_rows"),
            when(col("run_no") > 1, F.min("previous_time")).alias("previous_ended_at"),
            when(bool_and(col("next_time").isNotNull()), F.max("next_time")).alias(
                "next_started_at"
            ),
        )

    def _in_order(self, value: Column) -> Column:
        return struct(self.time, *self.ties, value.alias("value"))

    @property
    def _slice_keys(self) -> list[str]:
        return [*self.keys, _SLICE]

    @property
    def _rows(self) -> WindowSpec:
        return Window.partitionBy(self._slice_keys).orderBy(self.time, *self.ties)

    @property
    def _slices(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE)


def explode_copies(df: DataFrame) -> DataFrame:
    """Repeat each row ``COPIES`` times, numbering the copies from 1 in ``copy_no``.

    Copies are generated in chunks distributed across all tasks, so a row with many copies does not cause skew.
    """
    chunk_start = explode(sequence(lit(1).cast("long"), COPIES, lit(COPIES_PER_CHUNK)))
    chunks = df.withColumn("chunk_start", chunk_start)
    chunk_end = least(col("chunk_start") + (COPIES_PER_CHUNK - 1), COPIES)
    # An explicit partition count stops AQE from coalescing partitions that are still small before the explode.
    return (
        chunks.repartition(get_shuffle_partitions(df), *chunks.columns)
        .withColumn("copy_no", explode(sequence("chunk_start", chunk_end)))
        .drop("chunk_start")
    )
