"""Skew-tolerant window operations over ordered rows per key.

`Window.partitionBy(key)` sends all of a key's rows to one task, and a single browser or account
can produce a third of a log. A `Timeline` uses that plain window for ordinary keys, at the cost of one
shuffle. Hot keys are range-partitioned into slices with one window each, and each slice is joined to
a single summary row that carries the values it needs from the other slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from gangway.primitives.cuts import find_cuts

SLICE = "_slice"

NamedColumns = Mapping[str, Column]


@dataclass(frozen=True)
class _Scan:
    """Specification of the window columns that one scan adds. See `Timeline.scan`."""

    earlier: NamedColumns = field(default_factory=dict)
    later: NamedColumns = field(default_factory=dict)
    totals: NamedColumns = field(default_factory=dict)

    def inputs(self) -> NamedColumns:
        """Return the input expressions, keyed by output column name."""
        return {**self.earlier, **self.later, **self.totals}

    def along(self, window: WindowSpec) -> NamedColumns:
        """Return the expressions that compute the output columns over `window`."""
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return {
            **{
                name: F.expr(f"lag({name}) IGNORE NULLS").over(window)
                for name in self.earlier
            },
            **{
                name: F.expr(f"lead({name}) IGNORE NULLS").over(window)
                for name in self.later
            },
            **{name: F.sum(name).over(running_window) for name in self.totals},
        }

    def summary(self, sort_key: Column) -> list[Column]:
        """Return the aggregates that summarise a slice's contribution to the results of other slices."""
        return [
            *[
                max_by(name, when(isnotnull(name), sort_key)).alias(name)
                for name in self.earlier
            ],
            *[
                min_by(name, when(isnotnull(name), sort_key)).alias(name)
                for name in self.later
            ],
            *[F.sum(name).alias(name) for name in self.totals],
        ]

    def completed_by(self, rest: str) -> NamedColumns:
        """Merge a slice's partial results with those of the other slices, held in the struct column `rest`."""
        return {
            **{
                name: coalesce(name, f"{rest}.{name}")
                for name in (*self.earlier, *self.later)
            },
            **{name: col(name) + col(f"{rest}.{name}") for name in self.totals},
        }


class Timeline:
    """Rows partitioned by `keys` and sorted by `order_by`.

    Rows with the same keys and sort values must be exact duplicates, and are deduplicated. Pass
    `has_copies=False` to skip deduplication. The constructor counts and samples `df`, so an input
    that is expensive to compute should be materialized first.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        has_copies: bool = True,
    ):
        self._keys = keys
        self._order = order_by
        self._has_copies = has_copies
        self._whole, self._sliced = df, None
        if split_points := find_cuts(df, keys, order_by):
            self._whole = df.where(~split_points.is_busy)
            hot_df = df.where(split_points.is_busy)
            # Split points cannot separate duplicates, so heavily duplicated rows are deduplicated map-side first.
            self._sliced = split_points.with_slice(
                hot_df.distinct() if split_points.coincide else hot_df, SLICE
            )

    def scan(
        self,
        *,
        earlier: NamedColumns | None = None,
        later: NamedColumns | None = None,
        totals: NamedColumns | None = None,
    ) -> DataFrame:
        """Return the rows with lag, lead and running total columns computed per key.

        Each argument maps an output column name to an input expression. `earlier` gives the nearest
        non-null value before the row, `later` the nearest one after it, and `totals` the running
        sum including the current row. Inputs to `totals` must not be null.
        """
        spec = _Scan(earlier or {}, later or {}, totals or {})
        return self._each_part(lambda df: self._scanned(df, spec).drop(SLICE))

    def runs(self, starts_new_run: Column, *aggregates: Column) -> DataFrame:
        """Aggregate each key's rows into runs of consecutive rows (gaps and islands).

        `starts_new_run` is a boolean expression that can reference the preceding row as the struct
        `previous`. The result has the keys, the 1-based `run` number, the run's `length` and the
        `aggregates`. For every other column it has `first_<name>` and `last_<name>` from the run's
        first and last rows, and `next_<name>` from the row that follows the run.
        """
        value_cols = [name for name in self._whole.columns if name not in self._keys]
        neighbour_scan = _Scan(
            earlier={"previous": struct(*value_cols)},
            later={"next": struct(*value_cols)},
        )
        run_start_flag = when(isnull("previous") | starts_new_run, 1).otherwise(0)
        numbering_scan = _Scan(totals={"run": run_start_flag, "place": lit(1)})
        boundary_aggs = [
            F.expr(sql_expr)
            for name in value_cols
            for sql_expr in (
                f"min_by({name}, place) AS first_{name}",
                f"max_by({name}, place) AS last_{name}",
                f"max_by(next.{name}, place) AS next_{name}",
            )
        ]

        def aggregate_runs(df: DataFrame) -> DataFrame:
            numbered_df = self._scanned(
                self._scanned(df, neighbour_scan), numbering_scan
            )
            return numbered_df.groupBy(*self._keys, "run").agg(
                count("*").alias("length"), *boundary_aggs, *aggregates
            )

        return self._each_part(aggregate_runs)

    def by_slice(self, func: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Apply a transformation that handles its own aggregation across slices.

        `func` receives all rows of a key with a `SLICE` column that is non-decreasing in sort order. Each
        key and slice is small enough for one window partition, and a key has at most `MAX_SPLIT_POINTS + 1` slices.
        """
        return self._each_part(
            lambda df: func(df if SLICE in df.columns else df.withColumn(SLICE, lit(0)))
        )

    def _each_part(self, func: Callable[[DataFrame], DataFrame]) -> DataFrame:
        parts = [part for part in (self._whole, self._sliced) if part is not None]
        return reduce(
            DataFrame.unionByName, (func(self._without_copies(part)) for part in parts)
        )

    def _window_on(self, df: DataFrame) -> WindowSpec:
        partition_cols = [name for name in (SLICE, *self._keys) if name in df.columns]
        return Window.partitionBy(*partition_cols).orderBy(*self._order)

    def _without_copies(self, df: DataFrame) -> DataFrame:
        """Drop duplicate rows. They are adjacent in the existing window sort, so this needs no extra shuffle."""
        if not self._has_copies:
            return df
        window = self._window_on(df)
        is_duplicate = reduce(
            and_, (lag(name).over(window).eqNullSafe(col(name)) for name in self._order)
        )
        return (
            df.withColumn("is_copy", is_duplicate).where("NOT is_copy").drop("is_copy")
        )

    def _scanned(self, df: DataFrame, spec: _Scan) -> DataFrame:
        windowed = df.withColumns(spec.inputs()).withColumns(
            spec.along(self._window_on(df))
        )
        if SLICE not in df.columns:
            return windowed
        # Duplicates affect only totals; other summaries can be computed before the shuffle.
        other_slices = self._other_slices(df if spec.totals else self._sliced, spec)
        # There are at most two slices per split point, which bounds the broadcast size.
        return (
            windowed.join(
                broadcast(other_slices), struct(SLICE, *self._keys) == col("of_slice")
            )
            .withColumns(spec.completed_by("other_slices"))
            .drop("of_slice", "other_slices")
        )

    def _other_slices(self, df: DataFrame, spec: _Scan) -> DataFrame:
        """Return one row per slice with the values carried over from the other slices of its key."""
        inputs = df.withColumns(spec.inputs())
        summaries = inputs.groupBy(SLICE, *self._keys).agg(
            *spec.summary(struct(*self._order))
        )
        cross_slice = spec.along(Window.partitionBy(*self._keys).orderBy(SLICE))
        carry_cols = [
            (expr - col(name) if name in spec.totals else expr).alias(name)
            for name, expr in cross_slice.items()
        ]
        return summaries.select(
            struct(SLICE, *self._keys).alias("of_slice"),
            struct(carry_cols).alias("other_slices"),
        )


def numbered(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add a global, 1-based row number. The `order_by` columns must uniquely identify each row."""
    return Timeline(df, [], order_by, has_copies=False).scan(
        totals={output_col: lit(1)}
    )
