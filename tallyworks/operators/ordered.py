"""Running aggregates and ranks over groups of any size.

A plain window sorts each group in one task, and an unpartitioned window sorts all rows in one task.
This module samples the input to find oversized groups and the boundaries at which to split them
into slices of consecutive rows. Each slice is an ordinary window partition, combined with the
aggregate of the preceding slices from a summary with one row per slice. Sampling only affects load
balancing: results are exact for any choice of boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from tallyworks.session import task_count
from tallyworks.sources.scratch import materialize

SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 20
# Caps the size of the sample, the boundaries and the slice summaries, regardless of input size.
MAX_SLICES = 20_000
# Planning time doubles with each step of the slice search, so use a high fan-out to limit steps.
SEARCH_FAN_OUT = 8


@dataclass(frozen=True)
class PrecedingAggregate:
    """An aggregate over a group's strictly preceding rows, with a merge for partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def sum_before(value: Column) -> PrecedingAggregate:
    """Sum ``value`` over the preceding rows; 0 for the first row."""
    return PrecedingAggregate(
        value, F.sum, lambda local, prefix: zeroifnull(local) + zeroifnull(prefix)
    )


def count_before() -> PrecedingAggregate:
    """Count the preceding rows."""
    return sum_before(lit(1))


def max_before(value: Column) -> PrecedingAggregate:
    """Take the maximum of ``value`` over the preceding rows; null for the first row.

    For a struct that begins with the sort columns, this is equivalent to ``lag``.
    """
    return PrecedingAggregate(value, F.max, greatest)


def nulls_last(*names: str) -> list[Column]:
    """Return sort expressions that order the named columns ascending with nulls last."""
    return [sort_col for name in names for sort_col in (isnull(name), col(name))]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows ordered within groups, with large groups split into slices."""

    _sliced: DataFrame
    _keys: tuple[str, ...]
    _has_cuts: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]
    ) -> OrderedGroups:
        """Order ``df`` within non-null ``keys``, or globally if there are no keys.

        ``order`` is ascending with nulls first and must be unique within a group. The
        input is read several times, so an expensive one should be materialized first.
        """
        boundaries = _find_slice_boundaries(
            _with_sort_key(sample_for_boundaries(df), order), keys
        )
        df = _with_sort_key(df, order)
        if boundaries is None:
            return cls(df.withColumn("_slice", lit(0)), tuple(keys), False)
        return cls(_assign_slices(df, keys, *boundaries), tuple(keys), True)

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop("_order", "_slice", "_is_cut")

    def with_preceding(self, **columns: PrecedingAggregate) -> OrderedGroups:
        """Add a running aggregate column per keyword. Chained calls share one shuffle."""
        window = _preceding_window([*self._keys, "_slice"], "_order")
        local_aggs = {
            name: spec.aggregate(spec.value).over(window)
            for name, spec in columns.items()
        }
        df = self._sliced.withColumns(local_aggs)
        if self._has_cuts:
            df = df.join(
                broadcast(self._carried(columns)), [*self._keys, "_slice"], "left"
            )
        merged_aggs = {}
        for name, spec in columns.items():
            prefix_agg = col(f"_carried.{name}") if self._has_cuts else lit(None)
            merged_aggs[name] = spec.merge(col(name), prefix_agg)
        return replace(self, _sliced=df.withColumns(merged_aggs).drop("_carried"))

    def _carried(self, columns: dict[str, PrecedingAggregate]) -> DataFrame:
        """Return one row per slice of a split group, aggregating all preceding slices."""
        group_cols = [*self._keys, "_is_cut"]
        slice_aggs = (
            spec.aggregate(spec.value).alias(name) for name, spec in columns.items()
        )
        summary_df = (
            self._sliced.filter("_is_cut")
            .groupBy(*group_cols, "_slice")
            .agg(*slice_aggs)
        )
        window = _preceding_window(group_cols, "_slice")
        prefix_aggs = (
            spec.aggregate(col(name)).over(window).alias(name)
            for name, spec in columns.items()
        )
        return summary_df.select(
            *self._keys, "_slice", struct(*prefix_aggs).alias("_carried")
        )


def with_row_number(
    df: DataFrame, order: Sequence[str | Column], name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add column ``name`` with consecutive row numbers within each group, starting at 1."""
    counted_df = (
        OrderedGroups.of(df, keys, order).with_preceding(**{name: count_before()}).rows
    )
    return counted_df.withColumn(name, col(name) + 1)


def sample_for_boundaries(df: DataFrame) -> DataFrame:
    """Sample about ``SAMPLES_PER_SLICE`` rows per slice, for at most ``MAX_SLICES`` slices."""
    num_slices = min(SLICES_PER_PARTITION * task_count(df.sparkSession), MAX_SLICES)
    return df.sample(
        min(1.0, num_slices * SAMPLES_PER_SLICE / max(df.count(), 1)), seed=0
    )


def with_range_ids(
    df: DataFrame, sample: DataFrame, order: Sequence[str | Column], name: str
) -> DataFrame:
    """Add column ``name`` with ids for ranges of ``order`` that have roughly equal row counts.

    ``sample`` comes from ``sample_for_boundaries``, ideally before adding expensive sort columns.
    """
    boundaries = _find_slice_boundaries(_with_sort_key(sample, order), ())
    if boundaries is None:
        return df.withColumn(name, lit(0))
    sliced_df = _assign_slices(_with_sort_key(df, order), (), *boundaries)
    return sliced_df.withColumnRenamed("_slice", name).drop("_order", "_is_cut")


def _with_sort_key(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    sort_cols = [col(column) if isinstance(column, str) else column for column in order]
    aliased_cols = (column.alias(f"by_{i}") for i, column in enumerate(sort_cols))
    return df.withColumn("_order", struct(*aliased_cols))


def _preceding_window(group_cols: Sequence[str], order: str) -> Window:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _find_slice_boundaries(
    sample: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, int] | None:
    """Return each oversized group's sorted boundaries and the maximum boundary count, if any."""
    boundaries = F.filter(
        sort_array(collect_list("_order")),
        lambda _, i: (i + 1) % SAMPLES_PER_SLICE == 0,
    )
    boundaries_df = (
        sample.groupBy(*keys).agg(boundaries.alias("_cuts")).filter(size("_cuts") > 0)
    )
    # Materialize so that every pass over the data and every task retry uses the same boundaries.
    observation = Observation()
    materialized_df = materialize(
        boundaries_df.observe(observation, F.max(size("_cuts")).alias("longest")),
        "cuts",
    )
    return (
        (materialized_df, observation.get["longest"])
        if observation.get["longest"]
        else None
    )


def _assign_slices(
    df: DataFrame, keys: Sequence[str], boundaries_df: DataFrame, max_boundaries: int
) -> DataFrame:
    """Set each row's slice to the number of boundaries at or before it, using a k-ary search."""
    if keys:
        df = df.join(broadcast(boundaries_df), list(keys), "left")
    else:
        df = df.withColumn("_cuts", boundaries_df.scalar())
    df = df.withColumns({"_slice": lit(0), "_is_cut": isnotnull("_cuts")})
    num_candidates = max_boundaries + 1
    while num_candidates > 1:
        stride = math.ceil(num_candidates / SEARCH_FAN_OUT)
        when_clauses = " ".join(
            f"WHEN get(_cuts, _slice + {offset - 1}) <= _order THEN {offset}"
            for offset in reversed(range(stride, num_candidates, stride))
        )
        df = df.withColumn("_slice", expr(f"_slice + CASE {when_clauses} ELSE 0 END"))
        num_candidates = stride
    return df.drop("_cuts")
