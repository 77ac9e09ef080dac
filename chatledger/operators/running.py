"""Skew-aware running aggregates that never process all rows of a hot key in one task.

Regular keys use a plain window. The rows of a hot key are split into slices, such as minutes.
Each slice is aggregated to one row, a window over these partial aggregates computes the carry-over
from earlier slices, and that value is prepended to the slice as an extra row. The largest window
partition is then one slice of one key, or one row per slice.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from chatledger.functions.times import MINUTE, time_bucket
from chatledger.operators.skew import HotKeys, require_matching_key_types

_SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_inherited"


@dataclass(frozen=True)
class RunningAggregator:
    """Computes running aggregates per ``keys``, in one window per key or, if ``sliced``, per slice."""

    keys: Sequence[str]
    sliced: bool

    def group_by(
        self, df: DataFrame, *columns: Column | str, tasks: int | None = None
    ) -> GroupedData:
        """Group by the keys and ``columns``.

        Unless ``sliced``, repartition by key first so that later windows reuse the shuffle.
        ``tasks`` sets its partition count; by default Spark chooses.
        """
        if not self.sliced:
            df = (
                df.repartition(tasks, *self.keys)
                if tasks
                else df.repartition(*self.keys)
            )
        return df.groupBy(*self.keys, *columns)

    def max_before(
        self, df: DataFrame, order_by: Sequence[str], **values: Column
    ) -> DataFrame:
        """Add the maximum of each of ``values`` over the key's preceding rows.

        ``order_by`` must start with a timestamp column. If the value is a struct that starts with
        the ordering columns, this is equivalent to ``lag`` ignoring nulls.
        """
        return self._preceding(
            df, time_bucket(order_by[0], MINUTE), order_by, values, F.max, F.asc
        )

    def min_after(
        self, df: DataFrame, order_by: Sequence[str], **values: Column
    ) -> DataFrame:
        """Add the minimum of each of ``values`` over the key's following rows. See `max_before`."""
        return self._preceding(
            df, time_bucket(order_by[0], MINUTE), order_by, values, F.min, F.desc
        )

    def number(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        slice_expr: Column,
        output_col: str,
    ) -> DataFrame:
        """Add a 1-based row number per key. ``slice_expr`` must not decrease along ``order_by``."""
        counted = self._preceding(
            df, slice_expr, order_by, {output_col: F.lit(1)}, F.sum, F.asc
        )
        return counted.withColumn(output_col, F.zeroifnull(output_col) + 1)

    def _preceding(
        self,
        df: DataFrame,
        slice_expr: Column,
        order_by: Sequence[str],
        values: Mapping[str, Column],
        agg_func: Callable[[str], Column],
        direction: Callable[[str], Column],
    ) -> DataFrame:
        def build_running_aggs(window: WindowSpec) -> dict[str, Column]:
            preceding = window.rowsBetween(Window.unboundedPreceding, -1)
            return {name: agg_func(name).over(preceding) for name in values}

        key_window = Window.partitionBy(*self.keys)
        sort_cols = [direction(name) for name in order_by]
        if not self.sliced:
            return df.withColumns(values).withColumns(
                build_running_aggs(key_window.orderBy(*sort_cols))
            )

        sliced_df = df.withColumns({_SLICE_COLUMN: slice_expr, **values})
        carry_df = (
            sliced_df.groupBy(*self.keys, _SLICE_COLUMN)
            .agg(*(agg_func(name).alias(name) for name in values))
            .withColumns(
                {
                    **build_running_aggs(key_window.orderBy(direction(_SLICE_COLUMN))),
                    _CARRY_COLUMN: F.lit(True),
                }
            )
        )
        slice_window = Window.partitionBy(*self.keys, _SLICE_COLUMN)
        return (
            sliced_df.unionByName(carry_df, allowMissingColumns=True)
            .withColumns(
                build_running_aggs(
                    slice_window.orderBy(F.desc_nulls_last(_CARRY_COLUMN), *sort_cols)
                )
            )
            .filter(F.isnull(_CARRY_COLUMN))
            .drop(_SLICE_COLUMN, _CARRY_COLUMN)
        )


def apply_with_skew_split(
    keys: Sequence[str],
    hot_keys: HotKeys,
    transform: Callable[..., DataFrame],
    *dfs: DataFrame
) -> DataFrame:
    """Apply ``transform(aggregator, *dfs)`` to regular and hot keys separately and union the results.

    Hot keys use a sliced aggregator. ``transform`` must process each key independently.
    """
    require_matching_key_types(keys, *dfs)
    if not hot_keys:
        return transform(RunningAggregator(keys, sliced=False), *dfs)
    is_hot = hot_keys.holds(keys)
    regular_df = transform(
        RunningAggregator(keys, sliced=False), *(df.filter(~is_hot) for df in dfs)
    )
    hot_df = transform(
        RunningAggregator(keys, sliced=True), *(df.filter(is_hot) for df in dfs)
    )
    return regular_df.unionByName(hot_df)


def cumulative_share(count: Column, order_by: str) -> Column:
    """Return the running sum of ``count``, including this row, as a fraction of the total.

    The window is unpartitioned, so use this only on small histograms.
    """
    running_window = Window.orderBy(order_by)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.sum(count).over(running_window) / F.sum(count).over(full_window)
