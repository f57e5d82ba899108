"""Skew-tolerant running aggregates over ordered groups of any size.

A window function processes each group in a single task, which fails when one feed, day or offer has a third of the
rows. This module range-partitions hot groups into consecutive slices, applies the window to each slice separately,
and merges in the partial aggregates of the preceding or following slices.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from offerlake.operators.skew import find_hot_keys
from offerlake.workspace import materialize

_SLICE = "_slice"
_UNSLICED = -1


@dataclass(frozen=True)
class MergeableAggregate:
    """A decomposable aggregate: `aggregate` reduces rows or partial results; `merge` combines two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def total(value: Column) -> MergeableAggregate:
    """Return an aggregate for the sum of `value`, which is 0 for empty input."""
    return MergeableAggregate(
        value, F.sum, lambda a, b: F.coalesce(a + b, a, b, F.lit(0))
    )


def max_aggregate(value: Column) -> MergeableAggregate:
    """Return an aggregate for the maximum non-null `value`."""
    return MergeableAggregate(value, F.max, F.greatest)


def lowest(value: Column) -> MergeableAggregate:
    """Return an aggregate for the minimum non-null `value`."""
    return MergeableAggregate(value, F.min, F.least)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys`, which must not be null, and ordered without ties by `order`."""

    _rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    sliced: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "OrderedGroups":
        """Detect hot groups and range-partition them. Slices are materialized so task retries cannot reassign rows."""
        df = materialize(df)
        is_hot = find_hot_keys(df, keys)
        if is_hot is None:
            return cls(df, keys, order, sliced=False)
        hot_df = (
            df.where(is_hot)
            .repartitionByRange(*keys, *order)
            .withColumn(_SLICE, F.spark_partition_id())
        )
        non_hot_df = df.where(~is_hot).withColumn(_SLICE, F.lit(_UNSLICED))
        return cls(
            materialize(hot_df).unionByName(non_hot_df), keys, order, sliced=True
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with every column added so far."""
        return self._rows.drop(_SLICE)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows, preserving slice assignments for a subsequent `fold`."""
        return replace(self, _rows=self._rows.where(condition))

    def fold(
        self,
        earlier: Mapping[str, MergeableAggregate] | None = None,
        later: Mapping[str, MergeableAggregate] | None = None,
    ) -> "OrderedGroups":
        """Add running aggregates over the group's rows strictly before (`earlier`) or after (`later`) each row."""
        agg_specs = [(name, agg, F.asc) for name, agg in (earlier or {}).items()]
        agg_specs += [(name, agg, F.desc) for name, agg in (later or {}).items()]
        if self.sliced:
            partition_cols = [*self.keys, _SLICE]
            # Safe to broadcast at any input size: at most one row per hot key plus one per slice boundary.
            df = self._rows.join(
                F.broadcast(self._from_other_slices(agg_specs)), partition_cols, "left"
            )
        else:
            partition_cols = self.keys
            df = self._rows.withColumns({name: F.lit(None) for name, _, _ in agg_specs})
        columns = {
            name: agg.merge(
                agg.aggregate(agg.value).over(
                    _preceding_window(partition_cols, self.order, direction)
                ),
                F.col(name),
            )
            for name, agg, direction in agg_specs
        }
        return replace(self, _rows=df.withColumns(columns))

    def _from_other_slices(
        self, agg_specs: list[tuple[str, MergeableAggregate, Callable]]
    ) -> DataFrame:
        slices = self._rows.where(F.col(_SLICE) != _UNSLICED).groupBy(
            *self.keys, _SLICE
        )
        return slices.agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg, _ in agg_specs)
        ).withColumns(
            {
                name: agg.aggregate(F.col(name)).over(
                    _preceding_window(self.keys, [_SLICE], direction)
                )
                for name, agg, direction in agg_specs
            }
        )


def rank_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the rank range of each distinct non-null value within its group, for use in exact quantiles.

    Each value spans the zero-based positions `first_position` to `last_position` among `n_values` sorted values.
    """
    histogram_df = (
        df.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    )
    count_sum = total(F.col("count"))
    ranked = OrderedGroups.of(histogram_df, keys, [value_col]).fold(
        earlier={"below": count_sum}, later={"above": count_sum}
    )
    return ranked.rows.selectExpr(
        *keys,
        value_col,
        "below AS first_position",
        "below + count - 1 AS last_position",
        "below + count + above AS n_values",
    )


def value_at_position(value_col: str, position: Column) -> Column:
    """Return an aggregate over `rank_values` output that selects the value at `position` in the sorted group."""
    return F.max(
        F.when(
            position.between(F.col("first_position"), F.col("last_position")),
            F.col(value_col),
        )
    )


def _preceding_window(
    keys: Sequence[str], order: Sequence[str], direction: Callable[[str], Column]
) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*map(direction, order))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
