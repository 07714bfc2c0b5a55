"""Running aggregates over ordered rows that avoid processing a large window in a single task."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from rollbook.operators.skew import HotKeys, is_hot, is_broadcastable, salt_bucket_count
from rollbook.workspace import materialize

_BLOCK_COLUMN = "_block"
_UNSPLIT_BLOCK_ID = -1

Frame = Literal["before", "through", "after", "all"]


@dataclass(frozen=True)
class RunningAggregate:
    """A window aggregate over the rows before, through or after the current row, or all rows."""

    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    value: Column
    frame: Frame

    @classmethod
    def sum(cls, value: Column, frame: Frame = "through") -> RunningAggregate:
        return cls(F.sum, lambda a, b: coalesce(a + b, a, b), value, frame)

    @classmethod
    def min(cls, value: Column, frame: Frame = "through") -> RunningAggregate:
        return cls(F.min, least, value, frame)

    @classmethod
    def max(cls, value: Column, frame: Frame = "through") -> RunningAggregate:
        return cls(F.max, greatest, value, frame)


@dataclass(frozen=True)
class Timeline:
    """Rows ordered per key or globally, for computing running aggregates.

    Short sequences use a regular window. Long ones are range-partitioned into similarly sized
    blocks, each windowed separately and combined with the aggregates of preceding or following
    blocks. Rows that tie on ``order_by`` share a block, so the sort key should be nearly unique.
    """

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    is_split: bool
    _few_blocks: bool = True

    @classmethod
    def per_key(
        cls, df: DataFrame, key: str, order_by: Sequence[str], hot_keys: HotKeys
    ) -> Timeline:
        """Create one sequence per ``key``, which must not be null. Split hot keys into blocks."""
        if hot_keys:
            materialized_df = materialize(df)
            unsplit_df = materialized_df.where(~is_hot(key, hot_keys)).withColumn(
                _BLOCK_COLUMN, lit(_UNSPLIT_BLOCK_ID)
            )
            blocks = unsplit_df.unionByName(
                _range_partition(
                    materialized_df.where(is_hot(key, hot_keys)), [key, *order_by]
                )
            )
        else:
            blocks = df.withColumn(_BLOCK_COLUMN, lit(_UNSPLIT_BLOCK_ID))
        return cls(blocks, (key,), tuple(order_by), bool(hot_keys))

    @classmethod
    def overall(cls, df: DataFrame, order_by: Sequence[str]) -> Timeline:
        """Create a single, globally ordered sequence from all rows."""
        return cls(_range_partition(df, order_by), (), tuple(order_by), True)

    @classmethod
    def of_blocks(
        cls, df: DataFrame, key: str, order_by: Sequence[str], split: bool
    ) -> Timeline:
        """Create a timeline from rows already in blocks of bounded size, such as file splits.

        ``block`` must increase along each sequence, and ``order_by`` sorts rows within a block.
        If ``split`` is false, the caller must ensure that every sequence is short.
        """
        block = col("block") if split else lit(_UNSPLIT_BLOCK_ID)
        return cls(
            df.withColumn(_BLOCK_COLUMN, block),
            (key,),
            tuple(order_by),
            split,
            _few_blocks=False,
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_BLOCK_COLUMN)

    def where(self, condition: Column) -> Timeline:
        return replace(self, _rows=self._rows.where(condition))

    def with_columns(self, **columns: Column) -> Timeline:
        return replace(self, _rows=self._rows.withColumns(columns))

    def with_running(self, **totals: RunningAggregate) -> Timeline:
        """Add one column per running aggregate. The result is null if its frame has no values."""
        block_keys = [_BLOCK_COLUMN, *self._keys]
        df = self._rows.withColumns(
            {
                name: total.aggregate(total.value).over(
                    _window(block_keys, self._order, total.frame)
                )
                for name, total in totals.items()
            }
        )
        if self.is_split:
            carryover_df = self._carried_in(totals)
            if self._few_blocks:
                # Safe to broadcast: blocks are ranges, so the row count is at most partitions + hot keys.
                carryover_df = broadcast(carryover_df)
            combined_totals = {
                name: (coalesce if total.frame == "all" else total.combine)(
                    col(f"_carried.{name}"), col(name)
                )
                for name, total in totals.items()
            }
            df = (
                df.join(carryover_df, block_keys, "left")
                .withColumns(combined_totals)
                .drop("_carried")
            )
        return replace(self, _rows=df)

    def _carried_in(self, totals: dict[str, RunningAggregate]) -> DataFrame:
        """Compute the aggregates carried over from other blocks, per block and key.

        These windows run over one row per block, so even an unpartitioned window stays small.
        """
        block_totals = (
            self._rows.where(col(_BLOCK_COLUMN) != _UNSPLIT_BLOCK_ID)
            .groupBy(_BLOCK_COLUMN, *self._keys)
            .agg(
                *[
                    total.aggregate(total.value).alias(name)
                    for name, total in totals.items()
                ]
            )
        )
        carryover_columns = []
        for name, total in totals.items():
            frame = "before" if total.frame == "through" else total.frame
            block_window = _window(self._keys, [_BLOCK_COLUMN], frame)
            carryover_columns.append(
                total.aggregate(col(name)).over(block_window).alias(name)
            )
        return block_totals.select(
            _BLOCK_COLUMN, *self._keys, struct(*carryover_columns).alias("_carried")
        )


def _range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    if is_broadcastable(df):
        partitioned_df = df.repartitionByRange(*order_by)
    else:
        partitioned_df = df.repartitionByRange(
            salt_bucket_count(df.sparkSession), *order_by
        )
    # Range bounds are resampled for each plan, so materialize to keep block ids stable.
    return materialize(partitioned_df.withColumn(_BLOCK_COLUMN, spark_partition_id()))


def _window(
    partition_by: Sequence[str], order_by: Sequence[str], frame: Frame
) -> WindowSpec:
    # Spark recomputes unbounded-following frames for every row, so "after" reverses the sort.
    direction = desc if frame == "after" else asc
    window_spec = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
    frame_end = {"through": Window.currentRow, "all": Window.unboundedFollowing}.get(
        frame, -1
    )
    return window_spec.rowsBetween(Window.unboundedPreceding, frame_end)
