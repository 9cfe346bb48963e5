"""Window functions for groups that are too large for one task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    lag,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from kerbside.operators.skew import null_safe_join
from kerbside.sources.scratch import checkpoint

SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class SlicedWindow:
    """A window partitioned by ``keys`` in ascending ``order``, computed in slices of similar size.

    ``slice`` range-partitions the rows, so a large group spans many slices. The other methods
    take sliced rows, apply a regular window within each slice, and carry one value across each
    slice boundary. The ordering must be unique within a group.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def slice(self, df: DataFrame) -> DataFrame:
        """Add the slice column, checkpointing so that all later steps see the same slice boundaries."""
        partitioned = df.repartitionByRange(*self.keys, *self.order)
        return checkpoint(partitioned.withColumn(SLICE_COLUMN, spark_partition_id()))

    def row_number(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each group. This method slices ``df`` itself."""
        return self.running_total(self.slice(df), lit(1), name).drop(SLICE_COLUMN)

    def running_total(self, sliced: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the cumulative sum of ``value`` within each group, including the current row."""
        preceding_window = self._across().rowsBetween(Window.unboundedPreceding, -1)
        running_window = self._inside().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        carried = self._carry(
            sliced, F.sum(value), F.sum("_edge").over(preceding_window)
        )
        total = F.sum(value).over(running_window) + coalesce("_carried", lit(0))
        return carried.withColumn(name, total).drop("_carried")

    def previous(
        self, sliced: DataFrame, columns: Sequence[str], name: str
    ) -> DataFrame:
        """Add a struct of ``columns`` from the previous row (lag), or null for a group's first row."""
        return self._neighbour(sliced, struct(*columns), name, offset=1)

    def following(
        self, sliced: DataFrame, columns: Sequence[str], name: str
    ) -> DataFrame:
        """Add a struct of ``columns`` from the next row (lead), or null for a group's last row."""
        return self._neighbour(sliced, struct(*columns), name, offset=-1)

    def _neighbour(
        self, sliced: DataFrame, value: Column, name: str, offset: int
    ) -> DataFrame:
        boundary_value = (max_by if offset > 0 else min_by)(value, struct(*self.order))
        carried = self._carry(
            sliced, boundary_value, lag("_edge", offset).over(self._across())
        )
        neighbour = coalesce(lag(value, offset).over(self._inside()), "_carried")
        return carried.withColumn(name, neighbour).drop("_carried")

    def _carry(
        self, sliced: DataFrame, slice_agg: Column, carry_expr: Column
    ) -> DataFrame:
        carry_values = (
            sliced.groupBy(*self.keys, SLICE_COLUMN)
            .agg(slice_agg.alias("_edge"))
            .select(*self.keys, SLICE_COLUMN, carry_expr.alias("_carried"))
            .filter("_carried IS NOT NULL")
        )
        # Safe to broadcast: each boundary splits at most one group, so there are fewer rows than slices.
        return null_safe_join(
            sliced, broadcast(carry_values), [*self.keys, SLICE_COLUMN], "left"
        )

    def _inside(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, SLICE_COLUMN).orderBy(*self.order)

    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
