"""Helpers for unioning DataFrames with different schemas."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_counts_by_key(
    dfs: Iterable[DataFrame], keys: Sequence[str], count_columns: Sequence[str]
) -> DataFrame:
    """Sum ``count_columns`` by key across DataFrames that each have a subset of them; missing counts are 0.

    This replaces a chain of full outer joins with one pre-aggregated shuffle. Null keys are
    grouped like any other value.
    """
    sum_exprs = (expr(f"ifnull(sum({name}), 0) AS {name}") for name in count_columns)
    return union_all(dfs).groupBy(*keys).agg(*sum_exprs)
