"""Exact distinct counts within a radius, without generating a row per target position and nearby group.

Sources are grouped by all their non-position columns, such as operator, brand or editor. Null is a valid
group key. Distinct counts are not additive, so sources from different groups cannot be pooled, and a
dense cell with thousands of groups would still generate every pair.

The search is therefore inverted. The targets are pooled, and the sources of a group traverse the tree
together: once one of them fully covers a pool, none expands it. This splits each group's coverage
into disjoint *subsets* (pools or single targets), over which all counts are additive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from kerbside.operators.pooling import (
    PooledSearchResult,
    AggregationSpec,
    run_pooled_search,
)
from kerbside.operators.skew import skew_safe_join
from kerbside.operators.spatial import (
    POSITION_COLUMNS,
    distinct_positions,
    prepare_radius_search,
)
from kerbside.operators.unions import sum_counts_by_key
from kerbside.sources.scratch import checkpoint

# Pools are nested, so the minimum position and the target count uniquely identify a subset.
_COVERAGE_SUBSET_KEY = ["_least", "_spots"]


def aggregate_coverage_by_group(
    sources: DataFrame, targets: DataFrame, radius_m: float
) -> DataFrame:
    """For each group, sum over the targets within ``radius_m`` of any of its sources, counting each target once.

    ``targets`` has one row per position, and its other columns are summed. Groups with no target in range are omitted.
    """
    weight_columns = targets.drop(*POSITION_COLUMNS).columns
    subsets = _find_covered_subsets(sources, targets, radius_m).pairs
    return sum_counts_by_key([subsets], ["_team"], weight_columns).select(
        "_team.*", *weight_columns
    )


def count_kinds_within(
    rows: DataFrame, sources: DataFrame, radius_m: float, name: str
) -> DataFrame:
    """Return each position in ``rows`` that has a source within ``radius_m``, with the distinct group count in ``name``."""
    subsets, members = _find_covered_subsets(
        sources, distinct_positions(rows), radius_m
    )
    group_counts = subsets.groupBy(_COVERAGE_SUBSET_KEY).agg(count("*").alias(name))
    if members is None:
        return group_counts.select("_least.*", name)
    group_counts = checkpoint(group_counts)
    singleton_counts = group_counts.filter("_spots = 1").select("_least.*", name)
    pool_members = (
        members.select("_least.*", "_totals.*").filter("_spots > 1").distinct()
    )
    return sum_counts_by_key(
        [
            singleton_counts,
            skew_safe_join(
                pool_members,
                group_counts.filter("_spots > 1"),
                _COVERAGE_SUBSET_KEY,
                "inner",
            ),
        ],
        POSITION_COLUMNS,
        [name],
    )


def _find_covered_subsets(
    sources: DataFrame, targets: DataFrame, radius_m: float
) -> PooledSearchResult:
    """Return one row per group (``_team``) and covered subset, plus the members of the subsets that are pools."""
    keyed_sources = sources.select(
        *POSITION_COLUMNS,
        struct(*sources.drop(*POSITION_COLUMNS).columns).alias("_team")
    ).distinct()
    weight_columns = targets.drop(*POSITION_COLUMNS).columns
    subsets = targets.withColumns(
        {"_least": struct(*POSITION_COLUMNS), "_spots": expr("1L")}
    )
    spec = AggregationSpec(
        weight_columns,
        merged={"_least": F.min("_least"), "_spots": F.sum("_spots")},
        team="_team",
    )
    result = run_pooled_search(
        prepare_radius_search(keyed_sources, subsets, radius_m, is_wide=True), spec
    )
    return result._replace(
        pairs=result.pairs.select(
            "_team", *_COVERAGE_SUBSET_KEY, *weight_columns
        ).distinct()
    )
