"""Enrich sites with nearby POIs.

There are two output grains. ``build_proximity_pairs`` and ``enrich_sites`` return one row per site
and nearby POI. ``add_nearby_poi_stats`` returns one row per site without building those pairs:
both sides are first reduced to distinct positions, so co-located sites or POIs cost a single row,
and dense clusters of positions are pooled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    least,
    lit,
    nanvl,
    struct,
    when,
)

from kerbside.functions import tags
from kerbside.operators.pois import POI_KEY
from kerbside.operators.pooling import AggregationSpec, find_pooled_pairs
from kerbside.operators.skew import skew_safe_join
from kerbside.operators.spatial import (
    POSITION_COLUMNS,
    distinct_positions,
    radius_join,
    prepare_radius_search,
)
from kerbside.settings import CATEGORIES, CATEGORY_NAMES, SEARCH_RADIUS_M
from kerbside.sources.scratch import materialise_with_size

CATEGORY_COUNT_COLUMNS = [category.count_column for category in CATEGORIES]
COUNT_COLUMNS = ["total_num_pois", *CATEGORY_COUNT_COLUMNS]
FEATURE_COLUMNS = [*tags.AMENITY_FLAGS, "brand"]


def build_proximity_pairs(
    sites: DataFrame, pois: DataFrame, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Return ``site_id``, ``POI_KEY`` and ``distance_m`` for every site-POI pair within ``radius_m``."""
    pairs = radius_join(
        sites.select("site_id", *POSITION_COLUMNS),
        pois.select(*POI_KEY, *POSITION_COLUMNS),
        radius_m,
    )
    return pairs.select("site_id", *POI_KEY, "distance_m")


def extract_poi_features(pois: DataFrame) -> DataFrame:
    """Derive ``FEATURE_COLUMNS`` from each POI's ``tags``, keeping the available ``POI_KEY`` columns."""
    return pois.select(*_get_poi_key_columns(pois), *tags.amenity_flags(), tags.brand())


def count_pois_per_site(pairs: DataFrame) -> DataFrame:
    """Compute ``COUNT_COLUMNS`` and ``closest_category`` per ``site_id`` from a proximity table.

    The total includes every row, even if its category is null or has no count column. The closest
    category is the one at the minimum distance, with ties broken by name, nulls last. A pair with
    a missing distance is the closest only if none of the site's pairs has a distance.
    """
    distance = nanvl("distance_m", lit(None))
    sort_key = struct(distance.isNull(), distance, isnull("category"), "category")
    return pairs.groupBy("site_id").agg(
        count("*").alias("total_num_pois"),
        *_category_count_exprs(),
        F.min(sort_key)["category"].alias("closest_category"),
    )


def enrich_sites(sites: DataFrame, pairs: DataFrame, features: DataFrame) -> DataFrame:
    """Build the mart: one row per pair, with the ``count_pois_per_site`` columns and the POI's features.

    Pairs with an unknown POI get null features, and pairs with an unknown site are dropped. A site
    without pairs gets one row, with zero counts and null features.
    """
    site_counts = materialise_with_size(
        sites.join(count_pois_per_site(pairs), "site_id", "left").fillna(
            0, COUNT_COLUMNS
        )
    )
    pair_features = pairs.join(features, _get_poi_key_columns(features), "left")
    # An inner join can split a skewed site's pairs across tasks, which an outer join cannot.
    return (
        pair_features.select("site_id", *FEATURE_COLUMNS)
        .join(site_counts.join_side, "site_id")
        .unionByName(
            site_counts.frame.filter("total_num_pois = 0"), allowMissingColumns=True
        )
        .select(*site_counts.frame.columns, *FEATURE_COLUMNS)
    )


def add_nearby_poi_stats(
    sites: DataFrame,
    pois: DataFrame,
    flags: Sequence[str] = (),
    radius_m: float = SEARCH_RADIUS_M,
) -> DataFrame:
    """Add ``COUNT_COLUMNS``, ``closest_category`` and ``closest_m`` to every row of ``sites``.

    For each boolean POI column in ``flags``, ``num_<flag>`` counts the nearby POIs where it is true.
    """
    flag_count_columns = [f"num_{flag}" for flag in flags]
    search = prepare_radius_search(
        distinct_positions(sites), count_pois_per_position(pois, flags), radius_m
    )
    pairs = find_pooled_pairs(
        search,
        AggregationSpec(sums=[*CATEGORY_COUNT_COLUMNS, *flag_count_columns], nearest=1),
    )
    summary = skew_safe_join(
        sites,
        aggregate_category_counts(pairs, POSITION_COLUMNS, flag_count_columns),
        POSITION_COLUMNS,
    )
    return summary.fillna(0, [*COUNT_COLUMNS, *flag_count_columns])


def count_pois_per_position(pois: DataFrame, flags: Sequence[str] = ()) -> DataFrame:
    """Count the POIs at each position by category and by flag."""
    flag_counts = (count_if(flag).alias(f"num_{flag}") for flag in flags)
    return pois.groupBy(*POSITION_COLUMNS).agg(*_category_count_exprs(), *flag_counts)


def aggregate_category_counts(
    pairs: DataFrame, keys: Sequence[str], extra_count_columns: Sequence[str] = ()
) -> DataFrame:
    """Sum ``CATEGORY_COUNT_COLUMNS`` per key and find the closest category by ``distance_m``.

    Tracking the minimum distance per category, rather than the category at the minimum distance,
    keeps all aggregates numeric, so Spark can use hash aggregation and avoid a sort.
    """
    totals = pairs.groupBy(*keys).agg(
        *(
            F.sum(name).alias(name)
            for name in [*CATEGORY_COUNT_COLUMNS, *extra_count_columns]
        ),
        *(
            expr(
                f"min(distance_m) FILTER (WHERE {category.count_column} > 0) AS {category.name}_m"
            )
            for category in CATEGORIES
        ),
    )
    closest_m = least(*(f"{name}_m" for name in CATEGORY_NAMES))
    return totals.select(
        *keys,
        expr(" + ".join(CATEGORY_COUNT_COLUMNS)).alias("total_num_pois"),
        *CATEGORY_COUNT_COLUMNS,
        _category_at_distance(closest_m).alias("closest_category"),
        closest_m.alias("closest_m"),
        *extra_count_columns,
    )


def any_nearby(flag: str) -> Column:
    """Convert an ``add_nearby_poi_stats`` flag count to a boolean, e.g. ``any_toilet`` for ``has_toilet``."""
    return expr(f"num_{flag} > 0 AS any_{flag.removeprefix('has_')}")


def _category_count_exprs() -> list[Column]:
    return [
        count_if(col("category") == category.name).alias(category.count_column)
        for category in CATEGORIES
    ]


def _get_poi_key_columns(pois: DataFrame) -> list[str]:
    """Return the ``POI_KEY`` columns present in ``pois``; flat silver tables have no ``type``."""
    return [name for name in POI_KEY if name in pois.columns]


def _category_at_distance(distance_m: Column) -> Column:
    """Return the alphabetically first category whose nearest POI is at ``distance_m``."""
    matches = (
        when(col(f"{name}_m") == distance_m, name) for name in sorted(CATEGORY_NAMES)
    )
    return coalesce(*matches)
