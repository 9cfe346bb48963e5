"""DBSCAN (Ester, Kriegel, Sander and Xu, 1996): clustering with a fixed density threshold."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from kerbside.functions.geo import MEAN_EARTH_RADIUS_M
from kerbside.operators.components import label_spatial_components
from kerbside.operators.neighbourhood import with_neighbour_count
from kerbside.operators.skew import skew_safe_join, first_per_group
from kerbside.operators.spatial import POSITION_COLUMNS, radius_join
from kerbside.sources.scratch import checkpoint


def dbscan(sites: DataFrame, eps_km: float, min_samples: int) -> DataFrame:
    """Add ``neighbours``, ``role`` (core, border or noise) and ``cluster_key`` to every site.

    A cluster's key is the smallest ``site_id`` among its core sites. A border site is assigned to the cluster
    of its nearest core site, so unlike in the original algorithm the result is independent of row order.
    """
    radius_kwargs = {"radius_m": eps_km * 1000, "earth_radius_m": MEAN_EARTH_RADIUS_M}
    points = sites.groupBy(*POSITION_COLUMNS).agg(
        count("*").alias("sites"), F.min("site_id").alias("first")
    )
    points = checkpoint(
        with_neighbour_count(points, "sites", "neighbours", **radius_kwargs)
    )
    is_core = col("neighbours") >= min_samples

    core_points = checkpoint(
        label_spatial_components(points.filter(is_core), **radius_kwargs)
    )
    cluster_keys = core_points.groupBy("component").agg(
        F.min("first").alias("cluster_key")
    )
    core_points = skew_safe_join(core_points, cluster_keys, ["component"]).select(
        *POSITION_COLUMNS, "first", "cluster_key"
    )

    core_neighbours = radius_join(
        points.filter(~is_core).select(*POSITION_COLUMNS), core_points, **radius_kwargs
    )
    border_points = first_per_group(
        core_neighbours, POSITION_COLUMNS, ["distance_m", "first"]
    ).select(*core_points.columns)
    labelled = points.join(
        core_points.union(border_points).drop("first"), POSITION_COLUMNS, "left"
    )
    role = (
        when(is_core, "core")
        .when(isnotnull("cluster_key"), "border")
        .otherwise("noise")
    )
    return skew_safe_join(
        sites,
        labelled.select(
            *POSITION_COLUMNS, "neighbours", role.alias("role"), "cluster_key"
        ),
        POSITION_COLUMNS,
    )
