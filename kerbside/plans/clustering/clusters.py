"""Site clustering jobs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from kerbside.operators.changes import apply_site_changes
from kerbside.operators.clustering.dbscan import dbscan
from kerbside.operators.clustering.hdbscan import assign_cluster_keys, label_clusters
from kerbside.operators.spatial import POSITION_COLUMNS
from kerbside.operators.unions import union_all
from kerbside.plans.inputs import Inputs
from kerbside.session import run_concurrently
from kerbside.settings import DEFAULT_CLUSTERING, ClusterOptions
from kerbside.sources.scratch import as_table, checkpoint

RECLUSTERING_SCHEDULE = (
    DEFAULT_CLUSTERING,
    ClusterOptions(eps_km=0.25, min_cluster_size=5, min_samples=3),
    ClusterOptions(eps_km=0.5, min_cluster_size=3, min_samples=2),
)


def cluster_sites(
    spark: SparkSession, data_dir: str, options: ClusterOptions = DEFAULT_CLUSTERING
) -> DataFrame:
    """Cluster sites with HDBSCAN, which adapts to varying site density."""
    sites = Inputs(spark, data_dir).site_positions()
    return label_clusters(sites, options).drop(*POSITION_COLUMNS)


def dbscan_sites(
    spark: SparkSession, data_dir: str, eps_km: float = 0.1, min_samples: int = 4
) -> DataFrame:
    """Cluster sites with DBSCAN, as a fixed-density baseline for HDBSCAN."""
    sites = Inputs(spark, data_dir).site_positions()
    return dbscan(sites, eps_km, min_samples).drop(*POSITION_COLUMNS)


def recluster_noise(
    spark: SparkSession,
    data_dir: str,
    attempts: Sequence[ClusterOptions] = RECLUSTERING_SCHEDULE,
) -> DataFrame:
    """Iteratively recluster noise sites with looser parameters to reduce single-site lookups."""
    unclustered = Inputs(spark, data_dir).site_positions()
    clustered_dfs = []
    for attempt, options in enumerate(attempts, 1):
        labelled = as_table(assign_cluster_keys(unclustered, options))
        clustered_dfs.append(
            labelled.filter("cluster_key IS NOT NULL").withColumn(
                "found_in_round", lit(attempt)
            )
        )
        unclustered = labelled.filter("cluster_key IS NULL").select(
            *unclustered.columns
        )
    return union_all([*clustered_dfs, unclustered]).select(
        "site_id", "found_in_round", "cluster_key", "cluster_size"
    )


def cluster_drift(
    spark: SparkSession, data_dir: str, options: ClusterOptions = DEFAULT_CLUSTERING
) -> DataFrame:
    """Count the sites in each old-to-new cluster transition after applying the site register's changes.

    A cluster ID of -1 means noise, and null means that the site does not exist in that snapshot.
    """
    inputs = Inputs(spark, data_dir)

    def label_snapshot(sites: DataFrame, prefix: str) -> DataFrame:
        labelled = label_clusters(
            checkpoint(sites.select("site_id", *POSITION_COLUMNS)), options
        )
        return labelled.selectExpr(
            "site_id",
            f"cluster_id AS {prefix}_cluster_id",
            f"cluster_size AS {prefix}_size",
        )

    updated_sites = apply_site_changes(inputs.sites(), inputs.table("site_changes"))
    old, new = run_concurrently(
        spark,
        partial(label_snapshot, inputs.sites(), "old"),
        partial(label_snapshot, updated_sites, "new"),
    )
    return (
        old.join(new, "site_id", "full")
        .groupBy("old_cluster_id", "new_cluster_id", "old_size", "new_size")
        .agg(count("*").alias("sites"))
        .withColumn("jaccard", expr("sites / (old_size + new_size - sites)"))
        .drop("old_size", "new_size")
    )
