"""Hyperparameter tuning for site clustering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    expr,
    get,
    lit,
    row_number,
    try_divide,
)

from kerbside.operators.areas import (
    split_areas_to_capacity,
    plan_areas,
    split_boxes,
    padded_bounding_box,
)
from kerbside.operators.clustering.hdbscan import cluster_positions, label_clusters
from kerbside.operators.clustering.lineup import build_cluster_orderings
from kerbside.operators.neighbourhood import with_nearest_sites
from kerbside.operators.ordered import SlicedWindow
from kerbside.operators.skew import skew_safe_join, null_safe_join
from kerbside.operators.spatial import BOX_COLUMNS, POSITION_COLUMNS, count_in_boxes
from kerbside.plans.inputs import Inputs
from kerbside.settings import ClusterOptions
from kerbside.sources.files import save_table
from kerbside.sources.scratch import checkpoint, materialise_with_size, new_scratch_path

PARAMETER_SWEEP = tuple(
    ClusterOptions(eps_km, min_cluster_size, min_samples)
    for eps_km in (0.0, 0.1, 0.25)
    for min_cluster_size, min_samples in ((5, 4), (7, 3))
)
SEARCH_SPACE = tuple(
    ClusterOptions(eps_km, min_cluster_size, min_samples)
    for eps_km in (0.1, 0.25, 1.0, 2.0, 4.0, 8.0)
    for min_cluster_size, min_samples in ((3, 3), (7, 3), (5, 4))
)


def k_distance(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Compute each site's distance to its ``k``-th nearest site, counting itself, with no distance limit."""
    sites = Inputs(spark, data_dir).site_positions()
    nearest = get("neighbours", 0)
    kth_nearest = get("neighbours", k - 2)
    return with_nearest_sites(sites, k - 1).select(
        "site_id",
        nearest["distance_m"].alias("nearest_m"),
        kth_nearest["site_id"].alias("kth_site_id"),
        kth_nearest["distance_m"].alias("k_distance_m"),
    )


def k_distance_elbow(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Suggest an epsilon for the country and for each state, from the sorted k-distance curve.

    The elbow is the point furthest below the straight line between the curve's endpoints.
    """
    group_keys = ["level", "state"]
    sites = Inputs(spark, data_dir).site_positions("state")
    distances = checkpoint(
        with_nearest_sites(sites, k - 1)
        .selectExpr(
            "site_id",
            f"get(neighbours, {k - 2}).distance_m AS metres",
            "stack(2, 'all', NULL, 'state', state) AS (level, state)",
        )
        .filter("metres IS NOT NULL")
    )
    group_stats = distances.groupBy(*group_keys).agg(
        count("*").alias("sites"),
        F.min("metres").alias("least"),
        F.max("metres").alias("most"),
    )
    ranked = SlicedWindow(group_keys, ["metres", "site_id"]).row_number(
        distances, "number"
    )
    points = null_safe_join(
        ranked, materialise_with_size(group_stats).join_side, group_keys
    ).selectExpr("*", "number - 1 AS at")
    elbow_score = "ifnull(try_divide(at, sites - 1) - try_divide(metres - least, most - least), 0)"
    return (
        points.groupBy(*group_keys, "sites")
        .agg(
            expr(f"max_by(struct(at, metres), struct({elbow_score}, -at)) AS elbow"),
            expr(
                "avg(metres) FILTER (WHERE abs(2 * at - sites + 1) <= 1) / 1000 AS median_km"
            ),
        )
        .selectExpr(
            *group_keys,
            "sites",
            "elbow.at AS elbow_index",
            "elbow.metres / 1000 AS eps_km",
            "median_km",
        )
    )


def cluster_parameter_sweep(
    spark: SparkSession,
    data_dir: str,
    settings: Sequence[ClusterOptions] = PARAMETER_SWEEP,
) -> DataFrame:
    """Compare settings by the number of lookups required: one per cluster and one per noise site."""
    sites = materialise_with_size(
        Inputs(spark, data_dir).sites().select(*POSITION_COLUMNS)
    )
    clusters = (
        cluster_positions(sites.frame, settings).drop(*POSITION_COLUMNS).distinct()
    )
    return _aggregate_per_setting(clusters, settings, sites.rows)


def auto_tune_clustering(
    spark: SparkSession,
    data_dir: str,
    box_capacity: int = 500,
    settings: Sequence[ClusterOptions] = SEARCH_SPACE,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a grid search, ranking settings by the lookups required after splitting over-capacity boxes.

    Each setting's boxes are evaluated against the map extract. A box with more than ``box_capacity``
    candidates is recursively split into quadrants until each fits, and ``answerable_lookups`` counts
    those sub-boxes instead. Ties go to fewer ``boxed_candidates``, meaning less data to fetch.
    ``fullest_box`` and ``fullest_lookup`` are the maximum candidates per box before and after splitting.

    The best setting's areas are written to ``search_plan.parquet`` after splitting. An acquisition
    run with that setting and ``box_capacity`` searches exactly these areas.
    """
    inputs = Inputs(spark, data_dir)
    sites = materialise_with_size(inputs.sites().select("site_id", *POSITION_COLUMNS))
    candidates = checkpoint(inputs.candidates().select(*POSITION_COLUMNS))
    orderings = build_cluster_orderings(
        sites.frame, (setting.min_samples for setting in settings)
    )
    members = cluster_positions(sites.frame, settings, orderings)
    boxes = members.groupBy("setting", "cluster", "cluster_size").agg(
        *padded_bounding_box()
    )
    # Many boxes recur across settings; key them by their bounds so that each is split only once.
    boxes = checkpoint(
        count_in_boxes(boxes, candidates, "candidates").withColumn(
            "area_id", concat_ws(" ", *BOX_COLUMNS)
        )
    )
    overfull_boxes = (
        boxes.filter(col("candidates") > box_capacity)
        .select("area_id", *BOX_COLUMNS)
        .distinct()
    )
    splits = split_boxes(overfull_boxes, candidates, box_capacity).groupBy("area_id")
    splits = splits.agg(
        count("*").alias("pieces"), F.max("candidates").alias("fullest_piece")
    )
    scores = _aggregate_per_setting(
        skew_safe_join(boxes, splits, ["area_id"]),
        settings,
        sites.rows,
        "max(candidates) AS fullest_box",
        "max(coalesce(fullest_piece, candidates)) AS fullest_lookup",
        "sum(candidates) AS boxed_candidates",
        "count(pieces) AS overfull_boxes",
        "sum(pieces) AS their_pieces",
    ).withColumn("answerable_lookups", expr("lookups - overfull_boxes + their_pieces"))
    # An unpartitioned window is safe here because there is only one row per setting.
    rank_window = Window.orderBy(
        "answerable_lookups",
        "boxed_candidates",
        "eps_km",
        "min_cluster_size",
        "min_samples",
    )
    ranked = checkpoint(
        scores.withColumn("choice_rank", row_number().over(rank_window))
    )

    best_setting = ClusterOptions(
        *ranked.filter("choice_rank = 1")
        .select("eps_km", "min_cluster_size", "min_samples")
        .first()
    )
    plan = split_areas_to_capacity(
        checkpoint(plan_areas(label_clusters(sites.frame, best_setting, orderings))),
        candidates,
        box_capacity,
    )
    save_table(
        plan, f"{output_dir or new_scratch_path(spark, 'tuning')}/search_plan.parquet"
    )
    return ranked.withColumn("is_chosen", col("choice_rank") == 1)


def _aggregate_per_setting(
    clusters: DataFrame,
    settings: Sequence[ClusterOptions],
    num_sites: int,
    *extra_aggs: str,
) -> DataFrame:
    """Aggregate per-cluster rows into one row per setting, including settings that produced no clusters."""
    values_sql = ", ".join(
        f"({index}, {setting.eps_km}D, {setting.min_cluster_size}, {setting.min_samples})"
        for index, setting in enumerate(settings)
    )
    options = clusters.sparkSession.sql(
        f"VALUES {values_sql} AS options(setting, eps_km, min_cluster_size, min_samples)"
    )
    base_aggs = (
        "count(*) AS clusters",
        "max(cluster_size) AS largest_cluster",
        "sum(cluster_size) AS members",
    )
    totals = clusters.groupBy("setting").agg(*map(expr, (*base_aggs, *extra_aggs)))
    return (
        options.join(totals, "setting", "left")
        .fillna(0)
        .withColumn("noise_sites", num_sites - col("members"))
        .withColumn("lookups", col("clusters") + col("noise_sites"))
        .withColumn("lookup_saving", 1 - try_divide("lookups", lit(num_sites)))
        .drop("setting", "members")
    )
