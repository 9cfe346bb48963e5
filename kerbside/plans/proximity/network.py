"""Charging network analysis: competitors, hubs and coverage gaps."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    struct,
    when,
)

from kerbside.functions.geo import within
from kerbside.operators.components import connected_components, reduce_to_spanning_edges
from kerbside.operators.enrich import CATEGORY_COUNT_COLUMNS, count_pois_per_position
from kerbside.operators.neighbourhood import (
    select_with_min_spacing,
    with_neighbour_count,
)
from kerbside.operators.pois import ELEMENT_KEY
from kerbside.operators.pooling import (
    AggregationSpec,
    build_pooled_graph,
    find_pooled_pairs,
    pooled_radius_join,
    radius_anti_join,
)
from kerbside.operators.reach import count_kinds_within
from kerbside.operators.skew import skew_safe_join, top_per_group
from kerbside.operators.spatial import (
    POSITION_COLUMNS,
    drop_null_positions,
    distinct_positions,
    prepare_radius_search,
)
from kerbside.operators.tiles import with_z_order_index
from kerbside.operators.unions import sum_counts_by_key
from kerbside.plans.inputs import Inputs
from kerbside.session import run_concurrently
from kerbside.settings import GERMANY_BOUNDS, SEARCH_RADIUS_M
from kerbside.sources.scratch import checkpoint, materialise_with_size


def competitor_sites(
    spark: SparkSession, data_dir: str, radius_m: float = 250
) -> DataFrame:
    """Count same-operator and competitor sites around each site, and find the nearest competitor.

    Sites are pre-aggregated by position and operator. Only same-operator counts are keyed by operator;
    competitor counts are pooled, so dense areas do not produce a row for every pair of operators.
    """
    sites = (
        Inputs(spark, data_dir)
        .site_positions("operator_id")
        .filter("operator_id IS NOT NULL")
    )
    group_keys = [*POSITION_COLUMNS, "operator_id"]
    site_counts = checkpoint(
        sites.groupBy(*group_keys).agg(
            count("*").alias("sites"), F.min("site_id").alias("site_id")
        )
    )
    same_operator_pairs, operator_counts, competitors = run_concurrently(
        spark,
        partial(
            pooled_radius_join,
            site_counts.select(group_keys),
            site_counts.drop("site_id"),
            radius_m,
            "sites",
            ["operator_id"],
        ),
        partial(
            count_kinds_within,
            site_counts,
            site_counts.select(group_keys),
            radius_m,
            "operators",
        ),
        partial(_count_sites_and_find_competitor, site_counts, radius_m),
    )
    competitor_stats = skew_safe_join(
        sum_counts_by_key([same_operator_pairs], group_keys, ["sites"]).join(
            competitors, group_keys
        ),
        operator_counts,
        POSITION_COLUMNS,
    )
    return skew_safe_join(sites, competitor_stats, group_keys).selectExpr(
        "site_id",
        "sites - 1 AS own_sites",
        "all_sites - sites AS rival_sites",
        "operators - 1 AS rival_operators",
        "rival.site_id AS nearest_rival_id",
        "rival.distance_m AS nearest_rival_m",
    )


def _count_sites_and_find_competitor(stacks: DataFrame, radius_m: float) -> DataFrame:
    """Return the in-range site count (``all_sites``) and nearest competitor (``rival``) per position and operator.

    Ties are broken by lowest site id, so only the top two operators at a position can be a nearest
    competitor. The top-ranked row carries the position's total site count.
    """
    top_operators = top_per_group(
        stacks.drop("sites"), POSITION_COLUMNS, ["site_id"], 2
    )
    candidates = top_operators.join(
        sum_counts_by_key([stacks], POSITION_COLUMNS, ["sites"]), POSITION_COLUMNS
    )
    candidates = candidates.withColumn("sites", expr("if(rank = 1, sites, 0)")).drop(
        "rank"
    )
    search = prepare_radius_search(
        stacks.selectExpr(*POSITION_COLUMNS, "operator_id AS own"),
        candidates,
        radius_m,
        is_wide=True,
    )
    competitor = when(expr("own != operator_id"), struct("distance_m", "site_id"))
    return (
        find_pooled_pairs(
            search,
            AggregationSpec(sums=["sites"], nearest=1, unlike=("own", "operator_id")),
        )
        .groupBy(*POSITION_COLUMNS, col("own").alias("operator_id"))
        .agg(F.sum("sites").alias("all_sites"), F.min(competitor).alias("rival"))
    )


def site_poi_hubs(
    spark: SparkSession, data_dir: str, radius_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Find hubs, such as retail parks and high streets, as connected components of the site-POI proximity graph.

    The graph has one node per position, dense areas are pooled, and edges are reduced to a spanning
    forest as they are generated, so the full table of pairs is never materialised.
    """
    inputs = Inputs(spark, data_dir)
    sites = checkpoint(
        inputs.sites().select("site_id", "operator_id", *POSITION_COLUMNS)
    )
    # Site nodes sort before POI nodes, so each component is labelled with its lowest site id.
    site_node = concat(lit("1"), F.min("site_id")).alias("a")
    site_nodes = checkpoint(
        sites.groupBy(*POSITION_COLUMNS).agg(site_node, count("*").alias("sites"))
    )
    poi_node_exprs = (
        "concat_ws(' ', '2', lat, lon) AS b",
        f"{' + '.join(CATEGORY_COUNT_COLUMNS)} AS pois",
    )
    poi_nodes = checkpoint(
        count_pois_per_position(drop_null_positions(inputs.staged_pois())).selectExpr(
            "*", *poi_node_exprs
        )
    )
    pooled_pairs, edges = build_pooled_graph(
        prepare_radius_search(
            site_nodes, poi_nodes.select(*POSITION_COLUMNS, "b", "pois"), radius_m
        ),
        ["pois"],
    )
    hubs = connected_components(reduce_to_spanning_edges(with_z_order_index(edges)))
    hubs = materialise_with_size(
        hubs.selectExpr("node", "substring(component, 2) AS hub_key")
    ).join_side

    def join_hubs(df: DataFrame, node_column: str) -> DataFrame:
        return df.join(hubs.withColumnRenamed("node", node_column), node_column)

    hub_sites = skew_safe_join(
        sites,
        join_hubs(site_nodes, "a").select(*POSITION_COLUMNS, "hub_key"),
        POSITION_COLUMNS,
        "inner",
    )
    pair_counts = sum_counts_by_key(
        [
            join_hubs(
                pooled_pairs.groupBy("a").agg(expr("sum(sites * pois) AS pairs")), "a"
            )
        ],
        ["hub_key"],
        ["pairs"],
    )
    hub_stats = (
        _aggregate_hub_sites(hub_sites)
        .join(_aggregate_hub_pois(join_hubs(poi_nodes, "b")), "hub_key")
        .join(pair_counts, "hub_key")
    )
    return hub_stats.select(
        "hub_key",
        "sites",
        "pois",
        "pairs",
        "categories",
        "operators",
        *POSITION_COLUMNS,
    )


def new_site_placement(
    spark: SparkSession,
    data_dir: str,
    radius_m: float = SEARCH_RADIUS_M,
    min_score: int = 3,
    spacing_m: float = 200,
) -> DataFrame:
    """Propose locations for new sites that have several POIs and no existing site nearby.

    A POI's score is the number of unserved POIs in range. Candidates are selected in descending
    score order, with a minimum spacing of ``spacing_m``.
    """
    inputs = Inputs(spark, data_dir)
    min_element_key = F.min(struct(*ELEMENT_KEY)).alias("first")
    poi_counts = (
        inputs.map_pois()
        .filter(within(GERMANY_BOUNDS))
        .groupBy(*POSITION_COLUMNS)
        .agg(count("*").alias("pois"), min_element_key)
    )
    unserved = radius_anti_join(checkpoint(poi_counts), inputs.sites(), radius_m)
    scored = with_neighbour_count(unserved, "pois", "score", radius_m)
    candidates = scored.filter(col("score") >= min_score).select(
        "first.*", *POSITION_COLUMNS, "score"
    )
    return select_with_min_spacing(candidates, [desc("score"), *ELEMENT_KEY], spacing_m)


def _aggregate_hub_sites(hub_sites: DataFrame) -> DataFrame:
    return hub_sites.groupBy("hub_key").agg(
        count("*").alias("sites"),
        count_distinct("operator_id").alias("operators"),
        *(avg(axis).alias(axis) for axis in POSITION_COLUMNS),
    )


def _aggregate_hub_pois(stacks: DataFrame) -> DataFrame:
    category_count = expr(
        " + ".join(f"int(max({column}) > 0)" for column in CATEGORY_COUNT_COLUMNS)
    )
    return stacks.groupBy("hub_key").agg(
        F.sum("pois").alias("pois"), category_count.alias("categories")
    )
