"""Tag frequencies, value distributions and co-occurrence."""

import math
from fractions import Fraction
from functools import partial, reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    map_keys,
    size,
    sort_array,
    split,
    transform,
)

from kerbside.functions.tags import non_empty_tags
from kerbside.functions.text import folded
from kerbside.operators.skew import top_per_group
from kerbside.plans.inputs import Inputs
from kerbside.session import get_parallelism, run_concurrently
from kerbside.sources.scratch import checkpoint, checkpoint_with_metrics

# Nearly every POI has these keys, so they are uninformative for co-occurrence analysis.
DEFINING_KEYS = ("amenity", "shop", "name")

_TAG_SET_SCHEMA = (
    "category string, tag_keys string, set_size int, pois bigint, support double"
)


def tag_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the tag keys of each category. A ``lift`` well above 1 means a key is typical of the category."""
    pois = checkpoint(
        Inputs(spark, data_dir).staged_pois("tags").select("category", "tags")
    )
    category_counts = pois.groupBy("category").agg(count("*").alias("category_pois"))
    key_stats = (
        pois.select("category", explode("tags").alias("tag_key", "value"))
        .filter("value IS NOT NULL")
        .groupBy("category", "tag_key")
        .agg(count("*").alias("pois"), count_distinct("value").alias("distinct_values"))
    )
    key_window = Window.partitionBy("tag_key")
    share = col("pois") / col("category_pois")
    overall_share = (
        F.sum("pois").over(key_window)
        / category_counts.agg(F.sum("category_pois")).scalar()
    )
    return key_stats.join(category_counts, "category").select(
        *key_stats.columns,
        share.alias("share"),
        (share / overall_share).alias("lift"),
        count("*").over(key_window).cast("int").alias("categories"),
    )


def tag_top_values(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List the ``k`` most frequent values of each tag per category, splitting ``;``-delimited lists."""
    split_values = array_distinct(transform(split("value", ";"), folded))
    counts = (
        Inputs(spark, data_dir)
        .staged_pois("tags")
        .select("category", explode("tags").alias("tag_key", "value"))
        .select("category", "tag_key", explode(split_values).alias("tag_value"))
        .filter("tag_value != ''")
        .groupBy("category", "tag_key", "tag_value")
        .agg(count("*").alias("pois"))
    )
    top_values = top_per_group(
        counts, ["tag_key", "category"], [desc("pois"), "tag_value"], k, "value_rank"
    )
    return top_values.select("category", "tag_key", "value_rank", "tag_value", "pois")


def frequent_tag_sets(
    spark: SparkSession, data_dir: str, min_support: float = 0.2
) -> DataFrame:
    """Find the sets of tag keys that co-occur in at least ``min_support`` of a category's POIs."""
    keys = map_keys(non_empty_tags(without=DEFINING_KEYS)).alias("items")
    transactions = checkpoint(
        Inputs(spark, data_dir).staged_pois(keys).select("category", "items")
    )

    def mine_itemsets(category: str, poi_count: int) -> DataFrame:
        # Subtract 0.5 from the exact minimum count so floating-point error cannot round it up.
        threshold = (
            math.ceil(Fraction(str(min_support)) * poi_count) - 0.5
        ) / poi_count
        fp_growth = FPGrowth(minSupport=threshold, numPartitions=get_parallelism(spark))
        return fp_growth.fit(
            transactions.filter(col("category") == category)
        ).freqItemsets.select(
            lit(category),
            array_join(sort_array("items"), "|"),
            size("items"),
            "freq",
            col("freq") / poi_count,
        )

    category_jobs = [
        partial(mine_itemsets, *row)
        for row in transactions.groupBy("category").count().collect()
    ]
    return reduce(
        DataFrame.union,
        run_concurrently(spark, *category_jobs),
        spark.createDataFrame([], _TAG_SET_SCHEMA).limit(0),
    )


def approx_frequent_tags(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find the tags present on at least ``min_share`` of tagged map elements, as candidate features.

    Approximate counts would suffice, but these are exact: deduplicating elements already shuffles
    all tags, and counting them with map-side aggregation costs less than that shuffle.
    """
    extract = Inputs(spark, data_dir).table("map_elements").filter("tags IS NOT NULL")
    deduplicated = extract.select(
        "id", "type", non_empty_tags().alias("tags")
    ).dropDuplicates(["id", "type"])
    element_tags, metrics = checkpoint_with_metrics(
        deduplicated.select("tags"), "count_if(size(tags) > 0) AS elements"
    )
    counts = (
        element_tags.select(explode("tags").alias("tag_key", "tag_value"))
        .groupBy("tag_key", "tag_value")
        .count()
    )
    min_count = math.ceil(Fraction(str(min_share)) * metrics["elements"])
    return counts.filter(col("count") >= min_count).withColumnRenamed(
        "count", "approx_elements"
    )
