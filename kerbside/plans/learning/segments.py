"""Site segmentation based on nearby POIs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, log1p

from kerbside.functions import tags
from kerbside.operators.clustering.kmeans import weighted_kmeans
from kerbside.operators.enrich import (
    CATEGORY_COUNT_COLUMNS,
    any_nearby,
    add_nearby_poi_stats,
)
from kerbside.operators.skew import skew_safe_join
from kerbside.plans.inputs import Inputs
from kerbside.sources.files import save_table
from kerbside.sources.scratch import checkpoint, new_scratch_path

COUNT_FEATURES = (*CATEGORY_COUNT_COLUMNS, "num_open_24hr")
FLAG_FEATURES = ("has_toilet", "has_wifi", "has_seating")


def site_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_segments: int = 6,
) -> DataFrame:
    """Cluster sites with k-means into segments such as bare kerbside, fuel stop or high street.

    The feature vector contains ``log1p`` of each of ``COUNT_FEATURES``, followed by a binary indicator
    for each of ``FLAG_FEATURES``. Segment centroids are saved with the features in the same order.
    """
    inputs = Inputs(spark, data_dir)
    site_stats = add_nearby_poi_stats(
        inputs.sites(), inputs.staged_pois(*tags.amenity_flags()), tags.AMENITY_FLAGS
    )
    features = array(
        *map(log1p, COUNT_FEATURES),
        *(any_nearby(flag).cast("double") for flag in FLAG_FEATURES),
    )
    sites = checkpoint(site_stats.select("site_id", features.alias("features")))

    # Cluster the distinct feature vectors, whose cardinality stays low regardless of the number of sites.
    clustered = weighted_kmeans(
        sites.groupBy("features").agg(count("*").alias("weight")), num_segments
    )
    centroids = clustered.select("segment", "segment_size", "mean").distinct()
    save_table(
        centroids,
        f"{output_dir or new_scratch_path(spark, 'segments')}/segment_means.parquet",
    )
    assignments = clustered.select(
        "features", "segment", "segment_size", "distance_to_mean"
    )
    return skew_safe_join(sites, assignments, ["features"]).drop("features")
