"""Reader for externally produced flat silver tables, each stored at its own path as CSV or Parquet."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, map_from_arrays

from kerbside.functions.tags import FEATURE_KEYS
from kerbside.operators.unions import union_all
from kerbside.sources import schemas, wide
from kerbside.sources.files import conform_to_schema, load_table

_PAIR_SCHEMA = "site_id string, category string, poi_id bigint, distance_m double"


@dataclass(frozen=True)
class FlatSilver:
    """Paths to the sites, the per-category POI tables with ``tags.<key>`` columns, and the site-POI pairs.

    Columns are resolved by name. Tag columns may differ only in case, so POIs must be read with
    a session from ``wide.create_case_sensitive_session``.
    """

    sites: str
    pois: Mapping[str, str]
    pairs: str

    def read_sites(self, spark: SparkSession) -> DataFrame:
        """Read the cleaned sites."""
        return conform_to_schema(
            load_table(spark, self.sites), schemas.STAGED_SITE_SCHEMA, self.sites
        )

    def read_pairs(self, spark: SparkSession) -> DataFrame:
        """Read the site-POI pairs, which identify a POI only by ``category`` and ``poi_id``."""
        return conform_to_schema(
            load_table(spark, self.pairs), _PAIR_SCHEMA, self.pairs
        )

    def read_pois(self, spark: SparkSession) -> DataFrame:
        """Read the ``category``, ``poi_id`` and ``tags`` of all POIs, keeping only tags used by features."""

        def read_category(category: str, path: str) -> DataFrame:
            df = load_table(spark, path)
            keys = [key for key in wide.tag_keys(df) if key in FEATURE_KEYS]
            values = array(
                *(col(wide.quote_tag_column(key)).cast("string") for key in keys)
            )
            tags = map_from_arrays(lit(keys), values)
            pois = conform_to_schema(
                df.withColumn("tags", tags),
                "poi_id bigint, tags map<string, string>",
                path,
            )
            return pois.withColumn("category", lit(category))

        return union_all(read_category(*item) for item in self.pois.items())
