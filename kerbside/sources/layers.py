"""Paths and file formats of the bronze and silver layers. All writes overwrite existing data."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from kerbside.settings import CATEGORY_NAMES
from kerbside.sources import schemas
from kerbside.sources.files import load_table, glob_paths, save_table


@dataclass(frozen=True)
class Bronze:
    """Raw elements per search area as JSON Lines partitioned by scope, plus a table of the areas."""

    spark: SparkSession
    path: str

    def write(self, areas: DataFrame, elements: DataFrame) -> None:
        """Write the elements partitioned by ``scope``, then all searched areas, including empty ones."""
        _static_overwrite_writer(elements, "scope").json(f"{self.path}/elements")
        save_table(areas, f"{self.path}/areas.parquet")

    def elements(self) -> DataFrame:
        """Read the raw elements, one row per area and element."""
        reader = self.spark.read.schema(schemas.BRONZE_ELEMENT_SCHEMA)
        return reader.json(f"{self.path}/elements", mode="FAILFAST")

    def areas(self) -> DataFrame:
        """Read the searched areas."""
        return self.spark.read.parquet(f"{self.path}/areas.parquet")


@dataclass(frozen=True)
class Silver:
    """Five Parquet tables: the sites, the POIs of each category, and the site-POI proximity pairs."""

    spark: SparkSession
    path: str

    @property
    def tables(self) -> dict[str, str]:
        """Paths by table name. The category tables can also be read as one partitioned table."""
        return {
            "sites": f"{self.path}/site_data.parquet",
            **{
                category: f"{self._pois_path}/category={category}"
                for category in CATEGORY_NAMES
            },
            "proximity": f"{self.path}/proximity.parquet",
        }

    def write_sites(self, sites: DataFrame) -> None:
        """Write the cleaned sites."""
        save_table(sites, self.tables["sites"])

    def write_pois(self, pois: DataFrame) -> None:
        """Write all categories in one pass, creating an empty table for any category without POIs."""
        _static_overwrite_writer(pois, "category").parquet(self._pois_path)
        for category in CATEGORY_NAMES:
            if not glob_paths(self.spark, self.tables[category]):
                empty_df = self.spark.createDataFrame([], pois.drop("category").schema)
                empty_df.write.parquet(self.tables[category])

    def write_proximity(self, pairs: DataFrame) -> None:
        """Write the site-POI proximity pairs."""
        save_table(pairs, self.tables["proximity"])

    def sites(self) -> DataFrame:
        """Read the cleaned sites."""
        return load_table(self.spark, self.tables["sites"], schemas.STAGED_SITE_SCHEMA)

    def pois(self) -> DataFrame:
        """Read the POIs of all categories. Filtering on ``category`` prunes the other partitions."""
        return load_table(self.spark, self._pois_path, schemas.STAGED_POI_SCHEMA)

    def proximity(self) -> DataFrame:
        """Read the site-POI proximity pairs."""
        return load_table(
            self.spark, self.tables["proximity"], schemas.PROXIMITY_SCHEMA
        )

    @property
    def _pois_path(self) -> str:
        return f"{self.path}/pois.parquet"


def _static_overwrite_writer(df: DataFrame, partition_column: str) -> DataFrameWriter:
    """Return a writer that overwrites the whole table, dropping partitions absent from ``df``."""
    return (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(partition_column)
    )
