"""Input tables and the cleaned views shared by most jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.text import ColumnOrName
from kerbside.operators.pois import (
    select_candidates,
    stage_pois,
    filter_usable_candidates,
)
from kerbside.operators.sites import clean_sites
from kerbside.operators.spatial import POSITION_COLUMNS
from kerbside.sources.files import load_input
from kerbside.sources.scratch import checkpoint


@dataclass(frozen=True)
class Inputs:
    """Reader for the Parquet tables in ``data_dir``, as listed in ``sources.schemas.INPUT_SCHEMAS``."""

    spark: SparkSession
    data_dir: str

    def table(self, name: str) -> DataFrame:
        """Load a raw input table."""
        return load_input(self.spark, self.data_dir, name)

    def sites(self) -> DataFrame:
        """Return the cleaned sites from the register."""
        return clean_sites(self.table("charging_sites"))

    def site_positions(self, *extra_columns: str) -> DataFrame:
        """Return each cleaned site's id, position and ``extra_columns``, checkpointed to avoid reparsing."""
        return checkpoint(
            self.sites().select("site_id", *extra_columns, *POSITION_COLUMNS)
        )

    def staged_pois(self, *extra_columns: ColumnOrName) -> DataFrame:
        """Return the previously fetched POIs, deduplicated."""
        return stage_pois(self.table("fetched_pois"), *extra_columns)

    def candidates(self, *extra_columns: ColumnOrName) -> DataFrame:
        """Return the map elements that match the POI search criteria."""
        return select_candidates(self.table("map_elements"), *extra_columns)

    def map_pois(self, *extra_columns: ColumnOrName) -> DataFrame:
        """Return the candidates that have a category and a position."""
        return filter_usable_candidates(self.candidates(*extra_columns))
