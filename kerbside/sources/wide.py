"""Wide POI tables with one column per tag key, for tools that cannot read map columns."""

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    lit,
    map_keys,
    transform,
)

from kerbside.settings import CATEGORY_NAMES
from kerbside.sources.files import save_table

TAG_PREFIX = "tags."


def create_case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Create a case-sensitive copy of the session, where ``tags.brand`` and ``tags.Brand`` are distinct.

    This is required to read and write wide tables. The caller's session is not modified.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def pivot_tags(pois: DataFrame, category: str) -> DataFrame:
    """Return a category's POIs with their tags pivoted into one ``tags.<key>`` column per distinct key."""
    category_pois = pois.filter(col("category") == category)
    keys = sorted(
        key
        for (key,) in category_pois.select(explode(map_keys("tags")))
        .distinct()
        .collect()
    )
    values = transform(
        from_json(lit(json.dumps(keys)), "array<string>"), lambda key: col("tags")[key]
    )
    # Wrapping the array in explode evaluates the map lookups once; each column then just indexes into it.
    return category_pois.withColumn("tags", explode(array(values))).selectExpr(
        *category_pois.drop("tags").columns,
        *(
            f"tags[{index}] AS {quote_tag_column(key)}"
            for index, key in enumerate(keys)
        ),
    )


def write_wide_tables(pois: DataFrame, base_dir: str) -> None:
    """Write one wide table per category using ``pivot_tags``."""
    for category in CATEGORY_NAMES:
        save_table(pivot_tags(pois, category), _table_path(base_dir, category))


def read_wide_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read and union the wide tables, filling missing columns with null.

    ``table_tag_columns`` holds the number of tag columns in each row's source table.
    """
    dfs = [
        spark.read.parquet(_table_path(base_dir, category))
        for category in CATEGORY_NAMES
    ]
    with_tag_counts = (
        df.withColumn("table_tag_columns", lit(len(tag_keys(df)))) for df in dfs
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), with_tag_counts
    )


def tag_keys(wide_df: DataFrame) -> list[str]:
    """Return the tag keys that have a column in a wide table."""
    return [
        name.removeprefix(TAG_PREFIX)
        for name in wide_df.columns
        if name.startswith(TAG_PREFIX)
    ]


def quote_tag_column(key: str) -> str:
    """Return the backtick-quoted column name for a tag key."""
    return "`" + TAG_PREFIX + key.replace("`", "``") + "`"


def _table_path(base_dir: str, category: str) -> str:
    return f"{base_dir}/{category}_pois.parquet"
