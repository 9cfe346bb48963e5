"""Normalise brand spellings against a curated list, or discover chains without one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    lit,
    lower,
    regexp_replace,
    replace,
    substring_index,
    translate,
    trim,
    xxhash64,
)

from kerbside.functions.tags import tag
from kerbside.functions.text import empty_to_null, folded, null_to_false
from kerbside.operators.components import connected_components
from kerbside.operators.skew import skew_safe_join, first_per_group, null_safe_join
from kerbside.operators.unions import sum_counts_by_key
from kerbside.sources.scratch import checkpoint

# A last word shared by at least this many brands, such as "Express", is treated as a generic suffix.
_GENERIC_WORD_BRANDS = 4

# Minimum number of places for a name that is never used as a brand to count as a brand spelling.
_MIN_NAME_SUPPORT = 3

# Minimum number of unbranded places with the same name and trade to count as a chain.
_MIN_UNBRANDED_CHAIN_SIZE = 10


def normalise_brands(pois: DataFrame, brand_names: DataFrame) -> DataFrame:
    """Replace ``brand`` with its canonical name, falling back to its folded spelling if it is not listed.

    The original tag is kept in ``raw_brand``; ``has_big_brand`` flags spellings listed as big brands.
    """
    with_spelling = pois.withColumnRenamed("brand", "raw_brand").withColumn(
        "spelling", empty_to_null(folded("raw_brand"))
    )
    return (
        with_spelling.join(brand_names, "spelling", "left")
        .withColumns(
            {
                "brand": coalesce("brand", "spelling"),
                "has_big_brand": null_to_false("is_big"),
            }
        )
        .drop("spelling", "is_big")
    )


def spelling_key(column: str) -> Column:
    """Build a matching key by normalising case, accents, punctuation and whitespace, which vary between mappers."""
    transliterated = translate(
        replace(lower(column), lit("ß"), lit("ss")),
        "äöüáàâéèêíóôúç'’",
        "aouaaaeeeioouc",
    )
    words = regexp_replace(
        regexp_replace(transliterated, r"\p{M}", ""), r"[^\p{L}\p{N}]+", " "
    )
    return empty_to_null(trim(words))


def chain_spellings(extract: DataFrame) -> DataFrame:
    """Return each chain ``spelling`` in the extract, with a ``chain_id`` shared by all spellings of that chain.

    A chain is a brand, or a name shared by many unbranded places in the same trade. Two rules link
    spellings without pairwise comparison: most of a brand's places use the same name, or two spellings
    in the same trade differ only by a generic suffix. ``as_brand`` and ``as_name`` count a spelling's
    uses. ``places`` counts each place once: under its brand if it has one, otherwise under its name.
    """
    trade = coalesce(tag("amenity"), tag("shop")).alias("trade")
    usage_counts = checkpoint(
        extract.select(
            "type", "id", tag("brand").alias("brand"), tag("name").alias("name"), trade
        )
        .filter("brand IS NOT NULL OR name IS NOT NULL")
        .distinct()
        .groupBy("brand", "name", "trade")
        .agg(count("*").alias("places"))
        .withColumns(
            {"brand_key": spelling_key("brand"), "name_key": spelling_key("name")}
        )
    )
    brands = usage_counts.selectExpr(
        "brand AS spelling", "brand_key AS key", "places AS as_brand", "places"
    )
    names = usage_counts.selectExpr(
        "name AS spelling",
        "name_key AS key",
        "places AS as_name",
        "if(brand_key IS NULL, places, 0) AS places",
    )
    spellings = sum_counts_by_key(
        [brands, names], ["spelling", "key"], ["as_brand", "as_name", "places"]
    )
    return skew_safe_join(
        spellings, _assign_chain_ids(usage_counts), ["key"], "inner"
    ).drop("key")


def _assign_chain_ids(usage_counts: DataFrame) -> DataFrame:
    branded = usage_counts.filter("brand_key IS NOT NULL")
    brands = checkpoint(_with_main_trade(branded, "brand_key"))
    unbranded = usage_counts.filter(
        "brand_key IS NULL AND name_key IS NOT NULL AND trade IS NOT NULL"
    )
    names = _with_main_trade(unbranded, "name_key").filter(
        f"places >= {_MIN_UNBRANDED_CHAIN_SIZE}"
    )
    chains = checkpoint(brands.union(names.join(brands, "key", "anti")))
    edges = (
        _link_majority_names(branded, brands)
        .union(_link_chain_stems(chains))
        .union(chains.select("key", "key"))
    )
    components = connected_components(
        edges.withColumn("curve", xxhash64(substring_index("a", " ", 1)))
    )
    return components.selectExpr("node AS key", "component AS chain_id")


def _with_main_trade(usage_counts: DataFrame, key: str) -> DataFrame:
    """Return each ``key`` with its most frequent ``trade`` and its ``places`` count in that trade."""
    trade_counts = usage_counts.groupBy(col(key).alias("key"), "trade").agg(
        F.sum("places").alias("places")
    )
    return first_per_group(trade_counts, ["key"], [desc("places"), "trade"])


def _link_majority_names(branded: DataFrame, brands: DataFrame) -> DataFrame:
    """Link each brand to the name used by a majority of its named places."""
    named = branded.filter("name_key IS NOT NULL")
    pair_counts = named.groupBy("brand_key", "name_key").agg(
        F.sum("places").alias("together")
    )
    brand_totals = named.groupBy("brand_key").agg(F.sum("places").alias("total"))
    majority_names = skew_safe_join(pair_counts, brand_totals, ["brand_key"]).filter(
        "together * 2 > total"
    )
    brand_flags = brands.selectExpr("key AS name_key", "true AS is_brand")
    supported_names = majority_names.join(brand_flags, "name_key", "left").filter(
        f"is_brand OR together >= {_MIN_NAME_SUPPORT}"
    )
    return supported_names.selectExpr("brand_key AS a", "name_key AS b")


def _link_chain_stems(chains: DataFrame) -> DataFrame:
    """Link each chain with a generic suffix to the chain in the same trade that matches its stem."""
    split_keys = chains.filter("contains(key, ' ')").selectExpr(
        "key AS a",
        "regexp_replace(key, ' [^ ]+$', '') AS b",
        "substring_index(key, ' ', -1) AS last_word",
        "trade",
    )
    generic_suffixes = (
        split_keys.groupBy("last_word")
        .count()
        .filter(f"count >= {_GENERIC_WORD_BRANDS}")
    )
    stems = chains.selectExpr("key AS b", "trade")
    return null_safe_join(
        skew_safe_join(split_keys, generic_suffixes, ["last_word"], "semi"),
        stems,
        ["b", "trade"],
    ).select("a", "b")
