"""Joins and top-k-per-group selection that tolerate heavily skewed keys."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    equal_null,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from kerbside.functions.text import ColumnOrName
from kerbside.session import get_parallelism
from kerbside.sources.scratch import SizedFrame, materialise_with_size

ROWS_PER_SHARD = 1024

# The Bloom filter is stored as a table of 64-bit words. At this load its false positive rate is about 3%.
_KEYS_PER_WORD = 8
_BITS_PER_KEY = 4
_BYTES_PER_WORD = 24


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_column``.

    Spark also applies this limit before the shuffle, so each task emits at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_column, row_number).filter(f"{rank_column} <= {k}")


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(rows, keys, order_by, 1, "_rank").drop("_rank")


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, so that null keys match each other."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = reduce(
        and_, (equal_null(key, alias) for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def repartition_across_cores(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition rows across all cores ahead of a fan-out, either round-robin or by ``keys``.

    Adaptive query execution (AQE) coalesces narrow rows into few partitions, regardless of their downstream cost.
    The partition count is at least ``spark.sql.shuffle.partitions``, which is tuned to the data size.
    """
    spark = rows.sparkSession
    return rows.repartition(
        max(
            get_parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions"))
        ),
        *keys,
    )


def skew_safe_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup of values computed once per key back onto all rows with that key.

    ``lookup`` is broadcast if its measured size allows. Otherwise both sides get a new shuffle,
    which is the plan shape AQE needs to split a hot key in ``rows``.
    """
    return rows.join(materialise_with_size(lookup).join_side, list(keys), how)


def prefiltered_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join like ``skew_safe_join``, optimised for large rows that mostly have no match in ``lookup``.

    If ``lookup`` is too large to broadcast, a Bloom filter of its keys may still fit, at three
    bytes per key. Only the rows that pass the filter are then shuffled. The result is the same either way.
    """
    sized_lookup = materialise_with_size(lookup)
    key_types_match = rows.select(*keys).dtypes == lookup.select(*keys).dtypes
    if key_types_match and sized_lookup.rows and not sized_lookup.fits_broadcast:
        key_hash = xxhash64(*keys)
        num_words = math.ceil(sized_lookup.rows / _KEYS_PER_WORD)
        bit_positions = (
            shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        )
        bitmask = reduce(
            lambda a, b: a.bitwiseOR(b),
            (
                call_function("shiftleft", expr("1L"), position)
                for position in bit_positions
            ),
        )
        word_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(num_words))
        bloom_table = sized_lookup.frame.groupBy(word_index.alias("_word")).agg(
            bit_or(bitmask).alias("_bits")
        )
        bloom_filter = SizedFrame(bloom_table, num_words, num_words * _BYTES_PER_WORD)
        if bloom_filter.fits_broadcast:
            may_match = (bloom_table["_word"] == word_index) & (
                bloom_table["_bits"].bitwiseAND(bitmask) == bitmask
            )
            rows = rows.join(bloom_filter.join_side, may_match, "semi")
    return rows.join(sized_lookup.join_side, list(keys))


def salted_join(
    left: DataFrame,
    right: DataFrame | SizedFrame,
    keys: Sequence[str],
    is_wide: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Run an inner many-to-many equi-join, salting hot keys to balance the work across tasks.

    ``right`` is broadcast if its measured size allows. ``left`` is then not shuffled, unless ``is_wide``
    indicates a high fan-out join that should use every core. Otherwise the rows of each hot key
    in ``right`` are hashed into shards and the matching rows of ``left`` are replicated to every
    shard. AQE alone would miss these keys, as it measures input bytes rather than output
    rows; it does split the keys that are hot in ``left``.

    If the output will fan out further, use ``tasks`` to set the partition count of a shuffle join.
    """

    def shuffle_join(
        left_side: DataFrame, right_side: DataFrame, on: list[str]
    ) -> DataFrame:
        if tasks:
            left_side = left_side.repartition(tasks, *on)
            right_side = right_side.repartition(tasks, *on).hint("shuffle_hash")
        return left_side.join(right_side, on)

    sized_right = (
        right if isinstance(right, SizedFrame) else materialise_with_size(right)
    )
    if sized_right.fits_broadcast:
        return (repartition_across_cores(left) if is_wide else left).join(
            sized_right.join_side, list(keys)
        )

    right = sized_right.frame
    shard_counts = right.groupBy(*keys).agg(
        expr(f"ceil(count(1) / {ROWS_PER_SHARD}) AS _shards")
    )
    hot_keys = materialise_with_size(shard_counts.filter("_shards > 1"))
    if not hot_keys.rows:
        return shuffle_join(left, right, list(keys))

    def with_shard_count(side: DataFrame) -> DataFrame:
        return side.join(hot_keys.join_side, list(keys), "left").fillna(1, "_shards")

    hashable_columns = [
        field.name for field in right.schema if isinstance(field.dataType, AtomicType)
    ]
    salted_right = with_shard_count(right).withColumn(
        "_shard", pmod(xxhash64(*hashable_columns), "_shards")
    )
    replicated_left = with_shard_count(left).withColumn(
        "_shard", expr("explode(sequence(0, _shards - 1))")
    )
    return shuffle_join(
        replicated_left.drop("_shards"), salted_right.drop("_shards"), [*keys, "_shard"]
    ).drop("_shard")
