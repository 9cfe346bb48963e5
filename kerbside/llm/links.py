"""Shared near-duplicate helpers: exact deduplication, blockwise link counting and connected components.

The full list of linked pairs is never materialised. Each task compares two blocks of bounded size
and emits, for each node, only its link count and one node it is connected to.
"""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    count,
    explode,
    expr,
    first,
    greatest,
    least,
    monotonically_increasing_id,
    when,
)

from kerbside.kernels.linkage import label_components
from kerbside.operators.skew import skew_safe_join
from kerbside.sources.scratch import as_table, checkpoint, materialise_with_size

Pairs = Iterable[tuple[np.ndarray, np.ndarray]]


def deduplicate_by_fingerprint(df: DataFrame, *payload_cols: str) -> DataFrame:
    """Return one ``node`` id per ``fingerprint``, with its row count (``copies``), minimum ``rank`` and payload.

    Rows with a null fingerprint are dropped. Duplicates are partially aggregated before the shuffle.
    """
    payload_aggs = [first(name).alias(name) for name in payload_cols]
    nodes = df.dropna(subset="fingerprint").groupBy("fingerprint")
    nodes = nodes.agg(
        count("*").alias("copies"), F.min("rank").alias("rank"), *payload_aggs
    )
    return as_table(nodes.withColumn("node", monotonically_increasing_id()))


def tally_links(
    comparisons: DataFrame, find_pairs: Callable[[pa.Table], Pairs]
) -> DataFrame:
    """Compare nodes blockwise and return each ``node`` with its count of ``links`` and a connected ``parent``.

    Each row of ``comparisons`` pairs a node in block (``cell``, ``shard``) with all ``other_shards`` blocks
    of ``other_cell``. ``find_pairs`` receives the rows of one block pair, sorted by ``side``: -1 and 1 for
    different blocks, 0 for a block paired with itself. It yields the row indices of the linked pairs.
    """

    def count_links(block_pair: pa.Table) -> pa.Table:
        block_pair = block_pair.sort_by("side")
        nodes = block_pair["node"].to_numpy()
        copies = block_pair["copies"].to_numpy()
        link_counts = np.zeros(len(nodes), np.int64)
        components = np.arange(len(nodes))
        for a, b in find_pairs(block_pair):
            np.add.at(link_counts, a, copies[b])
            np.add.at(link_counts, b, copies[a])
            components = label_components(components[a], components[b], len(nodes))[
                components
            ]
        min_nodes = nodes.copy()
        np.minimum.at(min_nodes, components, nodes)
        return pa.table(
            {"node": nodes, "links": link_counts, "parent": min_nodes[components]}
        ).filter(link_counts > 0)

    block = array("cell", "shard")
    other_block = array("other_cell", "other_shard")
    payload_cols = [
        name
        for name in comparisons.columns
        if name not in ("cell", "shard", "other_cell", "other_shards")
    ]
    block_pairs = comparisons.withColumn(
        "other_shard", expr("explode(sequence(0, other_shards - 1))")
    ).select(
        concat(least(block, other_block), greatest(block, other_block)).alias(
            "meeting"
        ),
        when(block < other_block, -1)
        .when(block > other_block, 1)
        .otherwise(0)
        .alias("side"),
        *payload_cols,
    )
    return as_table(
        block_pairs.groupBy("meeting").applyInArrow(
            count_links, "node bigint, links bigint, parent bigint"
        )
    )


def with_components(
    df: DataFrame, nodes: DataFrame, link_counts: DataFrame
) -> DataFrame:
    """Add each row's ``n_links`` and its connected component's ``class_size`` and minimum rank (``leader``).

    Rows with the same fingerprint count as linked to each other.
    """
    roots = find_component_roots(link_counts.select("node", "parent"))
    node_totals = (
        link_counts.drop("parent")
        .unionByName(roots, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.sum("links").alias("links"), F.min("parent").alias("root"))
    )
    linked_nodes = checkpoint(
        skew_safe_join(
            nodes.select("node", "fingerprint", "copies", "rank"), node_totals, ["node"]
        )
        .withColumns(
            {
                "root": coalesce("root", "node"),
                "n_links": expr("copies - 1 + coalesce(links, 0)"),
            }
        )
        .filter("n_links > 0")
    )
    components = linked_nodes.groupBy("root").agg(
        F.min("rank").alias("leader"), F.sum("copies").alias("class_size")
    )
    per_fingerprint = skew_safe_join(linked_nodes, components, ["root"]).select(
        "fingerprint", "n_links", "leader", "class_size"
    )
    labelled = skew_safe_join(df, per_fingerprint, ["fingerprint"]).withColumn(
        "leader", coalesce("leader", "rank")
    )
    return labelled.fillna({"n_links": 0, "class_size": 1})


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Rewrite edges from a ``node`` to a smaller ``parent`` until each points to its component's minimum node.

    Each iteration looks up the minimum parent of both endpoints of every edge and attaches the larger
    to the smaller, halving path lengths. It uses only min aggregations and joins, so a giant component
    is never collected in a single task.
    """
    edges = edges.filter("node != parent")
    while True:
        min_parents = materialise_with_size(
            edges.groupBy("node").agg(F.min("parent").alias("least"))
        ).join_side
        ancestors = as_table(
            edges.join(min_parents, "node")
            .join(min_parents.toDF("parent", "grandparent"), "parent", "left")
            .selectExpr(
                "node",
                "parent",
                "least",
                "coalesce(grandparent, parent) AS grandparent",
            )
        )
        if ancestors.filter("parent != least OR parent != grandparent").isEmpty():
            return edges
        edges = checkpoint(
            ancestors.select(
                explode(array("node", greatest("least", "grandparent"))).alias("node"),
                least("least", "grandparent").alias("parent"),
            )
            .filter("node != parent")
            .distinct()
        )
