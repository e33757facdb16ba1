"""Distributed connected components for graphs too large for a single machine.

Each task first merges the links in its partition. Two steps then alternate in the JVM, as in the
star algorithms of Kiveris et al. (2014): each node links all its parents to the smallest of them,
and each link is redirected to its parent's smallest parent (pointer jumping). No step increases the
number of links or collects a whole component.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from stakewatch.partitioning.joins import sliced_join
from stakewatch.session import register_pickle_by_value
from stakewatch.sources.scratch import materialize

register_pickle_by_value(__name__)

LINK_SCHEMA = "node long, parent long"


def build_star_links(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Reduce links to a minimal set that points each node to the smallest node in its component."""
    nodes, endpoint_idx = np.unique(np.concatenate([left, right]), return_inverse=True)
    left, right = np.split(endpoint_idx, 2)
    root = np.arange(len(nodes))
    while (roots_differ := root[left] != root[right]).any():
        left = root[left[roots_differ]]
        right = root[right[roots_differ]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
    is_child = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_child], "parent": nodes[root[is_child]]})


def _merge_partition_links(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if all_batches := list(batches):
        yield build_star_links(
            *(
                column.to_numpy()
                for column in pa.Table.from_batches(all_batches).columns
            )
        )


def connected_components(links: DataFrame, links_per_task: int = 250_000) -> DataFrame:
    """Return (node, root) for each non-root node, where root is the smallest node in its component.

    ``links`` has the long columns node and parent. The ``node`` column should not be heavily
    skewed, which :func:`build_star_links` ensures. Nothing is broadcast, and the children of a hot
    parent key are joined in slices.
    """
    links = materialize(links.select("node", "parent"))
    num_partitions = 1 + links.count() // links_per_task
    links = links.repartition(num_partitions, "node").mapInArrow(
        _merge_partition_links, LINK_SCHEMA
    )
    min_parent = F.min("parent").over(Window.partitionBy("node"))
    is_min_parent = col("parent") == col("root")
    while True:
        links = materialize(links.distinct().withColumn("root", min_parent)).hint(
            "merge"
        )
        grandparents = links.filter(is_min_parent).selectExpr(
            "node AS parent", "root AS grandparent"
        )
        non_root_parents = (
            links.select("parent").distinct().join(grandparents, "parent", "left_semi")
        )
        if links.filter(~is_min_parent).isEmpty() and non_root_parents.isEmpty():
            return links.select("node", "root")
        node = when(is_min_parent, col("node")).otherwise(col("parent"))
        min_parent_links = links.select(node.alias("node"), col("root").alias("parent"))
        links = sliced_join(
            min_parent_links, grandparents, ["parent"], "left", row_id="node"
        ).select("node", coalesce("grandparent", "parent").alias("parent"))
