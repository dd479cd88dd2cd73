"""Connected components by iterative graph contraction.

Each task finds the local components of its edges and picks a representative node for each. Nodes
seen by multiple tasks link their local components, and those links form the next, smaller graph.
Representatives are chosen by a hash reseeded at every level, so even a long chain shrinks by a
constant factor per level. Edges are partitioned by both endpoints, so the edges of a high-degree
node are distributed across all tasks.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgate.operators.joins import lookup
from feedgate.storage.scratch import materialize

# Pickle the task functions by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EDGES_PER_CHUNK = 1_000_000
_GROUP_SCHEMA = "node string, group string, priority bigint"


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Assign a `component` label to each `node`, given (`left`, `right`) edges of string IDs.

    The label is an arbitrary node in the component. Each task holds at most roughly
    `edges_per_chunk` edges in memory.
    """
    levels = []
    edges = materialize(edges.select("left", "right").distinct(), "edges")
    while (edge_count := edges.count()) or not levels:
        contract = partial(_contract_chunks, len(levels), edges_per_chunk)
        # Coalesce small files, since full chunks shrink the graph the most.
        chunks = edges.coalesce(edge_count // edges_per_chunk + 1)
        local_components = materialize(
            chunks.mapInArrow(contract, _GROUP_SCHEMA), "groups"
        )
        if edge_count < edges_per_chunk:
            levels.append(
                local_components.select("node", F.col("group").alias("component"))
            )
            break
        parents = local_components.groupBy("node").agg(
            F.min_by("group", F.struct("priority", "group")).alias("component")
        )
        levels.append(parents)
        cross_edges = lookup(local_components, parents, ["node"]).where(
            F.col("group") != F.col("component")
        )
        edges = cross_edges.select(
            F.col("group").alias("left"), F.col("component").alias("right")
        )
        edges = materialize(edges.distinct(), "ties")

    labels = levels.pop()
    while levels:
        merged = lookup(
            levels.pop(), labels.toDF("component", "merged_into"), ["component"]
        )
        labels = merged.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
        labels = materialize(labels, "components")
    return labels


def _contract_chunks(
    level: int, edges_per_chunk: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunk, edge_count = [], 0
    for batch in batches:
        chunk.append(batch)
        edge_count += batch.num_rows
        if edge_count >= edges_per_chunk:
            yield _contract(level, chunk)
            chunk, edge_count = [], 0
    if edge_count:
        yield _contract(level, chunk)


def _contract(level: int, chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [batch[side] for side in ("left", "right") for batch in chunk]
    )
    encoded = endpoints.dictionary_encode()
    node_ids = encoded.dictionary.to_numpy(zero_copy_only=False)
    priorities = hash_array(node_ids, hash_key=f"{level:016d}", categorize=False).view(
        np.int64
    )
    priority_order = np.argsort(priorities)
    ranks = np.argsort(priority_order)
    left, right = np.split(ranks[encoded.indices.to_numpy()], 2)
    roots = priority_order[_find_component_roots(left, right, len(node_ids))[ranks]]
    nodes = encoded.dictionary
    return pa.record_batch(
        {"node": nodes, "group": nodes.take(roots), "priority": priorities[roots]}
    )


def _find_component_roots(
    left: np.ndarray, right: np.ndarray, node_count: int
) -> np.ndarray:
    roots = np.arange(node_count)
    while not np.array_equal(left, right):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        left, right = roots[left], roots[right]
    return roots
