"""Exact top-k vector search with one KD-tree per shard.

Vectors are hash partitioned into shards and queries into blocks, both of bounded size, and each
task searches one (shard, block) pair. Shards are processed in rounds that grow by a factor of
eight. Each query's kth best result becomes its threshold for the next round, which prunes whole
subtrees and stops shards from returning rows that can't enter the top k.
"""

import heapq
from functools import partial
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from feedgate.llm.frames import materialise
from feedgate.llm.ragged import concat_ranges
from feedgate.operators.dedupe import get_first_per_key

METRICS = ("inner_product", "euclidean")
_ROUND_GROWTH_FACTOR = 8
_INT64_INFO = np.iinfo(np.int64)


def top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    metric: str = "inner_product",
    exclude_self: bool = True,
    values_per_task: int = 4_000_000,
    leaf_size: int = 256,
) -> DataFrame:
    """Return the top `k` vectors for each query as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`. The score is the inner product or the negated squared
    distance, with ties broken by the smaller vec_id. Integer vectors get exact bigint scores,
    clamped to the bigint range. `exclude_self` skips the vector with the same id as the query.

    Rows with a null id, a null vector or a null or non-finite component are dropped. Shorter and
    empty vectors are zero-padded. Ids are deduplicated, keeping the smallest vector. A query with
    fewer than `k` candidates returns all of them, and empty input produces empty output. Each shard
    or block holds about `values_per_task` values.
    """
    if metric not in METRICS or k < 1:
        raise ValueError(f"k must be positive and the metric one of {METRICS}")
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (vectors, queries)
    )
    numeric_type = "bigint" if is_integral else "double"
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    vectors, num_shards = _assign_groups(
        _prepare_vectors(vectors, numeric_type), "shard", values_per_task, parallelism
    )
    queries, num_blocks = _assign_groups(
        _prepare_vectors(queries, numeric_type), "block", values_per_task, 1
    )
    queries = queries.withColumnRenamed("vec_id", "query_id")

    search_fn = partial(_search_shard, k, metric, exclude_self, leaf_size)
    hits_schema = f"query_id bigint, vec_id bigint, score {numeric_type}"
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    top_hits = vectors.sparkSession.createDataFrame(
        [], f"{hits_schema}, rank int"
    ).limit(0)
    start = 0
    while start < num_shards:
        end = min(num_shards, start * _ROUND_GROWTH_FACTOR + 1)
        points = vectors.where(F.col("shard").between(start, end - 1))
        queries_with_threshold = queries.join(
            top_hits.where(F.col("rank") == k), "query_id", "left"
        )
        point_groups = points.withColumn(
            "block", _explode_range(0, num_blocks)
        ).groupBy("shard", "block")
        query_groups = queries_with_threshold.withColumn(
            "shard", _explode_range(start, end)
        ).groupBy("shard", "block")
        hits = point_groups.cogroup(query_groups).applyInArrow(search_fn, hits_schema)
        ranked = hits.unionByName(top_hits.drop("rank")).withColumn("rank", rank)
        top_hits = materialise(ranked.where(F.col("rank") <= k), "neighbours")
        start = end
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _prepare_vectors(df: DataFrame, numeric_type: str) -> DataFrame:
    """Drop null ids and null or non-finite vectors, deduplicate by id and materialise."""
    typed = df.select(
        F.col("vec_id").cast("bigint"),
        F.col("embedding").cast(f"array<{numeric_type}>"),
    )
    is_finite = F.forall(
        "embedding", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    valid = typed.where(F.col("vec_id").isNotNull() & is_finite)
    return materialise(get_first_per_key(valid, ["vec_id"], ["embedding"]), "vectors")


def _assign_groups(
    df: DataFrame, group_column: str, values_per_group: int, min_groups: int
) -> tuple[DataFrame, int]:
    """Add a hash bucket of `vec_id` as `group_column`; return the DataFrame and the group count."""
    total_values = (
        df.agg(F.count("*") * (F.max(F.size("embedding")) + 1)).first()[0] or 0
    )
    num_groups = max(min_groups, ceil(total_values / values_per_group))
    return (
        df.withColumn(
            group_column, F.pmod(F.xxhash64("vec_id"), num_groups).cast("int")
        ),
        num_groups,
    )


def _explode_range(start: int, end: int) -> Column:
    return F.explode(F.sequence(F.lit(start), F.lit(end - 1)))


class KdTree:
    """A KD-tree split at the median of the widest dimension, with a tight bounding box per node.

    Node 1 is the root, and node n has children 2n and 2n + 1.
    """

    def __init__(self, points: np.ndarray, ids: np.ndarray, leaf_size: int):
        num_nodes = 2 << max(0, ceil(log2(len(points) / leaf_size)))
        self.low, self.high = np.zeros((2, num_nodes, points.shape[1]), points.dtype)
        self.leaves: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        stack = [(1, points, ids)]
        while stack:
            node, points, ids = stack.pop()
            self.low[node], self.high[node] = points.min(axis=0), points.max(axis=0)
            if len(points) <= leaf_size:
                self.leaves[node] = points, ids
                continue
            mid = len(points) // 2
            order = np.argpartition(
                points[:, np.argmax(self.high[node] - self.low[node])], mid
            )
            for child, rows in ((2 * node, order[:mid]), (2 * node + 1, order[mid:])):
                stack.append((child, points[rows], ids[rows]))

    def search(
        self,
        queries: np.ndarray,
        excluded_ids: np.ndarray | None,
        metric: str,
        scores: np.ndarray,
        ids: np.ndarray,
    ) -> int:
        """Update each query's sorted `scores` and `ids` in place; return the count of pairs scored.

        All queries share one best-first traversal. A subtree is pruned for a query when the upper
        bound for its bounding box is below that query's kth score.
        """
        query_indices = np.arange(len(queries))
        frontier = [(0.0, 1, query_indices, self._bounds(1, queries, metric))]
        pairs_scored = 0
        while frontier:
            _, node, active, bounds = heapq.heappop(frontier)
            active = active[bounds >= scores[active, -1]]
            if not len(active):
                continue
            active_queries = queries[active]
            if node in self.leaves:
                points, point_ids = self.leaves[node]
                leaf_scores = active_queries @ points.T
                if metric == "euclidean":
                    leaf_scores = (
                        2 * leaf_scores
                        - (active_queries**2).sum(axis=1)[:, None]
                        - (points**2).sum(axis=1)
                    )
                if excluded_ids is not None:
                    leaf_scores[excluded_ids[active, None] == point_ids] = -np.inf
                _merge_top_k(scores, ids, active, leaf_scores, point_ids)
                pairs_scored += leaf_scores.size
            else:
                for child in (2 * node, 2 * node + 1):
                    bounds = self._bounds(child, active_queries, metric)
                    heapq.heappush(frontier, (-bounds.mean(), child, active, bounds))
        return pairs_scored

    def _bounds(self, node: int, queries: np.ndarray, metric: str) -> np.ndarray:
        """Return each query's upper bound on the score of any point in the node's bounding box."""
        low, high = self.low[node], self.high[node]
        if metric == "euclidean":
            return -((queries - np.clip(queries, low, high)) ** 2).sum(axis=1)
        return np.maximum(queries, 0) @ high + np.minimum(queries, 0) @ low


def _merge_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    active: np.ndarray,
    leaf_scores: np.ndarray,
    leaf_ids: np.ndarray,
) -> None:
    """Merge a leaf's scores into the sorted top-k lists of the active queries."""
    kth_scores = scores[active, -1:]
    kth_ids = ids[active, -1:]
    rows, columns = np.nonzero(leaf_scores >= kth_scores)
    is_better = (leaf_scores[rows, columns] > kth_scores[rows, 0]) | (
        leaf_ids[columns] < kth_ids[rows, 0]
    )
    rows = rows[is_better]
    columns = columns[is_better]
    changed_rows, inverse, counts = np.unique(
        rows, return_inverse=True, return_counts=True
    )
    k = scores.shape[1]
    query_indices = active[changed_rows]
    pad_width = ((0, 0), (0, counts.max(initial=0)))
    all_scores = np.pad(scores[query_indices], pad_width, constant_values=-np.inf)
    all_ids = np.pad(ids[query_indices], pad_width, constant_values=_INT64_INFO.min)
    insert_indices = inverse, concat_ranges(np.full(len(changed_rows), k), counts)
    all_scores[insert_indices], all_ids[insert_indices] = (
        leaf_scores[rows, columns],
        leaf_ids[columns],
    )
    order = np.lexsort((all_ids, -all_scores))[:, :k]
    scores[query_indices] = np.take_along_axis(all_scores, order, axis=1)
    ids[query_indices] = np.take_along_axis(all_ids, order, axis=1)


def _to_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert embeddings to equal-width matrices with a float dtype exact for integer scores."""
    columns = [table["embedding"].combine_chunks() for table in tables]
    sizes = [column.value_lengths().to_numpy() for column in columns]
    values = [column.flatten().to_numpy() for column in columns]
    width = max(1, *(size.max() for size in sizes))
    max_abs = max(np.abs(flat.astype(float)).max(initial=0) for flat in values)
    needs_extended_precision = (
        values[0].dtype.kind == "i" and width * (2 * max_abs) ** 2 >= 2**53
    )
    dtype = np.longdouble if needs_extended_precision else float
    matrices = [np.zeros((len(size), width), dtype) for size in sizes]
    for matrix, size, flat in zip(matrices, sizes, values, strict=True):
        matrix[np.arange(width) < size[:, None]] = flat
    return matrices


def _search_shard(
    k: int,
    metric: str,
    exclude_self: bool,
    leaf_size: int,
    shard: pa.Table,
    block: pa.Table,
) -> pa.Table:
    """Return the shard's top hits that outrank each query's kth result (`score`, `vec_id`)."""
    if not len(shard) or not len(block):
        return block.select(["query_id", "vec_id", "score"]).slice(0, 0)
    points, queries = _to_matrices(shard, block)
    query_ids = block["query_id"].to_numpy()
    kth_scores = block["score"].fill_null(0).to_numpy()
    thresholds = np.where(
        block["score"].is_valid(), kth_scores.astype(points.dtype), -np.inf
    )[:, None]
    threshold_ids = block["vec_id"].fill_null(_INT64_INFO.min).to_numpy()[:, None]
    scores = np.repeat(thresholds, k, axis=1)
    ids = np.repeat(threshold_ids, k, axis=1)
    tree = KdTree(points, shard["vec_id"].to_numpy(), leaf_size)
    tree.search(queries, query_ids if exclude_self else None, metric, scores, ids)

    is_new = (scores != thresholds) | (ids != threshold_ids)
    new_scores = (
        np.clip(scores[is_new], _INT64_INFO.min, _INT64_INFO.max)
        if kth_scores.dtype.kind == "i"
        else scores[is_new]
    )
    return pa.table(
        {
            "query_id": query_ids[np.nonzero(is_new)[0]],
            "vec_id": ids[is_new],
            "score": new_scores.astype(kth_scores.dtype),
        }
    )
