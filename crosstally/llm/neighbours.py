"""Approximate nearest neighbours by Euclidean distance, with a k-means tree and a calibrated number of leaf visits.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. Consecutive leaves are grouped into
equal-sized shards, and an oversized leaf is split across several. Each query is routed only to the shards that hold
the leaves it visits.

A row is excluded, both as a query and as a neighbour, if its id or vector is null, or if the vector is zero, has a
null or non-finite component, or does not have the most common dimension in the index. Other columns are ignored.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from crosstally.llm import arrays
from crosstally.llm.cluster import (
    broadcast_object,
    hash_to_unit_interval,
    salted_join,
    materialize,
)
from crosstally.llm.kmeans_tree import KMeansTree

# Size limit for the tree's training sample, in total components (vectors * dimensions).
SAMPLE_VALUES = 2**21
CALIBRATION_QUERIES = 256
TARGET_RECALL = 0.95
ROWS_PER_SHARD = 4096
QUERIES_PER_TASK = 2048

_DISTANCES_PER_BATCH = 2**15
_NO_NEIGHBOUR_ID = np.iinfo(np.int64).max

_PROBE_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "vec_id": pa.int64(),
        "vector": pa.list_(pa.float64()),
        "leaves": pa.list_(pa.int32()),
    }
)
_CANDIDATE_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "leaf": pa.int64(),
    }
)


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree index over a DataFrame of vectors.

    ``rows`` has columns ``vec_id``, ``vector`` and ``leaf``. ``leaf_bounds`` holds the start offset of each leaf when
    the rows are ordered by leaf.
    """

    tree: KMeansTree
    rows: DataFrame
    leaf_bounds: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        branching: int = 16,
        leaf_size: int = 64,
        sample_values: int = SAMPLE_VALUES,
    ) -> "VectorIndex":
        """Build an index from ``vec_id`` and ``embedding``. The tree is fitted on rows sampled by a hash of the id."""
        length_counts_df = (
            _filter_valid_vectors(vectors)
            .groupBy(F.size("vector").alias("length"))
            .count()
        )
        most_common = length_counts_df.orderBy(desc("count"), "length").first()
        dimensions = most_common.length if most_common else 1
        valid_df = _filter_valid_vectors(vectors, dimensions)
        sample = _sample_by_hash(valid_df, max(sample_values // dimensions, 1))
        tree = KMeansTree(
            _to_matrix(sample["vector"]).reshape(-1, dimensions), branching, leaf_size
        )
        broadcast_tree = broadcast_object(vectors.sparkSession, tree)
        leaf_udf = arrow_udf(
            lambda column: pa.array(broadcast_tree.value.leaves_of(_to_matrix(column))),
            "long",
        )
        indexed_df = materialize(valid_df.withColumn("leaf", leaf_udf("vector")))
        leaf_counts = indexed_df.groupBy("leaf").count().toArrow()
        leaf_sizes = np.zeros(len(tree.leaves), np.int64)
        leaf_sizes[leaf_counts["leaf"].to_numpy()] = leaf_counts["count"].to_numpy()
        return cls(tree, indexed_df, arrays.sizes_to_offsets(leaf_sizes))

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        recall: float,
        sample_size: int = CALIBRATION_QUERIES,
    ) -> int:
        """Return the fewest leaf visits at which a query sample meets ``recall`` with a margin of two standard errors.

        The ground truth comes from a single brute-force scan of the index.
        """
        sample = _sample_by_hash(self._queries(queries), sample_size)
        broadcast_sample = broadcast_object(queries.sparkSession, sample)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            top_k = _TopKBuffer(broadcast_sample.value, k)
            for batch in batches:
                top_k.offer(np.arange(broadcast_sample.value.num_rows), batch)
            yield from top_k.table().to_batches()

        ground_truth = _rank_top_k(
            self.rows.mapInArrow(scan_partition, from_arrow_schema(_CANDIDATE_SCHEMA)),
            k,
        ).toArrow()
        query_ids = ground_truth["query_id"].to_numpy()
        true_leaves = ground_truth["leaf"].to_numpy()
        recall_curves = []
        for query_id, vector in zip(
            sample["vec_id"].to_numpy(), _to_matrix(sample["vector"])
        ):
            leaf_ranks = np.argsort(list(self.tree.best_bins_first(vector)))
            if len(true_ranks := leaf_ranks[true_leaves[query_ids == query_id]]):
                recall_curves.append(
                    np.cumsum(np.bincount(true_ranks, minlength=len(leaf_ranks)))
                    / len(true_ranks)
                )
        if not recall_curves:
            return 1
        lower_bound = np.mean(recall_curves, axis=0) - 2 * np.std(
            recall_curves, axis=0
        ) / math.sqrt(len(recall_curves))
        return int(np.argmax(lower_bound >= min(recall, 1))) + 1

    def search(self, queries: DataFrame, k: int, visits: int) -> DataFrame:
        """Return the ``k`` nearest rows in each query's first ``visits`` leaves, or more leaves if rows are too few."""
        spark = queries.sparkSession
        broadcast_index = broadcast_object(
            spark, (self.tree, self.leaf_bounds.tolist())
        )
        route = partial(_route_queries, broadcast_index, k, visits, ROWS_PER_SHARD)
        probes_df = materialize(
            self._queries(queries).mapInArrow(route, from_arrow_schema(_PROBE_SCHEMA))
        )
        task_counts_df = probes_df.groupBy("shard").agg(
            ceil(count("*") / QUERIES_PER_TASK).alias("tasks")
        )
        probes_df = salted_join(probes_df, task_counts_df, ["shard"]).withColumn(
            "task", pmod(xxhash64("vec_id"), "tasks")
        )

        leaf_sizes = np.diff(self.leaf_bounds)
        leaf_ranges = pa.table(
            {
                "leaf": np.arange(len(leaf_sizes)),
                "first": self.leaf_bounds[:-1],
                "size": leaf_sizes,
            }
        )
        shard = expr(f"(first + pmod(xxhash64(vec_id), size)) DIV {ROWS_PER_SHARD}")
        sharded_df = self.rows.join(
            broadcast(spark.createDataFrame(leaf_ranges)), "leaf"
        ).withColumn("shard", shard)
        task = explode(sequence(lit(0), col("tasks") - 1)).alias("task")
        sharded_df = sharded_df.join(task_counts_df, "shard").select(
            col("shard").alias("own_shard"), task, "leaf", "vec_id", "vector"
        )

        cogrouped = probes_df.groupBy("shard", "task").cogroup(
            sharded_df.groupBy("own_shard", "task")
        )
        candidates_df = cogrouped.applyInArrow(
            lambda probes, rows: _search_tile(k, probes, rows),
            from_arrow_schema(_CANDIDATE_SCHEMA),
        )
        return _rank_top_k(candidates_df, k)

    def _queries(self, queries: DataFrame) -> DataFrame:
        return (
            _filter_valid_vectors(queries, self.tree.centres.shape[1])
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
        )


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = TARGET_RECALL
) -> DataFrame:
    """Return each query's ``k`` approximate nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``, and ``score`` is the exact distance. Rows with the query's own id are
    excluded, ties are broken by the smaller id, and a query with fewer than ``k`` candidates returns them all.
    Duplicate indexed rows are separate candidates, but queries are deduplicated by id, keeping the smallest vector.
    """
    index = VectorIndex.build(vectors)
    return index.search(queries, k, index.calibrate(queries, k, recall))


def _filter_valid_vectors(
    vectors: DataFrame, dimensions: int | None = None
) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    min_value = array_min("vector")
    max_value = array_max("vector")
    # Spark sorts NaN above infinity, so the upper bound check also rejects NaN.
    is_finite = (
        (min_value > -math.inf) & (max_value < math.inf) & ~exists("vector", isnull)
    )
    df = df.where(
        col("vec_id").isNotNull() & is_finite & ((min_value < 0) | (max_value > 0))
    )
    return df.where(F.size("vector") == dimensions) if dimensions else df


def _sample_by_hash(df: DataFrame, size: int) -> pa.Table:
    """Collect up to ``size`` rows with the lowest hashes. Pre-filtering stops every task from sending that many."""
    unit_hash = hash_to_unit_interval("vec_id")
    prefiltered_df = df.where(unit_hash <= (2 * size + 100) / max(df.count(), 1))
    return prefiltered_df.orderBy(unit_hash, "vector").limit(size).toArrow()


def _to_matrix(vectors: arrays.Column) -> np.ndarray:
    values, offsets = arrays.flatten_lists(vectors)
    return values.reshape(len(vectors), np.diff(offsets).max(initial=0))


def _rank_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "leaf"
    ).where(col("rank") <= k)


def _route_queries(
    shared: Broadcast,
    k: int,
    visits: int,
    shard_rows: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one probe per query and shard, listing the leaves to search."""
    tree, leaf_bounds = shared.value
    for batch in batches:
        for row_idx, vector in enumerate(_to_matrix(batch["vector"])):
            shard_leaves = defaultdict(list)
            num_candidates = 0
            for num_visited, leaf in enumerate(tree.best_bins_first(vector)):
                if num_visited >= visits and num_candidates > k:
                    break
                num_candidates += leaf_bounds[leaf + 1] - leaf_bounds[leaf]
                for shard in range(
                    leaf_bounds[leaf] // shard_rows,
                    -(-leaf_bounds[leaf + 1] // shard_rows),
                ):
                    shard_leaves[shard].append(leaf)
            query = batch.take(np.full(len(shard_leaves), row_idx))
            yield pa.record_batch(
                [
                    list(shard_leaves),
                    query["vec_id"],
                    query["vector"],
                    list(shard_leaves.values()),
                ],
                _PROBE_SCHEMA,
            )


def _search_tile(k: int, probes: pa.Table, rows: pa.Table) -> pa.Table:
    """Return the top ``k`` candidates per query in one shard, comparing each leaf with the queries that probe it."""
    top_k = _TopKBuffer(probes, k)
    probed_leaves, offsets = arrays.flatten_lists(probes["leaves"])
    order = np.argsort(probed_leaves)
    probed_leaves = probed_leaves[order]
    query_indices = arrays.parent_indices(np.diff(offsets))[order]
    rows = rows.sort_by("leaf")
    leaves = rows["leaf"].to_numpy()
    for leaf_slice in arrays.slices_from_mask(arrays.change_mask(leaves)):
        start, end = np.searchsorted(
            probed_leaves, [leaves[leaf_slice.start], leaves[leaf_slice.start] + 1]
        )
        top_k.offer(query_indices[start:end], rows[leaf_slice])
    return top_k.table()


class _TopKBuffer:
    """Tracks the ``k`` nearest rows seen so far for each query."""

    def __init__(self, queries: pa.Table, k: int):
        self.query_ids = queries["vec_id"].to_numpy()
        self.queries = _to_matrix(queries["vector"])
        self.k = k
        self.scores = np.full((len(self.queries), k), np.inf)
        self.ids, self.leaves = np.full((2, len(self.queries), k), _NO_NEIGHBOUR_ID)

    def offer(self, query_indices: np.ndarray, rows: pa.Table | pa.RecordBatch) -> None:
        """Update the top ``k`` of the selected queries with candidate rows.

        A matrix product gives the distances up to rounding error. Those that could be in the top ``k`` are then
        recomputed exactly.
        """
        ids = rows["vec_id"].to_numpy()
        leaves = rows["leaf"].to_numpy()
        points = _to_matrix(rows["vector"])
        sq_norms = np.square(points).sum(axis=1)
        batch_size = math.ceil(_DISTANCES_PER_BATCH / len(ids))
        for batch_indices in (
            query_indices[start : start + batch_size]
            for start in range(0, len(query_indices), batch_size)
        ):
            queries = self.queries[batch_indices]
            not_self = self.query_ids[batch_indices, None] != ids
            sq_norm_sums = np.square(queries).sum(axis=1)[:, None] + sq_norms
            sq_distances = np.where(
                not_self, sq_norm_sums - 2 * queries @ points.T, np.inf
            )
            tolerance = 1e-12 * sq_norm_sums
            cutoff = np.partition(
                np.hstack(
                    (np.square(self.scores[batch_indices]), sq_distances + tolerance)
                ),
                self.k - 1,
            )[:, self.k - 1]
            query_idx, row_idx = np.nonzero(
                not_self & ~(sq_distances - tolerance > cutoff[:, None])
            )
            exact_distances = np.sqrt(
                np.square(queries[query_idx] - points[row_idx]).sum(axis=1)
            )
            self._merge(
                batch_indices, query_idx, exact_distances, ids[row_idx], leaves[row_idx]
            )

    def table(self) -> pa.Table:
        """Return the neighbours found so far as an Arrow table."""
        query_idx, rank_idx = np.nonzero(self.leaves != _NO_NEIGHBOUR_ID)
        columns = [
            values[query_idx, rank_idx]
            for values in (self.ids, self.scores, self.leaves)
        ]
        return pa.table([self.query_ids[query_idx], *columns], schema=_CANDIDATE_SCHEMA)

    def _merge(
        self, batch_indices: np.ndarray, query: np.ndarray, *candidates: np.ndarray
    ) -> None:
        query = np.append(np.arange(len(batch_indices)).repeat(self.k), query)
        current = self.scores, self.ids, self.leaves
        scores, ids, leaves = (
            np.append(old[batch_indices], new) for old, new in zip(current, candidates)
        )
        order = np.lexsort((ids, scores, query))
        top_k = order[
            arrays.sizes_to_offsets(np.bincount(query))[:-1, None] + np.arange(self.k)
        ]
        (
            self.scores[batch_indices],
            self.ids[batch_indices],
            self.leaves[batch_indices],
        ) = (scores[top_k], ids[top_k], leaves[top_k])
