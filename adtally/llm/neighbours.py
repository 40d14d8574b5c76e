"""Approximate maximum inner product search over learned partitions, with exact reranking.

Inputs have ``vec_id`` and ``embedding`` columns. A row is excluded if its id or vector is null, if the vector is
empty, all zeros or has a null or non-finite component, or if its dimension is not the most common one in the indexed
table. Duplicate ids are resolved by keeping the lexicographically smallest vector. Other columns are ignored.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from adtally.llm.routing import Router, RouterTree, fit_router, rank_partitions
from adtally.llm.tasks import iter_block_slices, bounded_sample, with_arrow_columns
from adtally.scratch import materialize, scratch_space

_SCORED_SCHEMA = "query_id long, vec_id long, partition int, score double"


@dataclass(frozen=True)
class IndexConfig:
    """Vector index settings. Each router is fitted on at most ``sample_size`` rows, but every row is indexed.

    The target partition count is ``n_partitions`` or one per ``partition_rows`` rows, whichever is larger. A router
    learns at most one partition per 30 sampled vectors, or 400 by default. If more are needed, second-level routers
    subdivide its partitions, allowing up to the square of that limit.

    Another ``n_trials`` rows are held out as calibration queries and searched by brute force. The probe count is
    the smallest number of partitions at which they reach ``target_recall`` on their ``k`` nearest neighbours.
    """

    k: int = 20
    n_partitions: int = 64
    partition_rows: int = 4_096
    sample_size: int = 12_000
    n_trials: int = 256
    target_recall: float = 0.95


@dataclass(frozen=True)
class VectorIndex:
    """A partitioned vector index.

    ``rows`` has ``vec_id``, ``embedding`` and ``partition``. ``recall`` is measured on the calibration queries.
    """

    rows: DataFrame
    router: Router | RouterTree
    dimension: int
    sizes: np.ndarray
    k: int
    n_probes: int = 1
    recall: float = 1.0


def build_index(vectors: DataFrame, config: IndexConfig = IndexConfig()) -> VectorIndex:
    """Fit the router, assign each row to its most probable partition, and calibrate the probe count."""
    with scratch_space(vectors.sparkSession) as save:
        valid_vectors = save(_filter_valid_vectors(vectors))
        dimension_counts = valid_vectors.groupBy(
            size("embedding").alias("length")
        ).count()
        dimension, n_rows = dimension_counts.orderBy(
            desc("count"), "length"
        ).first() or (1, 0)
        valid_vectors = valid_vectors.filter(size("embedding") == dimension)
        sample = bounded_sample(
            valid_vectors, config.sample_size + config.n_trials, "vec_id"
        ).toArrow()
        n_holdout = min(config.n_trials, len(sample) // 4)
        train_embeddings = sample["embedding"].slice(n_holdout, config.sample_size)
        train_matrix = (
            _to_matrix(train_embeddings)
            if len(train_embeddings)
            else np.ones((1, dimension))
        )
        min_partitions = n_rows // config.partition_rows
        router = fit_router(train_matrix, max(config.n_partitions, min_partitions))
        if router.n_partitions < min_partitions:
            router = _fit_router_tree(
                router,
                save(_assign_partitions(valid_vectors, router)),
                dimension,
                config,
            )
        rows = materialize(_assign_partitions(valid_vectors, router))
    index = VectorIndex(
        rows,
        router,
        dimension,
        _count_partition_sizes(rows, router.n_partitions),
        config.k,
    )
    return (
        _calibrate_probes(index, sample[:n_holdout], config.target_recall)
        if n_holdout
        else index
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    cell_rows: int = 4_096,
    cell_queries: int = 1_024,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    The score is the inner product of the original vectors in double precision, and ties go to the smaller id. A
    query never matches the row with its own id. Extra partitions are probed if the first ones hold too few rows, so
    a query gets fewer than ``k`` results only if the index has no more. An empty index or query set returns no rows.

    A partition's rows and the queries routed to it are cogrouped in cells of about ``cell_rows`` by ``cell_queries``,
    so neither an oversized partition nor a heavily queried one has to fit in a single task.
    """
    router = index.router
    sizes = index.sizes
    k = index.k
    n_probes = index.n_probes

    def select_probes(ranking: np.ndarray) -> np.ndarray:
        top_partitions = ranking[
            : max(n_probes, np.searchsorted(sizes[ranking].cumsum(), k + 1) + 1)
        ]
        return top_partitions[sizes[top_partitions] > 0].astype(np.int32)

    def route(embeddings: pa.Array) -> dict:
        return {
            "probes": list(
                map(select_probes, rank_partitions(router, _to_matrix(embeddings)))
            )
        }

    valid_queries = _filter_valid_vectors(queries).filter(
        size("embedding") == index.dimension
    )
    routed = materialize(
        with_arrow_columns(valid_queries, route, "probes array<int>", col("embedding"))
    )
    probes = routed.select("vec_id", "embedding", explode("probes").alias("partition"))
    n_shards = -(-sizes // cell_rows)
    n_batches = -(-_count_partition_sizes(probes, len(sizes)) // cell_queries)

    def group_by_cell(
        df: DataFrame,
        salt_col: str,
        n_salts: np.ndarray,
        replica_col: str,
        n_replicas: np.ndarray,
    ) -> GroupedData:
        counts = _broadcast_partition_lookup(
            df.sparkSession, n_own=n_salts, n_other=n_replicas
        ).filter("n_other > 0")
        salted = df.join(counts, "partition").withColumn(
            salt_col, pmod(F.hash("vec_id"), "n_own")
        )
        replicated = salted.withColumn(
            replica_col, explode(expr("sequence(0, n_other - 1)"))
        )
        return replicated.drop("n_own", "n_other").groupBy(
            "partition", "shard", "batch"
        )

    cells = group_by_cell(probes, "batch", n_batches, "shard", n_shards).cogroup(
        group_by_cell(index.rows, "shard", n_shards, "batch", n_batches)
    )
    scored = cells.applyInArrow(
        lambda query_batch, shard: _exact_top_k(query_batch, shard, k), _SCORED_SCHEMA
    )
    return _top_k_per_query(scored, k).select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by id.

    The duplicate check reads only the ids, so vectors are shuffled only if duplicates exist.
    """
    rows = vectors.select(col("vec_id").cast("long"), "embedding").filter(
        "vec_id IS NOT NULL"
    )
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    # array_contains never returns false for an array with a null element, so this also rejects null components.
    has_no_nan_or_null = ~array_contains("embedding", lit(math.nan).cast("float"))
    valid_rows = rows.filter(has_no_nan_or_null & (max_abs > 0) & (max_abs < math.inf))
    if rows.groupBy("vec_id").count().filter("count > 1").isEmpty():
        return valid_rows
    return valid_rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _count_partition_sizes(rows: DataFrame, n_partitions: int) -> np.ndarray:
    counts = dict(rows.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(n_partitions)])


def _broadcast_partition_lookup(
    spark: SparkSession, **columns: np.ndarray
) -> DataFrame:
    """Build a lookup table keyed by ``partition``. The sample size bounds its row count, so it is safe to broadcast."""
    lookup = pa.table(columns)
    return broadcast(
        spark.createDataFrame(
            lookup.append_column("partition", [np.arange(len(lookup), dtype="i4")])
        )
    )


def _assign_partitions(vectors: DataFrame, router: Router | RouterTree) -> DataFrame:
    def route(embeddings: pa.Array) -> dict:
        return {"partition": router.partitions(_to_matrix(embeddings)).astype(np.int32)}

    return with_arrow_columns(vectors, route, "partition int", col("embedding"))


def _fit_router_tree(
    root: Router, rows: DataFrame, dimension: int, config: IndexConfig
) -> RouterTree:
    """Fit second-level routers in parallel, one on a sample of each partition that is large enough to split."""
    sizes = _count_partition_sizes(rows, root.n_partitions)
    large_partitions = _broadcast_partition_lookup(
        rows.sparkSession, size=sizes
    ).filter(col("size") >= 2 * config.partition_rows)
    samples = rows.join(large_partitions, "partition").filter(
        pmod(xxhash64("vec_id"), "size") < config.sample_size
    )

    def fit_branch(sample: pa.Table) -> pa.Table:
        vectors = _to_matrix(
            sample.sort_by("vec_id")["embedding"][: config.sample_size]
        )
        branch = fit_router(vectors, sample["size"][0].as_py() // config.partition_rows)
        return pa.table(
            {"partition": sample["partition"][:1], "branch": [pickle.dumps(branch)]}
        )

    branches = [fit_router(np.ones((1, dimension)), 1)] * root.n_partitions
    for partition, branch in (
        samples.groupBy("partition")
        .applyInArrow(fit_branch, "partition int, branch binary")
        .collect()
    ):
        branches[partition] = pickle.loads(branch)
    return RouterTree(root, tuple(branches))


def _calibrate_probes(
    index: VectorIndex, queries: pa.Table, target_recall: float
) -> VectorIndex:
    k = index.k

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_block_slices(batch["embedding"]):
                yield from _exact_top_k(queries, pa.table(batch[block]), k).to_batches()

    exact_neighbours = _top_k_per_query(
        index.rows.mapInArrow(brute_force_search, _SCORED_SCHEMA), k
    )
    true_partitions = dict(
        exact_neighbours.groupBy("query_id").agg(collect_list("partition")).collect()
    )
    query_rankings = zip(
        queries["vec_id"].to_pylist(),
        rank_partitions(index.router, _to_matrix(queries["embedding"])),
    )
    probe_ranks = np.concatenate(
        [
            np.argsort(ranking)[true_partitions[query_id]]
            for query_id, ranking in query_rankings
        ]
    )
    recalls = np.bincount(probe_ranks).cumsum() / len(probe_ranks)
    n_probes = int(np.argmax(recalls >= target_recall)) + 1
    return replace(index, n_probes=n_probes, recall=float(recalls[n_probes - 1]))


def _top_k_per_query(scored: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return scored.withColumn("rank", rank).filter(col("rank") <= k)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )


def _exact_top_k(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return the exact top ``k`` rows for each query.

    Rounding in a matrix product depends on row position, so it is only used to select candidates, with a tolerance
    for that error. Candidate scores are then recomputed in component order, so equal vectors get equal scores.
    """
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = rows["vec_id"].to_numpy()
    query_idx, row_idx, scores = np.zeros(0, int), np.zeros(0, int), np.zeros(0)
    if len(queries) and len(rows):
        query_matrix = _to_matrix(queries["embedding"])
        row_matrix = _to_matrix(rows["embedding"])
        approx_scores = query_matrix @ row_matrix.T
        not_self = query_ids[:, None] != vec_ids
        approx_scores[~not_self] = -np.inf
        kth = max(len(rows) - k, 0)
        cutoff = (
            np.partition(approx_scores, kth, axis=1)[:, kth]
            - 1e-12 * np.abs(query_matrix).sum(axis=1) * np.abs(row_matrix).max()
        )
        query_idx, row_idx = np.nonzero(~(approx_scores < cutoff[:, None]) & not_self)
        scores = sum(
            x[query_idx] * y[row_idx]
            for x, y in zip(query_matrix.T.copy(), row_matrix.T.copy())
        )
        order = np.lexsort((vec_ids[row_idx], -scores, query_idx))
        top_k = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
        query_idx, row_idx, scores = query_idx[top_k], row_idx[top_k], scores[top_k]
    columns = [
        query_ids[query_idx],
        vec_ids[row_idx],
        rows["partition"].to_numpy()[row_idx],
        scores,
    ]
    return pa.table(columns, ["query_id", "vec_id", "partition", "score"])
