"""Tests for approximate nearest-neighbour search with learned partitions against brute-force search."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql.functions import lit

from adtally.llm import jobs
from adtally.llm.neighbours import IndexConfig, build_index, search
from adtally.llm.routing import build_knn_graph, partition_graph
from tests.llm.support import read_sample_rows, table
from tests.support import assert_same_rows, sample_dir

SCHEMA = "vec_id long, embedding array<float>"


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    return (
        rng.normal(size=(16, 12))[np.arange(count) % 16]
        + 0.3 * rng.normal(size=(count, 12))
    ).astype(np.float32)


def compute_recall(results: list, vectors: np.ndarray, query_ids: range) -> float:
    """Return recall@20, asserting that each query has 20 correctly ranked results scored on the original vectors."""
    hits = 0
    for query_id in query_ids:
        neighbours = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        scores = (vectors.astype(float) * vectors[query_id]).cumsum(axis=1)[:, -1]
        assert [row.rank for row in neighbours] == list(range(1, 21)) and all(
            row.score == scores[row.vec_id] for row in neighbours
        )
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[:21]
            if vec_id != query_id
        ][:20]
        hits += len({row.vec_id for row in neighbours} & set(expected_ids))
    return hits / (20 * len(query_ids))


def test_graph_partitions_are_balanced_with_low_edge_cut():
    neighbours = build_knn_graph(
        make_clustered_vectors(1_600)
        / np.linalg.norm(make_clustered_vectors(1_600), axis=1, keepdims=True),
        10,
    )

    partition_ids = partition_graph(neighbours, 16, np.random.default_rng(0))

    assert (
        95 <= np.bincount(partition_ids).min()
        and np.bincount(partition_ids).max() <= 105
    )
    assert (partition_ids[neighbours] != partition_ids[:, None]).mean() < 0.15


def test_router_trained_on_sample_needs_few_probes_with_varying_norms(spark):
    vectors = make_clustered_vectors(3_000) * np.random.default_rng(2).uniform(
        0.8, 1.2, (3_000, 1)
    ).astype(np.float32)
    embeddings_df = table(spark, enumerate(vectors.tolist()), SCHEMA)

    index = build_index(embeddings_df, IndexConfig(n_partitions=16, sample_size=800))
    results = search(
        index, embeddings_df.filter("vec_id % 20 = 0"), cell_rows=70, cell_queries=9
    ).collect()

    assert index.sizes.sum() == 3_000 and index.n_probes <= 5
    assert compute_recall(results, vectors, range(0, 3_000, 20)) >= 0.9


def test_partition_count_scales_with_table_size(spark):
    vectors = make_clustered_vectors(3_000)
    embeddings_df = table(spark, enumerate(vectors.tolist()), SCHEMA)

    index = build_index(embeddings_df, IndexConfig(n_partitions=4, partition_rows=60))
    results = search(index, embeddings_df.filter("vec_id % 20 = 0")).collect()

    assert len(index.sizes) == 50 and index.n_probes <= 10
    assert compute_recall(results, vectors, range(0, 3_000, 20)) >= 0.9


def test_two_level_index_scales_partition_count_beyond_sample_limit(spark):
    vectors = make_clustered_vectors(12_000)
    embeddings_df = table(spark, enumerate(vectors.tolist()), SCHEMA)

    index = build_index(embeddings_df, IndexConfig(partition_rows=50, sample_size=480))
    results = search(index, embeddings_df.filter("vec_id % 100 = 0")).collect()

    assert index.router.root.n_partitions == 16 and len(index.sizes) > 200
    assert (
        index.sizes.sum() == 12_000
        and index.sizes.max() < 200
        and index.n_probes < len(index.sizes) / 10
    )
    assert compute_recall(results, vectors, range(0, 12_000, 100)) >= 0.9


def test_two_level_index_handles_all_identical_vectors(spark):
    embeddings_df = table(spark, enumerate([[1.0, 2.0]] * 200), SCHEMA)

    results = (
        search(
            build_index(embeddings_df, IndexConfig(partition_rows=10)),
            embeddings_df.filter("vec_id = 0"),
        )
        .orderBy("rank")
        .collect()
    )

    assert [row.vec_id for row in results] == list(range(1, 21))


def test_recall_on_sample_data(spark):
    data_dir = sample_dir("sf0.1")
    rows = sorted(
        read_sample_rows("embeddings", data_dir), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])

    assert (
        compute_recall(
            jobs.nearest_neighbours(spark, data_dir).collect(),
            vectors,
            range(0, len(rows), 20),
        )
        >= 0.9
    )


def test_ties_between_duplicate_vectors_are_broken_by_id(spark):
    vectors = make_clustered_vectors(900)
    vectors[::3] = 3 * vectors[0]
    embeddings_df = table(spark, enumerate(vectors.tolist()), SCHEMA)

    results = (
        search(
            build_index(embeddings_df),
            embeddings_df.filter("vec_id = 30"),
            cell_rows=50,
        )
        .orderBy("rank")
        .collect()
    )

    assert [row.vec_id for row in results] == [
        vec_id for vec_id in range(0, 63, 3) if vec_id != 30
    ]


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [2.0, 2.0]),
        (1, [2.0, 2.0]),
        (2, [-1.0, 3.0]),
        (2, [5.0, 5.0]),
    ]
    embeddings_df = table(
        spark,
        [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)],
        SCHEMA,
    )
    embeddings_df = embeddings_df.withColumns(
        {"partition": lit("clash"), "score": lit("clash")}
    )

    expected = [
        (0, 1, 1, 2.0),
        (0, 2, 2, -1.0),
        (1, 1, 2, 4.0),
        (1, 2, 0, 2.0),
        (2, 1, 1, 4.0),
        (2, 2, 0, -1.0),
    ]
    assert_same_rows(search(build_index(embeddings_df), embeddings_df), expected)


def test_empty_input_returns_no_neighbours(spark):
    embeddings_df = table(spark, [], SCHEMA)

    assert search(build_index(embeddings_df), embeddings_df).isEmpty()
