"""Near-duplicate detection: MinHash LSH finds candidates, odd sketches filter them, and shingle sets verify them.

Documents with identical shingle sets collapse into one node. Nodes that share a band key form a bucket, whose pairs
are never fully enumerated. The first pass compares every member with the bucket's most central node, which connects
clusters of duplicates in linear time. The second pass covers only pairs that are still in different components. Their
sketches are compared in tiles of bounded size, so a large bucket is spread over many tasks without losing any edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    isnull,
    least,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from adtally.llm.minhash import (
    SIGNATURE_SCHEMA,
    MinHashConfig,
    pairwise_hamming_distances,
    compute_shingle_sets,
    compute_signatures,
)
from adtally.llm.tasks import (
    iter_block_slices,
    document_key,
    unique_column_name,
    with_arrow_columns,
)
from adtally.operators.links import connected_components
from adtally.operators.skew import join_lookup
from adtally.scratch import materialize, scratch_space
from adtally.session import run_concurrently

TILE_SIZE = 256


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` is true for every row with
    that id. Null texts and texts without words match nothing. Rows that share an id are each matched on their own
    text, and duplicate rows get the same result. Null ids sort last, so a component has a null id only if all its
    rows do. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    return _assign_components(docs, similarity, tile_side).selectExpr(
        "key.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "key.doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep the first row of each near-duplicate group, ordered by id and then text hash, with all its columns."""
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "copy")
    canonical_keys = (
        _assign_components(docs, similarity, TILE_SIZE)
        .filter("key = first")
        .select(col("key").alias(key_col))
    )
    canonical_docs = docs.withColumn(key_col, document_key()).join(
        canonical_keys, key_col, "left_semi"
    )
    numbered = canonical_docs.withColumn(
        row_number_col, row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return numbered.filter(col(row_number_col) == 1).drop(key_col, row_number_col)


def _assign_components(
    docs: DataFrame, similarity: MinHashConfig, tile_side: int
) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``first``, the key of the first row in its connected component."""
    spark = docs.sparkSession
    docs = docs.select(document_key().alias("key"), "text")
    with scratch_space(spark) as save:
        signatures = with_arrow_columns(
            docs, partial(compute_signatures, similarity), SIGNATURE_SCHEMA, col("text")
        )
        signatures = save(
            signatures.drop("text").withColumn("node", monotonically_increasing_id())
        )
        distinct_sets = save(
            signatures.filter("n_shingles > 0")
            .groupBy("set_hash")
            .agg(F.min("node").alias("node"))
        )
        node_buckets = signatures.join(distinct_sets, "node", "left_semi").select(
            "node", explode("bands").alias("bucket")
        )
        shared_buckets = (
            node_buckets.groupBy("bucket")
            .agg(count("*").alias("size"))
            .filter("size > 1")
        )
        members = save(join_lookup(node_buckets, shared_buckets, "bucket"))

        centrality = members.groupBy("node").agg(F.sum("size").alias("centrality"))
        nodes = save(
            signatures.join(centrality, "node").select(
                "node", "key", "sketch", "centrality"
            )
        )
        texts, star_candidates = run_concurrently(
            spark,
            lambda: save(
                docs.join(nodes, "key")
                .dropDuplicates(["key", "node"])
                .select("node", "text")
            ),
            lambda: save(_star_candidates(members, nodes, similarity, tile_side)),
        )
        roots = connected_components(
            _verify_candidates(star_candidates, texts, similarity), save
        )
        tile_edges = save(
            _verify_candidates(
                _tile_candidates(members, nodes, roots, similarity, tile_side),
                texts,
                similarity,
            )
        )
        if not tile_edges.isEmpty():
            roots = connected_components(
                tile_edges.unionByName(roots.toDF("high", "low")), save
            )

        rows = join_lookup(
            signatures.select("key", "n_shingles", "set_hash"),
            distinct_sets,
            "set_hash",
            "left",
        )
        rows = rows.withColumn(
            "node", coalesce("node", -1 - shiftrightunsigned(xxhash64("key"), 1))
        )
        rows = join_lookup(rows, roots, "node", "left").select(
            "key", "n_shingles", coalesce("root", "node").alias("root")
        )
        canonical_keys = rows.groupBy("root").agg(
            F.min(struct(isnull("key.doc_id"), "key"))["key"].alias("first")
        )
        return materialize(join_lookup(rows, canonical_keys, "root").drop("root"))


def _star_candidates(
    members: DataFrame, nodes: DataFrame, similarity: MinHashConfig, tile_side: int
) -> DataFrame:
    """Pair each bucket's members with its highest-centrality node, in the format ``_verify_candidates`` expects."""
    with_centrality = members.join(nodes.select("node", "centrality"), "node")
    centres = with_centrality.groupBy("bucket").agg(
        F.max(struct("centrality", "node"))["node"].alias("centre")
    )
    star_edges = join_lookup(members, centres, "bucket").filter("node != centre")
    pairs = star_edges.groupBy("node", "centre").agg(
        ceil(F.max("size") / tile_side).alias("n_tiles")
    )
    sketches = nodes.select("node", "sketch")
    hamming_distance = expr(
        "aggregate(zip_with(sketch, other, (a, b) -> bit_count(a ^ b)), 0, (sum, n) -> sum + n)"
    )
    similar_pairs = join_lookup(
        pairs.join(sketches, "node"), sketches.toDF("centre", "other"), "centre"
    ).filter(hamming_distance <= similarity.max_odd_bits)
    endpoints = similar_pairs.select(
        xxhash64("centre", pmod(xxhash64("node"), "n_tiles")).alias("tile"),
        expr(
            "stack(2, greatest(node, centre), least(node, centre), least(node, centre), null) AS (node, partner)"
        ),
    )
    candidates = endpoints.groupBy("tile", "node").agg(
        collect_set("partner").alias("partners")
    )
    return candidates.withColumn("root", col("node"))


def _tile_candidates(
    members: DataFrame,
    nodes: DataFrame,
    roots: DataFrame,
    similarity: MinHashConfig,
    tile_side: int,
) -> DataFrame:
    """Return candidates for all pairs that share a bucket, are in different components and have similar sketches.

    Bucket members outside the largest component are hash-partitioned into ``n_outer`` strips, and those inside it
    into additional inner strips. A tile is a pair of strips. Pairs of inner strips are skipped because their nodes
    are already connected.
    """
    with_roots = (
        members.filter("size > 2")
        .join(roots, "node", "left")
        .withColumn("root", coalesce("root", "node"))
    )
    component_sizes = (
        with_roots.groupBy("bucket", "size", "root")
        .agg(count("*").alias("n"))
        .filter("n < size")
    )
    largest_components = component_sizes.groupBy("bucket").agg(
        F.max(struct("n", "root")).alias("main")
    )
    strips = join_lookup(with_roots, largest_components, "bucket").selectExpr(
        "bucket",
        "node",
        "root",
        f"ceil((size - main.n) / {tile_side}) AS n_outer",
        f"n_outer + ceil(main.n / {tile_side}) AS n_strips",
        "if(root = main.root, n_outer + pmod(hash(node), n_strips - n_outer), pmod(hash(node), n_outer)) AS strip",
    )
    paired_strip = explode(
        expr("sequence(0, if(strip < n_outer, n_strips, n_outer) - 1)")
    )
    replicated = strips.join(nodes.select("node", "sketch"), "node").withColumn(
        "met", paired_strip
    )
    tiles = replicated.groupBy(
        xxhash64("bucket", least("strip", "met"), greatest("strip", "met")).alias(
            "tile"
        )
    ).agg(
        collect_list(
            struct("node", "root", "sketch", expr("strip > met AS across"))
        ).alias("members")
    )
    return tiles.mapInArrow(
        partial(_prefilter_tiles, similarity),
        "tile long, node long, root long, partners array<long>",
    )


def _prefilter_tiles(
    similarity: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members, offsets = (
            batch["members"].flatten(),
            batch["members"].offsets.to_numpy(),
        )
        nodes, roots, is_right = (
            members.field(name).to_numpy(False) for name in ("node", "root", "across")
        )
        sketches = (
            members.field("sketch")
            .flatten()
            .to_numpy()
            .reshape(-1, similarity.sketch_bits // 64)
        )
        for tile, start, end in zip(
            batch["tile"].to_pylist(), offsets - offsets[0], offsets[1:] - offsets[0]
        ):
            rows = start + np.argsort(nodes[start:end])
            left = np.flatnonzero(~is_right[rows])
            right = np.flatnonzero(is_right[rows]) if is_right[rows].any() else left
            is_candidate = np.zeros((len(rows), len(rows)), bool)
            is_candidate[np.ix_(left, right)] = (
                pairwise_hamming_distances(sketches[rows[left]], sketches[rows[right]])
                <= similarity.max_odd_bits
            )
            is_candidate = (is_candidate | is_candidate.T) & (
                roots[rows, None] != roots[rows]
            )
            if len(matched := np.flatnonzero(is_candidate.any(axis=1))):
                partners = [nodes[rows[:i][is_candidate[i, :i]]] for i in matched]
                columns = [
                    np.full(len(matched), tile),
                    nodes[rows[matched]],
                    roots[rows[matched]],
                    partners,
                ]
                yield pa.record_batch(columns, ["tile", "node", "root", "partners"])


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Compare candidates on their full shingle sets and return edges (``high``, ``low``) between matching components.

    Each candidate row has a ``tile``, a ``node``, its component ``root``, and ``partners``, the smaller nodes in the
    tile to compare it with. This way a text is shuffled once per tile rather than once per pair.
    """
    sorted_candidates = (
        join_lookup(candidates, texts, "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "node")
    )
    return sorted_candidates.mapInArrow(
        partial(_verify_tiles, similarity), "high long, low long"
    )


def _verify_tiles(
    similarity: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    candidates = (
        candidate
        for batch in batches
        for block in iter_block_slices(batch["text"])
        for candidate in zip(
            *(
                batch[name][block].to_pylist()
                for name in ("tile", "node", "root", "partners")
            ),
            compute_shingle_sets(batch["text"][block], similarity.shingle_words),
        )
    )
    edges = []
    for _, tile_rows in groupby(candidates, key=lambda candidate: candidate[0]):
        shingle_sets, roots, parents = {}, {}, {}
        for _, node, root, partners, shingles in tile_rows:
            shingle_sets[node], roots[node] = shingles, root
            for partner in partners:
                low, high = sorted(
                    (_find_root(parents, root), _find_root(parents, roots[partner]))
                )
                if low != high and similarity.links(shingles, shingle_sets[partner]):
                    parents[high] = low
                    edges.append({"high": high, "low": low})
        if len(edges) >= 10_000:
            yield pa.RecordBatch.from_pylist(edges)
            edges = []
    if edges:
        yield pa.RecordBatch.from_pylist(edges)


def _find_root(parents: dict[int, int], node: int) -> int:
    """Return the union-find root of ``node``, compressing the path to speed up later lookups."""
    while (parent := parents.get(node)) is not None:
        parents[node] = parents.get(parent, parent)
        node = parent
    return node
