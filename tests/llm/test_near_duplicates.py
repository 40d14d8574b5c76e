"""Tests for near-duplicate grouping against exact pairwise Jaccard similarity of shingle sets."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from adtally.llm import jobs
from adtally.llm.minhash import (
    MinHashConfig,
    pairwise_hamming_distances,
    compute_shingle_sets,
    compute_signatures,
)
from adtally.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SAMPLE_DIR,
    make_documents,
    random_prose,
    read_sample_rows,
    table,
    split_words,
)
from tests.support import assert_matches_sql, assert_same_rows


def get_shingles(text: str | None, shingle_size: int) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def reference_duplicate_groups(
    texts: dict[int, str | None], shingle_size: int
) -> list[tuple]:
    shingle_sets = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for left, right in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if 100 * len(shingle_sets[left] & shingle_sets[right]) >= 80 * len(
            shingle_sets[left] | shingle_sets[right]
        ):
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return [
        (doc_id, len(shingle_sets[doc_id]), min(ids), doc_id == min(ids))
        for doc_id, ids in components.items()
    ]


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_finds_all_matches_near_threshold_in_skewed_buckets(spark):
    rng = random.Random(1)
    original = random_prose(rng, 150)
    shared_prefix = random_prose(rng, 70)
    edit_chain = [random_prose(rng, 100)]
    for _ in range(30):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(150)]
    texts += [
        f"{shared_prefix} {random_prose(rng, rng.randint(6, 20))}" for _ in range(80)
    ]
    texts += [
        *edit_chain,
        *[shared_prefix.upper()] * 40,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two",
        "two one",
    ]
    rng.shuffle(texts)

    result = find_near_duplicate_groups(make_documents(spark, texts), tile_side=8)

    assert_same_rows(result, reference_duplicate_groups(dict(enumerate(texts)), 5))


def test_sample_groups_match_brute_force_and_sql(spark):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}

    result = jobs.group_near_duplicates(spark, SAMPLE_DIR)

    assert_same_rows(result, reference_duplicate_groups(texts, 4))
    assert_matches_sql(result, jobs.GROUP_NEAR_DUPLICATES_SQL, SAMPLE_DIR)


def test_similarity_threshold_is_inclusive():
    words = [f"w{i}" for i in range(104)]
    full, at_threshold, below_threshold = compute_shingle_sets(
        pa.array([" ".join(words[:n]) for n in (104, 84, 83)]), 5
    )

    assert MinHashConfig().links(full, at_threshold) and not MinHashConfig().links(
        full, below_threshold
    )


@pytest.mark.parametrize("n_shared", [400, 450, 490])
def test_odd_sketches_estimate_high_similarities(n_shared):
    config = MinHashConfig(shingle_words=1)
    distances = []
    for trial in range(100):
        words = [f"{trial}.{i}" for i in range(500)]
        signatures = compute_signatures(
            config, pa.array([" ".join(words), " ".join(words[:n_shared])])
        )
        sketches, (bands, other_bands) = (
            np.array(signatures["sketch"].to_pylist()),
            signatures["bands"].to_pylist(),
        )
        distances.append(pairwise_hamming_distances(sketches, sketches)[0, 1])
        assert set(bands) & set(other_bands)

    n_bits = config.sketch_bits
    estimates = [
        1 + n_bits / (4 * config.n_samples) * math.log(1 - 2 * distance / n_bits)
        for distance in distances
    ]
    assert (
        np.mean(estimates) == pytest.approx(n_shared / 500, abs=0.01)
        and np.std(estimates) < 0.025
    )
    assert max(distances) <= config.max_odd_bits


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    a, b, c = (random_prose(random.Random(seed), 40) for seed in range(3))
    rows = [
        (None, a),
        (3, a),
        (5, a),
        (5, b),
        (6, b),
        (None, c),
        (7, None),
        (7, None),
        (8, None),
        (3, a),
    ]
    docs_df = table(spark, rows, "doc_id long, text string").withColumns(
        {"key": lit(1), "node": lit(2)}
    )

    groups_df = find_near_duplicate_groups(docs_df).drop("n_shingles")

    group_ids = [3, 3, 3, 5, 5, None, 7, 7, 8, 3]
    assert_same_rows(
        groups_df,
        [
            (doc_id, group_id, doc_id == group_id)
            for (doc_id, _), group_id in zip(rows, group_ids)
        ],
    )
    deduplicated_rows = [(3, a), (5, b), (None, c), (7, None), (8, None)]
    assert_same_rows(
        drop_near_duplicates(docs_df), [(*row, 1, 2) for row in deduplicated_rows]
    )


def test_near_duplicates_with_same_id_are_all_marked_kept_but_deduplicated_to_one_row(
    spark,
):
    text = random_prose(random.Random(1), 100)
    docs_df = table(
        spark, [(4, text), (4, f"{text} more"), (9, text)], "doc_id long, text string"
    )

    groups_df = find_near_duplicate_groups(docs_df).drop("n_shingles")

    assert_same_rows(groups_df, [(4, 4, True), (4, 4, True), (9, 4, False)])
    assert [row.doc_id for row in drop_near_duplicates(docs_df).collect()] == [4]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()
