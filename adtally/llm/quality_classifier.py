"""Logistic regression on hashed word n-grams, trained with follow-the-regularised-leader (FTRL).

The updates are FTRL-Proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013). Shards
of the training set are processed in parallel, and their optimiser states are averaged after each epoch
(McDonald et al., "Distributed Training Strategies for the Structured Perceptron", 2010).
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, xxhash64

from adtally.llm.boosting import sigmoid
from adtally.llm.tasks import bounded_sample, with_arrow_columns
from adtally.llm.text import (
    SPACE_BYTES,
    TextBlock,
    byte_class,
    hash_spans,
    hash_ngrams,
    to_list_array,
    counts_to_offsets,
    find_runs,
)
from adtally.scratch import scratch_space

_PUNCTUATION = byte_class(string.punctuation)
_INTERCEPT_INDEX = 0


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Labelled rows are sampled by id hash if there are more than ``max_examples``."""

    max_examples: int = 20_000
    shard_examples: int = 2_000
    epochs: int = 2
    min_updates: int = 2_000
    feature_bits: int = 18
    max_order: int = 2
    alpha: float = 3.0
    beta: float = 1.0
    l1: float = 0.1
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised cumulative loss. A weight is 0 where ``|z| <= l1``."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    training: TrainingConfig

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        offsets, feature_indices, values = vectorize_texts(texts, self.training)
        return sigmoid(
            np.add.reduceat(self.weights[feature_indices] * values, offsets[:-1])
        )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a model on the documents in ``docs`` that have a row in ``labels`` (``doc_id``, ``label`` 0 or 1).

    Labels with a null id or any other value are ignored, and multiple labels for one id are averaged. Documents
    are deduplicated by id. With no training examples, all weights are 0 and every text scores 0.5.
    """
    valid_labels_df = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    z, n = np.zeros((2, 1 << training.feature_bits))
    with scratch_space(docs.sparkSession) as materialize:
        matched_labels_df = materialize(
            valid_labels_df.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        sampled_labels_df = broadcast(
            bounded_sample(matched_labels_df, training.max_examples, "doc_id")
        )
        features_df = with_arrow_columns(
            docs.select("doc_id", "text").join(sampled_labels_df, "doc_id"),
            partial(_compute_feature_columns, training),
            "features array<int>, values array<float>",
            col("text"),
        )
        examples_df = materialize(
            features_df.withColumn("turn", xxhash64("doc_id", "text")).drop("text")
        )
        n_shards = math.ceil(
            min(examples_df.count(), training.max_examples) / training.shard_examples
        )
        shards = examples_df.withColumn(
            "shard", pmod(xxhash64("doc_id"), lit(n_shards))
        ).groupBy("shard")
        for _ in range(training.epochs if n_shards else 0):
            deltas_df = shards.applyInArrow(
                lambda shard: _learn(training, z, n, shard),
                "feature long, z double, n double",
            )
            delta_sums = (
                deltas_df.groupBy("feature")
                .agg(F.sum("z").alias("z"), F.sum("n").alias("n"))
                .toArrow()
            )
            z[delta_sums["feature"].to_numpy()] += delta_sums["z"].to_numpy() / n_shards
            n[delta_sums["feature"].to_numpy()] += delta_sums["n"].to_numpy() / n_shards
    return QualityModel(training.weights(z, n).astype(np.float32), training)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1 predicted from the full ``text`` alone, without a shuffle.

    Null or empty text is scored using only the intercept. Rows are scored independently, so duplicate rows and
    null ids need no special handling. Other columns pass through, but an existing ``score`` is replaced.
    Empty input produces empty output.
    """
    return with_arrow_columns(
        docs,
        lambda texts: {"score": model.probabilities(texts)},
        "score double",
        col("text"),
    )


def vectorize_texts(
    texts: pa.Array, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' feature vectors in compressed sparse row (CSR) format: offsets, feature indices and values.

    Tokens are words and runs of punctuation. Each value is the square root of the n-gram count divided by the
    token count, so long and short texts have similar norms. Feature 0 is the intercept. Feature ``k`` counts the
    repeats of all k-grams, which lets the model learn repetitiveness regardless of which words are repeated.
    """
    block = TextBlock(texts)
    bits = training.feature_bits
    is_punctuation = block.mask(_PUNCTUATION)
    token_bounds = zip(
        find_runs(is_punctuation), find_runs(~is_punctuation & ~block.mask(SPACE_BYTES))
    )
    starts, ends = (
        np.sort(np.concatenate(bounds), kind="stable") for bounds in token_bounds
    )
    token_hashes = hash_spans(block.raw, starts, ends)
    token_rows = block.owners(starts)

    keys = [np.arange(len(block)) << bits | _INTERCEPT_INDEX]
    for order in range(1, training.max_order + 1):
        ngram_hashes, ngram_starts = hash_ngrams(token_hashes, token_rows, order)
        buckets = np.maximum(
            (ngram_hashes >> np.uint64(64 - bits)).view(np.int64),
            training.max_order + 1,
        )
        ngram_keys = np.sort(token_rows[ngram_starts] << bits | buckets)
        keys += [
            ngram_keys,
            ngram_keys[1:][ngram_keys[1:] == ngram_keys[:-1]] >> bits << bits | order,
        ]
    keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows = keys >> bits
    feature_indices = keys & ((1 << bits) - 1)
    n_tokens = np.maximum(np.bincount(token_rows, minlength=len(block)), 1)
    values = np.where(
        feature_indices == _INTERCEPT_INDEX, 1.0, np.sqrt(counts / n_tokens[rows])
    )
    return counts_to_offsets(np.bincount(rows)), feature_indices, values


def _compute_feature_columns(training: TrainingConfig, texts: pa.Array) -> dict:
    offsets, feature_indices, values = vectorize_texts(texts, training)
    return {
        "features": to_list_array(feature_indices.astype(np.int32), offsets),
        "values": to_list_array(values.astype(np.float32), offsets),
    }


def _learn(
    training: TrainingConfig,
    global_z: np.ndarray,
    global_n: np.ndarray,
    shard: pa.Table,
) -> pa.Table:
    """Run per-example FTRL updates on a copy of the global state and return the deltas.

    Small shards get multiple passes to reach ``min_updates``.
    """
    shard = shard.sort_by("turn")
    feature_indices, values = (
        shard[name].to_numpy() for name in ("features", "values")
    )
    labels = shard["label"].to_numpy()
    unique_rows = np.sort(np.unique(shard["doc_id"].to_numpy(), return_index=True)[1])
    z, n = global_z.copy(), global_n.copy()
    for row in np.tile(
        unique_rows, max(math.ceil(training.min_updates / len(unique_rows)), 1)
    ):
        indices = feature_indices[row].astype(np.intp)
        x = values[row].astype(np.float64)
        old_z, old_n = z[indices], n[indices]
        weights = training.weights(old_z, old_n)
        gradient = (sigmoid((weights * x).sum()) - labels[row]) * x
        n[indices] = new_n = old_n + gradient**2
        z[indices] = (
            old_z
            + gradient
            - (np.sqrt(new_n) - np.sqrt(old_n)) / training.alpha * weights
        )
    changed = np.flatnonzero(z != global_z)
    return pa.table(
        {"feature": changed, "z": (z - global_z)[changed], "n": (n - global_n)[changed]}
    )
