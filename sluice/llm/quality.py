"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Features are unigrams and bigrams of raw words and of word *shapes*, which encode how a word begins
and ends and whether it repeats the previous word. Shapes generalize to out-of-vocabulary words.
Each feature value is the square root of its relative frequency, so vectors have unit L2 norm.

Training follows McMahan et al. (2013). In each epoch, shards of the examples are trained in
parallel from the same initial state, and Spark averages the resulting state deltas.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import cycle, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.arrays import (
    Words,
    counts_to_offsets,
    changes,
    to_list_array,
    splitmix64,
    slices,
    iter_text_slices,
    hash_windows,
)
from sluice.llm.corpus import select_keyed_text, text_or_empty
from sluice.llm.scratch import ScratchDir

_FEATURES_PER_SHARD = 1_000_000
_EXAMPLE_SCHEMA = "draw long, label double, features array<int>, values array<float>"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. At most ``max_examples`` labeled documents are sampled, by id hash.

    The model has ``2**bits`` weights. A shard with fewer than ``min_steps`` examples cycles through
    them within an epoch, so that small training sets still produce confident scores.
    """

    max_examples: int = 10_000
    bits: int = 18
    passes: int = 3
    min_steps: int = 2_000
    alpha: float = 2.0
    beta: float = 0.5
    l1: float = 0.01
    l2: float = 0.001

    def weights(
        self, linear_accum: np.ndarray, squared_accum: np.ndarray
    ) -> np.ndarray:
        """Compute FTRL weights from the linear (z) and squared-gradient (n) accumulators."""
        soft_thresholded = linear_accum.clip(-self.l1, self.l1) - linear_accum
        return soft_thresholded / (
            (self.beta + np.sqrt(squared_accum)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hashed feature. Index 0 is the bias."""

    weights: np.ndarray

    def score(self, docs: DataFrame) -> Column:
        """Return the predicted probability of label 1, using the full text and no other column.

        Null and blank texts have no features and are scored by the bias alone.
        """
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        @F.arrow_udf("double")
        def quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        _predict_scores(broadcast_weights.value, chunk)
                        for chunk in iter_text_slices(texts)
                    ]
                )
            )

        return quality(text_or_empty(docs))

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to the rows that score at least ``threshold``, preserving all columns."""
        return docs.filter(self.score(docs) >= threshold)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a model on the 0/1 labels in ``labels[label_col]``, joined to ``docs`` on ``doc_id``.

    Null ids, null labels and labels with no matching document are skipped. Multiple labels for an
    id are averaged, and if several rows share an id, one is chosen by text hash. With no training
    examples, the model scores every text as 1.
    """
    documents = select_keyed_text(docs)
    sampled_labels = (
        labels.select(labels["doc_id"].cast("long"), labels[label_col].cast("double"))
        .toDF("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(documents, "doc_id", "left_semi")
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(config.max_examples)
    )
    with ScratchDir(docs.sparkSession) as scratch:
        examples = scratch.store(
            documents.join(F.broadcast(sampled_labels), "doc_id")
            .groupBy("draw", "label")
            .agg(F.min_by("text", "variant").alias("text"))
            .mapInArrow(partial(_featurize_batches, config.bits), _EXAMPLE_SCHEMA)
        )
        n_features = examples.agg(F.sum(F.size("features"))).first()[0]
        if not n_features:
            return QualityModel(np.append(np.inf, np.zeros(2**config.bits - 1)))
        shard_id = F.pmod("draw", F.lit(n_features // _FEATURES_PER_SHARD + 1))
        state = np.zeros((2, 2**config.bits))
        for _ in range(config.passes):
            state = _train_epoch(examples.withColumn("shard", shard_id), state, config)
    return QualityModel(config.weights(*state))


def _train_epoch(
    examples: DataFrame, state: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)
    deltas = (
        examples.groupBy("shard")
        .applyInArrow(
            lambda shard: _train_shard_ftrl(shard, broadcast_state.value, config),
            "feature long, linear double, squares double",
        )
        .groupBy("feature")
        .agg(F.sum("linear"), F.sum("squares"), F.count("*"))
        .toArrow()
    )
    broadcast_state.destroy()
    features, linear_deltas, squared_deltas, shard_counts = (
        column.to_numpy() for column in deltas.columns
    )
    state = state.copy()
    state[:, features] += np.stack([linear_deltas, squared_deltas]) / shard_counts.max(
        initial=1
    )
    return state


def _train_shard_ftrl(
    shard: pa.Table, initial_state: np.ndarray, config: TrainingConfig
) -> pa.Table:
    """Run FTRL updates on one shard's examples and return the per-feature state deltas."""
    shard = shard.sort_by("draw")
    features, values = (shard[name].combine_chunks() for name in ("features", "values"))
    spans = pairwise(counts_to_offsets(features.value_lengths().to_numpy()).tolist())
    features = features.flatten().to_numpy().astype(np.int64)
    values = values.flatten().to_numpy()
    linear_accum, squared_accum = state = initial_state.copy()
    n_steps = max(len(shard), config.min_steps)
    for label, (start, stop) in islice(
        cycle(zip(shard["label"].to_pylist(), spans)), n_steps
    ):
        indices = features[start:stop]
        vector = values[start:stop]
        old_squared = squared_accum[indices]
        weights = config.weights(linear_accum[indices], old_squared)
        gradient = (_sigmoid(np.sum(weights * vector)) - label) * vector
        squared_accum[indices] = new_squared = old_squared + gradient**2
        linear_accum[indices] += (
            gradient
            - (np.sqrt(new_squared) - np.sqrt(old_squared)) / config.alpha * weights
        )
    deltas = state - initial_state
    indices = np.flatnonzero(deltas.any(axis=0))
    return pa.table(
        {
            "feature": indices,
            "linear": deltas[0, indices],
            "squares": deltas[1, indices],
        }
    )


def _featurize_batches(
    bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        offsets, features, values = _vectorize(batch["text"], bits)
        vectors = {
            "features": to_list_array(offsets, features.astype(np.int32)),
            "values": to_list_array(offsets, values),
        }
        yield pa.record_batch(
            {"draw": batch["draw"], "label": batch["label"], **vectors}
        )


def _predict_scores(weights: np.ndarray, texts: pa.Array) -> np.ndarray:
    offsets, features, values = _vectorize(texts, len(weights).bit_length() - 1)
    return _sigmoid(np.add.reduceat(weights[features] * values, offsets[:-1]))


def _vectorize(texts: pa.Array, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return CSR row offsets, feature indices and values. Each row starts with feature 0, the bias."""
    words = Words(texts)
    text_indices = words.owners()
    word_hashes = words.hashes()
    flat_indices = [np.arange(len(texts)) << bits]
    for token_hashes in (
        word_hashes,
        _hash_word_shapes(words, ~changes(text_indices, word_hashes)),
    ):
        for width in (1, 2):
            features = np.maximum(
                hash_windows(token_hashes, width) >> (64 - bits), 1
            ).view(np.int64)
            starts = text_indices[: len(features)]
            flat_indices.append(
                (starts << bits | features)[starts == text_indices[width - 1 :]]
            )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    features = flat_indices & (2**bits - 1)
    starts = np.flatnonzero(features == 0)
    totals = np.maximum(np.add.reduceat(counts, starts) - 1, 1)
    values = np.sqrt(counts / totals[flat_indices >> bits]).astype(np.float32)
    values[starts] = 1
    return np.append(starts, len(flat_indices)), features, values


def _hash_word_shapes(words: Words, is_repeat: np.ndarray) -> np.ndarray:
    """Hash the character classes of each word's first, second and last byte. Punctuation is kept as is."""
    char_classes = np.arange(256)
    for first, last in ("AZ", "az", "09"):
        char_classes[ord(first) : ord(last) + 1] = ord(first)
    char_classes[128:] = ord("a")
    shapes = is_repeat.astype(np.int64)
    for positions in (
        words.starts,
        np.minimum(words.starts + 1, words.stops - 1),
        words.stops - 1,
    ):
        shapes = shapes << 8 | char_classes[words.bytes.data[positions]]
    return splitmix64(shapes)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)
