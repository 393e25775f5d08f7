"""A weakly supervised quality classifier that needs no labelled examples (based on Ratner et al., 2016).

Heuristic labelling functions vote on every document. Expectation-maximization (EM) estimates each labeller's
accuracy from vote agreement across the corpus. The resulting probabilistic labels train a linear model on hashed
word features, which also scores documents on which the labellers abstain or disagree.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orgweave.llm.batches import (
    annotate,
    mix64,
    lengths_to_offsets,
    segment_sums,
    text_bytes,
)
from orgweave.llm.labellers import ABSTAIN, LABELLERS, UPPER, SurfaceFeatures
from orgweave.operators.joins import repartition_by_keys
from orgweave.sources.scratch import stage

# Prior pseudo-counts of correct and incorrect votes for each labeller.
PRIOR_RIGHT, PRIOR_WRONG = 9.0, 1.0
EM_STEPS = 200
# Approximate number of texts per training partition. Each is fitted separately and the weights are averaged.
TEXTS_PER_FIT = 2_500
GRADIENT_STEPS = 300
WEIGHT_DECAY = 1e-5
# Distinct vote combinations are collected to the driver; 12 labellers produce at most 531,441.
MAX_LABELLERS = 12

Labellers = Mapping[str, Callable[[SurfaceFeatures], np.ndarray]]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _logit(probabilities: np.ndarray | float) -> np.ndarray:
    return np.log(probabilities) - np.log1p(-probabilities)


@dataclass(frozen=True)
class LabelModel:
    """The class prior for high-quality documents, and each labeller's accuracy when it does not abstain."""

    good_share: float
    accuracies: np.ndarray

    @classmethod
    def estimate(cls, votes: np.ndarray, doc_counts: np.ndarray) -> "LabelModel":
        """Fit the model with EM over distinct vote combinations, weighted by their document counts."""
        model = cls(
            0.5, np.full(votes.shape[1], PRIOR_RIGHT / (PRIOR_RIGHT + PRIOR_WRONG))
        )
        vote_counts = doc_counts @ (votes != ABSTAIN)
        for _ in range(EM_STEPS):
            positive_counts = doc_counts * model.posterior(votes)
            correct_counts = positive_counts @ (votes > ABSTAIN) + (
                doc_counts - positive_counts
            ) @ (votes < ABSTAIN)
            accuracies = (correct_counts + PRIOR_RIGHT) / (
                vote_counts + PRIOR_RIGHT + PRIOR_WRONG
            )
            model = cls(
                (positive_counts.sum() + 1) / (doc_counts.sum() + 2), accuracies
            )
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        return _sigmoid(_logit(self.good_share) + votes @ _logit(self.accuracies))


@dataclass(frozen=True)
class QualityModel:
    labels: LabelModel
    weights: np.ndarray


def fit(
    docs: DataFrame,
    labellers: Labellers = LABELLERS,
    training_texts: int = 10_000,
    bucket_bits: int = 18,
) -> QualityModel:
    """Estimate labeller accuracies on all documents and train the classifier on up to `training_texts` texts.

    The sample consists of the distinct texts with the smallest hashes, so the model is independent of ids and row
    order, and duplicates cannot dominate the sample. Texts without words are excluded from both steps.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"there must be 1 to {MAX_LABELLERS} labellers")
    texts_df = docs.select(text_bytes().alias("text")).withColumn(
        "key", F.xxhash64("text")
    )
    votes_df = annotate(
        texts_df,
        [F.col("text")],
        "votes array<byte>, worded boolean",
        lambda: partial(_apply_labellers, labellers),
    )
    votes_df = stage(votes_df.filter("worded").select("key", "votes"))
    combination_counts = sorted(votes_df.groupBy("votes").count().collect())
    votes = np.array([row["votes"] for row in combination_counts]).reshape(
        -1, len(labellers)
    )
    label_model = LabelModel.estimate(
        votes, np.array([row["count"] for row in combination_counts])
    )

    sample_df = stage(votes_df.distinct().orderBy("key").limit(training_texts))
    num_parts = max(-(-sample_df.count() // TEXTS_PER_FIT), 1)
    train_df = annotate(
        repartition_by_keys(
            texts_df.join(F.broadcast(sample_df), "key").dropDuplicates(["key"]), "key"
        ),
        [F.col("text")],
        "buckets array<int>, shares array<float>",
        lambda: partial(_sparse_features, bucket_bits),
    )
    train_df = repartition_by_keys(
        train_df.drop("text").withColumn("part", F.pmod("key", F.lit(num_parts))),
        "part",
    )
    weights_df = train_df.groupBy("part").applyInArrow(
        lambda table: _fit_logistic_regression(label_model, table),
        "bucket int, weight double",
    )
    mean_weights = (
        weights_df.groupBy("bucket").agg(F.sum("weight") / num_parts).toArrow()
    )
    weights = np.zeros(1 << bucket_bits, np.float32)
    weights[mean_weights[0].to_numpy()] = mean_weights[1].to_numpy()
    return QualityModel(label_model, weights)


def classify(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Add `quality_score`, the probability that the full text is high quality, and `accepted` (score >= threshold).

    Null text and text without words score 0. Length alone does not affect the score. Rows are scored independently,
    so duplicate rows and null ids are preserved. Existing columns are kept unless they share a name with one of the
    two output columns. Empty input yields an empty result. A model fitted on empty input scores 0.5 for every text
    that contains words.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    scored_df = annotate(
        docs,
        [text_bytes()],
        "quality_score double",
        lambda: partial(_score_texts, weights.value),
    )
    return scored_df.withColumn("accepted", F.col("quality_score") >= threshold)


def _apply_labellers(labellers: Labellers, texts: pa.Array) -> tuple[list, np.ndarray]:
    features = SurfaceFeatures(texts.to_pylist())
    return (
        np.stack(
            [labeller(features) for labeller in labellers.values()], axis=1
        ).tolist(),
        features.words.counts > 0,
    )


def _word_buckets(features: SurfaceFeatures, bucket_bits: int) -> np.ndarray:
    """Hash each word's features (identity, prefix shape, suffix shape and repetition) into one bucket each."""
    length_bin = np.minimum((features.lengths + 2) // 3, 2)
    feature_codes = [
        features.hashes,
        features.first * 2 + (features.second == UPPER),
        (length_bin * 8 + features.last) * 8 + features.next_to_last,
        features.stuttered * 2 + features.echoed,
    ]
    keys = np.stack(
        [
            codes.astype(np.uint64) * len(feature_codes) + index
            for index, codes in enumerate(feature_codes)
        ]
    )
    return (mix64(keys) >> (64 - bucket_bits)).view(np.int64)


def _sparse_features(bucket_bits: int, texts: pa.Array) -> list[pa.Array]:
    """Return each text's feature buckets and their frequencies, normalized by word count."""
    features = SurfaceFeatures(texts.to_pylist())
    keys, counts = np.unique(
        features.owners << bucket_bits | _word_buckets(features, bucket_bits),
        return_counts=True,
    )
    rows, buckets = np.divmod(keys, 1 << bucket_bits)
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    frequencies = (counts / features.words.counts[rows]).astype(np.float32)
    return [
        pa.ListArray.from_arrays(offsets, values)
        for values in (buckets.astype(np.int32), frequencies)
    ]


def _fit_logistic_regression(label_model: LabelModel, table: pa.Table) -> pa.Table:
    """Fit a logistic regression to the posterior labels using Nesterov accelerated gradient descent."""
    table = table.sort_by("key")
    votes, buckets, frequencies = (
        table[name].combine_chunks() for name in ("votes", "buckets", "shares")
    )
    targets = label_model.posterior(votes.flatten().to_numpy().reshape(len(table), -1))
    lengths = buckets.value_lengths().to_numpy()
    values = frequencies.flatten().to_numpy().astype(np.float64)
    offsets = lengths_to_offsets(lengths)
    active_buckets, columns = np.unique(
        buckets.flatten().to_numpy(), return_inverse=True
    )
    # The curvature of the loss is bounded by a quarter of the mean squared row norm.
    learning_rate = 1 / ((values * values).sum() / len(table) / 4 + WEIGHT_DECAY)
    weights = lookahead = np.zeros(len(active_buckets))
    for step in range(GRADIENT_STEPS):
        errors = (
            _sigmoid(segment_sums(lookahead[columns] * values, offsets)) - targets
        ) / len(table)
        gradient = (
            np.bincount(columns, np.repeat(errors, lengths) * values)
            + WEIGHT_DECAY * lookahead
        )
        previous_weights = weights
        weights = lookahead - learning_rate * gradient
        lookahead = weights + step / (step + 3) * (weights - previous_weights)
    return pa.table({"bucket": active_buckets, "weight": weights})


def _score_texts(weights: np.ndarray, texts: pa.Array) -> list[np.ndarray]:
    features = SurfaceFeatures(texts.to_pylist())
    word_logits = weights[_word_buckets(features, len(weights).bit_length() - 1)].sum(
        axis=0
    )
    counts = features.words.counts
    return [
        _sigmoid(
            segment_sums(word_logits, features.words.offsets) / np.maximum(counts, 1)
        )
        * (counts > 0)
    ]
