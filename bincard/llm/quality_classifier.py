"""A positive-unlabelled (PU) quality classifier, trained on trusted and unlabelled documents with no negatives.

The corpus is a mixture of good and bad text. If a fraction ``prior`` of it is good, the loss on the
bad part equals the loss on the corpus minus ``prior`` times the loss on the trusted documents. The
classifier minimises this unbiased risk and keeps the estimate non-negative, since it can only drop
below zero through overfitting (Kiryo et al., "Positive-unlabeled learning with non-negative risk
estimator", 2017).

The class prior is estimated first, by training a ranker to separate trusted documents from the
corpus. The top-scoring documents are all good, so the prior is the fraction of the corpus in that
score range divided by the fraction of trusted documents in it (Garg et al., "Mixture proportion
estimation and PU learning", 2021). Rows are split into two folds, each scored by a ranker trained
on the other, to avoid inflating the scores of trusted rows.

Both steps assume that the trusted documents are a representative sample of the good ones.

Weights are fitted on at most ``max_examples`` trusted and ``max_examples`` unlabelled rows. The
fractions used for the prior are computed over all documents. A score depends only on the text.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit, xxhash64

from bincard.llm.adam import Adam
from bincard.llm.arrays import Packed
from bincard.llm.documents import with_isolated_columns, map_batches
from bincard.llm.text_features import FEATURES, compute_features
from bincard.operators.joins import skew_join
from bincard.scratch import discarding_scratch, materialize

MAX_EXAMPLES = 20_000
THRESHOLD = 0.5

_STEPS, _RATE = 400, 0.05
_SCORE_BINS = 200
# Features are ratios. This floors the scale of those that are nearly constant among trusted documents.
_MIN_SCALE = 0.02


class QualityModel(NamedTuple):
    """A logistic model over each feature's deviation above and below the trusted documents' median."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    prior: float

    def inputs(self, features: np.ndarray) -> np.ndarray:
        deviation = np.arcsinh((features - self.centre) / self.scale)
        return np.column_stack(
            [
                np.maximum(deviation - 1, 0),
                np.maximum(-deviation - 1, 0),
                np.ones(len(features)),
            ]
        )

    def scores(self, features: np.ndarray) -> np.ndarray:
        return _logistic((self.inputs(features) * self.weights).sum(axis=1))


def extract_features(docs: DataFrame) -> DataFrame:
    """Return ``(doc_id, features)`` per row. Persist the result so training and scoring share one scan of the text."""

    def extract_batch(batch: pa.RecordBatch) -> Sequence:
        return (
            batch["doc_id"],
            Packed.of_rows(
                list(compute_features(Packed.of_bytes(batch["text"])))
            ).to_lists(),
        )

    return map_batches(
        docs.select("doc_id", "text"),
        extract_batch,
        "doc_id long, features array<float>",
    )


def train(
    features: DataFrame, trusted: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityModel:
    """Train on ``features``, using the rows whose ``doc_id`` is in ``trusted`` as positive examples.

    Null, duplicate and unknown ids in ``trusted`` are ignored. With no trusted documents, the model
    scores every row 0.5, so the default threshold rejects nothing.
    """
    labels = trusted.select(
        col("doc_id").cast("long"), lit(True).alias("trusted")
    ).distinct()
    with discarding_scratch():
        labelled_df = skew_join(
            features.select("doc_id", "features"), labels, ["doc_id"]
        ).fillna({"trusted": False})
        train_df = materialize(
            labelled_df.withColumn("lot", xxhash64("doc_id", "features"))
        )
        folds = list(
            zip(
                _sample_features(train_df.where("trusted"), max_examples),
                _sample_features(train_df, max_examples),
            )
        )
        good, mixed = map(np.concatenate, zip(*folds))
        default_model = QualityModel(
            np.zeros(len(FEATURES)),
            np.ones(len(FEATURES)),
            np.zeros(2 * len(FEATURES) + 1),
            1.0,
        )
        if not len(good):
            return default_model

        p10, median, p90 = np.quantile(good, [0.1, 0.5, 0.9], axis=0)
        model = default_model._replace(
            centre=median, scale=np.maximum((p90 - p10) / 2, _MIN_SCALE)
        )
        rankers = [
            model._replace(weights=_fit(*map(model.inputs, fold), _ranking_gradients))
            for fold in folds
        ]
        prior = estimate_prior(*_score_histograms(train_df, *rankers))
    weights = _fit(
        model.inputs(good),
        model.inputs(mixed),
        partial(non_negative_risk_slopes, prior=prior),
    )
    return model._replace(weights=weights, prior=prior)


def score(features: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``(doc_id, score)`` per row. Scores range from 0 to 1, and higher means better quality.

    Identical texts get identical scores, and a null text is scored as an empty string.
    """

    def score_batch(batch: pa.RecordBatch) -> Sequence:
        return batch["doc_id"], model.scores(_to_feature_matrix(batch["features"]))

    return map_batches(
        features.select("doc_id", "features"),
        score_batch,
        "doc_id long, score double",
        "features",
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, unchanged. Requires no shuffle."""

    def filter_batch(batch: pa.RecordBatch) -> Sequence:
        return batch.filter(
            model.scores(compute_features(Packed.of_bytes(batch["text"]))) >= threshold
        ).columns

    return with_isolated_columns(
        docs, lambda df: map_batches(df, filter_batch, df.schema)
    )


def estimate_prior(trusted_counts: np.ndarray, corpus_counts: np.ndarray) -> float:
    """Estimate the fraction of good documents from the score histograms of trusted documents and the full corpus.

    Uses the cutoff whose corpus-to-trusted tail ratio has the lowest upper confidence bound.
    """
    trusted_tail, corpus_tail = (
        np.cumsum(counts[::-1]) / counts.sum()
        for counts in (trusted_counts, corpus_counts)
    )
    error_bound = sum(
        np.sqrt(np.log(40) / (2 * counts.sum()))
        for counts in (trusted_counts, corpus_counts)
    )
    has_trusted = trusted_tail > 0
    best_index = np.argmin(
        (corpus_tail[has_trusted] + error_bound) / trusted_tail[has_trusted]
    )
    return float(
        min(
            corpus_tail[has_trusted][best_index]
            / trusted_tail[has_trusted][best_index],
            1.0,
        )
    )


def non_negative_risk_slopes(
    good: np.ndarray, mixed: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the risk gradients with respect to the trusted (``good``) and unlabelled (``mixed``) logits.

    If the estimated negative-class risk is below zero, the gradients push it back up to zero instead.
    The sigmoid loss is bounded, so a small error in the prior affects only a few documents.
    """
    good, mixed = _logistic(good), _logistic(mixed)
    good_grad = prior * good * (1 - good) / len(good)
    mixed_grad = mixed * (1 - mixed) / len(mixed)
    return (
        (good_grad, -mixed_grad)
        if mixed.mean() < prior * good.mean()
        else (-2 * good_grad, mixed_grad)
    )


def _ranking_gradients(
    good: np.ndarray, mixed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return -_logistic(-good) / len(good), _logistic(mixed) / len(mixed)


def _fit(good: np.ndarray, mixed: np.ndarray, gradient_fn: Callable) -> np.ndarray:
    weights = np.zeros(good.shape[1])
    if not len(good):
        return weights
    # L2 regularisation is stronger with fewer trusted examples. The last weight is the unpenalised intercept.
    optimiser = Adam(weights, _RATE)
    l2_penalty = 5e-5 + 0.08 / len(good)
    for step in range(_STEPS):
        good_grad, mixed_grad = gradient_fn(good @ weights, mixed @ weights)
        optimiser.rate = _RATE * (1 - step / _STEPS)
        optimiser.descend(
            good_grad @ good
            + mixed_grad @ mixed
            + l2_penalty * np.append(weights[:-1], 0)
        )
    return weights


def _sample_features(df: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the features of the ``limit`` rows with the lowest ``lot`` hash, split into even and odd folds.

    Rows are pre-filtered by hash so that tasks emit only likely candidates.
    """
    fraction = (2 * limit + 100) / max(df.count(), 1)
    sample = (
        df.where(col("lot") / 2.0**64 + 0.5 <= fraction)
        .orderBy("lot")
        .limit(limit)
        .toArrow()
    )
    features = _to_feature_matrix(sample["features"].combine_chunks())
    is_odd = sample["lot"].to_numpy() % 2 == 1
    return features[~is_odd], features[is_odd]


def _score_histograms(
    df: DataFrame, even_ranker: QualityModel, odd_ranker: QualityModel
) -> np.ndarray:
    """Return histograms of out-of-fold scores for the trusted rows and for all rows."""

    def bin_scores(batch: pa.RecordBatch) -> Sequence:
        features = _to_feature_matrix(batch["features"])
        scores = np.where(
            batch["lot"].to_numpy() % 2,
            even_ranker.scores(features),
            odd_ranker.scores(features),
        )
        return batch["trusted"], (scores * _SCORE_BINS).astype(np.int32)

    binned = map_batches(df, bin_scores, "trusted boolean, bin int", "features")
    counts = np.zeros((2, _SCORE_BINS + 1))
    for bin_index, *bin_counts in (
        binned.groupBy("bin").agg(count_if("trusted"), count("*")).collect()
    ):
        counts[:, bin_index] = bin_counts
    return counts


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return features.flatten().to_numpy().reshape(-1, len(FEATURES))


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
