"""Document quality classifier co-trained on content and metadata views (Blum and Mitchell, COLT 1998).

Each view has its own logistic model. In every round, Spark scores all unlabelled documents with both models, and
each model's high-confidence predictions become pseudo-labels for the other. Their calibrated outputs are then
blended into one probability. If the labels also mark toxicity, toxic documents are rejected regardless of score.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.frames import stored, with_arrow_columns
from playmart.llm.quality_views import (
    NUM_TOKEN_BUCKETS,
    View,
    build_category_tokens,
    build_content_view,
    build_metadata_view,
)
from playmart.llm.toxic_words import ToxicWords, learn_toxic_words
from playmart.llm.words import LOWERCASE_TOKEN_TABLE, split_words
from playmart.scratch import discarding_scratch

VIEWS = ("content", "metadata")
_NUM_FOLDS = 3
# Additive smoothing: each token gets this many pseudo-documents, split between the classes by their priors.
_PRIOR_DOCUMENT_COUNT = 4
_SCORES_SCHEMA = (
    "content_score double, metadata_score double, score double, toxic boolean"
)


class LogisticModel(NamedTuple):
    """Coefficients of a logistic regression model."""

    weights: np.ndarray
    bias: float

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return features.astype(np.float64) @ self.weights + self.bias


class ViewModel(NamedTuple):
    """Logistic model for one view, combining numeric feature weights with the mean of a document's token weights."""

    weights: np.ndarray
    token_weights: np.ndarray
    bias: float

    def log_odds(self, view: View) -> np.ndarray:
        return (
            view.measures.astype(np.float64) @ self.weights
            + view.means(self.token_weights[view.tokens])
            + self.bias
        )


class _TrainingExamples(NamedTuple):
    packed: pa.Array
    good: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view models, the model that blends them, and the pseudo-label count each was trained on."""

    views: tuple[ViewModel, ViewModel]
    blend: LogisticModel
    categories: tuple[str, ...]
    pseudo_labels: tuple[int, int]
    toxic_words: ToxicWords

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add each view's probability that a document is good, the combined ``score``, ``toxic`` and ``keep``.

        A document is kept if its score is at least ``threshold`` and it is not toxic. A null or blank text scores 0
        and is not toxic. Null metadata is treated as its own category. Rows are scored independently, so ids may be
        null or duplicated. Texts are never truncated. Empty input produces empty output, and existing columns with
        the output names are overwritten.
        """

        def score_batch(texts: pa.Array, categories: pa.Array) -> list:
            words = split_words(texts, LOWERCASE_TOKEN_TABLE)
            features = build_content_view(texts, words), build_metadata_view(
                texts, words, categories
            )
            logits = np.column_stack(
                [model.log_odds(view) for model, view in zip(self.views, features)]
            )
            probabilities = [
                _sigmoid(x) * (words.counts() > 0)
                for x in (*logits.T, self.blend.log_odds(logits))
            ]
            return [
                *probabilities,
                self.toxic_words.shares(texts) > self.toxic_words.threshold,
            ]

        scored_df = with_arrow_columns(
            docs,
            score_batch,
            _SCORES_SCHEMA,
            "text",
            build_category_tokens(self.categories),
        )
        return scored_df.withColumn(
            "keep", (F.col("score") >= threshold) & ~F.col("toxic")
        )

    def filter(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the documents that pass the quality and toxicity checks, with their columns unchanged."""
        nested_df = docs.select(
            F.struct("*").alias("document"), "text", *self.categories
        )
        return self.score(nested_df, threshold).filter("keep").select("document.*")


@discarding_scratch()
def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("source", "lang"),
    rounds: int = 3,
    confidence: float = 0.95,
    max_labelled: int = 10_000,
    per_round: int = 1_000,
) -> QualityModel:
    """Co-train on ``docs`` and their ``labels`` (``doc_id``, ``quality`` 1 or 0, and optionally ``toxic`` 1 or 0).

    The content view covers words, character classes and repetition. The metadata view covers the ``categories``
    columns and page layout, with no lexical features. Models are fitted on the driver, on a sample of at most
    ``max_labelled`` labelled documents plus, per view and round, at most ``per_round`` documents that the other
    view pseudo-labels with at least ``confidence``. Calibration and blending use only out-of-fold scores for true
    labels. Toxic words are also learned from at most ``max_labelled`` labelled documents; without a ``toxic``
    column, no document is flagged as toxic.

    Null labels, labels with no matching document, conflicting labels for an id and blank texts are dropped. If only
    one class remains, every non-blank document is assigned that class; if no labels remain, it is classed as good.
    """
    has_toxic = "toxic" in labels.columns
    toxic_words = (
        learn_toxic_words(docs, _get_consistent_labels(labels, "toxic"), max_labelled)
        if has_toxic
        else ToxicWords()
    )
    quality_labels_df = _get_consistent_labels(labels, "quality")
    inputs_df = docs.select(
        "doc_id", "text", build_category_tokens(categories).alias("tokens")
    )
    features_df = with_arrow_columns(
        inputs_df,
        _compute_packed_views,
        "content binary, metadata binary",
        "text",
        "tokens",
    )
    features_df = features_df.select(
        "doc_id", F.xxhash64("doc_id", *VIEWS).alias("key"), *VIEWS
    )
    features_df = stored(features_df.filter("content IS NOT NULL"))
    labelled_df = features_df.drop(*VIEWS).join(
        quality_labels_df.toDF("doc_id", "good"), "doc_id"
    )
    sample = _stratified_sample(
        features_df, labelled_df.withColumn("lot", F.lit(0)), {0: max_labelled}, seed=0
    )
    y = sample["good"].to_numpy().astype(float)
    if len(set(y)) < 2:
        return _build_constant_model(bool(y.all()), tuple(categories), toxic_words)

    labelled_by_view = [
        _TrainingExamples(sample[view].combine_chunks(), y) for view in VIEWS
    ]
    pseudo_by_view = [[] for _ in VIEWS]
    fitted = [_fit_calibrated_model(examples, []) for examples in labelled_by_view]
    # Sample pseudo-labels in the same class proportions as the true labels to preserve the base rate.
    class_priors = {0: 1 - y.mean(), 1: y.mean()}
    quotas = {
        2 * view_idx + label: round(per_round * prior)
        for view_idx in range(2)
        for label, prior in class_priors.items()
    }
    for round_no in range(1, rounds + 1):
        confident_df = _select_pseudo_labels(
            features_df, [model for model, _ in fitted], confidence
        )
        pseudo_sample = _stratified_sample(
            features_df,
            confident_df.join(quality_labels_df, "doc_id", "left_anti"),
            quotas,
            seed=round_no,
        )
        for view_idx, view in enumerate(VIEWS):
            batch = pseudo_sample.filter(
                pseudo_sample["lot"].to_numpy() // 2 != view_idx
            )
            if len(batch):
                pseudo_by_view[view_idx].append(
                    _TrainingExamples(
                        batch[view].combine_chunks(), batch["lot"].to_numpy() % 2
                    )
                )
        fitted = [
            _fit_calibrated_model(examples, batches)
            for examples, batches in zip(labelled_by_view, pseudo_by_view)
        ]

    blend = _fit_logistic_regression(
        np.column_stack([oof_logits for _, oof_logits in fitted]), y, penalty=0.01
    )
    pseudo_label_counts = tuple(
        sum(len(batch.good) for batch in batches) for batches in pseudo_by_view
    )
    return QualityModel(
        tuple(model for model, _ in fitted),
        blend,
        tuple(categories),
        pseudo_label_counts,
        toxic_words,
    )


def _get_consistent_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return a boolean ``label`` for each ``doc_id`` whose values in ``column`` do not conflict."""
    grouped = labels.filter(F.col("doc_id").isNotNull()).groupBy("doc_id")
    consistent_df = grouped.agg(
        F.min(column).alias("low"), F.max(column).alias("high")
    ).filter("low = high")
    return consistent_df.select("doc_id", (F.col("low") > 0).alias("label"))


def _build_constant_model(
    is_good: bool, categories: tuple[str, ...], toxic_words: ToxicWords
) -> QualityModel:
    empty_text = pa.array([""])
    bias = 10.0 if is_good else -10.0
    words = split_words(empty_text, LOWERCASE_TOKEN_TABLE)
    empty_views = build_content_view(empty_text, words), build_metadata_view(
        empty_text, words, pa.array([[0]])
    )
    view_models = [
        ViewModel(np.zeros(view.measures.size), np.zeros(NUM_TOKEN_BUCKETS), bias)
        for view in empty_views
    ]
    return QualityModel(
        tuple(view_models),
        LogisticModel(np.zeros(2), bias),
        categories,
        (0, 0),
        toxic_words,
    )


def _select_pseudo_labels(
    features_df: DataFrame, models: list[ViewModel], confidence: float
) -> DataFrame:
    """Return a row per document and confident view, with the stratum ``lot`` set to ``2 * view index + label``.

    A prediction must remain confident after adding the other view's log odds. Otherwise the weaker view would
    pass incorrect pseudo-labels to the stronger one on exactly the documents that it was classifying correctly.
    """

    def compute_log_odds(*views: pa.Array) -> list:
        return [
            model.log_odds(View.unpacked(view)) for model, view in zip(models, views)
        ]

    scored_df = with_arrow_columns(
        features_df, compute_log_odds, "odds0 double, odds1 double", *VIEWS
    )
    threshold = math.log(confidence / (1 - confidence))
    total_logit = F.col("odds0") + F.col("odds1")
    strata = [
        F.when(F.least(logit, total_logit) >= threshold, 2 * view_idx + 1).when(
            F.greatest(logit, total_logit) <= -threshold, 2 * view_idx
        )
        for view_idx, logit in enumerate(map(F.col, ("odds0", "odds1")))
    ]
    return stored(
        scored_df.select(
            "doc_id", "key", F.explode(F.array_compact(F.array(*strata))).alias("lot")
        )
    )


def _stratified_sample(
    features_df: DataFrame, candidates_df: DataFrame, quotas: dict[int, int], seed: int
) -> pa.Table:
    """Sample approximately the quota of candidates from each stratum (``lot``), deterministically by id hash.

    The sample is capped at the sum of the quotas. Features are joined after sampling, so no others are shuffled.
    """
    candidates_df = stored(candidates_df).withColumn(
        "draw", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / (1 << 40)
    )
    is_sampled = F.lit(False)
    for stratum, size in candidates_df.groupBy("lot").count().collect():
        is_sampled |= (F.col("lot") == stratum) & (
            F.col("draw") < quotas[stratum] / size
        )
    sort_keys = ["draw", "lot", "key"]
    sampled_df = F.broadcast(
        candidates_df.filter(is_sampled)
        .drop("doc_id")
        .orderBy(*sort_keys)
        .limit(sum(quotas.values()))
    )
    return (
        features_df.join(sampled_df, "key")
        .distinct()
        .toArrow()
        .sort_by([(name, "ascending") for name in sort_keys])
    )


def _fit_calibrated_model(
    labelled: _TrainingExamples, pseudo_labelled: list[_TrainingExamples]
) -> tuple[ViewModel, np.ndarray]:
    """Fit a Platt-scaled view model and return it with its out-of-fold log odds for the labelled examples."""
    folds = _assign_stratified_folds(labelled.good)
    oof_logits = np.zeros(len(labelled.good))
    models = []
    for fold in range(min(_NUM_FOLDS, len(folds))):
        models.append(
            _fit_view_model(
                [
                    _TrainingExamples(
                        labelled.packed.filter(folds != fold),
                        labelled.good[folds != fold],
                    ),
                    *pseudo_labelled,
                ]
            )
        )
        oof_logits[folds == fold] = models[-1].log_odds(
            View.unpacked(labelled.packed.filter(folds == fold))
        )
    (slope,), intercept = calibrator = _fit_logistic_regression(
        oof_logits[:, None], labelled.good, penalty=0.01
    )
    weights, token_weights, bias = (
        slope * np.mean(params, axis=0) for params in zip(*models)
    )
    return ViewModel(weights, token_weights, bias + intercept), calibrator.log_odds(
        oof_logits[:, None]
    )


def _assign_stratified_folds(y: np.ndarray) -> np.ndarray:
    """Assign each example to a fold so that all folds have the same class proportions."""
    folds = np.empty(len(y), int)
    folds[np.argsort(y, kind="stable")] = np.arange(len(y)) % _NUM_FOLDS
    return folds


def _fit_view_model(batches: list[_TrainingExamples]) -> ViewModel:
    """Fit a model on the numeric features plus the mean naive Bayes log-likelihood ratio of a document's tokens.

    The ratios are computed out of fold, since counting an example's own tokens would leak its label.
    """
    view = View.unpacked(pa.concat_arrays([batch.packed for batch in batches]))
    y = np.concatenate([batch.good for batch in batches])
    doc_idx = view.owners()
    class_priors = np.array([[(y == 0).sum() + 1], [y.sum() + 1]]) / (len(y) + 2)
    folds = _assign_stratified_folds(y)[doc_idx]
    counts = np.zeros((_NUM_FOLDS, 2, NUM_TOKEN_BUCKETS))
    np.add.at(counts, (folds, y.astype(int)[doc_idx], view.tokens), 1)

    def log_likelihood_ratio(doc_counts: np.ndarray) -> np.ndarray:
        return np.diff(
            np.log(doc_counts / class_priors + _PRIOR_DOCUMENT_COUNT), axis=-2
        )[..., 0, :]

    oof_token_scores = view.means(
        log_likelihood_ratio(counts.sum(axis=0) - counts)[folds, view.tokens]
    )
    weights, bias = _fit_logistic_regression(
        np.column_stack([view.measures, oof_token_scores]), y
    )
    return ViewModel(
        weights[:-1], weights[-1] * log_likelihood_ratio(counts.sum(axis=0)), bias
    )


def _fit_logistic_regression(
    features: np.ndarray, y: np.ndarray, penalty: float = 1.0
) -> LogisticModel:
    """Fit an L2-regularized logistic regression by Newton's method, using Platt's smoothed targets."""
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.1)
    design = np.column_stack([(features - mean) / std, np.ones(len(y))])
    target = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / (len(y) - y.sum() + 2))
    ridge = np.append(np.full(len(mean), penalty), 1e-6)
    coef = np.zeros(design.shape[1])
    for _ in range(30):
        predicted = _sigmoid(design @ coef)
        weighted_design = design * np.sqrt(predicted * (1 - predicted))[:, None]
        gradient = design.T @ (target - predicted) - ridge * coef
        step = np.linalg.solve(
            weighted_design.T @ weighted_design + np.diag(ridge), gradient
        )
        coef += step
        if np.abs(step).max() < 1e-2:
            break
    return LogisticModel(coef[:-1] / std, float(coef[-1] - coef[:-1] @ (mean / std)))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_packed_views(texts: pa.Array, categories: pa.Array) -> list:
    words = split_words(texts, LOWERCASE_TOKEN_TABLE)
    views = build_content_view(texts, words), build_metadata_view(
        texts, words, categories
    )
    return [
        [
            row if word_count else None
            for row, word_count in zip(view.packed(), words.counts())
        ]
        for view in views
    ]
