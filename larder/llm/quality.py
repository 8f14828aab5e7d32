"""Text quality scoring by positive-unlabelled (PU) learning from trusted examples.

The corpus is an unlabelled mixture of high-quality (positive) and low-quality (negative) texts.
Given the positive class prior, the risk on negatives equals the risk on the corpus minus the
prior-weighted risk on trusted texts. The classifier minimises this unbiased risk while keeping that
difference non-negative to prevent overfitting (Kiryo et al., 2017). The prior is estimated from the
part of the corpus most similar to the trusted texts (Garg et al., 2021).

Every text contributes to both the risk and the prior estimate. Spark assigns each text to the
nearest of a bounded set of anchor texts, and only per-anchor counts are collected to the driver.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import code_points, map_texts, unicode_categories
from larder.llm.corpus import row_key
from larder.operators.joins import broadcast_if_small, join_dimension
from larder.workspace import materialize

ANCHORS = 4096
MIN_SCORE = 0.3

# Character classes by Unicode general category, then by character; later matches take precedence.
CATEGORY_GROUPS = {
    "symbols": (b"P", b"S"),
    "letters": (b"L", b"M"),
    "capitals": (b"Lu",),
    "digits": (b"N",),
    "spaces": (b"Z",),
    "controls": (b"C",),
}
CHARACTER_GROUPS = {
    "breaks": "\t\n\r",
    "prose_marks": ".,;:?'’\"-()",
    "exclamations": "!",
}
KINDS = (*CATEGORY_GROUPS, *CHARACTER_GROUPS)
FEATURES = (
    *(f"{kind}_among_characters" for kind in KINDS),
    *(f"words_ending_in_{kind}" for kind in KINDS),
    "stuttered_words",
    "repeated_phrases",
    "repeated_lines",
)

# Ratios are noisy for very short texts, so these words are appended to every text as smoothing.
_PADDING = " and more plain words "
_STEPS = 600
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 0.003
_PRIOR_CONFIDENCE_DELTA = 0.1
_ROWS_PER_BATCH = 512


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier over `FEATURES`, with the estimated positive class prior of its corpus."""

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, text: Column | str) -> Column:
        """Score the whole text from 0 to 1, where higher is better. Null or blank text scores 0."""
        return map_texts(self._scores, text, "double")

    def _scores(self, texts: pa.Array) -> pa.Array:
        features = _feature_matrix(texts)
        return pa.array(
            _sigmoid(features @ self.weights + self.bias) * features.any(axis=1)
        )


def fit_quality(
    docs: DataFrame, trusted: DataFrame, anchors: int = ANCHORS
) -> QualityModel:
    """Fit a quality model on all of `docs`, using the `doc_id` values in `trusted` as positives.

    Duplicate texts count as one example, labelled with the fraction of copies that are trusted, so
    large duplicate groups cannot skew the model. Null and blank texts and other columns are ignored,
    and a null id is never trusted. If there are no trusted texts, every non-blank text scores 0.5.
    """
    trusted_ids = materialize(
        trusted.select("doc_id", F.lit(1).alias("trusted")).distinct()
    )
    features = map_texts(_feature_lists, "text", "array<float>").alias("features")
    examples = materialize(
        join_dimension(
            docs.select(*row_key(), features),
            broadcast_if_small(trusted_ids),
            "doc_id",
            how="left",
        )
        .groupBy("row_hash", "features")
        .agg(F.avg(F.zeroifnull("trusted")).cast("decimal(7, 6)").alias("trusted"))
    ).filter(F.array_max("features") > 0)
    anchor_sample = examples.orderBy("row_hash").limit(anchors)
    anchor_features = _as_matrix(anchor_sample.toArrow()["features"].combine_chunks())
    anchor_counts = (
        examples.groupBy(_nearest_anchor(anchor_features, "features").alias("anchor"))
        .agg(
            F.sum("trusted").cast("double").alias("trusted"),
            F.count("*").alias("corpus"),
        )
        .toArrow()
        .sort_by("anchor")
    )
    anchor_ids, positive_counts, corpus_counts = (
        column.to_numpy() for column in anchor_counts.columns
    )
    if not positive_counts.any():
        return QualityModel(np.zeros(len(FEATURES)), 0.0, 0.5)
    return minimise_risk(anchor_features[anchor_ids], positive_counts, corpus_counts)


def minimise_risk(
    features: np.ndarray, positive_counts: np.ndarray, corpus_counts: np.ndarray
) -> QualityModel:
    """Fit a non-negative PU classifier to feature vectors weighted by trusted and corpus counts."""
    positive_dist = positive_counts / positive_counts.sum()
    corpus_dist = corpus_counts / corpus_counts.sum()
    mean = corpus_dist @ features
    scale = np.sqrt(corpus_dist @ (features - mean) ** 2) + 0.05
    design_matrix = np.column_stack([(features - mean) / scale, np.ones(len(features))])

    def logistic_loss_gradient(logits: np.ndarray) -> np.ndarray:
        return (positive_dist + corpus_dist) * _sigmoid(logits) - positive_dist

    initial_weights = _optimise_with_adam(
        design_matrix, logistic_loss_gradient, np.zeros(design_matrix.shape[1])
    )
    prior = estimate_prior(
        design_matrix @ initial_weights, positive_counts, corpus_counts
    )

    def non_negative_risk_gradient(logits: np.ndarray) -> np.ndarray:
        scores = _sigmoid(logits)
        negative_mass = corpus_dist - prior * positive_dist
        sigmoid_gradient = scores * (1 - scores)
        return (
            negative_mass - prior * positive_dist
            if negative_mass @ scores >= 0
            else -negative_mass
        ) * sigmoid_gradient

    solution = _optimise_with_adam(
        design_matrix, non_negative_risk_gradient, initial_weights
    )
    weights = solution[:-1] / scale
    return QualityModel(weights, solution[-1] - weights @ mean, prior)


def estimate_prior(
    scores: np.ndarray, positive_counts: np.ndarray, corpus_counts: np.ndarray
) -> float:
    """Estimate the positive class prior: the fraction of high-quality texts in the corpus.

    Assumes all texts above some score threshold are positive. The prior is then the fraction of the
    corpus above that threshold divided by the fraction of trusted texts above it. Uses the threshold
    with the lowest upper confidence bound.
    """
    order = np.argsort(-scores, kind="stable")
    positive_tail, corpus_tail = (
        np.cumsum(counts[order]) / counts.sum()
        for counts in (positive_counts, corpus_counts)
    )
    error_bound = sum(
        np.sqrt(np.log(4 / _PRIOR_CONFIDENCE_DELTA) / 2 / n.sum())
        for n in (positive_counts, corpus_counts)
    )
    positive_tail, corpus_tail = (
        positive_tail[positive_tail > 0],
        corpus_tail[positive_tail > 0],
    )
    threshold_index = np.argmin((corpus_tail + error_bound) / positive_tail)
    return float(
        min(corpus_tail[threshold_index] / positive_tail[threshold_index], 1.0)
    )


def extract_text_features(text: str) -> np.ndarray:
    """Return the square root of each ratio in `FEATURES`, or all zeros for blank text."""
    lines = [line for line in text.split("\n") if line.strip()]
    if not lines:
        return np.zeros(len(FEATURES))
    words = (text + _PADDING).split()
    char_kinds = _character_kinds()[code_points(text + _PADDING)]
    is_whitespace = (char_kinds == KINDS.index("spaces")) | (
        char_kinds == KINDS.index("breaks")
    )
    word_end_kinds = char_kinds[:-1][is_whitespace[1:] & ~is_whitespace[:-1]]
    repetition_ratios = [
        sum(map(operator.eq, words, words[1:])) / len(words),
        1 - len(set(zip(words, words[1:], words[2:]))) / (len(words) - 2),
        1 - sum(map(len, set(lines))) / sum(map(len, lines)),
    ]
    char_ratios = [
        np.bincount(kinds, minlength=len(KINDS)) / len(kinds)
        for kinds in (char_kinds, word_end_kinds)
    ]
    return np.sqrt(np.concatenate([*char_ratios, repetition_ratios]))


@cache
def _character_kinds() -> np.ndarray:
    categories = unicode_categories()
    kinds = np.zeros(len(categories), np.uint8)
    for name, prefixes in CATEGORY_GROUPS.items():
        for prefix in prefixes:
            kinds[np.strings.startswith(categories, prefix)] = KINDS.index(name)
    for name, characters in CHARACTER_GROUPS.items():
        kinds[code_points(characters)] = KINDS.index(name)
    return kinds


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array(
        [extract_text_features(text) for text in texts.to_pylist()], np.float32
    )


def _feature_lists(texts: pa.Array) -> pa.Array:
    return pa.array(list(_feature_matrix(texts)), pa.list_(pa.float32()))


def _as_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().astype(np.float64).reshape(-1, len(FEATURES))


def _nearest_anchor(anchor_features: np.ndarray, features_col: str) -> Column:
    half_squared_norms = np.square(anchor_features).sum(axis=1) / 2

    @F.arrow_udf("long")
    def find_nearest(vectors: pa.Array) -> pa.Array:
        batches = np.array_split(
            _as_matrix(vectors), len(vectors) // _ROWS_PER_BATCH + 1
        )
        anchor_ids = [
            (batch @ anchor_features.T - half_squared_norms).argmax(axis=1)
            for batch in batches
        ]
        return pa.array(np.concatenate(anchor_ids))

    return find_nearest(features_col)


def _optimise_with_adam(
    design_matrix: np.ndarray,
    loss_gradient: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
) -> np.ndarray:
    """Fit a linear model with Adam, given the loss gradient with respect to each row's logit."""
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _STEPS + 1):
        gradient = (
            loss_gradient(design_matrix @ weights) @ design_matrix
            + _WEIGHT_DECAY * weights
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        scale = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
        weights = weights - _LEARNING_RATE * first_moment / (1 - 0.9**step) / scale
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
