"""Toxicity scoring using a support vector machine (SVM) with a subsequence string kernel.

The kernel of two sentences is the sum of their word-level subsequence kernels, so insults are still
detected when characters are inserted. It is approximated using Nystroem landmarks: the words most
predictive of toxicity, the most predictive word of each remaining false negative, and the clean
words most easily confused with them. The decision function then reduces to a sum of per-word
weights, each computed once per distinct word in the corpus.

A text takes the score of its most toxic sentence, so training accepts both sentence-level and
document-level labels. Following multiple-instance learning (Andrews et al., 2002), a toxic text
contributes its top-scoring sentence, a clean text contributes its top-scoring sentences as hard
negatives, and the SVM is refitted as that selection improves.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from larder.functions.draws import SEED
from larder.llm.batches import WordCache, batch_by_size, map_texts, iter_text_batches
from larder.llm.sentences import Sentences
from larder.llm.string_kernel import SubsequenceKernel
from larder.llm.training import sample_per_class
from larder.workspace import materialize, ship_library

MAX_EXAMPLES = 3000
# Initial number of landmarks; more are added as needed to cover false negatives.
TOXIC_LANDMARKS = 128
# Words that share a prefix of one of these lengths may be inflections of the same insult.
STEM_LENGTHS = (4, 5, 6)
HARMLESS_LANDMARKS_PER_FIT = 96
FITS = 2
ERROR_COST = 1.0
# A word is an insult if the upper bound on its clean rate is below this times the overall rate.
INSULT_UNCERTAINTY = 0.45
# Misspelled insults augment the toxic sentences, widening the margin where no clean word is near.
AUGMENTATIONS_PER_INSULT = 16
LOG_ODDS_PER_MARGIN = 4.0

_CHARS_PER_STEP = 2048
_SENTENCES_PER_BATCH = 32
_MAX_NEWTON_STEPS = 50

Sentence = tuple[str, ...]


@dataclass(frozen=True)
class ToxicityModel:
    """Kernel SVM whose sentence margin is `bias` plus each word's kernel row @ `coefficients`."""

    kernel: SubsequenceKernel
    coefficients: np.ndarray
    bias: float

    def score(self, text: Column | str) -> Column:
        """Score the full text in [0, 1] by its most toxic sentence; 0 if null or without words."""
        margin = map_texts(_SentenceScorer(self).worst_margins, text, "double")
        return F.coalesce(1 / (1 + F.exp(-LOG_ODDS_PER_MARGIN * margin)), F.lit(0.0))

    def word_weights(self, words: pa.Array) -> pa.Array:
        """Return each word's contribution to the sentence margin."""
        weights = np.zeros(len(words))
        for chunk in batch_by_size(pc.utf8_length(words).to_numpy(), _CHARS_PER_STEP):
            weights[chunk] = self.kernel(words[chunk].to_pylist()) @ self.coefficients
        return pa.array(weights)


def fit_toxicity(
    texts: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train on sentences or documents (`doc_id`, `text`) and their labels (`doc_id`, `toxic`).

    At most `max_examples` texts per class are used. Rows with a null id or label are ignored, as
    are other columns. If there are no toxic examples, the model classifies everything as clean.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    examples = sample_per_class(texts, valid_labels, "toxic", max_examples)
    ranked = rank_toxic_words(examples)
    landmarks = ranked.limit(TOXIC_LANDMARKS).collect()
    scores = {row.word: row.own_share for row in landmarks}
    initial_weights = np.array([row.share for row in landmarks])
    model = ToxicityModel(SubsequenceKernel(list(scores)), initial_weights, -1.0)
    clean: set[Sentence] = set()
    for _ in range(FITS if scores else 0):
        added = [
            row
            for row in _missed_words(model, examples, ranked)
            if row.word not in scores
        ]
        scores |= {row.word: row.own_share for row in added}
        model = _with_landmarks(model, added)
        top_sentence = map_texts(
            _SentenceScorer(model).worst_sentences, "text", "array<string>"
        )
        instances = [
            row for row in examples.select("toxic", top_sentence).collect() if row[1]
        ]
        clean.update(tuple(sorted(words)) for label, words in instances if not label)
        toxic = {tuple(sorted(words)) for label, words in instances if label}
        clean_rate = sum(not label for label, _ in instances) / len(instances)
        toxic |= _augment_with_misspelled_insults(
            _select_insults(scores, toxic, clean_rate), sorted(clean)
        )
        model = _refit(model, sorted(toxic), sorted(clean))
    return model


def rank_toxic_words(examples: DataFrame) -> DataFrame:
    """Rank each `word` in the toxic examples (`text`, `toxic`), most confidently toxic first.

    `own_share` is a lower bound on the toxic rate of the texts containing the word. Individual
    inflections of an insult may be too rare to be significant, so a mostly toxic word is ranked by
    `share`, the maximum of its own bound and the pooled bounds of the words sharing its stem.
    """
    counts = materialize(_word_counts(examples))
    texts, toxic = F.col("texts"), F.col("toxic")
    # Lower bound of the Wilson score interval with z = 2.
    lower_bound = (toxic + 2 - 2 * F.sqrt(toxic * (texts - toxic) / texts + 1)) / (
        texts + 4
    )
    stems = F.array(*(F.rpad("word", length, " ") for length in STEM_LENGTHS))
    forms = counts.withColumn("stem", F.explode(stems))
    pooled = (
        forms.groupBy("stem")
        .agg(*_summed_counts())
        .select("stem", lower_bound.alias("pooled"))
    )
    best_bound = F.greatest(lower_bound, F.when(2 * toxic > texts, F.col("pooled")))
    return (
        forms.filter(toxic > 0)
        .join(pooled, "stem")
        .groupBy("word")
        .agg(F.max(best_bound).alias("share"), F.max(lower_bound).alias("own_share"))
        .orderBy(F.desc("share"), F.desc("own_share"), "word")
    )


def fit_linear_svm(features: np.ndarray, y: np.ndarray, cost: float) -> np.ndarray:
    """Find the w minimising |w|^2 / 2 + `cost` * squared hinge loss, using Newton's method."""

    def objective(weights: np.ndarray) -> float:
        hinge_losses = np.maximum(0, 1 - y * (features @ weights))
        return weights @ weights / 2 + cost * (hinge_losses @ hinge_losses)

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        active = y * (features @ weights) < 1
        scaled = 2 * cost * features[active].T
        step = np.linalg.solve(
            np.eye(len(weights)) + scaled @ features[active], scaled @ y[active]
        )
        step -= weights
        current_loss = objective(weights)
        while objective(weights + step) > current_loss:
            step /= 2
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


class _SentenceScorer:
    """Finds the highest-scoring (most toxic) sentence of each text."""

    def __init__(self, model: ToxicityModel):
        self._model = model

    @cached_property
    def _word_weights(self) -> WordCache:
        return WordCache(self._model.word_weights, pa.float64())

    def worst_margins(self, texts: pa.Array) -> pa.Array:
        _, margins, top_idx = self._read(texts)
        return pa.array(margins).take(top_idx)

    def worst_sentences(self, texts: pa.Array) -> pa.Array:
        sentences, _, top_idx = self._read(texts)
        return sentences.spelled(top_idx)

    def words_if_missed(self, texts: pa.Array) -> pa.Array:
        sentences, margins, _ = self._read(texts)
        lengths = np.diff(sentences.starts, append=len(sentences.words))
        word_to_text = np.repeat(sentences.text_of, lengths)
        missed = ~np.isin(word_to_text, sentences.text_of[margins > 0])
        offsets = np.searchsorted(
            word_to_text[missed], np.arange(len(texts) + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, sentences.vocabulary.take(sentences.words[missed])
        )

    def _read(self, texts: pa.Array) -> tuple[Sentences, np.ndarray, pa.Array]:
        sentences = Sentences.of(texts)
        weights = self._word_weights(sentences.vocabulary).to_numpy()
        margins = sentences.sums(weights) + self._model.bias
        max_margins = np.full(len(texts), -np.inf)
        top_idx = np.full(len(texts), -1)
        np.maximum.at(max_margins, sentences.text_of, margins)
        candidates = np.flatnonzero(margins == max_margins[sentences.text_of])
        np.maximum.at(top_idx, sentences.text_of[candidates], candidates)
        return sentences, margins, pa.array(top_idx, mask=top_idx < 0)


def _word_counts(examples: DataFrame) -> DataFrame:
    """Compute each `word`'s document frequency overall (`texts`) and in toxic texts (`toxic`)."""

    def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_batches(batch["text"]):
                sentences = Sentences.of(batch["text"][chunk])
                lengths = np.diff(sentences.starts, append=len(sentences.words))
                pairs = np.unique(
                    np.repeat(sentences.text_of, lengths) << 32 | sentences.words
                )
                words = pairs.astype(np.int32)
                toxic = batch["toxic"][chunk].to_numpy()[pairs >> 32]
                counts = {
                    "texts": np.bincount(words),
                    "toxic": np.bincount(words, toxic),
                }
                yield pa.record_batch({"word": sentences.vocabulary, **counts})

    ship_library(examples.sparkSession)
    partial_counts = examples.mapInArrow(
        count_texts, "word string, texts long, toxic double"
    )
    return partial_counts.groupBy("word").agg(*_summed_counts())


def _summed_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("texts", "toxic")]


def _missed_words(
    model: ToxicityModel, examples: DataFrame, ranked: DataFrame
) -> list[Row]:
    """Return the top-ranked word of each false negative, if its `share` exceeds the base rate."""
    words = map_texts(_SentenceScorer(model).words_if_missed, "text", "array<string>")
    false_negatives = examples.filter("toxic = 1").select(
        F.xxhash64("text").alias("example"), F.explode_outer(words).alias("word")
    )
    predictive_words = ranked.filter(
        F.col("share") > examples.agg(F.avg("toxic")).scalar()
    )
    best_word = F.max(F.struct("share", "own_share", "word")).alias("best")
    top_words = (
        false_negatives.join(predictive_words, "word").groupBy("example").agg(best_word)
    )
    return sorted({row.best for row in top_words.collect()})


def _with_landmarks(model: ToxicityModel, words: Sequence[Row]) -> ToxicityModel:
    """Return `model` with extra toxic landmarks, weighted by their `share` until the next fit."""
    weights = dict(zip(model.kernel.landmarks, model.coefficients, strict=True))
    weights |= {row.word: row.share for row in words}
    coefficients = np.array(list(weights.values()))
    return ToxicityModel(SubsequenceKernel(list(weights)), coefficients, model.bias)


def _refit(
    model: ToxicityModel, toxic: list[Sentence], clean: list[Sentence]
) -> ToxicityModel:
    """Add the highest-weighted clean words (hard negatives) as landmarks and refit the SVM."""
    clean_words = sorted(
        {word for words in clean for word in words} - set(model.kernel.landmarks)
    )
    weights = model.word_weights(pa.array(clean_words, pa.string())).to_numpy()
    hard_negatives = np.argsort(-weights, kind="stable")[:HARMLESS_LANDMARKS_PER_FIT]
    kernel = SubsequenceKernel(
        [*model.kernel.landmarks, *(clean_words[i] for i in hard_negatives)]
    )

    basis = kernel.nystrom_basis()
    # Include the empty sentence as a negative example to keep the bias low.
    features = _nystroem_features([*toxic, *clean, ()], kernel, basis)
    labels = np.repeat([1, -1], [len(toxic), len(clean) + 1])
    solution = fit_linear_svm(features, labels, ERROR_COST)
    return ToxicityModel(kernel, basis @ solution[:-1], solution[-1])


def _select_insults(
    scores: dict[str, float], toxic: set[Sentence], clean_rate: float
) -> list[str]:
    """Return the high-confidence toxic words that score highest in at least one toxic sentence.

    In a large vocabulary, some words appear only in toxic texts by chance, but those co-occur with
    a real insult.
    """
    top_words = {max(words, key=lambda word: scores.get(word, 0)) for words in toxic}
    return sorted(
        word
        for word in top_words
        if 1 - scores.get(word, 0) < INSULT_UNCERTAINTY * clean_rate
    )


def _augment_with_misspelled_insults(
    insults: Sequence[str], clean: Sequence[Sentence]
) -> set[Sentence]:
    """Generate toxic examples: clean sentences plus an insult with a random letter inserted."""
    choice = Random(SEED).choice
    contexts = [*clean, ()]
    return {
        (
            *choice(contexts),
            insult[:pos] + choice(string.ascii_lowercase) + insult[pos:],
        )
        for insult in insults
        for pos in np.linspace(
            1, len(insult), AUGMENTATIONS_PER_INSULT, endpoint=False, dtype=int
        )
    }


def _nystroem_features(
    sentences: Sequence[Sentence], kernel: SubsequenceKernel, basis: np.ndarray
) -> np.ndarray:
    """Compute each sentence's Nystroem features, followed by a constant 1 for the bias term."""
    features = np.ones((len(sentences), basis.shape[1] + 1))
    for start in range(0, len(sentences), _SENTENCES_PER_BATCH):
        batch = sentences[start : start + _SENTENCES_PER_BATCH]
        similarities = kernel([word for sentence in batch for word in sentence])
        blocks = np.split(
            similarities, np.cumsum([len(sentence) for sentence in batch[:-1]])
        )
        sums = np.array([block.sum(axis=0) for block in blocks])
        features[start : start + len(batch), :-1] = sums @ basis
    return features
