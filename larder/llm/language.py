"""Nearest-centroid language identification with several centroids per language.

Each text is represented as a unit vector of hashed character n-grams, weighted by TF-IDF. Each
language's examples are clustered, because a single centroid would average out its genres and
spelling variants. A text is assigned the language of the centroid with the highest cosine
similarity, unless its distance far exceeds that of training texts of the same language and length.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.draws import SEED
from larder.llm.batches import code_points, map_texts, sanitize_text, unicode_categories
from larder.llm.training import sample_per_class
from larder.workspace import ship_library

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
CENTROIDS = 4
MAX_EXAMPLES = 1000
# Caps the broadcast model at 128 MB.
MAX_CENTROIDS = 1024
# The rejection radius is the mean distance plus this many standard deviations or the minimum
# margin, whichever is larger.
RADIUS_DEVIATIONS = 4.0
MIN_RADIUS_MARGIN = 0.1

_PREDICTION_SCHEMA = (
    "lang string, nearest_lang string, score double, rejected boolean, length_class int"
)
_PREDICTION_TYPES = (pa.string(), pa.string(), pa.float64(), pa.bool_(), pa.int32())
_CHARS_PER_STEP = 1 << 20
_CLUSTERING_STEPS = 10
_MULTIPLIER = np.uint32(0x9E3779B1)

SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid classifier with one `centroids` column per entry of `languages`.

    `radii` maps each language to its length classes and their maximum accepted distances.
    """

    idf: np.ndarray
    languages: list[str]
    centroids: np.ndarray
    radii: Mapping[str, tuple[list[int], list[float]]] = field(default_factory=dict)

    def identify(self, text: Column | str) -> Column:
        """Return a struct with the whole text's `nearest_lang` and its cosine similarity `score`.

        `lang` equals `nearest_lang`, or 'und' if the text is `rejected` as too distant.
        `length_class` is the log2 bucket of the text length. Null texts and texts without letters
        are rejected with nearest language 'und' and score 0, as are all texts if the model has no
        languages.
        """
        return map_texts(self._guesses, text, _PREDICTION_SCHEMA)

    def _guesses(self, texts: pa.Array) -> pa.Array:
        names = [column.split()[0] for column in _PREDICTION_SCHEMA.split(",")]
        struct_type = pa.struct(zip(names, _PREDICTION_TYPES, strict=True))
        return pa.array(map(self._guess, texts.to_pylist()), struct_type)

    def _guess(self, text: str) -> tuple[str, str, float, bool, int]:
        buckets, weights = _tf_idf(text, self.idf)
        if not (len(buckets) and self.languages):
            return UNDETERMINED, UNDETERMINED, 0.0, True, 0
        cosines = weights @ self.centroids.take(buckets, axis=0)
        nearest = self.languages[cosines.argmax()]
        score = min(float(cosines.max()), 1.0)
        length_class = len(text).bit_length()
        radius = np.interp(length_class, *self.radii.get(nearest, ([0], [1.0])))
        rejected = bool(1 - score > radius)
        return (
            UNDETERMINED if rejected else nearest,
            nearest,
            score,
            rejected,
            length_class,
        )


def fit_languages(
    docs: DataFrame, n_centroids: int = CENTROIDS, max_examples: int = MAX_EXAMPLES
) -> LanguageModel:
    """Fit a language identification model on `doc_id`, `text` and `lang`.

    Document frequencies and rejection radii are computed from all rows, including duplicates. Up to
    `max_examples` distinct texts with an id are clustered for each language. Rows without a
    language or without letters are ignored, as are other columns.
    """
    labelled = docs.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull())
    idf = _inverse_document_frequencies(labelled)

    def fit_centroids(examples: pa.Table) -> pa.Table:
        vectors = [_tf_idf(text, idf) for text in sorted(examples["text"].to_pylist())]
        means = _spherical_kmeans(
            [vector for vector in vectors if len(vector[0])], n_centroids
        )
        return pa.table(
            {
                "lang": examples["lang"][: len(means)],
                "number": np.arange(len(means)),
                "centroid": pa.array(list(means), pa.list_(pa.float32())),
            }
        )

    clusters = (
        sample_per_class(labelled, labelled, "lang", max_examples)
        .groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, number long, centroid array<float>")
        .orderBy("lang", "number")
        .limit(MAX_CENTROIDS + 1)
        .toArrow()
    )
    if len(clusters) > MAX_CENTROIDS:
        raise ValueError(
            f"Over {MAX_CENTROIDS} centroids in all; ask for fewer per language."
        )
    matrix = (
        clusters["centroid"].combine_chunks().flatten().to_numpy().reshape(-1, BUCKETS)
    )
    model = LanguageModel(idf, clusters["lang"].to_pylist(), matrix.T.copy())
    return replace(model, radii=_fit_rejection_radii(labelled, model))


def count_ngrams(text: str) -> np.ndarray:
    """Count the character n-grams in each hash bucket over the lowercased words of a text."""
    counts = np.zeros(BUCKETS, np.int64)
    chars = code_points(f" {text.lower()} ")
    is_letter, in_word = (table[chars] for table in _letter_tables())
    if not is_letter.any():
        return counts
    next_in_word = np.append(in_word[1:], True)
    chars = (chars * in_word)[in_word | next_in_word]
    for start in range(0, len(chars), _CHARS_PER_STEP):
        hashes = np.zeros(min(_CHARS_PER_STEP, len(chars) - start), np.uint32)
        for offset in range(MAX_NGRAM_LENGTH):
            next_chars = chars[start + offset :][: len(hashes)]
            hashes = hashes[: len(next_chars)]
            hashes = ((hashes ^ hashes >> 15) + next_chars + 1) * _MULTIPLIER
            np.add.at(counts, hashes >> (32 - BUCKET_BITS), 1)
    return counts


@cache
def _letter_tables() -> tuple[np.ndarray, np.ndarray]:
    letters, marks = (
        np.strings.startswith(unicode_categories(), kind) for kind in (b"L", b"M")
    )
    return letters, letters | marks


def _tf_idf(text: str, idf: np.ndarray) -> SparseVector:
    counts = count_ngrams(text)
    buckets = np.flatnonzero(counts > 0)
    weights = counts[buckets].astype(np.float32) * idf[buckets]
    return buckets, weights / np.linalg.norm(weights)


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The extra slot after the last bucket holds the total document count.
        freqs = np.zeros(BUCKETS + 1, np.int32)
        for batch in batches:
            for text in batch["text"]:
                present = count_ngrams(text.as_py()) > 0
                freqs += np.append(present, present.any())
        yield pa.record_batch(
            {"bucket": np.flatnonzero(freqs), "texts": freqs[freqs > 0]}
        )

    ship_library(docs.sparkSession)
    partial_counts = docs.select(sanitize_text("text").alias("text")).mapInArrow(
        count_doc_freqs, "bucket long, texts int"
    )
    buckets, counts = partial_counts.groupBy("bucket").sum("texts").toArrow().columns
    freqs = np.zeros(BUCKETS + 1)
    freqs[buckets.to_numpy()] = counts.to_numpy()
    return (1 + np.log((1 + freqs[-1]) / (1 + freqs[:-1]))).astype(np.float32)


def _spherical_kmeans(vectors: list[SparseVector], n_centroids: int) -> np.ndarray:
    """Fit up to `n_centroids` unit centroids by cosine k-means, seeded with random examples."""
    seeds = np.random.default_rng(SEED).permutation(len(vectors))[:n_centroids]
    assignments = [(cluster, vectors[seed]) for cluster, seed in enumerate(seeds)]
    for _ in range(_CLUSTERING_STEPS):
        sums = np.zeros((n_centroids, BUCKETS), np.float32)
        for cluster, (buckets, weights) in assignments:
            sums[cluster, buckets] += weights
        sums = sums[sums.any(axis=1)]
        means = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        assignments = [
            ((means[:, vector[0]] @ vector[1]).argmax(), vector) for vector in vectors
        ]
    return means


def _fit_rejection_radii(
    labelled: DataFrame, model: LanguageModel
) -> dict[str, tuple[list[int], list[float]]]:
    distance = 1 - F.col("guess.score")
    margin = F.greatest(
        RADIUS_DEVIATIONS * F.stddev_pop(distance), F.lit(MIN_RADIUS_MARGIN)
    )
    class_radii = (
        labelled.filter(F.col("lang").isin(model.languages))
        .select("lang", model.identify("text").alias("guess"))
        .groupBy("lang", "guess.length_class")
        .agg((F.avg(distance) + margin).alias("radius"))
    )
    radii: dict[str, tuple[list[int], list[float]]] = {}
    for lang, length_class, radius in sorted(class_radii.collect()):
        lengths, distances = radii.setdefault(lang, ([], []))
        lengths.append(length_class)
        distances.append(radius)
    return radii
