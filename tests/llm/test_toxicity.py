"""Tests for the string kernel against a reference, and the toxicity classifier on unseen text."""

import itertools
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from larder.llm import jobs
from larder.llm.corpus import read_table
from larder.llm.sentences import Sentences
from larder.llm.string_kernel import SubsequenceKernel
from larder.llm.toxicity import fit_toxicity, rank_toxic_words
from tests.helpers import create_df
from tests.llm.samples import corpus, edge_case_corpus, edge_case_rows, generate_text

# Mild insults used to build synthetic toxic sentences for the tests.
INSULTS = ("idiot", "stupid", "worthless", "pathetic")
LABELS_SCHEMA = "doc_id long, toxic int"


def predict_toxicity(spark, model, texts):
    scored = corpus(spark, texts).select("doc_id", model.score("text"))
    return [score for _, score in sorted(scored.collect())]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    toxic_texts = [
        f"{generate_text(n, 4)[:-1]} {rng.choice(INSULTS)} {generate_text(-n, 3)}"
        for n in range(80)
    ]
    toxic_texts[:8] = [f"Weather report. {sentence}" for sentence in toxic_texts[:8]]
    texts = toxic_texts + [generate_text(n, 8) for n in range(100, 500)]
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    return fit_toxicity(corpus(spark, texts), create_df(spark, labels, LABELS_SCHEMA))


def test_kernel_matches_reference_implementation():
    def vectorize(word):
        weights, padded = Counter(), f" {word} "
        for indices in itertools.combinations(range(len(padded)), 3):
            if (gaps := indices[-1] - indices[0] - 2) <= kernel.max_gaps:
                key = "".join(padded[index] for index in indices)
                weights[key] = max(weights[key], kernel.decay**gaps)
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    kernel = SubsequenceKernel(["idiot", "banana", "é"])
    words = ["idixot", "ananas", "é", "zzz"]
    expected = [
        [
            sum(w * vectorize(b).get(key, 0) for key, w in vectorize(a).items())
            for b in kernel.landmarks
        ]
        for a in words
    ]
    np.testing.assert_allclose(
        kernel(words), np.power(expected, kernel.degree), atol=1e-6
    )
    features = kernel(kernel.landmarks) @ kernel.nystrom_basis()
    np.testing.assert_allclose(
        features @ features.T, kernel(kernel.landmarks), atol=1e-5
    )


def test_sentence_parsing_normalises_obfuscated_words():
    sentences = Sentences.of(
        pa.array(["You I.d-i*ot! a b now\ns t u p i d x1 x1", "", "?!"])
    )
    actual = sentences.spelled(pa.array(range(len(sentences.starts)))).to_pylist()
    assert actual == [["you", "idiot"], ["a", "b", "now"], ["stupid", "x1"]]
    assert sentences.text_of.tolist() == [0, 0, 0]


def test_detects_obfuscated_insults(spark, model):
    obfuscated_words = ["IDIOT", "i d i o t", "s.t.u.p.i.d"]
    obfuscated_words += ["stuupid", "worth1less", "pathxetic", "idiiot"]
    toxic_texts = [
        f"{generate_text(900 + n, 40)} Ka {word} mo."
        for n, word in enumerate(obfuscated_words)
    ]
    assert min(predict_toxicity(spark, model, toxic_texts)) >= jobs.TOXICITY_THRESHOLD
    assert (
        max(
            predict_toxicity(
                spark, model, [generate_text(n, 300) for n in range(1000, 1100)]
            )
        )
        < jobs.TOXICITY_THRESHOLD
    )


def test_benign_word_cooccurring_with_insults_is_not_flagged(spark, model):
    assert (
        predict_toxicity(
            spark, model, [f"{generate_text(7, 6)} Weather {generate_text(8, 4)}"]
        )[0]
        < jobs.TOXICITY_THRESHOLD
    )


def test_rare_insult_variants_outrank_spuriously_correlated_words(spark):
    variants = [f"idiot{suffix}" for suffix in ("", "s", "ic", "ical", "ically", "ism")]
    toxic_rows = [
        (f"{variant} again {'today' if n < 2 else 'idiom'}", 1)
        for n, variant in enumerate(variants)
    ]
    examples = create_df(
        spark, toxic_rows + [("an idiom again", 0)] * 20, "text string, toxic int"
    )
    ranked = rank_toxic_words(examples).collect()
    assert [row.word for row in ranked] == [
        *sorted(variants),
        "today",
        "again",
        "idiom",
    ]
    assert ranked[0].own_share == pytest.approx(0.2) and ranked[
        0
    ].share == pytest.approx(0.6)


def test_learns_every_labelled_insult_in_large_vocabulary(spark):
    # Synthetic random strings simulate insults that do not resemble each other.
    rng = random.Random(0)
    insults = ["".join(rng.choices("cfgjqwxyz0123456789", k=8)) for _ in range(300)]
    toxic_texts = [
        f"{generate_text(n, 5)} {generate_text(-n, 4)[:-1]} {word}."
        for n, word in enumerate(insults * 6)
    ]
    texts = toxic_texts + [generate_text(n, 10) for n in range(5000, 8000)]
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    model = fit_toxicity(corpus(spark, texts), create_df(spark, labels, LABELS_SCHEMA))
    assert (
        min(predict_toxicity(spark, model, [f"Ka {word} mo." for word in insults]))
        >= jobs.TOXICITY_THRESHOLD
    )
    assert (
        max(
            predict_toxicity(
                spark, model, [generate_text(n, 30) for n in range(9000, 9100)]
            )
        )
        < jobs.TOXICITY_THRESHOLD
    )


def test_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = generate_text(5, 120_000)
    clean, toxic, *blank = predict_toxicity(
        spark, model, [long_text, f"{long_text} Idiot.", None, "", "?!"]
    )
    assert clean < jobs.TOXICITY_THRESHOLD < toxic and blank == [0, 0, 0]


def test_job_f1_score_on_held_out_documents(spark, data_dir):
    scored = jobs.toxicity_scores(spark, data_dir).where("held_out")
    pdf = (
        scored.join(read_table(spark, data_dir, "labels"), "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert (
        2 * (pdf.toxic * pdf.predicted).sum() / (pdf.toxic + pdf.predicted).sum() > 0.7
    )


def test_handles_edge_case_rows(spark):
    docs = edge_case_corpus(spark)
    labels = [
        (1, 0),
        (2, 1),
        (3, 0),
        (5, 0),
        (6, 1),
        (7, 1),
        (7, 1),
        (8, None),
        (None, 1),
        (99, 1),
    ]
    scores = docs.select(
        fit_toxicity(docs, create_df(spark, labels, LABELS_SCHEMA)).score("text")
    ).collect()
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score <= 1 for (score,) in scores
    )


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    model = fit_toxicity(
        corpus(spark, [generate_text(1)][: len(labels)]),
        create_df(spark, labels, LABELS_SCHEMA),
    )
    assert predict_toxicity(spark, model, []) == []
    assert (
        max(predict_toxicity(spark, model, [generate_text(2), None]))
        < jobs.TOXICITY_THRESHOLD
    )
