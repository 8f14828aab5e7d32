"""Tests for language identification on unseen texts."""

import random

import numpy as np
import pytest

from larder.llm import jobs, language
from larder.llm.corpus import read_table
from larder.llm.language import UNDETERMINED, fit_languages
from larder.llm.training import sample_per_class
from tests.helpers import create_df, sorted_rows
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    corpus,
    apply_random_edits,
    edge_case_corpus,
    generate_text,
)

# Synthetic languages; the second is written in two scripts.
LATIN = ("zh", "ov", "sky", "dra", "yu", "gor")
CYRILLIC = ("ж", "ов", "ски", "дра", "ю", "гор")
UNKNOWN_LANGUAGE_SYLLABLES = ("qu", "aa", "xo", "wef", "ji", "hy")


def predict_languages(spark, model, texts):
    rows = corpus(spark, texts).select("doc_id", model.identify("text")).collect()
    return [prediction for _, prediction in sorted(rows)]


def test_fits_multiple_centroids_per_language_and_rejects_unknown_language(spark):
    language_specs = [
        ("aa", SYLLABLES),
        ("aa", SYLLABLES),
        ("bb", LATIN),
        ("bb", CYRILLIC),
    ]
    rows = [
        (
            n,
            generate_text(n, 80, language_specs[n % 4][1]),
            language_specs[n % 4][0],
            "web",
        )
        for n in range(200)
    ]
    model = fit_languages(create_df(spark, rows, DOCUMENTS_SCHEMA), max_examples=60)
    assert model.languages == ["aa"] * 4 + ["bb"] * 4
    texts = [
        generate_text(999, 80, syllables)
        for syllables in (SYLLABLES, LATIN, CYRILLIC, UNKNOWN_LANGUAGE_SYLLABLES)
    ]
    *known, unknown = predict_languages(spark, model, texts)
    assert [prediction.lang for prediction in known] == ["aa", "bb", "bb"]
    assert min(prediction.score for prediction in known) > 0.7
    assert unknown.rejected and unknown.lang == UNDETERMINED != unknown.nearest_lang


def test_ngram_counts_are_independent_of_chunk_size(monkeypatch):
    expected = language.count_ngrams(generate_text(1, 500))
    monkeypatch.setattr(language, "_CHARS_PER_STEP", 97)
    assert np.array_equal(language.count_ngrams(generate_text(1, 500)), expected)


def test_samples_are_capped_per_class_even_with_skewed_ids(spark):
    rows = [
        (n * (n < 300), generate_text(n, 9), "aa" if n % 100 else "bb", "web")
        for n in range(500)
    ]
    docs = create_df(spark, rows, DOCUMENTS_SCHEMA)
    sample = sample_per_class(docs, docs, "lang", 40)
    assert sorted_rows(sample.groupBy("lang").count()) == [("aa", 40), ("bb", 40)]


def test_sampling_removes_most_near_duplicates(spark):
    text = generate_text(0, 400)
    rng = random.Random(0)
    docs = corpus(
        spark,
        [
            apply_random_edits(text, 1, rng) if n % 5 else generate_text(n + 1)
            for n in range(500)
        ],
    )
    assert 100 < sample_per_class(docs, docs, "lang", 1000).count() < 106


def test_job_on_held_out_documents(spark, data_dir):
    predictions = jobs.language_predictions(spark, data_dir).where("held_out")
    pdf = (
        predictions.join(read_table(spark, data_dir, "documents"), "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert (pdf.lang_pred == pdf.lang).mean() > 0.98
    assert pdf.score.between(0, 1).all() and pdf.rejected.mean() < 0.06


def test_edge_case_rows(spark):
    docs = edge_case_corpus(spark)
    predictions = dict(
        docs.select("doc_id", fit_languages(docs).identify("text")).collect()
    )
    assert {predictions[n][:4] for n in (2, 3, 4, -(2**63))} == {
        (UNDETERMINED, UNDETERMINED, 0, True)
    }
    assert {predictions[n].nearest_lang for n in (1, 5, 6, 7, 8)} == {"xx"}


@pytest.mark.parametrize("texts", [[], [None, "123"]])
def test_predicts_undetermined_without_training_examples(spark, texts):
    model = fit_languages(corpus(spark, texts))
    assert predict_languages(spark, model, []) == []
    assert (
        predict_languages(spark, model, [generate_text(1)])[0].nearest_lang
        == UNDETERMINED
    )
