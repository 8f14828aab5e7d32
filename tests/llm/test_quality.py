"""Tests for the quality classifier, which is trained on positive and unlabelled examples."""

import numpy as np
import pytest

from larder.llm import jobs
from larder.llm.corpus import read_table
from larder.llm.quality import MIN_SCORE, fit_quality, minimise_risk
from tests.helpers import area_under_roc, create_df, sorted_rows
from tests.llm.samples import corpus, edge_case_corpus, generate_text


def ids(spark, values):
    return create_df(spark, [(value,) for value in values], "doc_id long")


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.85, 1.0])
def test_recovers_class_prior_and_decision_boundary(prior):
    rng = np.random.default_rng(0)
    is_positive = rng.random(4000) < prior
    features = rng.normal(size=(4000, 3)) + 5 * is_positive[:, None] * [1, 0, -0.5]
    model = minimise_risk(
        features, is_positive * (rng.random(4000) < 0.3), np.ones(4000)
    )
    assert model.prior == pytest.approx(prior, abs=0.04)
    assert ((features @ model.weights + model.bias > 0) == is_positive).mean() > 0.97


def test_rejects_unlabelled_low_quality_texts_with_few_anchors(spark):
    # Synthetic test texts, deliberately corrupted.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:6] * 50,
    ]
    texts = [generate_text(n) for n in range(450)] + [
        corruptions[n % 3](generate_text(-n)) for n in range(150)
    ]
    docs = corpus(spark, texts)
    model = fit_quality(docs, ids(spark, range(0, 450, 3)), anchors=100)
    assert model.prior == pytest.approx(0.75, abs=0.08)
    accepted_ids = docs.where(model.score("text") >= MIN_SCORE).select("doc_id")
    assert sorted_rows(accepted_ids) == [(n,) for n in range(450)]


def test_accepts_high_quality_text_with_many_unlabelled_duplicates(spark):
    docs = corpus(spark, [generate_text(min(n, 200)) for n in range(900)])
    model = fit_quality(docs, ids(spark, range(0, 200, 2)))
    assert docs.where(model.score("text") < MIN_SCORE).isEmpty()


def test_job_accuracy_and_auc_on_held_out_documents(spark, data_dir):
    scored = jobs.quality_scores(spark, data_dir).where("held_out")
    pdf = (
        scored.join(read_table(spark, data_dir, "labels"), "doc_id")
        .toArrow()
        .to_pandas()
    )
    assert (pdf.quality == pdf.predicted).mean() > 0.97
    assert area_under_roc(pdf.quality, pdf.score) > 0.97


def test_handles_edge_case_rows(spark):
    docs = edge_case_corpus(spark)
    model = fit_quality(docs, ids(spark, [1, 1, 2, 5, 7, 8, None, 99]))
    scores = dict(docs.select("doc_id", model.score("text")).collect())
    assert [scores[n] for n in (2, 3, 4)] == [0, 0, 0]
    assert all(MIN_SCORE < scores[n] <= 1 for n in (1, 5, 7, 8))


@pytest.mark.parametrize("texts", [[], [None], [generate_text(1)]])
def test_non_empty_text_gets_neutral_score_without_positive_labels(spark, texts):
    model = fit_quality(corpus(spark, texts), ids(spark, []))
    assert sorted_rows(
        corpus(spark, [generate_text(2), ""]).select(model.score("text"))
    ) == [(0,), (0.5,)]
