"""Tests that source mixtures satisfy the target entropy, epoch limit and token budget."""

from collections import Counter

import numpy as np
import pytest

from larder.llm import jobs
from larder.llm.mixing import Mixture, apply_mixture, plan_mixture
from tests.helpers import create_df, sorted_rows
from tests.llm.samples import DOCUMENTS_SCHEMA, corpus, edge_case_corpus

SOURCES = {"web": 900, "books": 90, None: 12}
MAX_DOC_TOKENS = 20


@pytest.fixture(scope="module")
def docs(spark):
    sources = [source for source, count in SOURCES.items() for _ in range(count)]
    rows = [
        (n, "word " * (1 + n % MAX_DOC_TOKENS), "xx", source)
        for n, source in enumerate(sources)
    ]
    return create_df(spark, rows, DOCUMENTS_SCHEMA)


def summarise_by_source(plan):
    plan_pdf = plan.toArrow().to_pandas().fillna({"source": "none"})
    first_aggs = {name: (name, "first") for name in ("weight", "quota", "exponent")}
    return plan_pdf, plan_pdf.groupby("source").agg(
        tokens=("n_tokens", "sum"), **first_aggs
    )


def test_plan_meets_target_entropy_and_token_budget(docs):
    mixture = Mixture(
        target_entropy=1.2, max_epochs=50, token_budget=8000, block_documents=16
    )
    plan_pdf, sources = summarise_by_source(plan_mixture(docs, mixture))
    assert -(sources.weight * np.log2(sources.weight)).sum() == pytest.approx(1.2)
    assert abs(sources.quota.sum() - 8000) <= len(sources) / 2
    assert ((sources.tokens - sources.quota).abs() <= MAX_DOC_TOKENS / 2).all()
    repeat_counts = plan_pdf.groupby(["source", "doc_id"]).size().groupby("source")
    assert (repeat_counts.max() - repeat_counts.min() <= 1).all()
    assert repeat_counts.max()["web"] == 1 < repeat_counts.min()["none"]
    first_half_tokens = (
        plan_pdf[plan_pdf.position < 0.5].groupby("source").n_tokens.sum()
    )
    assert ((first_half_tokens - sources.quota / 2).abs() <= MAX_DOC_TOKENS).all()


def test_max_epochs_takes_precedence_over_target_entropy():
    sizes = np.array([100.0, 9000.0])
    counts = np.array([3.0, 1.0])
    exponent = Mixture(target_entropy=2, max_epochs=3).exponent(sizes, counts)
    weights = sizes**exponent / (sizes**exponent @ counts)
    assert weights[0] * (sizes @ counts) / sizes[0] == pytest.approx(3)
    assert Mixture(target_entropy=0).exponent(sizes, counts) == 1
    with pytest.raises(ValueError, match="epochs"):
        Mixture(token_budget=10**6).exponent(sizes, counts)


def test_each_epoch_permutes_whole_blocks_regardless_of_partitioning(docs):
    mixture = Mixture(target_entropy=0, token_budget=30_000, block_documents=32)
    plan = plan_mixture(docs, mixture)
    assert sorted_rows(plan) == sorted_rows(plan_mixture(docs.repartition(7), mixture))
    web_pdf = (
        summarise_by_source(plan)[0].query("source == 'web'").sort_values("position")
    )
    first_epoch, second_epoch = (
        web_pdf.block[web_pdf.epoch == epoch] for epoch in (0, 1)
    )
    assert (first_epoch.diff() != 0).sum() == first_epoch.nunique() > 20
    assert sorted(first_epoch) == sorted(second_epoch) and list(first_epoch) != list(
        second_epoch
    )


def test_job_preserves_corpus_size(spark, data_dir):
    plan_pdf, sources = summarise_by_source(jobs.source_mixture(spark, data_dir))
    assert 0 < sources.exponent.max() < 1 and plan_pdf.epoch.max() > 0
    assert ((sources.tokens - sources.quota).abs() <= plan_pdf.n_tokens.max()).all()


def test_handles_edge_case_rows(spark):
    docs = edge_case_corpus(spark)
    plan = plan_mixture(docs)
    mixed = apply_mixture(docs, plan)
    assert mixed.columns == docs.columns
    planned, actual = (
        Counter(n for (n,) in df.select("doc_id").collect()) for df in (plan, mixed)
    )
    assert planned[7] == 4 and planned[None] > 1 and not {2, 3, 4} & set(planned)
    assert actual == planned + Counter({7: planned[7]})


def test_plan_is_empty_when_corpus_has_no_tokens(spark):
    assert plan_mixture(corpus(spark, [])).isEmpty()
    assert plan_mixture(corpus(spark, [None, ""])).isEmpty()
