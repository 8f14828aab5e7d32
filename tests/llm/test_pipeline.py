"""Tests that each corpus pipeline stage is applied to the output of the previous stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from larder.llm.corpus import read_table
from larder.workspace import materialize
from tests.helpers import create_df, sorted_rows
from tests.llm.samples import DOCUMENTS_SCHEMA, corpus, edge_case_corpus, generate_text

CLEAN = range(150)
JUNK = range(150, 180)
COPIES = range(180, 190)
LEAKS = range(190, 195)
BENCHMARK_ITEM = generate_text(1000, 25)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    texts = [generate_text(n, 900) for n in CLEAN]
    # Synthetic test texts, deliberately corrupted.
    texts += [generate_text(n, 900).upper().replace(" ", "!! ") for n in JUNK]
    texts += [texts[n - COPIES.start].replace(" ", "  ", n % 2) for n in COPIES]
    texts += [
        f"{generate_text(n, 900)} {BENCHMARK_ITEM.replace('a', 'o', 3)}" for n in LEAKS
    ]
    rows = [
        (n, text, "xx", "web" if n % 5 else "books") for n, text in enumerate(texts)
    ]
    tables = {
        "documents": create_df(spark, rows, DOCUMENTS_SCHEMA),
        "labels": create_df(
            spark, [(n, 1) for n in CLEAN[::2]], "doc_id long, quality int"
        ),
        "benchmark": create_df(
            spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def ids(docs):
    return [doc_id for (doc_id,) in sorted_rows(docs.select("doc_id"))]


def run_stages(spark, docs, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        yield (docs := materialize(stage(spark, docs, data_dir)))


def test_stage_outputs_and_end_to_end_run(spark, folder):
    docs = read_table(spark, folder, "documents")
    results = list(run_stages(spark, docs, folder))
    filtered, deduplicated, decontaminated, mixed, sharded = map(ids, results)
    assert (filtered, deduplicated, decontaminated) == (
        [*CLEAN, *COPIES, *LEAKS],
        [*CLEAN, *LEAKS],
        [*CLEAN],
    )
    assert abs(len(mixed) - len(decontaminated)) <= 1 and set(mixed) < set(
        decontaminated
    )
    assert sum(n % 5 == 0 for n in mixed) > 1.5 * len(CLEAN) / 5
    assert sharded == mixed
    file_counts = (
        results[-1]
        .groupBy("shard_id", "page")
        .agg(F.count_distinct("_metadata.file_path"))
    )
    assert {row[-1] for row in file_counts.collect()} == {1}
    assert sorted_rows(corpus_pipeline.run(spark, folder)) == sorted_rows(results[-1])


def test_handles_edge_case_rows_and_preserves_extra_columns(spark, folder):
    docs = edge_case_corpus(spark)
    *filtered, sharded = run_stages(spark, docs, folder)
    assert all(result.dtypes == docs.dtypes for result in filtered)
    assert sorted_rows(sharded.select("score", "kept", "hash").distinct()) == [
        ("mine",) * 3
    ]


def test_handles_empty_table(spark, folder):
    assert all(
        result.isEmpty() for result in run_stages(spark, corpus(spark, []), folder)
    )
