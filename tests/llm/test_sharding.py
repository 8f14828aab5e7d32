"""Tests for shard assignment against a reference that recursively splits oversized buckets."""

import pytest
import xxhash
from pyspark.sql import functions as F

from larder.llm import jobs
from larder.llm.__main__ import main
from larder.llm.sharding import SHARD_COLUMNS, build_directory
from larder.operators import joins
from tests.helpers import create_df, get_executed_plan, sorted_rows
from tests.llm.samples import corpus, edge_case_corpus, edge_case_rows

SHARD_SIZE_LIMIT = 2000


def reference_shard_split(sizes, limit, prefix=""):
    if sum(sizes.values()) <= limit or len(sizes) == 1:
        return dict.fromkeys(sizes, prefix)
    buckets = {"0": {}, "1": {}}
    for doc_id, size in sizes.items():
        digest = xxhash.xxh64(
            doc_id.to_bytes(8, "little", signed=True), seed=42
        ).intdigest()
        buckets[f"{digest:064b}"[len(prefix)]][doc_id] = size
    low, high = (
        reference_shard_split(bucket, limit, prefix + bit)
        for bit, bucket in buckets.items()
    )
    return low | high


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_splits_only_oversized_buckets(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    texts = ["é" * (1500 if n % 400 == 0 else n % 23) for n in range(1200)]
    docs = corpus(spark, texts)
    expected = reference_shard_split(
        {n: len(text.encode()) for n, text in enumerate(texts)}, SHARD_SIZE_LIMIT
    )
    assigned = build_directory(docs, SHARD_SIZE_LIMIT, min_shards=1).assign(docs)
    assert max(map(len, expected.values())) > 8
    assert sorted_rows(assigned.select("doc_id", "prefix")) == sorted(expected.items())


def test_job_respects_shard_size_limit_without_python_udfs(spark, data_dir):
    result = jobs.shard_assignment(spark, data_dir)
    assert not any(
        keyword in get_executed_plan(result)
        for keyword in ("Python", "Arrow", "Pandas", "hashpart")
    )
    pdf = result.toArrow().to_pandas()
    sizes = dict(zip(pdf.doc_id.tolist(), pdf.n_bytes))
    limit = pdf.byte_limit[0]
    assert dict(zip(pdf.doc_id, pdf.prefix)) == reference_shard_split(sizes, limit)
    assert (pdf.groupby("shard_id").n_bytes.transform("sum") == pdf.shard_bytes).all()
    assert pdf.shard_bytes.max() <= limit


def test_cli_writes_job_result(spark, data_dir, tmp_path):
    main(
        ["shard_assignment", "--data", data_dir, "--output", f"{tmp_path}/result"],
        spark,
    )
    stored = spark.read.parquet(f"{tmp_path}/result")
    assert sorted_rows(stored) == sorted_rows(jobs.shard_assignment(spark, data_dir))


def test_hot_key_is_split_into_separate_page_files(spark, tmp_path):
    rows = [(7 if n % 3 == 0 else n, "x" * 100) for n in range(300)]
    docs = create_df(spark, rows, "doc_id long, text string")
    build_directory(docs, SHARD_SIZE_LIMIT, min_shards=1).write(docs, str(tmp_path))
    stored = spark.read.parquet(f"{tmp_path}/shards")
    assert sorted_rows(stored.select("doc_id", "text")) == sorted(rows)
    file_sizes = stored.groupBy("_metadata.file_path").agg(
        F.sum("n_bytes").alias("size")
    )
    assert file_sizes.agg(F.max("size")).first()[0] == SHARD_SIZE_LIMIT
    assert file_sizes.count() == stored.select("shard_id", "page").distinct().count()


def test_handles_edge_case_rows(spark):
    docs = edge_case_corpus(spark).withColumn("page", F.lit("mine"))
    assigned = build_directory(docs, 500).assign(docs)
    assert assigned.columns == [*docs.columns[:-1], *SHARD_COLUMNS]
    by_page = assigned.groupBy("shard_id", "page", "hash")
    pages = by_page.agg(F.sum("n_bytes"), F.count("*")).collect()
    assert sum(count for *_, count in pages) == len(edge_case_rows())
    assert all(
        input_hash == "mine" and (size <= 500 or count == 1)
        for *_, input_hash, size, count in pages
    )


def test_handles_small_and_empty_tables(spark):
    for texts, expected in (([], []), ([None, "a"], [(1, ""), (1, "")])):
        docs = corpus(spark, texts)
        assert (
            sorted_rows(build_directory(docs).assign(docs).select("shard_id", "prefix"))
            == expected
        )
