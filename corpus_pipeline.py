"""Five-stage pipeline that turns raw documents into training shards.

Each stage takes a session, the previous stage's output and the data directory, from which it reads
`labels` or `benchmark` if needed. All stages but the last preserve the input schema, including
extra columns, and every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.llm import decontamination, mixing, quality, sharding, simhash
from larder.llm.corpus import read_table
from larder.llm.jobs import train_quality_model
from larder.workspace import IterationCheckpointer, releasing_shuffles


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts."""
    return docs.filter(
        train_quality_model(spark, docs, sf_dir).score("text") >= quality.MIN_SCORE
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Documents with null text are kept."""
    leaks = decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return decontamination.drop_contaminated(docs, leaks)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total token count."""
    return mixing.apply_mixture(docs, mixing.plan_mixture(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to a shard and repartition so that no shard is split across files."""
    return sharding.repartition_shards(sharding.build_directory(docs).assign(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    with releasing_shuffles(spark):
        for _, stage in STAGES:
            docs = checkpointer.advance(stage(spark, docs, sf_dir))
    return docs
