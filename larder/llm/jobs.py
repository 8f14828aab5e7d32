"""Jobs that run each corpus operator on a directory of Parquet tables with production settings.

The classifiers train on a fixed split of the documents and mark the rest as `held_out`, so that
they can be evaluated on unseen rows.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm import (
    decontamination,
    embeddings,
    line_dedup,
    mixing,
    sharding,
    simhash,
)
from larder.llm.corpus import in_fold, read_table
from larder.llm.encoding import TextEncoder
from larder.llm.language import fit_languages
from larder.llm.quality import MIN_SCORE, QualityModel, fit_quality
from larder.llm.token_store import write_token_store
from larder.llm.toxicity import fit_toxicity
from larder.workspace import scratch_folder

TOXICITY_THRESHOLD = 0.3
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity with a model trained on 75% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return _predict_labels(docs, held_out, model.score("text"), TOXICITY_THRESHOLD)


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Fit the quality classifier to `docs`, using the positive labels of an 80% training split."""
    labels = read_table(spark, data_dir, "labels")
    return fit_quality(docs, labels.filter(~in_fold(0, 5) & (F.col("quality") == 1)))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality with a model trained using positive labels only."""
    docs = read_table(spark, data_dir, "documents")
    score = train_quality_model(spark, docs, data_dir).score("text")
    return _predict_labels(docs, in_fold(0, 5), score, MIN_SCORE)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's nearest language and flag low-confidence predictions as rejected."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    prediction = fit_languages(docs.filter(~held_out)).identify("text")
    return docs.select("doc_id", prediction.alias("guess")).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("guess.nearest_lang").alias("lang_pred"),
        "guess.score",
        "guess.rejected",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop document lines that are at least 95% similar to an earlier line or within two edits."""
    return line_dedup.drop_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the vectors of each label that are linked by a cosine similarity of at least 0.93."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents linked by SimHash fingerprints within a Hamming distance of four."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, allowing one edit per ten characters."""
    docs = read_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return decontamination.contamination_report(docs, leaks)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a read order that balances the sources, with a token budget equal to the corpus size."""
    return mixing.plan_mixture(read_table(spark, data_dir, "documents")).drop(
        "row_hash"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, with the shard's hash prefix and size."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    directory = sharding.build_directory(docs)
    limit = F.lit(directory.byte_limit).cast("long")
    return directory.assign(docs).drop("text").withColumn("byte_limit", limit)


def token_store_digest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, fetch each through its index, and checksum its ids.

    The store is written to `output`, or to scratch space by default. `tokenizer` is the path to a
    tokenizer file and defaults to `TOKENIZER_FILE` under `$TOKENIZER_DIR`.
    """
    tokenizer_path = Path(
        tokenizer or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    encoder = TextEncoder(tokenizer_path.read_text(encoding="utf-8"))
    store_dir = output or f"{scratch_folder(spark).path}/tokens"
    store = write_token_store(
        read_table(spark, data_dir, "documents"), store_dir, encoder, END_ID
    )
    stored = store.fetch(store.keys(spark))
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


JOBS = (
    toxicity_scores,
    quality_scores,
    language_predictions,
    deduplicated_lines,
    embedding_duplicates,
    simhash_duplicates,
    benchmark_contamination,
    source_mixture,
    shard_assignment,
    token_store_digest,
)


def _predict_labels(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
