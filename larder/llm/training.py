"""Size-limited, deterministic samples of labelled texts for training the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.draws import uniform
from larder.llm.batches import sanitize_text
from larder.operators.joins import broadcast_if_small
from larder.operators.ranking import top_k
from larder.workspace import materialize, shuffle_partition_count

# Oversample ids by this factor so that the initial sample is almost never too small.
_OVERSAMPLING_FACTOR = 2
_DOWNSAMPLING_PASSES = 2
_LONG_SENTENCE_PATTERN = r"[^.!?\n]{40,}"
_MAX_FILES = 16


def sample_per_class(
    texts: DataFrame, labels: DataFrame, label_col: str, sample_size: int
) -> DataFrame:
    """Return a materialized sample of up to `sample_size` distinct texts per class.

    `labels` has `doc_id` and `label_col`; the result has `text` and `label_col`. Ids are sampled
    first, so only the selected texts are shuffled. Near-duplicates are downsampled, because
    otherwise every word of a heavily duplicated text would appear predictive of its class.
    """
    labelled_ids = labels.select("doc_id", label_col).dropna().distinct()
    class_counts = materialize(
        labelled_ids.groupBy(label_col).agg(F.count("*").alias("members"))
    )
    random_value = uniform(["doc_id"], "examples")
    candidate_ids = labelled_ids.join(
        broadcast_if_small(class_counts), label_col
    ).filter(random_value * F.col("members") < _OVERSAMPLING_FACTOR * sample_size + 20)
    sampled_ids = materialize(
        top_k(
            candidate_ids, [random_value, "doc_id"], sample_size, "rank", by=[label_col]
        )
    )
    examples = texts.select("doc_id", "text").join(
        broadcast_if_small(sampled_ids), "doc_id"
    )
    for seed in range(_DOWNSAMPLING_PASSES):
        examples = examples.groupBy(label_col, _min_sentence_hash(seed)).agg(
            F.min("text").alias("text")
        )
    sample = top_k(examples, [F.xxhash64("text")], sample_size, "rank", by=[label_col])
    repartitioned = sample.repartition(
        min(shuffle_partition_count(texts.sparkSession), _MAX_FILES)
    )
    return materialize(
        repartitioned.select(sanitize_text("text").alias("text"), label_col)
    )


def _min_sentence_hash(seed: int) -> Column:
    """Return the MinHash of a text's long sentences, which near-duplicates are likely to share."""
    sentences = F.regexp_extract_all("text", F.lit(_LONG_SENTENCE_PATTERN), 0)
    hashes = F.transform(sentences, lambda sentence: F.xxhash64(F.lit(seed), sentence))
    return F.coalesce(F.array_min(hashes), F.xxhash64("text"))
