"""Temperature-based sampling of sources within a token budget.

A source's weight is its share of all tokens, raised to an exponent and normalised: 1 preserves the
corpus distribution, and 0 weights all sources uniformly. Bisection finds the exponent at which the
mixture reaches a target entropy or a source reaches the epoch limit.

Weights are converted to token quotas. Each source's documents are hash-partitioned into blocks,
which are sampled in a new permutation each epoch until the quota is met. As a result, no document
repeats before the rest of its source has been sampled, and only blocks need a global sort.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.draws import SEED
from larder.llm.corpus import ROW_KEY, join_decisions, row_key
from larder.operators.joins import broadcast_if_small, join_dimension
from larder.operators.ranking import with_running_total
from larder.workspace import materialize

# The default target entropy interpolates by this factor between the corpus and a uniform mixture.
DEFAULT_FLATTENING = 0.75

_BISECTIONS = 60
_CONTENT = ("text", "source")
_PLAN_COLUMNS = (
    "source",
    "n_tokens",
    "epoch",
    "block",
    "position",
    "weight",
    "quota",
    "exponent",
)


@dataclass(frozen=True)
class Mixture:
    """Configuration for sampling a mixture of sources.

    `target_entropy` is in bits. `max_epochs` caps the number of passes over a source and takes
    precedence over the target. `token_budget` defaults to the corpus token count.
    """

    target_entropy: float | None = None
    max_epochs: float = 4.0
    token_budget: int | None = None
    block_documents: int = 256
    seed: int = SEED

    def exponent(self, sizes: np.ndarray, counts: np.ndarray) -> float:
        """Return the lowest exponent that exceeds neither the target entropy nor `max_epochs`.

        The inputs form a histogram: `counts[i]` sources have `sizes[i]` tokens each.
        """
        total_tokens = sizes @ counts
        budget = total_tokens if self.token_budget is None else self.token_budget
        if budget > self.max_epochs * total_tokens:
            raise ValueError(
                f"{budget} tokens take over {self.max_epochs} epochs of the corpus."
            )

        def evaluate_exponent(exponent: float) -> tuple[float, float]:
            weights = sizes**exponent / (sizes**exponent @ counts)
            return (
                -(weights * np.log2(weights)) @ counts,
                (budget * weights / sizes).max(),
            )

        target = self.target_entropy
        if target is None:
            corpus_entropy = evaluate_exponent(1)[0]
            uniform_entropy = evaluate_exponent(0)[0]
            target = corpus_entropy + DEFAULT_FLATTENING * (
                uniform_entropy - corpus_entropy
            )
        low, high = 0.0, 1.0
        for _ in range(_BISECTIONS):
            mid = (low + high) / 2
            entropy, epochs = evaluate_exponent(mid)
            if entropy <= target and epochs <= self.max_epochs:
                high = mid
            else:
                low = mid
        return high


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited words as an approximation of the token count."""
    return F.regexp_count(text, F.lit(r"\S+"))


def compute_source_quotas(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add `exponent`, `weight` and `quota`. Expects one row per source with `source_tokens` > 0."""
    # Safe to collect for any number of sources: n distinct sizes require over n^2 / 2 tokens.
    histogram = (
        sources.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    sizes, counts = (
        column.to_numpy().astype(np.float64) for column in histogram.columns
    )
    exponent = mixture.exponent(sizes, counts) if len(sizes) else 1.0
    budget = (
        float(sizes @ counts) if mixture.token_budget is None else mixture.token_budget
    )
    weight = F.try_divide(
        F.pow("source_tokens", exponent), F.lit(float(sizes**exponent @ counts))
    )
    quota = F.round(weight * budget).cast("long")
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "quota": quota}
    )


def plan_mixture(
    docs: DataFrame, mixture: Mixture = Mixture(), token_count: Column | None = None
) -> DataFrame:
    """Build a sampling plan with one row for each time a document is sampled.

    Columns: the row key, `source`, `n_tokens`, zero-based `epoch`, `block`, the source's `weight`
    and `quota`, the `exponent`, and a `position` from 0 to 1. Sorting by `position` interleaves the
    sources proportionally. Each source meets its quota to within half a document. `token_count` is
    the per-row token count expression and defaults to `word_count`.

    A null source is treated as a separate source. Documents without tokens are never sampled.
    Duplicate rows are sampled as one document with their tokens summed. Other columns are ignored.
    """
    token_count = word_count("text") if token_count is None else token_count
    doc_tokens = materialize(
        docs.select(*row_key(_CONTENT), "source", token_count.alias("n_tokens"))
        .groupBy(*ROW_KEY, "source")
        .agg(F.sum("n_tokens").alias("n_tokens"))
        .filter(F.col("n_tokens") > 0)
        .withColumn("source_key", F.xxhash64("source"))
    )
    sources = doc_tokens.groupBy("source_key").agg(
        F.sum("n_tokens").alias("source_tokens"),
        F.ceil(F.count("*") / mixture.block_documents).alias("blocks"),
    )
    quotas = broadcast_if_small(compute_source_quotas(materialize(sources), mixture))

    doc_hash = F.xxhash64(F.lit(mixture.seed), *ROW_KEY)
    doc_blocks = join_dimension(doc_tokens, quotas, "source_key").withColumn(
        "block", F.pmod(doc_hash, F.col("blocks"))
    )
    block_window = Window.partitionBy("source_key", "block").orderBy(doc_hash, *ROW_KEY)
    doc_midpoint = F.sum("n_tokens").over(block_window) - F.col("n_tokens") / 2
    position = F.try_divide(F.col("block_start") + F.col("middle"), F.col("quota"))
    return (
        doc_blocks.withColumn("middle", doc_midpoint)
        .join(_permute_blocks(doc_blocks, mixture.seed), ["source_key", "block"])
        .withColumn("position", position)
        .filter(F.col("position") < 1)
        .select(*ROW_KEY, *_PLAN_COLUMNS)
    )


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of `docs`, with all its columns, once per occurrence in `plan`."""
    sample_counts = materialize(
        plan.groupBy(*ROW_KEY).agg(F.count("*").cast("int").alias("reads"))
    )
    joined = join_decisions(docs, broadcast_if_small(sample_counts), "inner", _CONTENT)
    return joined.select(
        F.inline(F.array_repeat(F.struct("docs.*"), F.col("decisions.reads")))
    )


def _permute_blocks(doc_blocks: DataFrame, seed: int) -> DataFrame:
    """Permute blocks per epoch and return those within quota, with per-source token offsets."""
    epochs = F.sequence(
        F.lit(0), F.floor(F.col("quota") / F.col("source_tokens")).cast("int")
    )
    block_epochs = (
        doc_blocks.groupBy("source_key", "block", "quota", "source_tokens")
        .agg(F.sum("n_tokens").alias("block_tokens"))
        .withColumn("epoch", F.explode(epochs))
        .withColumn("draw", F.xxhash64(F.lit(seed), "source_key", "epoch", "block"))
    )
    block_tokens = F.col("block_tokens")
    order_cols = ["epoch", "draw", "block"]
    return (
        with_running_total(
            block_epochs, block_tokens, "block_end", order_cols, by=["source_key"]
        )
        .withColumn("block_start", F.col("block_end") - block_tokens)
        .filter(F.col("block_start") < F.col("quota"))
        .select("source_key", "block", "epoch", "block_start")
    )
