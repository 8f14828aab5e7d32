"""Dividing a corpus into shards of limited size by extendible hashing (Fagin et al., 1979).

A bucket holds the documents whose hash begins with the same bits. Starting from a single bucket,
only those over the limit split on one more bit. So a document's shard follows from its id and a
small directory, and when the corpus grows, only shards that overflow change.

A bucket's id is a 1 followed by its prefix, so that bucket b splits into 2b and 2b + 1. Only
built-in functions are used.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators import joins
from larder.operators.ranking import with_running_total
from larder.workspace import IterationCheckpointer, materialize

MAX_SHARD_BYTES = 256 << 20
MIN_SHARDS = 64
HASH_BITS = 62
SHARD_COLUMNS = ("shard_id", "depth", "prefix", "page", "n_bytes", "shard_bytes")

# A pass decides this many levels beyond the depth that evenly sized documents would need.
_EXTRA_LEVELS = 3
_LEVELS_PER_LATER_PASS = 12


@dataclass(frozen=True)
class ShardDirectory:
    """The buckets of a corpus: `shard_id`, `depth`, `shard_bytes`, `rows` and `largest` row."""

    buckets: DataFrame
    byte_limit: int

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add `SHARD_COLUMNS` to the corpus, replacing columns of those names.

        `prefix` spells out the shard's `depth` hash bits, `n_bytes` is the row's size and
        `shard_bytes` that of its bucket. No bit separates rows with the same id, null included, so
        if they exceed the limit they fill overflow pages numbered from 0; all other rows are on
        `page` 0. A page exceeds the limit only if it is a single row that does.
        """
        placed = self._locate(
            docs.select(F.struct("*").alias("row"), *_hash_and_size_columns())
        )
        overflowing = (F.col("shard_bytes") > self.byte_limit) & (F.col("rows") > 1)
        paged = placed.filter(~overflowing).withColumn("page", F.lit(0).cast("long"))
        if not self.buckets.filter(overflowing).isEmpty():
            paged = paged.unionByName(self._fill_pages(placed.filter(overflowing)))
        own = [
            F.col("row")[name].alias(name) for name in docs.drop(*SHARD_COLUMNS).columns
        ]
        prefix = F.substring(F.bin("shard_id"), 2, HASH_BITS)
        return paged.withColumn("prefix", prefix).select(*own, *SHARD_COLUMNS)

    def write(self, docs: DataFrame, folder: str) -> None:
        """Store a Parquet file per page in a new `folder`/shards, and the directory beside it."""
        pages = repartition_shards(self.assign(docs))
        pages.write.partitionBy("shard_id", "page").parquet(f"{folder}/shards")
        self.buckets.write.parquet(f"{folder}/directory")

    def _locate(self, rows: DataFrame) -> DataFrame:
        """Look up each row's prefix of every depth in use; exactly one is in the directory."""
        count, depths = self.buckets.agg(F.count("*"), F.collect_set("depth")).first()
        prefixes = F.explode(
            F.array(*(_bucket(depth) for depth in sorted(depths) or [0]))
        )
        if count <= joins.MAX_BROADCAST_ROWS:
            return rows.withColumn("shard_id", prefixes).join(
                F.broadcast(self.buckets), "shard_id"
            )
        probes = rows.select("hash").distinct().withColumn("shard_id", prefixes)
        return joins.join_dimension(
            rows, probes.join(self.buckets, "shard_id"), "hash", how="left"
        )

    def _fill_pages(self, rows: DataFrame) -> DataFrame:
        stored = materialize(rows.withColumn("serial", F.monotonically_increasing_id()))
        numbered = with_running_total(
            stored, F.lit(1), "number", ["serial"], by=["shard_id"]
        )
        rows_per_page = F.greatest(
            F.floor(self.byte_limit / F.col("largest")), F.lit(1)
        )
        page = F.floor((F.col("number") - 1) / rows_per_page)
        return numbered.select(*rows.columns, page.alias("page"))


def build_directory(
    docs: DataFrame, max_bytes: int = MAX_SHARD_BYTES, min_shards: int = MIN_SHARDS
) -> ShardDirectory:
    """Split buckets until each holds at most the byte limit, or a single id.

    A row's size is that of its text in UTF-8, and 0 if that is null. The limit is `max_bytes`, or
    less if that is needed to give `min_shards` readers a shard each, but for their sake never less
    than the largest row. Buckets without rows are left out, so an empty corpus has none.
    """
    iterations = IterationCheckpointer()
    pending = iterations.advance(docs.select(*_hash_and_size_columns()))
    total, largest = pending.agg(F.sum("n_bytes"), F.max("n_bytes")).fillna(0).first()
    limit = min(max_bytes, max(math.ceil(total / min_shards), largest, 1))

    top = 0
    bottom = math.ceil(math.log2(max(total / limit, 1))) + _EXTRA_LEVELS
    leaves = []
    while True:
        buckets = materialize(_aggregate_buckets(pending, top, bottom, limit))
        splitting = buckets.filter("splits").select(
            F.col("shard_id").alias("parent"), "depth"
        )
        halves = buckets.join(
            splitting, F.shiftright("shard_id", 1) == F.col("parent"), "semi"
        )
        reached = halves.unionByName(buckets.filter(F.col("depth") == 0))
        leaves.append(reached.filter(~F.col("splits")).drop("splits"))
        deepest = splitting.filter(F.col("depth") == bottom)
        if deepest.isEmpty():
            return ShardDirectory(materialize(joins.union_all(leaves)), limit)
        unsettled = pending.join(deepest, _bucket(bottom) == F.col("parent"), "semi")
        pending = iterations.advance(unsettled)
        top = bottom
        bottom = min(bottom + _LEVELS_PER_LATER_PASS, HASH_BITS)


def repartition_shards(assigned: DataFrame) -> DataFrame:
    """Bring the rows of each page together in one partition, in order of id."""
    page = ["shard_id", "page"]
    return assigned.repartition(*page).sortWithinPartitions(*page, "doc_id")


def _hash_and_size_columns() -> list[Column]:
    """A row's `hash`, as the id of its bucket at full depth, and its `n_bytes`."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.col("doc_id").cast("long")), 64 - HASH_BITS
    )
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return [bits.bitwiseOR(1 << HASH_BITS).alias("hash"), size.alias("n_bytes")]


def _bucket(depth: int) -> Column:
    return F.shiftright("hash", HASH_BITS - depth)


def _aggregate_buckets(rows: DataFrame, top: int, bottom: int, limit: int) -> DataFrame:
    """Every bucket from depth `top` to `bottom` that has rows, and whether it `splits`."""
    finest = rows.groupBy(_bucket(bottom)).agg(
        F.sum("n_bytes").alias("shard_bytes"),
        F.count("*").alias("rows"),
        F.max("n_bytes").alias("largest"),
        F.min("hash").alias("hash"),
        F.max("hash").alias("last_hash"),
    )
    levels = [
        F.struct(_bucket(depth).alias("shard_id"), F.lit(depth).alias("depth"))
        for depth in range(top, bottom + 1)
    ]
    splits = (F.sum("shard_bytes") > limit) & (F.min("hash") < F.max("last_hash"))
    return (
        finest.select("*", F.inline(F.array(*levels)))
        .groupBy("shard_id", "depth")
        .agg(
            F.sum("shard_bytes").alias("shard_bytes"),
            F.sum("rows").alias("rows"),
            F.max("largest").alias("largest"),
            splits.alias("splits"),
        )
    )
