"""Skew handling: compare lines that share a hot key without materializing all their pairs.

A plain join would emit near duplicates and lines with a common passage once per pair and shared
key. Lines with such keys form a hot group (the `crowd` column) instead. Each group is partitioned
into bounded tiles, in which a line is compared with earlier lines until one matches. A pair is
compared in only one of its shared groups, and its texts only if their character histograms are
close enough.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.operators.joins import broadcast_if_small, join_dimension, hint_merge_join
from larder.workspace import materialize, shuffle_partition_count

# A key is hot if it occurs at least this often at a similar position in a 1-in-N sample of lines.
SAMPLE_ONE_IN, MIN_SIGHTINGS = 16, 3
BLOCK_LINES = 64
# Each pass over tiles shuffles this fraction of the total text size, or this minimum if larger.
PASS_SHARE, MIN_CHARS_PER_PASS = 0.7, 100_000_000

_CHARACTER_BINS = 32
# Per-row overhead in a tile, excluding the text.
_ROW_CHARS = 250


def find_hot_keys(postings: DataFrame) -> DataFrame:
    """Find each `key` shared by many lines with similar `length` and `offset`, and its `crowd`.

    The group id is the id of a line containing the key, so keys from one passage form few groups.
    Sampling only affects how two lines are compared, never whether they are.
    """
    buckets = F.floor(F.col("offset") / F.col("length") * 16), F.floor(
        F.log("length") * 8
    )
    sample_counts = (
        postings.filter(F.pmod(F.xxhash64("id"), SAMPLE_ONE_IN) == 0)
        .groupBy("key", *buckets)
        .agg(F.count("*").alias("count"), F.min("id").alias("id"))
    )
    by_hot_key = sample_counts.filter(F.col("count") >= MIN_SIGHTINGS).groupBy("key")
    return broadcast_if_small(materialize(by_hot_key.agg(F.min("id").alias("crowd"))))


def get_hot_group_lines(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the `texts` in any hot group of `members` with multiple lines, at least one `open`.

    Adds a `crowds` column listing each line's groups, with the number of blocks that the group's
    open lines (`asking`) and all of its lines (`offered`) are partitioned into.
    """
    members = materialize(members.select("id", "crowd").distinct())
    member_ids = broadcast_if_small(members.select("id"))
    texts = materialize(join_dimension(texts, member_ids, "id", how="left_semi"))
    members = join_dimension(members, hint_merge_join(texts.select("id", "open")), "id")
    group_sizes = members.groupBy("crowd").agg(
        F.count_if("open").alias("asking"), F.count("*").alias("offered")
    )
    group_sizes = broadcast_if_small(
        materialize(group_sizes.filter("asking > 0 AND offered > 1"))
    )
    block_counts = [
        F.ceil(F.col(side) / BLOCK_LINES).alias(side) for side in ("asking", "offered")
    ]
    groups_per_line = (
        join_dimension(members, group_sizes, "crowd")
        .groupBy("id")
        .agg(F.collect_list(F.struct("crowd", *block_counts)).alias("crowds"))
    )
    return materialize(texts.join(hint_merge_join(groups_per_line), "id"))


def exclude_hot_group_pairs(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """Drop (`id`, `earlier`) pairs that share a group in `lines`, from `get_hot_group_lines`."""
    for side in ("id", "earlier"):
        groups_per_line = lines.select("id", "crowds.crowd").toDF(
            side, f"{side}_crowds"
        )
        pairs = join_dimension(
            pairs, hint_merge_join(groups_per_line), side, how="left"
        )
    shares_group = F.arrays_overlap("id_crowds", "earlier_crowds").eqNullSafe(True)
    return pairs.filter(~shares_group).select("id", "earlier")


def find_similar_in_hot_groups(
    lines: DataFrame, max_edits: Column, is_similar: Column, total_chars: int
) -> list[DataFrame]:
    """Return, per pass, the `id` of each open line with a similar earlier line in its hot groups.

    `lines` is the output of `get_hot_group_lines`. `is_similar` and `max_edits` may reference
    `line`, `length`, `earlier_line` and `earlier_length`.
    """
    spark = lines.sparkSession
    columns = ("tile", "line", "length", "first", "counts", "crowds")
    with_counts = materialize(
        lines.join(hint_merge_join(_character_counts(lines)), "id")
    )
    members = with_counts.select("*", F.inline("crowds")).withColumn(
        "crowds", F.col("crowds.crowd")
    )
    queries = _replicate_to_tiles(members.filter("open"), "asking", "offered")
    candidates = _replicate_to_tiles(members, "offered", "asking")
    tile_chars = (
        queries.union(candidates).agg(F.sum(F.col("length") + _ROW_CHARS)).first()[0]
        or 0
    )
    num_passes = math.ceil(
        tile_chars / max(MIN_CHARS_PER_PASS, PASS_SHARE * total_chars)
    )

    length_diff = F.abs(F.col("length") - F.col("earlier_length"))
    bin_diffs = (
        f"abs(counts[{n}] - earlier_counts[{n}])" for n in range(_CHARACTER_BINS)
    )
    conditions = [
        F.col("tile") == F.col("earlier_tile"),
        length_diff <= max_edits,
        F.col("earlier_first") < F.col("first"),
        # Lower bound: each edit removes at most one of the longer line's surplus characters.
        F.expr(" + ".join(bin_diffs)) + length_diff <= 2 * max_edits,
        F.array_min(F.array_intersect("crowds", "earlier_crowds")) == F.col("crowd"),
        is_similar,
    ]

    def run_pass(pass_index: int) -> DataFrame:
        in_pass = F.pmod("tile", num_passes) == pass_index
        later, earlier = (
            side.filter(in_pass).repartition(shuffle_partition_count(spark), "tile")
            for side in (queries, candidates)
        )
        earlier = earlier.select(
            *(F.col(name).alias(f"earlier_{name}") for name in columns)
        )
        return materialize(
            later.join(hint_merge_join(earlier), conditions, "semi").select("id")
        )

    return [run_pass(pass_index) for pass_index in range(num_passes)]


def _character_counts(texts: DataFrame) -> DataFrame:
    """Compute a character histogram (`counts`) per `id`, by code point modulo the bin count."""
    chars = texts.select("id", F.explode_outer(F.split("line", "")).alias("char"))
    binned = chars.select("id", F.pmod(F.ascii("char"), _CHARACTER_BINS).alias("bin"))
    count_exprs = (f"int(count_if(bin = {n}))" for n in range(_CHARACTER_BINS))
    return binned.groupBy("id").agg(
        F.expr(f"array({', '.join(count_exprs)})").alias("counts")
    )


def _replicate_to_tiles(members: DataFrame, side: str, other_side: str) -> DataFrame:
    """Hash each row to a block of `side` and replicate it to one `tile` per `other_side` block."""
    return (
        members.withColumn(side, F.pmod(F.hash("id"), side))
        .withColumn(
            other_side, F.explode_outer(F.sequence(F.lit(0), F.col(other_side) - 1))
        )
        .withColumn("tile", F.xxhash64("crowd", "asking", "offered"))
    )
