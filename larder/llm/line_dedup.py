"""Line-level deduplication: remove exact and near duplicates of earlier lines in the corpus.

Implements a partition-based edit similarity join (Li et al., 2011) whose edit distance threshold
scales with line length. A line allowed k edits is split into k + 1 segments, so any similar line
contains at least one of them unchanged at a nearby offset. Segment width is fixed per length class,
so the number of keys is linear in line length. Candidates are verified with a banded edit distance.
There are no false negatives, and only built-in Spark functions are used.

Most lines have enough word-aligned segments, which only need to be probed at word boundaries. The
remaining lines, such as those without spaces, are split at fixed offsets, which generates more
than twice as many keys.

Exact duplicates are identified by a 64-bit hash. Candidate generation also runs on hashes, and text
is fetched only for lines in a candidate pair. The join keys are several times the size of the text,
so they are joined in multiple passes, each over a range of lengths or segment indices. Hot keys are
excluded from matching in the join; their lines are compared in groups by the `crowds` module.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm import crowds
from larder.llm.corpus import ROW_KEY, join_decisions, row_key
from larder.llm.edit_distance import within_edits
from larder.operators.joins import (
    broadcast_if_small,
    join_dimension,
    hint_merge_join,
    union_all,
)
from larder.workspace import (
    run_concurrently,
    held_in_storage,
    materialize,
    releasing_shuffles,
    scratch_folder,
    shuffle_partition_count,
)

# If a line has more repeated keys than this, its keys are deduplicated and match at any offset.
# Passes over at most this many segments generate too few keys to need deduplication.
MAX_REPEATED_KEYS = 16
# Each search keeps only one pass's keys on disk at a time and rescans the lines for every pass.
MAX_PASSES, MIN_SEGMENTS_PER_PASS = 14, 500_000
# A word-aligned pass covers this fraction of all characters or this minimum, whichever is larger.
WORD_PASS_SHARE = 0.2
MIN_CHARS_PER_WORD_PASS = 20_000_000

_LINE_KEY = (*ROW_KEY, "line_no")
_MAX_LINE_LENGTH = 2**31 - 1
_MAX_STRIDE = 3
# Shorter keys produce too many false positives to justify a larger stride.
_SELECTIVE_CHARS = 15
# A word segment is a space followed by this many characters.
_WORD_SEGMENT_CHARS = 13
_WORD_SEGMENT = f"(?s) (.{{{_WORD_SEGMENT_CHARS}}})"
_WIDE_LEAD_BYTES = (b"\xf0", b"\xf1", b"\xf2", b"\xf3", b"\xf4")
_ROW_GROUP_BYTES = 1 << 20
# Join on the upper 40 bits of each key to save disk space. A collision only adds a candidate.
_JOINED_BITS = -1 << 24


@dataclass(frozen=True)
class Similarity:
    """Edit distance thresholds for near-duplicate lines.

    Two lines may differ by one edit per `chars_per_edit` characters of the longer line, or by
    `base_edits` if that is larger. Both must have at least `min_length` characters.
    """

    base_edits: int = 2
    min_length: int = 20
    chars_per_edit: int = 20

    def __post_init__(self) -> None:
        if self.min_length <= self.base_edits or self.chars_per_edit < 3:
            raise ValueError(
                "min_length must exceed base_edits, and chars_per_edit must exceed 2."
            )

    def budget(self, length: Column) -> Column:
        """Return the maximum edit distance for a pair whose longer line has this length."""
        return F.greatest(
            F.lit(self.base_edits), (length / self.chars_per_edit).cast("int")
        )

    def reach(self, length: Column) -> Column:
        """Return the maximum edit distance allowed between a line of this length and any other."""
        return F.greatest(
            F.lit(self.base_edits), (length / (self.chars_per_edit - 1)).cast("int")
        )

    def width(self, length_class: Column) -> Column:
        """Return the segment width, in characters, that lines in this length class probe for."""
        bounds = map(
            _max_length_in_class, range((_MAX_LINE_LENGTH**2).bit_length() + 2)
        )
        widths = [
            self._segment_width(
                max(prev_max + 1, self.min_length), max(class_max, self.min_length)
            )
            for prev_max, class_max in pairwise(bounds)
        ]
        return F.element_at(F.expr(f"array{tuple(widths)}"), length_class)

    def _segment_width(self, low: int, high: int) -> int:
        """Return a width that gives all lines near this length range more than `reach` segments."""

        def max_edits(length: int) -> int:
            return max(self.base_edits, length // (self.chars_per_edit - 1))

        shortest = max(self.min_length, low - max_edits(low))
        # Each step up in max edits leaves wider segments than the last, so only the first matters.
        longest = min(
            high + max_edits(high),
            shortest + (self.base_edits + 1) * self.chars_per_edit,
        )
        return min(
            length // (max_edits(length) + 1) for length in range(shortest, longest + 1)
        )


class _WordPass(NamedTuple):
    """One word-aligned join pass: the keys in the length `classes` where `key % parts == part`."""

    classes: range
    part: int = 0
    parts: int = 1


def split_lines(docs: DataFrame) -> DataFrame:
    """Explode into non-blank lines: row key, zero-based `line_no`, trimmed `line` and `line_id`."""
    trimmed = F.transform(
        F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    return (
        docs.select(*row_key(), trimmed.alias("lines"))
        .select(*ROW_KEY, F.posexplode_outer("lines").alias("line_no", "line"))
        .filter(F.col("line") != "")
        .withColumn("line_id", F.xxhash64("line"))
    )


def repeated_lines(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Return the row key, `line_no` and an `exact` match flag for each duplicate line.

    A line is a duplicate if an identical or similar line precedes it by `doc_id` and line number,
    even if that line is itself a duplicate. Leading and trailing spaces, tabs and carriage returns
    are ignored, and blank lines are always kept. Null ids sort first, texts that share an id are
    ordered by hash, and duplicate rows count as one document.
    """
    lines = split_lines(docs)
    with releasing_shuffles(docs.sparkSession):
        unique_lines = _materialize_by_length(_distinct_lines(lines, similarity))
        near_duplicate_ids = _find_near_duplicate_ids(unique_lines, similarity)
        duplicates = materialize(
            unique_lines.select("line_id", "id", "first", "count")
            .join(near_duplicate_ids.withColumn("echo", F.lit(True)), "id", "left")
            .filter(F.col("echo") | (F.col("count") > 1))
        )
    return (
        join_dimension(
            lines.select(*_LINE_KEY, "line_id"),
            broadcast_if_small(duplicates),
            "line_id",
        )
        .withColumn("exact", F.struct(*_LINE_KEY) != F.col("first"))
        .filter(F.col("exact") | F.col("echo"))
        .select(*_LINE_KEY, "exact")
        .distinct()
    )


def drop_repeated_lines(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Remove the lines found by `repeated_lines` from `text`, keeping every row of `docs`.

    Adds the counts `exact_lines_removed` and `similar_lines_removed`, overwriting existing columns
    with those names. Null text stays null, and text with all its lines removed becomes empty.
    """
    removals = repeated_lines(docs, similarity).groupBy(*ROW_KEY)
    with releasing_shuffles(docs.sparkSession):
        removals = materialize(
            removals.agg(
                F.collect_list("line_no").alias("gone"),
                F.count_if("exact").alias("exact"),
            )
        )
    removed_line_nos = F.col("decisions.gone")
    exact_count = F.col("decisions.exact")

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_line_nos
        )
        return F.array_join(
            F.transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    deduped_text = F.transform(F.array(F.split("docs.text", "\n")), rebuild_text)[0]
    updates = {
        "text": F.when(removed_line_nos.isNull(), F.col("docs.text")).otherwise(
            deduped_text
        ),
        "exact_lines_removed": F.coalesce(exact_count, F.lit(0)),
        "similar_lines_removed": F.coalesce(
            F.array_size(removed_line_nos) - exact_count, F.lit(0)
        ),
    }
    row = F.struct("docs.*")
    for name, value in updates.items():
        row = row.withField(name, value)
    joined = join_decisions(docs, hint_merge_join(removals), "left")
    return joined.select(row.alias("row")).select("row.*")


def _distinct_lines(lines: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per `line_id` with its `line`, `length`, `count` and `first` occurrence.

    Also adds the columns used by the similarity join: the number of `word_segments`, prefix and
    suffix hashes (`ends`), a flag for four-byte UTF-8 characters (`wide`), and a surrogate `id`
    that takes less shuffle space than the hash.
    """
    unique_lines = lines.groupBy(F.length("line").alias("length"), "line_id").agg(
        F.min(F.struct(*_LINE_KEY)).alias("first"),
        F.count("*").alias("count"),
        F.first("line").alias("line"),
    )

    def count_usable_segments(segments: Column) -> Column:
        duplicate_count = F.size(segments) - F.size(F.array_distinct(segments))
        # Repeated segments cause a many-to-many join explosion, so report 0 if there are too many.
        return F.when(duplicate_count <= MAX_REPEATED_KEYS, F.size(segments)).otherwise(
            0
        )

    segments = F.regexp_extract_all(_padded_line(), F.lit(_WORD_SEGMENT))
    affix_len = similarity.min_length
    affixes = [
        F.substring("line", start, affix_len)
        for start in (1, F.col("length") - affix_len + 1)
    ]
    lead_byte_checks = [
        F.contains(F.col("line").cast("binary"), F.lit(byte))
        for byte in _WIDE_LEAD_BYTES
    ]
    return unique_lines.withColumns(
        {
            "id": F.monotonically_increasing_id(),
            "ends": F.array(*map(F.xxhash64, affixes)),
            "word_segments": F.transform(F.array(segments), count_usable_segments)[0],
            "wide": (F.octet_length("line") >= F.col("length") + 3)
            & F.greatest(*lead_byte_checks),
        }
    )


def _materialize_by_length(lines: DataFrame) -> DataFrame:
    """Materialize as small Parquet row groups sorted by length, so each pass can prune by length."""
    path = f"{scratch_folder(lines.sparkSession).path}/rows"
    writer = lines.sortWithinPartitions("length").write.option("compression", "zstd")
    options = {
        "parquet.block.size": _ROW_GROUP_BYTES,
        "parquet.compression.codec.zstd.level": 1,
    }
    writer.options(**options).parquet(path)
    return lines.sparkSession.read.schema(lines.schema).parquet(path)


def _find_near_duplicate_ids(
    unique_lines: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the `id` of each line that is a near duplicate of an earlier line.

    Verifying a few likely pairs first resolves most of a near-duplicate cluster without enumerating
    all its pairs. Unresolved lines with more word segments than their `reach` then use those
    segments to find all similar lines, earlier or later. The other unresolved lines are matched at
    fixed offsets against all lines not indexed by word. Pairs that share a hot key are compared
    within that key's group, and all other pairs are joined on all their keys.
    """
    texts = unique_lines.filter(F.col("length") >= similarity.min_length)
    max_edits = similarity.budget(F.greatest("length", "earlier_length"))
    is_similar = within_edits(
        F.col("line"), F.col("earlier_line"), max_edits, similarity.base_edits
    )

    def run_parallel(*tasks: Callable[[], Any]) -> list:
        return run_concurrently(texts.sparkSession, tasks)

    resolved_ids, hot_keys, word_passes, total_chars = run_parallel(
        lambda: _verify_pairs(_find_likely_pairs(texts), texts, is_similar),
        lambda: crowds.find_hot_keys(_word_keys(texts)),
        lambda: _plan_word_passes(texts),
        lambda: texts.agg(F.sum("length")).first()[0],
    )
    resolved_flags = broadcast_if_small(resolved_ids.withColumn("settled", F.lit(True)))
    flagged = join_dimension(texts, resolved_flags, "id", how="left").withColumn(
        "open", F.isnull("settled")
    )
    use_word_index = F.col("open") & (
        F.col("word_segments") > similarity.reach(F.col("length"))
    )
    indexed = flagged.filter(use_word_index)
    unindexed = flagged.filter(~use_word_index)

    def match_word_segments() -> list[DataFrame]:
        return [
            materialize(_find_segment_matches(indexed, texts, hot_keys, similarity, p))
            for p in word_passes
        ]

    def match_fixed_segments() -> list[DataFrame]:
        with held_in_storage(
            unindexed.select("id", "line", "length", "open"), unindexed.sparkSession
        ) as cached:
            return [
                materialize(
                    _possible_pairs(cached.filter("open"), cached, similarity, segments)
                )
                for segments in _plan_segment_passes(cached, texts, similarity)
            ]

    word_matches, fixed_matches = run_parallel(
        match_word_segments, match_fixed_segments
    )
    is_pair = F.isnull("crowd")
    pairs = union_all(fixed_matches).filter(is_pair).select("id", "earlier")
    if word_matches:
        pairs = pairs.union(
            _mutual_pairs(union_all(word_matches).filter(is_pair), unindexed)
        )
    pairs = join_dimension(pairs, resolved_flags, "id", how="left_anti")
    hot_group_members = union_all(
        df.filter(~is_pair).select("id", "crowd") for df in word_matches + fixed_matches
    )
    if hot_group_members.isEmpty():
        return resolved_ids.union(_verify_pairs(pairs, texts, is_similar))

    hot_group_lines = crowds.get_hot_group_lines(
        hot_group_members, flagged.select("id", "line", "length", "first", "open")
    )
    ids_from_groups, ids_from_pairs = run_parallel(
        lambda: crowds.find_similar_in_hot_groups(
            hot_group_lines, max_edits, is_similar, total_chars
        ),
        lambda: _verify_pairs(
            crowds.exclude_hot_group_pairs(pairs, hot_group_lines), texts, is_similar
        ),
    )
    return union_all([resolved_ids, ids_from_pairs, *ids_from_groups]).distinct()


def _length_class(length: Column) -> Column:
    """Return a one-based length bucket that increments each time the squared length doubles."""
    return F.length(F.bin(length.cast("long") * length))


def _max_length_in_class(length_class: int) -> int:
    return math.isqrt(2**length_class - 1)


def _padded_line() -> Column:
    """Prepend a space to the line so that its first word is delimited like the others."""
    return F.concat(F.lit(" "), "line")


def _find_likely_pairs(texts: DataFrame) -> DataFrame:
    """Pair each `id` with the first `earlier` lines of similar length sharing a prefix or suffix."""
    length_buckets = F.col("length"), -_length_class(F.col("length"))
    blocking_keys = [
        F.xxhash64(F.col("ends")[end], bucket)
        for end in (0, 1)
        for bucket in length_buckets
    ]
    keyed = texts.withColumn("key", F.explode(F.array(*blocking_keys)))
    shared_keys = materialize(
        keyed.groupBy("key").count().filter("count > 1").select("key")
    )
    candidates = join_dimension(
        keyed, broadcast_if_small(shared_keys), "key", how="left_semi"
    )
    candidates = materialize(candidates.select("key", "id", "first"))
    earliest_per_key = candidates.groupBy("key").agg(
        F.min_by("id", "first").alias("earlier")
    )
    return join_dimension(candidates, hint_merge_join(earliest_per_key), "key").filter(
        "earlier != id"
    )


def _plan_word_passes(texts: DataFrame) -> list[_WordPass]:
    """Merge or split length classes into passes that stay within the per-pass character limit."""
    chars_by_class = sorted(
        texts.groupBy(_length_class(F.col("length"))).sum("length").collect()
    )
    max_chars = max(
        MIN_CHARS_PER_WORD_PASS,
        WORD_PASS_SHARE * sum(size for _, size in chars_by_class),
    )
    passes, remaining_capacity = [], 0
    for length_class, size in chars_by_class:
        if size <= remaining_capacity:
            passes[-1] = _WordPass(range(passes[-1].classes.start, length_class + 1))
        else:
            num_parts, remaining_capacity = math.ceil(size / max_chars), max_chars
            passes += [
                _WordPass(range(length_class, length_class + 1), part, num_parts)
                for part in range(num_parts)
            ]
        remaining_capacity -= size
    return passes


def _word_keys(texts: DataFrame) -> DataFrame:
    """Generate a segment key at the start of each word."""
    bucketed = texts.withColumn("class", _length_class(F.col("length")))
    return _extract_segment_keys(bucketed, _padded_line(), " ")


def _find_segment_matches(
    indexed: DataFrame,
    texts: DataFrame,
    hot_keys: DataFrame,
    similarity: Similarity,
    keys: _WordPass,
) -> DataFrame:
    """Pair each `indexed` line (`owner`) with every line (`id`) containing enough of its segments.

    Word segments do not overlap, so each edit changes at most one, and a similar line contains all
    the others at nearby offsets. Hot-key rows have `crowd` set and a null `owner`; see `_meetings`.
    """
    length = F.col("length")
    shortest = _max_length_in_class(keys.classes[0] - 1) + 1
    longest = _max_length_in_class(keys.classes[-1])
    probes = _word_keys(texts.filter(length.between(shortest, longest)))

    lower_margin, upper_margin = (
        similarity.reach(F.lit(bound)) for bound in (shortest, longest)
    )
    bounds = length - similarity.budget(length), length + similarity.reach(length)
    bucketed = (
        indexed.filter(length.between(shortest - lower_margin, longest + upper_margin))
        .withColumn("class", F.explode_outer(F.sequence(*map(_length_class, bounds))))
        .filter(F.col("class").between(keys.classes[0], keys.classes[-1]))
    )
    # Lines never contain a newline, so it can safely replace the space that starts a segment.
    marked_line = F.regexp_replace(_padded_line(), _WORD_SEGMENT, "\n$1")
    entries = _extract_segment_keys(bucketed, marked_line, "\n", "word_segments")
    if keys.parts > 1:
        in_partition = F.pmod("key", keys.parts) == keys.part
        probes = probes.filter(in_partition)
        entries = entries.filter(in_partition)

    # If a class is split across passes, at least one pass sees a proportional share of the matches.
    has_enough_matches = F.count("*") * keys.parts >= F.max(
        F.col("word_segments") - F.col("budget")
    )
    return (
        _meetings(probes, entries, hot_keys, similarity)
        .groupBy("id", F.col("earlier").alias("owner"), "crowd")
        .agg(has_enough_matches.alias("enough"))
        .filter("enough OR crowd IS NOT NULL")
        .drop("enough")
    )


def _mutual_pairs(matches: DataFrame, unindexed: DataFrame) -> DataFrame:
    """Keep the `_find_segment_matches` pairs that are reciprocal or include an unindexed line.

    Each pair is returned in both directions, as `id` and `earlier`.
    """
    unindexed_flags = broadcast_if_small(
        unindexed.select("id", F.lit(True).alias("silent"))
    )
    is_candidate = (F.min("owner") < F.max("owner")) | F.max("silent")
    pairs = (
        join_dimension(matches, unindexed_flags, "id", how="left")
        .groupBy(
            F.least("id", "owner").alias("a"), F.greatest("id", "owner").alias("b")
        )
        .agg(is_candidate.alias("agreed"))
        .filter("agreed")
    )
    return pairs.select(F.stack(F.lit(2), "a", "b", "b", "a").alias("id", "earlier"))


def _extract_segment_keys(
    lines: DataFrame, text: Column, marker: str, *columns: str
) -> DataFrame:
    """Return the segment `key`, `offset`, `id`, `length` and `columns` per `marker` in `text`."""
    offset = F.col("offset")
    max_offset = F.col("length") - _WORD_SEGMENT_CHARS
    # UTF-16 encodes much faster than UTF-32. Map non-BMP characters to "?" to avoid surrogate pairs.
    bmp_text = F.when(
        F.col("wide"), F.regexp_replace(text, r"[^\x00-\uFFFF]", "?")
    ).otherwise(text)
    segment = F.substring("chars", 2 * offset + 3, 2 * _WORD_SEGMENT_CHARS)
    return (
        lines.filter(max_offset >= 0)
        .withColumn("chars", F.encode(bmp_text, "UTF-16BE"))
        .withColumn("offset", F.explode_outer(F.sequence(F.lit(0), max_offset)))
        .filter(
            F.substring("chars", 2 * offset + 1, 2) == F.lit(marker.encode("utf-16-be"))
        )
        .select(
            F.xxhash64("class", segment).alias("key"),
            "offset",
            "id",
            "length",
            *columns,
        )
    )


def _meetings(
    probes: DataFrame, entries: DataFrame, crowded: DataFrame, similarity: Similarity
) -> DataFrame:
    """Join probes (`id`) to index entries (`earlier`) on key, where offsets fit the edit `budget`.

    Hot keys, listed in `crowded`, are salted and never match. They pass through the outer join once
    per `id` that contains them, with `crowd` set and a null `earlier`, which avoids generating all
    keys a second time.
    """

    def salt_hot_keys(postings: DataFrame) -> DataFrame:
        salted_key = F.when(F.isnotnull("crowd"), F.xxhash64("key", "id", "offset"))
        join_key = F.coalesce(salted_key, "key").bitwiseAND(_JOINED_BITS)
        return join_dimension(postings, crowded, "key", how="left").withColumn(
            "key", join_key
        )

    renames = {name: f"earlier_{name}" for name in ("key", "length", "offset", "crowd")}
    entries = salt_hot_keys(entries).withColumnsRenamed({"id": "earlier", **renames})
    hot_group = F.coalesce("crowd", "earlier_crowd")
    length_diff = F.col("length") - F.col("earlier_length")
    shift = F.coalesce(F.col("offset") - F.col("earlier_offset"), F.lit(0))
    max_edits = similarity.budget(F.greatest("length", "earlier_length"))
    # Edits before a segment must account for its shift, and edits after it for the remaining
    # length difference.
    within_threshold = F.abs(shift) + F.abs(length_diff - shift) <= max_edits
    ids_differ = F.col("earlier") != F.col("id")
    join_condition = [
        F.col("key") == F.col("earlier_key"),
        ids_differ,
        within_threshold,
        hot_group.isNull(),
    ]
    joined = salt_hot_keys(probes).join(
        hint_merge_join(entries), join_condition, "full"
    )
    return joined.filter(ids_differ | hot_group.isNotNull()).withColumns(
        {
            "id": F.coalesce("id", "earlier"),
            "earlier": F.when(ids_differ, F.col("earlier")),
            "crowd": hot_group,
            "budget": max_edits,
        }
    )


def _plan_segment_passes(
    search_lines: DataFrame, texts: DataFrame, similarity: Similarity
) -> list[range]:
    """Split segment indices into ranges with roughly equal segment counts in `search_lines`.

    Pass size is based on all of `texts`, since they determine the overall disk requirement.
    """
    segments_per_line = similarity.reach(F.col("length")) + 1
    histogram = search_lines.groupBy(segments_per_line).count().collect()
    target_pass_size = math.ceil(
        (texts.agg(F.sum(segments_per_line)).first()[0] or 0) / MAX_PASSES
    )
    max_segments = max((num_segments for num_segments, _ in histogram), default=1)

    def count_segments_before(index: int) -> int:
        return sum(
            min(index, num_segments) * num_lines
            for num_segments, num_lines in histogram
        )

    total = count_segments_before(max_segments)
    num_passes = math.ceil(total / max(MIN_SEGMENTS_PER_PASS, target_pass_size))
    splits = {
        bisect_left(
            range(max_segments), total * n / num_passes, key=count_segments_before
        )
        for n in range(1, num_passes)
    }
    return [range(*bounds) for bounds in pairwise(sorted({0, *splits, max_segments}))]


def _possible_pairs(
    wanted: DataFrame, texts: DataFrame, similarity: Similarity, segments: range
) -> DataFrame:
    """Pair each `id` in `wanted` with any line (`earlier`) that it matches on one of `segments`.

    In a similar pair, some unchanged segment with zero-based index i is preceded by at most i edits,
    so it only needs to be probed within i characters of its offset. Lines probe only at every
    `stride`-th offset. To compensate, each segment is indexed as `stride` overlapping substrings,
    one of which aligns with a probe for any shift. Rows with `crowd` set are hot group members
    rather than pairs; see `_meetings`.
    """
    length = F.col("length")
    width = F.col("width")
    stride = F.col("stride")
    max_edits = similarity.reach(length)
    last_segment = segments.stop - 1

    def explode_length_classes(
        lines: DataFrame, shortest: Column, longest: Column
    ) -> DataFrame:
        classes = F.sequence(_length_class(shortest), _length_class(longest))
        max_stride = F.least(
            width - _SELECTIVE_CHARS + 1, F.lit(min(_MAX_STRIDE, segments.stop))
        )
        return (
            lines.withColumn("class", F.explode_outer(classes))
            .withColumn("width", similarity.width(F.col("class")))
            .withColumn("stride", F.greatest(F.lit(1), max_stride))
        )

    max_offset = F.least(length - width, (width + 1).cast("long") * last_segment)
    probes = _postings(
        explode_length_classes(wanted, length, length),
        (F.ceil((width - 1) * segments.start / stride), F.ceil(max_offset / stride)),
        lambda index: index * stride,
        segments,
    )
    indexed = texts.filter(max_edits >= segments.start)
    entries = _postings(
        explode_length_classes(
            indexed, length - similarity.budget(length), length + max_edits
        ),
        (
            stride * segments.start,
            stride * (F.least(max_edits, F.lit(last_segment)) + 1) - 1,
        ),
        lambda index: (index / stride).cast("int") * width + index % stride,
        segments,
    )
    matches = _meetings(probes, entries, crowds.find_hot_keys(entries), similarity)
    return matches.select("id", "earlier", "crowd").distinct()


def _postings(
    texts: DataFrame,
    index_range: tuple[Column, Column],
    offset: Callable[[Column], Column],
    segments: range,
) -> DataFrame:
    """Return `key`, `id`, `length` and `offset` per substring in the inclusive `index_range`."""
    first, last, start, size = map(F.col, ("first", "last", "start", "size"))
    slices = (
        texts.withColumns(
            {"first": index_range[0].cast("int"), "last": index_range[1].cast("int")}
        )
        .filter(first <= last)
        .withColumns(
            {"start": offset(first), "size": F.col("width") - F.col("stride") + 1}
        )
        .withColumn(
            "stretch", F.substring("line", start + 1, offset(last) - start + size)
        )
    )
    indices = F.sequence(first, last)
    index = F.col("number")
    if len(segments) <= MAX_REPEATED_KEYS:
        key = F.xxhash64(
            "class", F.substring("stretch", offset(index) - start + 1, size)
        )
        return slices.withColumn("number", F.explode_outer(indices)).select(
            key.alias("key"), "id", "length", offset(index).alias("offset")
        )

    def build_keys(encoded: Column) -> Column:
        def hash_substring(index: Column) -> Column:
            substring = F.substring(encoded, 4 * (offset(index) - start) + 1, 4 * size)
            return F.xxhash64("class", substring)

        return F.transform(indices, hash_substring)

    duplicate_count = F.size("keys") - F.size(F.array_distinct("keys"))
    # UTF-32 is fixed-width, so a substring can be located without scanning the text before it.
    # Pass the bytes as a lambda argument, since a binary column would be copied for each substring.
    keyed = slices.withColumn(
        "keys", F.transform(F.array(F.encode("stretch", "UTF-32")), build_keys)[0]
    ).withColumn("placed", duplicate_count <= MAX_REPEATED_KEYS)
    output_keys = F.when(F.col("placed"), F.col("keys")).otherwise(
        F.array_distinct("keys")
    )
    return keyed.select(
        "*", F.posexplode_outer(output_keys).alias("number", "key")
    ).select(
        "key",
        "id",
        "length",
        F.when(F.col("placed"), offset(first + index)).alias("offset"),
    )


def _verify_pairs(pairs: DataFrame, texts: DataFrame, is_similar: Column) -> DataFrame:
    """Return each `id` with at least one `earlier` candidate that precedes it and is similar."""
    spark = texts.sparkSession
    pairs = materialize(pairs.select("id", "earlier").distinct())
    ids = materialize(
        pairs.select(F.explode(F.array("id", "earlier")).alias("id")).distinct()
    )
    texts = texts.select("id", "line", "length", "first")
    with held_in_storage(
        join_dimension(texts, broadcast_if_small(ids), "id", how="left_semi"), spark
    ) as paired_lines:
        earlier = paired_lines.toDF(
            "earlier", "earlier_line", "earlier_length", "earlier_first"
        )
        candidates = join_dimension(
            pairs.toDF("later", "earlier"), hint_merge_join(earlier), "earlier"
        )
        candidates = hint_merge_join(
            candidates.repartition(shuffle_partition_count(spark), "later")
        )
        join_condition = [
            F.col("id") == F.col("later"),
            F.col("earlier_first") < F.col("first"),
            is_similar,
        ]
        later = paired_lines.repartition(shuffle_partition_count(spark), "id")
        return materialize(later.join(candidates, join_condition, "semi").select("id"))
