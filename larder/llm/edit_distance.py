"""Thresholded edit distance, implemented with Spark's built-in functions only."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The band of 2 * 30 + 1 diagonals, plus a carry bit, must fit into a long.
MAX_EDITS = 30
# The built-in levenshtein takes quadratic time, so try the narrow band first on longer texts.
_LONG_TEXT = 4096
# Up to this length, the built-in levenshtein is faster than the segment filter.
_SHORT_TEXT = 100


def within_edits(
    left: Column, right: Column, threshold: Column, min_threshold: int
) -> Column:
    """Check whether the edit distance between two texts is at most `threshold`.

    `threshold` must be at least `min_threshold`. The band for a larger threshold may not fit into
    one long, so it falls back to Spark's banded levenshtein.
    """
    band_edits = min(min_threshold, MAX_EDITS)
    within_band = banded_distance(left, right, band_edits) <= band_edits

    def check_levenshtein(pair: Column) -> Column:
        distance = F.call_function(
            "levenshtein", pair["left"], pair["right"], threshold
        )
        return _passes_segment_filter(pair["left"], pair["right"], threshold) & (
            distance >= 0
        )

    within_threshold = _let(_trim_common_affixes(left, right), check_levenshtein)
    use_band = (threshold == band_edits) | (F.length(left) > _LONG_TEXT)

    def is_match(words: Column) -> Column:
        # An edit at most turns one word into two, which rules out unrelated texts in linear time.
        removed, added = (
            F.size(F.array_except(words[side], words[1 - side])) for side in (0, 1)
        )
        return (
            F.when(removed + added > 3 * threshold, False)
            .when(_within_word_substitutions(words[0], words[1], threshold), True)
            .otherwise(
                (use_band & within_band) | ((threshold > band_edits) & within_threshold)
            )
        )

    length_ok = F.abs(F.length(left) - F.length(right)) <= threshold
    return F.when(
        length_ok, _let(F.array(_words(left), _words(right)), is_match)
    ).otherwise(False)


def banded_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the Levenshtein distance between two texts, capped at `max_edits` + 1.

    Implements Hyyrö's (2003) diagonal variant of Myers' bit-parallel algorithm. Deltas between
    adjacent cells on the diagonals reachable within `max_edits` are packed into a long, and each
    character of `right` updates all of them at once. The common prefix and suffix are skipped.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"max_edits must be from 0 to {MAX_EDITS}.")
    trimmed = _trim_common_affixes(left, right)
    chars = _let(
        trimmed, lambda pair: F.array(_chars(pair["left"]), _chars(pair["right"]))
    )
    distance = _let(
        chars, lambda pair: _compute_band_distance(pair[0], pair[1], max_edits)
    )
    return F.when(
        F.abs(F.length(left) - F.length(right)) <= max_edits, distance
    ).otherwise(max_edits + 1)


def _within_word_substitutions(
    left: Column, right: Column, threshold: Column
) -> Column:
    """Check whether replacing mismatched words by position takes at most `threshold` edits."""

    def word_cost(word: Column, other: Column) -> Column:
        return F.when(word == other, 0).otherwise(
            F.greatest(F.length(word), F.length(other))
        )

    edits = F.aggregate(
        F.zip_with(left, right, word_cost), _long(0), lambda acc, x: acc + x
    )
    return (F.size(left) == F.size(right)) & (edits <= threshold)


def _passes_segment_filter(left: Column, right: Column, threshold: Column) -> Column:
    """Return false if more than `threshold` segments of `left` have no nearby match in `right`.

    Each unmatched segment requires a separate edit. Larger thresholds widen the search window, so
    they use longer segments to avoid chance matches.
    """
    length = F.length(left)
    search_params = F.struct(
        F.encode(left, "UTF-32").alias("left"),
        F.encode(F.concat(F.repeat(F.lit(" "), threshold), right), "UTF-32").alias(
            "right"
        ),
        (4 * F.when(threshold < 40, 2).when(threshold < 400, 3).otherwise(4)).alias(
            "piece"
        ),
        # Edits must cover both the shift and the length difference, leaving `threshold` + 1 offsets.
        (4 * F.shiftright(threshold + F.length(right) - length + 1, 1)).alias("shift"),
        (4 * threshold).alias("play"),
    )

    def count_unmatched(args: Column) -> Column:
        def is_unmatched(pos: Column) -> Column:
            window = F.substring(
                args["right"], pos + args["shift"], args["play"] + args["piece"] - 3
            )
            return ~F.contains(
                window, F.substring(args["left"], pos, args["piece"] - 3)
            )

        # A segment starts at the last byte of its first character, as the others are mostly zero.
        return F.size(
            F.filter(F.sequence(F.lit(4), 4 * length, args["piece"]), is_unmatched)
        )

    return (length <= _SHORT_TEXT) | (_let(search_params, count_unmatched) <= threshold)


def _compute_band_distance(rows: Column, columns: Column, max_edits: int) -> Column:
    width = 2 * max_edits + 1
    band_mask = (1 << width) - 1
    above_first_row = (1 << max_edits) - 1
    length_diff = F.size(rows) - F.size(columns)

    def build_match_mask(char: Column, index: Column) -> Column:
        bits = [
            F.when(
                F.get(rows, index + bit - max_edits) == char, _long(1 << bit)
            ).otherwise(0)
            for bit in range(width)
        ]
        return reduce(Column.bitwiseOR, bits)

    def advance(state: Column, match_mask: Column) -> Column:
        # Hyyrö's notation: vp and vn mark vertical deltas of +1 and -1, hp marks horizontal deltas
        # of +1, and d0 marks diagonal deltas of 0.
        vp, vn = state["rises"], state["falls"]

        def next_state(d0: Column) -> Column:
            hp = vn.bitwiseOR(F.bitwise_not(d0.bitwiseOR(vp)))
            d0_shifted = F.shiftright(d0, 1)
            next_vp = d0.bitwiseAND(vp).bitwiseOR(
                F.bitwise_not(d0_shifted.bitwiseOR(hp))
            )
            edits = state["edits"] + 1 - F.getbit(d0, length_diff + max_edits)
            return _state(
                next_vp.bitwiseAND(band_mask), d0_shifted.bitwiseAND(hp), edits
            )

        carry_bits = (match_mask.bitwiseAND(vp) + vp).bitwiseXOR(vp)
        d0 = carry_bits.bitwiseOR(match_mask).bitwiseOR(vn).bitwiseAND(band_mask)
        return F.when(state["edits"] > max_edits, state).otherwise(_let(d0, next_state))

    initial = _state(
        _long(band_mask ^ above_first_row), _long(above_first_row), F.abs(length_diff)
    )
    return F.aggregate(F.transform(columns, build_match_mask), initial, advance)[
        "edits"
    ]


def _trim_common_affixes(left: Column, right: Column) -> Column:
    """Strip most of the common prefix and suffix from both texts.

    Compares bytes, because indexing by character requires a linear scan. A byte match may end
    mid-character, so the boundary character is retained.
    """
    texts = {"left": left, "right": right}
    encoded = [text.cast("binary") for text in texts.values()]
    min_len = F.least(*map(F.length, encoded))

    def common_length(
        limit: Column, affix: Callable[[Column, Column], Column]
    ) -> Column:
        def extend(size: Column, power: Column) -> Column:
            probe = size + F.call_function("shiftleft", F.lit(1), power)
            matches = (probe <= limit) & (
                affix(encoded[0], probe) == affix(encoded[1], probe)
            )
            return F.when(matches, probe).otherwise(size)

        return F.aggregate(
            F.sequence(F.length(F.bin(limit)) - 1, F.lit(0)), F.lit(0), extend
        )

    def trim(text: Column, prefix: Column, suffix: Column) -> Column:
        first, last = (
            F.length(F.substring(text.cast("binary"), 1, size).cast("string"))
            for size in (F.greatest(prefix, F.lit(1)), F.octet_length(text) - suffix)
        )
        return F.substring(text, first, last - first + 1)

    def trim_pair(prefix: Column) -> Column:
        return _let(
            common_length(
                min_len - prefix, lambda text, size: F.substring(text, -size, size)
            ),
            lambda suffix: F.struct(
                *(trim(t, prefix, suffix).alias(n) for n, t in texts.items())
            ),
        )

    return _let(
        common_length(min_len, lambda text, size: F.substring(text, 1, size)), trim_pair
    )


def _words(text: Column) -> Column:
    return F.split(text, " ")


def _chars(text: Column) -> Column:
    return F.array_remove(F.split(text, ""), "")


def _state(vp: Column, vn: Column, edits: Column) -> Column:
    return F.struct(vp.alias("rises"), vn.alias("falls"), edits.alias("edits"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), body)[0]


def _long(value: int) -> Column:
    return F.lit(value).cast("long")
