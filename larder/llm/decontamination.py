"""Detect benchmark contamination in documents using approximate string matching.

An item that allows k edits is split into k + 1 pieces, so any match contains at least one piece
unchanged. An Aho-Corasick automaton finds all pieces in a single pass over a text. Each hit is
verified with Myers' bit-parallel edit distance, first on the adjacent pieces and then on
progressively larger parts of the item (Navarro and Baeza-Yates, 1999), so false positives are
rejected cheaply. There are no false negatives.

Items are broadcast in size-bounded blocks, so documents are scanned and never shuffled.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import map_texts, sanitize_text
from larder.llm.corpus import ROW_KEY, join_decisions, row_key
from larder.operators.joins import broadcast_if_small, union_all
from larder.workspace import materialize

CHARS_PER_EDIT = 10
MIN_PASSAGE_CHARS = 30
MIN_PHRASE_WORDS = 3
BLOCK_CHARS = 1_000_000

_LEAK = pa.struct({"item_id": pa.int64(), "distance": pa.int32(), "end": pa.int32()})
_LEAKS = "array<struct<item_id: bigint, distance: int, end: int>>"
_TEXT_BOUNDARY = "\n"
_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_TO_SPACES = bytes.maketrans(_ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS))
# Latin-1 punctuation, plus the Unicode general and CJK punctuation blocks.
_OTHER_SEPARATORS = re.compile("[¡«·»¿‐-⁞、-〃]")

Span = tuple[int, int]


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    chars_per_edit: int = CHARS_PER_EDIT,
    min_passage_chars: int = MIN_PASSAGE_CHARS,
) -> DataFrame:
    """Return one row per document row and matched item: row key, `item_id`, `distance` and `end`.

    Texts and items (`item_id`, `text`) are compared after applying `normalise`. An item matches if
    some passage is within one edit per `chars_per_edit` item characters; the closest passage is
    reported, with its end offset in the normalised text. An item shorter than `min_passage_chars`
    must match exactly and on word boundaries. If it also has fewer than `MIN_PHRASE_WORDS` words,
    it could occur by chance, so it must match the entire document.

    Null and blank texts and items never match. Items with the same id, including null, are treated
    as one item. Duplicate documents produce duplicate rows. Other columns are ignored.
    """
    leak_dfs = []
    for block in _item_blocks(items):
        leaks = map_texts(
            _Matcher(block, chars_per_edit, min_passage_chars), "text", _LEAKS
        )
        leak_dfs.append(materialize(docs.select(*row_key(), F.inline(leaks))))
    return union_all(leak_dfs)


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return `doc_id`, `contaminated`, `item_ids` and `min_distance` for each row of `docs`."""
    leak_summary = leaks.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.min("distance").alias("min_distance"),
    )
    doc_keys = docs.select(*row_key()).alias("docs")
    join_condition = [
        F.col(f"docs.{name}").eqNullSafe(F.col(f"leaks.{name}")) for name in ROW_KEY
    ]
    return doc_keys.join(leak_summary.alias("leaks"), join_condition, "left").select(
        "docs.doc_id",
        F.col("min_distance").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        "min_distance",
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows of `docs` that appear in `leaks`, preserving all columns."""
    return join_decisions(
        docs, broadcast_if_small(leaks.select(*ROW_KEY).distinct()), "anti"
    )


def normalise(text: str) -> str:
    """Lowercase a text and collapse each run of punctuation and whitespace into one space."""
    cleaned = text.lower().encode().translate(_TO_SPACES).decode()
    return " ".join(
        (cleaned if cleaned.isascii() else _OTHER_SEPARATORS.sub(" ", cleaned)).split()
    )


@dataclass(frozen=True, eq=False)
class Pattern:
    """A substring of an item at offset `start` that may match with up to `budget` edits."""

    text: str
    start: int
    budget: int
    parent: Pattern | None = None

    @cached_property
    def _occurrences(self) -> dict[str, int]:
        masks: dict[str, int] = {}
        for position, char in enumerate(self.text):
            masks[char] = masks.get(char, 0) | 1 << position
        return masks

    def pieces(self) -> Iterator[Pattern]:
        """Recursively halve into exact-match pieces; if a pattern matches, so does one half."""
        if self.budget == 0:
            yield self
            return
        n_left = (self.budget + 1) // 2
        mid = len(self.text) * n_left // (self.budget + 1)
        yield from Pattern(self.text[:mid], self.start, n_left - 1, self).pieces()
        yield from Pattern(
            self.text[mid:], self.start + mid, self.budget - n_left, self
        ).pieces()

    def closest(self, window: str) -> tuple[int, int]:
        """Return the minimum edit distance to any substring of `window` and its first end offset.

        Uses the bit-parallel algorithm of Myers (1999): `vp`/`vn` and `hp`/`hn` mark positive and
        negative vertical and horizontal deltas, and `d0` marks zero diagonal deltas.
        """
        if self.text in window:
            return 0, window.index(self.text) + len(self.text)
        full_mask = (1 << len(self.text)) - 1
        high_bit = 1 << (len(self.text) - 1)
        get_char_mask = self._occurrences.get
        vp, vn = full_mask, 0
        distance = min_distance = len(self.text)
        end = 0
        for position, char in enumerate(window, 1):
            xv = get_char_mask(char, 0) | vn
            d0 = (((xv & vp) + vp) ^ vp) | xv
            hp, hn = vn | ~(d0 | vp), vp & d0
            if hp & high_bit:
                distance += 1
            elif hn & high_bit:
                distance -= 1
                if distance < min_distance:
                    min_distance, end = distance, position
            hp <<= 1
            vp = (hn << 1 | ~(d0 | hp)) & full_mask
            vn = d0 & hp & full_mask
        return min_distance, end

    def verify(
        self, text: str, start_spans: list[Span]
    ) -> Iterator[tuple[Span, int, int]]:
        """Yield each span of item start offsets where this pattern matches, with distance and end.

        Spans with overlapping windows are merged, so the text is scanned only once even if every
        position is a hit.
        """
        merged: list[Span] = []
        for first, last in sorted(start_spans):
            if merged and first <= merged[-1][1] + len(self.text):
                first = merged[-1][0]
                last = max(last, merged.pop()[1])
            merged.append((first, last))
        for first, last in merged:
            window_start = max(0, first + self.start - self.budget)
            window_end = last + self.start + len(self.text) + self.budget
            distance, match_end = self.closest(text[window_start:window_end])
            if distance <= self.budget:
                yield (first, last), distance, window_start + match_end


class _Matcher:
    """Searches texts for a block of normalised benchmark items."""

    def __init__(
        self, items: list[tuple[int, str]], chars_per_edit: int, min_passage_chars: int
    ):
        def to_patterns(text: str) -> list[Pattern]:
            if len(text) >= min_passage_chars:
                return [Pattern(text, 0, len(text) // chars_per_edit)]
            delims = (
                [_TEXT_BOUNDARY, " "]
                if len(text.split()) >= MIN_PHRASE_WORDS
                else [_TEXT_BOUNDARY]
            )
            return [
                Pattern(f"{left}{text}{right}", 0, 0)
                for left in delims
                for right in delims
            ]

        self._item_ids = {
            pattern: item_id for item_id, text in items for pattern in to_patterns(text)
        }

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        pieces_by_text = defaultdict(list)
        for pattern in self._item_ids:
            for piece in pattern.pieces():
                pieces_by_text[piece.text].append(piece)
        automaton = ahocorasick.Automaton()
        for text, pieces in pieces_by_text.items():
            automaton.add_word(text, pieces)
        automaton.make_automaton()
        return automaton

    def __call__(self, texts: pa.Array) -> pa.Array:
        leaks = [
            self._leaks(text) if self._item_ids else [] for text in texts.to_pylist()
        ]
        return pa.array(leaks, pa.list_(_LEAK))

    def _leaks(self, raw_text: str) -> list[tuple[int, int, int]]:
        normalised = normalise(raw_text)
        text = f"{_TEXT_BOUNDARY}{normalised}{_TEXT_BOUNDARY}"
        pending: dict[Pattern, list[Span]] = defaultdict(list)
        for end_index, pieces in self._automaton.iter(text):
            for piece in pieces:
                item_start = end_index + 1 - len(piece.text) - piece.start
                pending[piece.parent or piece].append((item_start, item_start))
        matches: dict[int, list[tuple[int, int]]] = defaultdict(list)
        while pending:
            candidates, pending = pending, defaultdict(list)
            for pattern, start_spans in candidates.items():
                for span, distance, end in pattern.verify(text, start_spans):
                    if pattern.parent:
                        pending[pattern.parent].append(span)
                    else:
                        item_end = min(
                            end - 1 - pattern.text.endswith(" "), len(normalised)
                        )
                        matches[self._item_ids[pattern]].append((distance, item_end))
        return [
            (item_id, *min(item_matches)) for item_id, item_matches in matches.items()
        ]


def _item_blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Yield the distinct items, normalised, in at least one block of about `BLOCK_CHARS` chars."""
    distinct_items = items.select(
        F.col("item_id").cast("long"), sanitize_text("text")
    ).distinct()
    block, num_chars = [], 0
    for item_id, raw_text in distinct_items.toLocalIterator():
        if num_chars >= BLOCK_CHARS:
            yield block
            block, num_chars = [], 0
        if text := normalise(raw_text):
            block.append((item_id, text))
            num_chars += len(text)
    yield block
