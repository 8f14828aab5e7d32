"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Fingerprints within a small Hamming distance must nearly match in at least one segment (Norouzi et
al., 2012). Each segment has a lookup table, which every fingerprint probes with all values in a
small Hamming ball around its own segment value. Candidates are then verified on all 64 bits. The
search has no false negatives.

Each table is partitioned into cells by the segment's leading bits. Only probes that flip those bits
add rows to the shuffle; the rest of the ball is enumerated within the cell's task.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.batches import batch_by_size, expand_ranges, map_texts
from larder.llm.corpus import ROW_KEY, join_decisions, row_key
from larder.llm.tiles import UnionFind, map_tiles, add_component_min
from larder.operators.joins import broadcast_if_small, join_dimension, union_all
from larder.workspace import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BITS = 64
HASH_SEED = 42

CELL_FINGERPRINTS = 4096
BLOCK_ROWS = 65_536
# From this fingerprint count up, two tables with larger radii give fewer false matches than three.
TWO_SEGMENT_THRESHOLD = 1 << 27

_SHINGLES_PER_BATCH = 1 << 16
_CANDIDATES_PER_BATCH = 1 << 20


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text as a long.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A bit is set if it is set in
    more than half of the shingles' XXH64 hashes, counting duplicates. A text with too few words is
    treated as a single shingle. Null or blank text has fingerprint 0.
    """
    return map_texts(partial(_fingerprints, shingle_words), text, "long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the row key, `fingerprint`, `component_id` and `kept` flag for each row of `docs`.

    Documents match if their fingerprints differ in at most `max_distance` bits. `component_id` is
    the smallest `doc_id` in the connected component, and that document is kept. Null and blank
    texts match each other. Null ids sort last, ties on id are broken by text hash, and duplicate
    rows get the same result. Other columns are ignored.
    """
    hashed = materialize(
        docs.select(*row_key(), fingerprint("text", shingle_words).alias("node"))
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *ROW_KEY)
    nodes = materialize(hashed.groupBy("node").agg(F.min(sort_key).alias("first")))
    groups = add_component_min(
        nodes, find_hamming_edges(nodes.select("node"), max_distance), "first"
    )
    return join_dimension(
        hashed, groups.select("node", "smallest"), "node", how="left"
    ).select(
        *ROW_KEY,
        F.col("node").alias("fingerprint"),
        F.col("smallest.doc_id").alias("component_id"),
        (sort_key == F.col("smallest")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row per group from `find_near_duplicate_groups`, preserving all input columns."""
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    key_counts = groups.groupBy(*ROW_KEY, "kept").count()
    duplicate_keys = materialize(
        key_counts.filter(~F.col("kept") | (F.col("count") > 1))
    )
    unique_docs = join_decisions(docs, broadcast_if_small(duplicate_keys), "anti")
    kept_duplicate_keys = duplicate_keys.filter("kept")
    if kept_duplicate_keys.isEmpty():
        return unique_docs
    exact_duplicates = join_decisions(docs, kept_duplicate_keys, "semi")
    return unique_docs.unionByName(exact_duplicates.dropDuplicates(["doc_id", "text"]))


def find_hamming_edges(
    nodes: DataFrame, max_distance: int, tables: int | None = None
) -> DataFrame:
    """Return edges (a, b) with the same connected components as all pairs within `max_distance`.

    `node` must contain distinct longs. The number of `tables` affects performance, not the result.
    """
    num_nodes = nodes.count()
    tables = tables or (2 if num_nodes >= TWO_SEGMENT_THRESHOLD else 3)
    cell_bits = math.ceil(math.log2(max(num_nodes / CELL_FINGERPRINTS, 1)))
    segments = _plan_segments(min(tables, max_distance + 1), max_distance, cell_bits)
    probes = union_all(segment.visits(nodes) for segment in segments)
    search_fn = partial(_search_tile, segments, max_distance)
    return map_tiles(probes, search_fn, "a long, b long", BLOCK_ROWS)


@dataclass(frozen=True)
class _Segment:
    """A fingerprint bit range starting at `lowest_bit`: `inner_bits` low, `cell_bits` high."""

    number: int
    lowest_bit: int
    inner_bits: int
    cell_bits: int
    radius: int

    def visits(self, nodes: DataFrame) -> DataFrame:
        """Replicate each node to its home `cell` and to lower-numbered cells within the radius.

        `spent` is the number of cell bits flipped to reach that cell.
        """
        high_bits = F.shiftrightunsigned("node", self.lowest_bit + self.inner_bits)
        home_cell = high_bits.bitwiseAND((1 << self.cell_bits) - 1)
        masks = [
            mask
            for flips in range(self.radius + 1)
            for mask in _masks(self.cell_bits, flips)
        ]
        probe_cell = home_cell.bitwiseXOR(F.col("mask"))
        return (
            nodes.withColumn("mask", F.explode(F.lit(masks).cast("array<long>")))
            .filter(probe_cell <= home_cell)
            .select(
                "node",
                (probe_cell * BITS + self.number).alias("cell"),
                F.bit_count("mask").alias("spent"),
            )
        )

    def matches(
        self,
        nodes: np.ndarray,
        cell_flips: np.ndarray,
        probes: np.ndarray,
        targets: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (probe, target) row indices whose segments are within the radius.

        Only targets in their home cell are considered.
        """
        inner_keys = (nodes >> self.lowest_bit) & ((1 << self.inner_bits) - 1)
        home_rows = targets[cell_flips[targets] == 0]
        home_rows = home_rows[np.argsort(inner_keys[home_rows])]
        sorted_keys = inner_keys[home_rows]
        for flips in range(self.radius + 1):
            eligible_probes = probes[cell_flips[probes] + flips <= self.radius]
            for mask in _masks(self.inner_bits, flips):
                probe_keys = inner_keys[eligible_probes] ^ mask
                starts = np.searchsorted(sorted_keys, probe_keys)
                counts = np.searchsorted(sorted_keys, probe_keys, "right") - starts
                for chunk in batch_by_size(counts, _CANDIDATES_PER_BATCH):
                    probe_idx, match_idx = expand_ranges(starts[chunk], counts[chunk])
                    yield eligible_probes[chunk][probe_idx], home_rows[match_idx]


def _plan_segments(
    num_tables: int, max_distance: int, cell_bits: int
) -> list[_Segment]:
    """Split the fingerprint into segments such that sum(radius + 1) is `max_distance` + 1."""
    bounds = [BITS * i // num_tables for i in range(num_tables + 1)]
    cell_bits = min(cell_bits, BITS // num_tables)
    return [
        _Segment(
            i, low, high - low - cell_bits, cell_bits, (max_distance - i) // num_tables
        )
        for i, (low, high) in enumerate(itertools.pairwise(bounds))
    ]


def _masks(width: int, flips: int) -> list[int]:
    return [
        sum(1 << bit for bit in bits)
        for bits in itertools.combinations(range(width), flips)
    ]


def _search_tile(
    segments: list[_Segment],
    max_distance: int,
    tile: pa.Table,
    low: np.ndarray,
    high: np.ndarray,
) -> pa.Table:
    segment = segments[tile["cell"][0].as_py() % BITS]
    signed_nodes = tile["node"].to_numpy()
    cell_flips = tile["spent"].to_numpy()
    nodes = signed_nodes.view(np.uint64)
    union_find = UnionFind(len(tile))
    directions = (
        [(low, high)] if np.array_equal(low, high) else [(low, high), (high, low)]
    )
    for probes, targets in directions:
        for left, right in segment.matches(nodes, cell_flips, probes, targets):
            is_match = np.bitwise_count(nodes[left] ^ nodes[right]) <= max_distance
            union_find.link(left[is_match], right[is_match])
    roots = signed_nodes[union_find.roots]
    return pa.table({"a": signed_nodes, "b": roots}).filter(signed_nodes != roots)


def _fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    digests = [
        _simhash(text, shingle_words) for text in texts.cast(pa.binary()).to_pylist()
    ]
    return pa.array(np.frombuffer(b"".join(digests), "<i8"))


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    offsets = range(min(shingle_words, len(words)))
    shingles = map(
        b" ".join, zip(*(itertools.islice(words, offset, None) for offset in offsets))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()
