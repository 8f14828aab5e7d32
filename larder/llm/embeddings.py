"""Near-duplicate vector detection using tiled cosine similarity along principal components.

Unit vectors are rotated so that their leading dimensions carry the most energy. Each tile
accumulates its dot products over successive ranges of dimensions. The contribution of the remaining
dimensions is bounded by the product of the two suffix norms, so a row is pruned as soon as none of
its pairs can reach the threshold, and the tile exits early when no rows remain. Pruning causes no
false negatives.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.tiles import UnionFind, map_tiles, add_component_min
from larder.operators.joins import join_dimension
from larder.workspace import materialize, ship_library

MIN_COSINE = 0.93
BLOCK_ROWS = 2048
# Dimensions beyond this limit are not rotated, which caps the rotation matrix at 32 MB.
MAX_ROTATED_DIMENSIONS = 2048

# Fractions of the total dimensions after which a tile checks its pruning bounds.
_PRUNING_CHECKPOINTS = (1 / 8, 1 / 4, 3 / 8, 1 / 2, 3 / 4)
_ROUNDING_TOLERANCE = 1e-9
_ROWS_PER_BATCH = 256
_CONTENT_KEY = ("content_low", "content_high")


def find_near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = MIN_COSINE
) -> DataFrame:
    """Return `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`, `label`) row.

    Two rows are linked if they have the same label and length and a cosine similarity of at least
    `min_cosine` in double precision. `component_id` is the smallest id in the connected component,
    and that row is kept. A row has no links if its id, label or vector is null, or if the vector is
    empty, zero, or contains a null or non-finite element. Duplicate rows are linked to each other
    like any exact copies. Other columns are ignored.

    Vectors are deduplicated before comparison. The cost is spread evenly across tasks but is still
    quadratic in the distinct vectors per label, so labels should be as fine-grained as possible.
    """
    content_cols = ("label", "embedding")
    keyed = vectors.select(
        "vec_id",
        *content_cols,
        _is_comparable().alias("comparable"),
        *(F.xxhash64(F.lit(name), *content_cols).alias(name) for name in _CONTENT_KEY),
    )
    nodes = materialize(
        keyed.filter("comparable")
        .groupBy(*_CONTENT_KEY, *content_cols)
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    blocking_key = F.xxhash64("label", F.size("embedding")).alias("cell")
    compare = partial(_compare_tile, compute_principal_axes(nodes), min_cosine)
    rows = nodes.select(blocking_key, "node", "copies", "embedding")
    edges = materialize(
        map_tiles(rows, compare, "a long, b long, partners long", BLOCK_ROWS)
    )

    degrees = edges.groupBy(F.col("a").alias("node")).agg(
        F.sum("partners").alias("partners")
    )
    groups = add_component_min(nodes.drop(*content_cols), edges, "first").join(
        degrees, "node", "left"
    )
    n_links = F.col("copies") - 1 + F.coalesce("partners", F.lit(0))
    linked = join_dimension(
        keyed.filter("comparable"), groups, *_CONTENT_KEY, how="left"
    )
    non_comparable = keyed.filter(~F.col("comparable")).select(
        "vec_id", F.lit(0), "vec_id"
    )
    return (
        linked.select("vec_id", n_links, F.col("smallest").cast("long"))
        .union(non_comparable)
        .toDF("vec_id", "n_links", "component_id")
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def compute_principal_axes(vectors: DataFrame) -> np.ndarray:
    """Return an orthogonal matrix whose columns are the principal axes of the unit vectors.

    Axes are ordered by descending eigenvalue. The moments are not centred, because only a pure
    rotation preserves cosine similarity.
    """
    width = min(
        vectors.agg(F.mode(F.size("embedding"))).first()[0] or 1, MAX_ROTATED_DIMENSIONS
    )
    ship_library(vectors.sparkSession)
    sums = (
        vectors.select("embedding")
        .mapInArrow(partial(_second_moments, width), "place long, moment double")
        .groupBy("place")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
    )
    moments = np.zeros(width * width)
    moments[sums["place"].to_numpy()] = sums["moment"].to_numpy()
    return np.linalg.eigh(moments.reshape(width, width)).eigenvectors[:, ::-1].copy()


def _is_comparable() -> Column:
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    has_keys = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    return (has_keys & is_finite & F.exists("embedding", lambda x: x != 0)).eqNullSafe(
        True
    )


def _second_moments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((width, width))
    for batch in batches:
        lengths = pc.list_value_length(batch["embedding"]).to_numpy()
        for length in np.unique(lengths):
            units = _normalise_rows(
                _to_scaled_matrix(batch["embedding"].filter(lengths == length), width)
            )
            moments += units[:, :width].T @ units[:, :width]
    yield pa.record_batch({"place": np.arange(moments.size), "moment": moments.ravel()})


def _to_scaled_matrix(
    vectors: pa.Array | pa.ChunkedArray, min_width: int
) -> np.ndarray:
    """Stack and pad equal-length vectors, scaling by powers of two so squares cannot overflow."""
    rows = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    _, exponents = np.frexp(np.abs(rows).max(axis=1, keepdims=True))
    return np.pad(
        np.ldexp(rows, -exponents), ((0, 0), (0, max(0, min_width - rows.shape[1])))
    )


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare_tile(
    axes: np.ndarray,
    min_cosine: float,
    tile: pa.Table,
    low: np.ndarray,
    high: np.ndarray,
) -> pa.Table:
    """Return each linked node `a`, its component root `b` and its linked row count in this tile."""
    vectors = _to_scaled_matrix(tile["embedding"], len(axes))
    norms = np.linalg.norm(vectors, axis=1)
    rotated = _normalise_rows(vectors)
    rotated[:, : len(axes)] = rotated[:, : len(axes)] @ axes
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    degrees = np.zeros(len(tile), np.int64)
    union_find = UnionFind(len(tile))
    same_block = np.array_equal(low, high)
    for start in range(0, len(low), _ROWS_PER_BATCH):
        batch = low[start : start + _ROWS_PER_BATCH]
        targets = high[start if same_block else 0 :]
        left, right = _find_candidate_rows(rotated, batch, targets, min_cosine)
        cosines = vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
        linked = cosines >= min_cosine
        if same_block:
            linked &= left[:, None] < right
        degrees[left] += linked @ copies[right]
        degrees[right] += copies[left] @ linked
        rows, columns = np.nonzero(linked)
        union_find.link(left[rows], right[columns])
    edges = pa.table({"a": nodes, "b": nodes[union_find.roots], "partners": degrees})
    return edges.filter(degrees > 0)


def _find_candidate_rows(
    rotated: np.ndarray, left: np.ndarray, right: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows on each side with at least one pair not pruned by the suffix-norm bounds."""
    stops = sorted(
        {0, *(int(fraction * rotated.shape[1]) for fraction in _PRUNING_CHECKPOINTS)}
    )
    partial_dots = np.zeros((len(left), len(right)))
    left_energy, right_energy = np.ones(len(left)), np.ones(len(right))
    for start, stop in itertools.pairwise(stops):
        if partial_dots.size == 0:
            break
        left_slice = rotated[left, start:stop]
        right_slice = rotated[right, start:stop]
        partial_dots += left_slice @ right_slice.T
        left_energy = left_energy - np.square(left_slice).sum(axis=1)
        right_energy = right_energy - np.square(right_slice).sum(axis=1)
        suffix_norms = [
            np.sqrt(e + _ROUNDING_TOLERANCE) for e in (left_energy, right_energy)
        ]
        is_candidate = partial_dots + np.outer(*suffix_norms) >= min_cosine
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        left, left_energy = left[row_mask], left_energy[row_mask]
        right, right_energy = right[column_mask], right_energy[column_mask]
        partial_dots = partial_dots[row_mask][:, column_mask]
    return left, right
