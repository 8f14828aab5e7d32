"""Test embedding deduplication against the full cosine similarity matrix."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.llm import embeddings, jobs
from larder.llm.corpus import read_table
from tests.helpers import create_df, sorted_rows
from tests.llm.brute_force import reference_connected_components

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    components = reference_connected_components(ids, ids[np.argwhere(adjacency)])
    return sorted(
        (n, degree - 1, components[n], components[n] == n)
        for n, degree in zip(ids, adjacency.sum(1))
    )


@pytest.mark.parametrize("block_rows", [2048, 90])
def test_matches_brute_force_near_threshold(spark, monkeypatch, block_rows):
    monkeypatch.setattr(embeddings, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(60, 24))[rng.integers(60, size=800)]
    vectors = (centroids + 0.33 * rng.normal(size=centroids.shape)) * np.linspace(
        3, 0.3, 24
    )
    vectors[::9] = vectors[0]
    rows = [
        (7 * n - 50, vector.tolist(), int(n % 5 == 0))
        for n, vector in enumerate(vectors)
    ]
    expected = brute_force_dedup(rows)
    assert 100 < sum(is_kept for *_, is_kept in expected) < 600
    assert (
        sorted_rows(
            embeddings.find_near_duplicate_vectors(
                create_df(spark, rows, VECTORS_SCHEMA)
            )
        )
        == expected
    )


def test_job_matches_brute_force(spark, data_dir):
    df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    assert sorted_rows(jobs.embedding_duplicates(spark, data_dir)) == brute_force_dedup(
        df.collect()
    )


def test_principal_axes_are_ordered_by_energy(spark):
    vectors = np.random.default_rng(2).normal(size=(300, 3)) * [1, 30, 6]
    df = create_df(
        spark,
        [(n, vector.tolist(), 0) for n, vector in enumerate(vectors)],
        VECTORS_SCHEMA,
    )
    assert np.abs(embeddings.compute_principal_axes(df)).argmax(axis=0).tolist() == [
        1,
        2,
        0,
    ]


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    singletons = [(10 + n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0, 0.0], 1),
    ]
    singletons += [(33, [1.0], 1), (34, [1.0, 1.0], 2), (None, [1.0, 1.0], 1)]
    duplicates = [(1, [1e200, 1e200], 1), (2, [1e-200, 1e-200], 1), (3, [1.0, 1.0], 1)]
    df = create_df(spark, [*duplicates, duplicates[-1], *singletons], VECTORS_SCHEMA)
    df = df.withColumns(
        dict.fromkeys(["node", "cell", "kept", "copies"], F.lit("mine"))
    )
    expected = [(n, 3, 1, n == 1) for n in (1, 2, 3, 3)] + [
        (n, 0, n, True) for n, *_ in singletons
    ]
    assert sorted_rows(embeddings.find_near_duplicate_vectors(df)) == expected


def test_empty_table(spark):
    assert embeddings.find_near_duplicate_vectors(
        create_df(spark, [], VECTORS_SCHEMA)
    ).isEmpty()
