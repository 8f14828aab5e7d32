"""Tests for SimHash near-duplicate groups against a brute-force pairwise comparison."""

import itertools
import random

import pytest
import xxhash

from larder.llm import jobs, simhash
from larder.llm.corpus import read_table
from tests.helpers import create_df, sorted_rows
from tests.llm.brute_force import reference_connected_components
from tests.llm.samples import corpus, edge_case_corpus, edge_case_rows


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def pairs_within_hamming_distance(fingerprints, max_distance):
    pairs = itertools.combinations(fingerprints, 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def test_job_matches_brute_force(spark, data_dir):
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    groups = reference_connected_components(
        fingerprints, pairs_within_hamming_distance(fingerprints, 4)
    )
    expected = [
        (n, f"{fingerprints[n]:016x}", groups[n], groups[n] == n)
        for n in sorted(fingerprints)
    ]
    assert len(set(groups.values())) < len(set(fingerprints.values()))
    assert sorted_rows(jobs.simhash_duplicates(spark, data_dir)) == expected


@pytest.mark.parametrize(
    ("tables", "distance"), [(3, 4), (2, 4), (4, 7), (3, 1), (3, 0)]
)
def test_hamming_edges_preserve_connectivity_in_dense_cells(
    spark, monkeypatch, tables, distance
):
    monkeypatch.setattr(simhash, "CELL_FINGERPRINTS", 64)
    monkeypatch.setattr(simhash, "BLOCK_ROWS", 150)
    rng, values = random.Random(distance), set()
    for _ in range(6):
        value = rng.getrandbits(64)
        for _ in range(80):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
            )
            values.add(value - 2**63)
    nodes = create_df(spark, [(value,) for value in values], "node long")
    edges = sorted_rows(simhash.find_hamming_edges(nodes, distance, tables))
    expected = pairs_within_hamming_distance(
        {value: value for value in values}, distance
    )
    assert reference_connected_components(
        values, edges
    ) == reference_connected_components(values, expected)


def test_clique_yields_fewer_edges_than_pairs(spark):
    values = [(1 << a | 1 << b,) for a, b in itertools.combinations(range(60), 2)]
    assert simhash.find_hamming_edges(
        create_df(spark, values, "node long"), 4
    ).count() < 3 * len(values)


def test_lowercasing_and_whitespace_splitting_are_ascii_only(spark):
    texts = [
        "A\x0bB",
        "a b",
        "É b",
        "é b",
        "a b",
        "a\x1cb",
        "one",
        "a b c d e",
        "x " * 9,
    ]
    actual = corpus(spark, texts).select("text", simhash.fingerprint("text")).collect()
    assert all(value % 2**64 == reference_simhash(text) for text, value in actual)


def test_handles_edge_case_rows(spark):
    docs = edge_case_corpus(spark)
    groups = (
        simhash.find_near_duplicate_groups(docs)
        .select("doc_id", "component_id")
        .collect()
    )
    assert len(groups) == len(edge_case_rows())
    assert {(3, 2), (4, 2), (None, 2), (None, None), (2**63 - 1, 1)} <= set(
        map(tuple, groups)
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected_ids = [-(2**63), 1, 2, 5, 6, 7, 8, 8, None]
    assert sorted_rows(deduplicated.select("doc_id", "kept")) == [
        (n, "mine") for n in expected_ids
    ]


def test_handles_empty_table(spark):
    assert simhash.find_near_duplicate_groups(corpus(spark, [])).isEmpty()
