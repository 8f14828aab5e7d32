"""Test line deduplication and banded edit distance against a reference Levenshtein distance."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from larder.llm import jobs, line_dedup
from larder.llm.corpus import read_table
from larder.llm.edit_distance import banded_distance, within_edits
from larder.llm.line_dedup import Similarity, drop_repeated_lines
from larder.operators import joins
from tests.helpers import create_df, get_executed_plan, sorted_rows
from tests.llm.samples import (
    corpus,
    edit_distances,
    apply_random_edits,
    edge_case_corpus,
    edge_case_rows,
    generate_text,
)


def reference_line_dedup(texts, similarity):
    def is_similar(a, b):
        comparable = min(len(a), len(b)) >= similarity.min_length
        budget = max(
            similarity.base_edits, max(len(a), len(b)) // similarity.chars_per_edit
        )
        if not comparable or abs(len(a) - len(b)) > budget:
            return a == b
        return edit_distances(a, b)[-1] <= budget

    seen, cleaned = set(), []
    for text in texts:
        kept_lines = []
        for line in text.split("\n"):
            trimmed = line.strip(" \t\r")
            if not trimmed or not any(
                is_similar(trimmed, seen_line) for seen_line in seen
            ):
                kept_lines.append(line)
            seen.add(trimmed)
        cleaned.append("\n".join(kept_lines))
    return cleaned


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_banded_distance(spark, max_edits):
    rng = random.Random(max_edits)
    texts = [
        "".join(rng.choices("ab\U0001f600", k=rng.randint(0, 90))) for _ in range(400)
    ]
    pairs = [
        ("", ""),
        ("", "a"),
        *((t, apply_random_edits(t, rng.randint(0, 7), rng, "abé")) for t in texts),
    ]
    distance = banded_distance(F.col("a"), F.col("b"), max_edits)
    for a, b, actual in (
        create_df(spark, pairs, "a string, b string").select("*", distance).collect()
    ):
        assert actual == min(edit_distances(a, b)[-1], max_edits + 1), (a, b)


@pytest.mark.parametrize(("max_edits", "crowded"), [(2, False), (3, True), (1, False)])
def test_matches_brute_force(spark, monkeypatch, max_edits, crowded):
    if crowded:
        monkeypatch.setattr(line_dedup, "MAX_REPEATED_KEYS", -1)
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rng = random.Random(max_edits)
    similarity = Similarity(max_edits)
    base_lines = [generate_text(seed, rng.randint(2, 7)) for seed in range(60)] + [
        "",
        " ",
    ]
    lines = [
        apply_random_edits(rng.choice(base_lines), rng.randint(0, 3), rng, "xé ")
        for _ in range(400)
    ]
    texts = ["\n".join(lines[start : start + 8]) for start in range(0, len(lines), 8)]
    actual = (
        drop_repeated_lines(corpus(spark, texts), similarity)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == reference_line_dedup(texts, similarity)
    assert sum(row.similar_lines_removed for row in actual) > 20


def test_removes_long_line_with_one_replaced_word(spark):
    words = generate_text(1, 100).split()
    texts = [" ".join(words), " ".join([*words[:50], "zyzzyx", *words[51:]])]
    actual = drop_repeated_lines(corpus(spark, texts)).select("doc_id", "text")
    assert sorted_rows(actual) == [(0, texts[0]), (1, "")]


def test_edit_distance_threshold_is_exact_at_every_length(spark):
    # Random synthetic lines, plus variants with evenly spaced edits that each add 1 to the distance.
    rng, texts, expected = random.Random(0), [], []
    for length in [*range(24, 420), 640, 1400, 5000]:
        for num_deleted, inserted in [(0, "#"), (1, "#"), (1, "")]:
            for num_edits in (max(2, length // 20), max(2, length // 20) + 1):
                line = rng.choices("abcdefghijklmnopé\U0001f600", k=length)
                variant = list(line)
                for i in reversed(range(num_edits)):
                    pos = (2 * i + 1) * length // (2 * num_edits + 2)
                    variant[pos : pos + num_deleted] = inserted
                texts.append("".join([*line, "\n", *variant]))
                expected.append(
                    int(num_edits <= max(2, max(length, len(variant)) // 20))
                )
    actual = drop_repeated_lines(corpus(spark, texts)).select(
        "doc_id", "similar_lines_removed"
    )
    assert sorted_rows(actual) == list(enumerate(expected))


def test_passes_partition_keys_and_match_maximally_shifted_segments(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "MIN_SEGMENTS_PER_PASS", 1)
    monkeypatch.setattr(line_dedup, "MAX_PASSES", 3)
    find_candidates = line_dedup._possible_pairs
    passes = []
    monkeypatch.setattr(
        line_dedup,
        "_possible_pairs",
        lambda *args: passes.append(args[-1]) or find_candidates(*args),
    )
    # Random synthetic lines, plus variants with one edit in each of the leading segments.
    rng, texts = random.Random(1), []
    for length in [*range(40, 260, 7), 900]:
        for num_edits in range(1, length // 20 + 1):
            for num_deleted, inserted in [(0, "#"), (1, "")]:
                line = rng.choices("abcdefghijklmnopé ", k=length - 2)
                variant = list(line)
                for pos in reversed(range(3, 17 * (num_edits - 1), 17)):
                    variant[pos : pos + num_deleted] = inserted
                texts.append("".join(["<", *line, ">\n<", *variant, "!"]))
    actual = drop_repeated_lines(corpus(spark, texts)).select("similar_lines_removed")
    assert sorted_rows(actual) == [(1,)] * len(texts)
    assert len(passes) == 3
    assert [index for segments in passes for index in segments] == list(
        range(passes[-1].stop)
    )


def test_word_level_fast_paths_match_edit_distance(spark):
    rng = random.Random(2)
    texts = [generate_text(seed, rng.randint(1, 14)) for seed in range(600)]
    pairs = [
        (t, apply_random_edits(t, rng.randint(0, 6), rng, "x  "), rng.randint(2, 5))
        for t in texts
    ]
    pairs += [
        ("aaa bbb ccc ddd", "a a b b ccc ddd", 2),
        ("a a b b c c ddd", "aaa bbb ccc ddd", 2),
    ]
    within_budget = within_edits(F.col("a"), F.col("b"), F.col("budget"), 2)
    rows = (
        create_df(spark, pairs, "a string, b string, budget int")
        .select("*", within_budget)
        .collect()
    )
    for a, b, budget, actual in rows:
        assert actual == (edit_distances(a, b)[-1] <= budget), (a, b)


def test_count_filter_keeps_pairs_at_exact_distance_threshold(spark):
    rng, pairs = random.Random(4), []
    for seed in range(120):
        text, padding = generate_text(
            seed, rng.randint(20, 40)
        ), "\U0001f600" * rng.randint(1, 25)
        variants = [
            padding + text[: -len(padding)],
            f"{padding}{text[:-1]}#",
            f"#{text[1:]}{padding}",
        ]
        variant = apply_random_edits(
            rng.choice([text, *variants]), rng.choice([0, 5, 30]), rng
        )
        distance = edit_distances(text, variant)[-1]
        for budget in {max(2, distance - 1), max(2, distance)}:
            pairs += [
                (a, b, budget, distance <= budget)
                for a, b in [(text, variant), (variant, text)]
            ]
    within_budget = within_edits(F.col("a"), F.col("b"), F.col("budget"), 2)
    labelled_pairs = create_df(
        spark, pairs, "a string, b string, budget int, similar boolean"
    )
    assert (
        sorted_rows(labelled_pairs.where(~within_budget.eqNullSafe(F.col("similar"))))
        == []
    )


def test_space_delimited_lines_are_searched_only_at_word_starts(spark, monkeypatch):
    find_candidates = line_dedup._possible_pairs
    fallback_counts = []
    monkeypatch.setattr(
        line_dedup,
        "_possible_pairs",
        lambda *args: fallback_counts.append(args[0].count()) or find_candidates(*args),
    )
    texts = [
        generate_text(seed, 150, ("ka", "é", "mo", "\U0001f600", "su"))
        for seed in range(20)
    ]
    near_duplicates = [f"#{text[1:-1]}#" for text in texts]
    actual = (
        drop_repeated_lines(corpus(spark, texts + near_duplicates))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == texts + [""] * len(near_duplicates)
    assert sum(fallback_counts) == 0


@pytest.mark.parametrize("share", [1, 0.25])
def test_finds_all_near_duplicates_across_both_segment_types(spark, monkeypatch, share):
    monkeypatch.setattr(line_dedup, "MIN_CHARS_PER_WORD_PASS", 1)
    monkeypatch.setattr(line_dedup, "WORD_PASS_SHARE", share)
    # Random synthetic lines, plus variants edited at both ends and at evenly spaced positions.
    rng, texts = random.Random(3), []
    for _ in range(300):
        length = rng.randint(24, 200)
        spaces = " " * rng.randint(1, 5)
        line = rng.choices(f"abcdefghijé\U0001f600\r{spaces}", k=length)
        variants = [["<", *line, ">"]]
        for affix in "#!":
            variant = [affix, *line, affix]
            num_edits = length // 20 + rng.randint(-3, -1)
            for i in range(num_edits, 0, -1):
                pos = i * length // (num_edits + 1)
                num_deleted, inserted = rng.choice(
                    [(0, " "), (0, "#"), (1, "#"), (1, "")]
                )
                variant[pos : pos + num_deleted] = inserted
            variants.append(variant)
        variants.append([*variants[1][:-1], "?"])
        texts.append("\n".join(map("".join, rng.sample(variants, 3))))
    actual = drop_repeated_lines(corpus(spark, texts)).orderBy("doc_id").collect()
    assert [[row.text] for row in actual] == [
        reference_line_dedup([text], Similarity()) for text in texts
    ]


def test_job_removes_duplicate_lines_without_python_udfs(spark, data_dir):
    result = jobs.deduplicated_lines(spark, data_dir)
    assert not any(
        operator in get_executed_plan(result)
        for operator in ("Python", "Arrow", "Pandas", "Cartesian")
    )
    input_lines = line_dedup.split_lines(read_table(spark, data_dir, "documents"))
    output_lines = [
        line for (line,) in line_dedup.split_lines(result).select("line").collect()
    ]
    exact_removed, similar_removed = (
        result.groupBy().sum("exact_lines_removed", "similar_lines_removed").first()
    )
    assert (
        len(output_lines)
        == len(set(output_lines))
        == input_lines.count() - exact_removed - similar_removed
    )
    assert (
        exact_removed
        == input_lines.count() - input_lines.select("line").distinct().count()
    )


def test_edge_case_rows(spark):
    docs = edge_case_corpus(spark)
    cleaned = drop_repeated_lines(docs)
    assert cleaned.columns == [
        *docs.columns,
        "exact_lines_removed",
        "similar_lines_removed",
    ]
    expected = [
        (n, "" if n == 2**63 - 1 else text, "mine") for n, text, *_ in edge_case_rows()
    ]
    assert Counter(sorted_rows(cleaned.select("doc_id", "text", "gone"))) == Counter(
        expected
    )


def test_very_long_lines_are_compared_without_truncation(spark):
    line = generate_text(1, 20_000)
    too_many_edits = len(line) // 20 + 1
    texts = [
        line,
        f"x{line[1:]}y",
        f"{line[:-3]}abc",
        line[:-too_many_edits] + "#" * too_many_edits,
    ]
    actual = drop_repeated_lines(corpus(spark, texts)).select(
        "doc_id", "similar_lines_removed"
    )
    assert sorted_rows(actual) == [(0, 0), (1, 1), (2, 1), (3, 0)]


def test_empty_table(spark):
    assert drop_repeated_lines(corpus(spark, [])).isEmpty()
