"""Tests for line deduplication with hot keys. All texts are synthetic."""

import random

import pytest

from larder.llm import line_dedup
from larder.llm.line_dedup import Similarity, drop_repeated_lines
from tests.llm.samples import corpus, apply_random_edits, generate_text
from tests.llm.test_line_dedup import reference_line_dedup


@pytest.mark.parametrize("space", [" ", "_"])
def test_shared_passage_does_not_produce_quadratic_candidate_pairs(
    spark, monkeypatch, space
):
    find_candidates = line_dedup._meetings
    candidate_counts = []

    def spy_find_candidates(*args):
        candidate_counts.append(find_candidates(*args).count())
        return find_candidates(*args)

    monkeypatch.setattr(line_dedup, "_meetings", spy_find_candidates)
    rng = random.Random(0)
    passage = generate_text(0, 20).replace(" ", space)
    affixes = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=24)) for _ in range(600)
    ]
    texts = [space.join([affix[:12], passage, affix[12:]]) for affix in affixes]
    near_duplicates = [f"#{text[1:-1]}#" for text in texts[::20]]
    actual = (
        drop_repeated_lines(corpus(spark, texts + near_duplicates))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in actual] == texts + [""] * len(near_duplicates)
    assert sum(candidate_counts) < 2 * sum(map(len, texts))


@pytest.mark.parametrize(("one_in", "sightings"), [(1, 1), (3, 2)])
def test_finds_all_near_duplicates_regardless_of_hot_keys(
    spark, monkeypatch, one_in, sightings
):
    settings = {
        "SAMPLE_ONE_IN": one_in,
        "MIN_SIGHTINGS": sightings,
        "BLOCK_LINES": 2,
        "MIN_CHARS_PER_PASS": 200_000,
    }
    for name, value in settings.items():
        monkeypatch.setattr(f"larder.llm.crowds.{name}", value)
    rng, texts = random.Random(one_in), []
    for seed in range(40):
        line = generate_text(seed, rng.randint(4, 20)).replace(" ", rng.choice("  _"))
        variants = [
            apply_random_edits(line, rng.randint(0, 3), rng, "xé \U0001f600")
            for _ in range(6)
        ]
        texts.append(
            "\n".join(f"{i}{variant}{i}" for i, variant in enumerate(variants))
        )
    actual = drop_repeated_lines(corpus(spark, texts)).orderBy("doc_id").collect()
    assert [[row.text] for row in actual] == [
        reference_line_dedup([text], Similarity()) for text in texts
    ]
    assert sum(row.similar_lines_removed for row in actual) > 20
