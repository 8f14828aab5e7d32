"""Test benchmark matching against a brute-force approximate substring search."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm import decontamination, jobs
from larder.llm.corpus import read_table
from larder.llm.decontamination import Pattern, find_leaks, normalise
from tests.helpers import create_df, sorted_rows
from tests.llm.samples import (
    corpus,
    edit_distances,
    apply_random_edits,
    edge_case_corpus,
    edge_case_rows,
    generate_text,
)

ITEMS_SCHEMA = "item_id long, text string"


@settings(database=None, deadline=None)
@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=100))
def test_bit_parallel_distance(pattern, window):
    distances = edit_distances(pattern, window, anywhere=True)
    min_distance = min(distances)
    assert Pattern(pattern, 0, 0).closest(window) == (
        min_distance,
        distances.index(min_distance),
    )


def test_matches_brute_force_across_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 150)
    rng = random.Random(0)
    items = [generate_text(seed, 8 + 2 * seed) for seed in range(5)]

    def generate_document(seed):
        variants = [
            apply_random_edits(rng.choice(items), rng.randint(0, 11), rng)
            for _ in range(2)
        ]
        return generate_text(100 + seed, rng.randint(0, 3)) + " ".join(variants)

    texts = [generate_document(seed) for seed in range(120)]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(map(normalise, items)):
            distance = min(edit_distances(item, normalise(text), anywhere=True))
            if distance <= len(item) // 10:
                expected.append((doc_id, item_id, distance))
    leaks = find_leaks(
        corpus(spark, texts), create_df(spark, enumerate(items), ITEMS_SCHEMA)
    )
    assert 100 < len(expected) < 210
    assert sorted_rows(leaks.select("doc_id", "item_id", "distance")) == expected


def test_handles_case_punctuation_and_short_items(spark):
    item = generate_text(1, 12)
    texts = [
        f"Intro. {item.upper().replace(' ', ' — ')}",
        "Paris!",
        "We went to Paris in May.",
    ]
    leaks = find_leaks(
        corpus(spark, texts), create_df(spark, [(1, item), (2, "paris")], ITEMS_SCHEMA)
    )
    end_offsets = [len("intro ") + len(normalise(item)), len("paris")]
    assert sorted_rows(leaks.drop("row_hash")) == [
        (0, 1, 0, end_offsets[0]),
        (1, 2, 0, end_offsets[1]),
    ]


def test_short_question_matches_anywhere_on_word_boundaries(spark):
    # The question and the texts that quote it are synthetic.
    item = "Who wrote Paradise Lost?"
    texts = [item, f"{item} Milton.", f"Quiz: {item}", f"Quiz: {item} Again: {item}"]
    texts += [
        "Who wrote Paradise Lostness?",
        "Sowho wrote Paradise Lost?",
        "Who wrote Paradise?",
    ]
    items = create_df(
        spark, [(1, item), (2, "Paradise Lost"), (3, "Lost, again who")], ITEMS_SCHEMA
    )
    actual = sorted_rows(find_leaks(corpus(spark, texts), items).drop("row_hash"))
    assert actual == [
        (0, 1, 0, 23),
        (1, 1, 0, 23),
        (2, 1, 0, 28),
        (3, 1, 0, 28),
        (3, 3, 0, 38),
    ]


def test_job_finds_verbatim_items(spark, data_dir):
    items = read_table(spark, data_dir, "benchmark").collect()
    expected = {
        doc.doc_id: sorted(
            i.item_id for i in items if normalise(i.text) in normalise(doc.text)
        )
        for doc in read_table(spark, data_dir, "documents").collect()
    }
    report = jobs.benchmark_contamination(spark, data_dir).collect()
    assert any(expected.values())
    assert {row.doc_id: row.item_ids for row in report} == expected
    assert all(row.contaminated == bool(row.item_ids) for row in report)


def test_edge_case_rows(spark):
    docs = edge_case_corpus(spark)
    items = [
        (1, None),
        (2, ""),
        (None, generate_text(88)),
        (3, generate_text(7)),
        (3, generate_text(7)),
        (4, generate_text(9)),
    ]
    items += [(5, generate_text(5, 120_000)[-90:]), (6, "z" * 40 + generate_text(6, 9))]
    leaks = find_leaks(docs, create_df(spark, items, ITEMS_SCHEMA))
    report = decontamination.contamination_report(docs, leaks)
    assert report.count() == len(edge_case_rows())
    flagged = sorted_rows(report.filter("contaminated").select("doc_id", "item_ids"))
    assert flagged == [(5, [5]), (7, [3]), (7, [3]), (8, []), (None, [4])]
    clean_docs = decontamination.drop_contaminated(docs, leaks)
    assert (clean_docs.columns, clean_docs.count()) == (
        docs.columns,
        len(edge_case_rows()) - len(flagged),
    )


def test_matches_very_long_item_with_one_edit(spark):
    item = generate_text(1, 4000)
    docs = corpus(spark, [item, f"{item[:9000]}x{item[9000:]}", item[:9000]])
    leaks = find_leaks(docs, create_df(spark, [(1, item)], ITEMS_SCHEMA))
    assert [(row.doc_id, row.distance > 0) for row in sorted(leaks.collect())] == [
        (0, 0),
        (1, 1),
    ]


def test_empty_tables(spark):
    assert find_leaks(
        corpus(spark, []), create_df(spark, [(1, generate_text(1))], ITEMS_SCHEMA)
    ).isEmpty()
    assert find_leaks(
        corpus(spark, [generate_text(1)]), create_df(spark, [], ITEMS_SCHEMA)
    ).isEmpty()
