"""Tests that stored token IDs match the tokenizer's output for the full text."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from larder.llm import jobs
from larder.llm.corpus import read_table
from larder.llm.encoding import TextEncoder
from larder.llm.perfect_hash import PerfectHash
from larder.llm.token_store import TokenStore, write_token_store
from tests.helpers import create_df, sorted_rows
from tests.llm.samples import corpus, edge_case_corpus, edge_case_rows, generate_text

FRAGMENTS = [*" \n\t\r.,'sa1é  \x85中\U0001f600", "  ", "'ll", "the", "<|endoftext|>"]


def load(filename):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return TextEncoder(tokenizer_json), lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        0,
    ]


@pytest.fixture(scope="module")
def byte_level():
    return load(jobs.TOKENIZER_FILE)


@settings(database=None, deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1)
)
def test_splitting_on_word_boundaries_preserves_token_ids(byte_level, texts):
    encoder, reference_encode = byte_level
    ids, lengths = encoder(pa.array(["skipped", *texts])[1:], 0)
    assert ids.tolist() == [token for text in texts for token in reference_encode(text)]
    assert lengths.tolist() == [len(reference_encode(text)) for text in texts]


def test_non_byte_level_tokenizer_encodes_full_text():
    encoder, reference_encode = load("word_bpe_49k.json")
    assert encoder(pa.array([generate_text(1)]), 0)[0].tolist() == reference_encode(
        generate_text(1)
    )


@pytest.mark.parametrize("count", [0, 1, 2, 65, 50_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.arange(count, dtype=np.uint64) << 20
    perfect_hash = PerfectHash.from_buffer(PerfectHash.build(keys).to_bytes())
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert perfect_hash.nbytes < 200 + count


def test_job_round_trip(spark, data_dir, byte_level):
    expected, offset = [], 0
    for doc_id, text in sorted_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ):
        ids = np.array(byte_level[1](text), "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert sorted_rows(jobs.token_store_digest(spark, data_dir)) == expected


def test_handles_edge_case_rows_across_shards(spark, tmp_path, byte_level):
    encoder, reference_encode = byte_level
    store_dir = tmp_path / "a store"
    write_token_store(
        edge_case_corpus(spark), str(store_dir), encoder, 0, shard_tokens=100
    )
    texts = {
        n: text
        for n, text, *_ in sorted(edge_case_rows(), key=lambda row: row[1] or "")[::-1]
    }
    expected = {n: reference_encode(texts[n]) for n in sorted(texts.keys() - {None})}

    shards = [np.fromfile(path, "<u2") for path in sorted(store_dir.glob("ids/*"))]
    assert len(shards) > 4
    assert np.concatenate(shards).tolist() == [
        token for ids in expected.values() for token in ids
    ]
    store = TokenStore.open(str(store_dir))
    assert {n: store.get(n).tolist() for n in expected} == expected
    assert all(store.get(n) is None for n in range(100, 400))
    fetched = store.fetch(
        create_df(spark, [(7,), (7,), (None,), (99,)], "doc_id long")
    ).collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in fetched] == [expected[7]]
    with pytest.raises(FileExistsError):
        write_token_store(edge_case_corpus(spark), str(store_dir), encoder, 0)


def test_handles_token_ids_above_uint16_and_empty_table(spark, tmp_path, byte_level):
    wide_store = write_token_store(
        corpus(spark, [None]), f"{tmp_path}/wide", byte_level[0], 70_000
    )
    assert wide_store.get(0).tolist() == [70_000]
    empty_store = write_token_store(
        corpus(spark, []), f"{tmp_path}/empty", byte_level[0], 0
    )
    assert (
        empty_store.get(0) is None
        and empty_store.fetch(empty_store.keys(spark)).isEmpty()
    )
