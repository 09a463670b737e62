"""Tests that BPE encoding matches tiktoken on unchunked text and round-trips losslessly."""

import base64
import os
import struct
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from blogsieve.llm import byte_bpe
from blogsieve.session import create_small_df
from tests.llm.samples import documents, make_edge_case_rows, results
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def rank_file() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], byte_bpe.DEFAULT_RANK_FILE).read_bytes()


@pytest.fixture(scope="module")
def encode(rank_file):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    options = {
        "pat_str": byte_bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("uncut", **options).encode_ordinary


@settings(deadline=None, max_examples=500)
@given(
    text=st.text("astl'1.é一。 \n\t\x1c\x85 😀", max_size=30), size=st.integers(1, 5)
)
def test_chunking_preserves_tokens(encode, text, size):
    chunks = byte_bpe.split_into_safe_chunks(text, size)
    assert [token for chunk in chunks for token in encode(chunk)] == encode(text)


def test_encodes_long_runs_without_safe_split_point(rank_file, encode):
    tokenizer = byte_bpe.ByteTokenizer(rank_file, chunk_chars=10)
    for text in ["é" * 500 + "!" * 99, " \n" * 300 + "\x1c  a", "😀'é" * 200]:
        assert tokenizer.encode(text).tolist() == encode(text)
    spaces = " " * 1_200_000 + "end"
    assert tokenizer.decode(tokenizer.encode(spaces)) == spaces.encode()


@pytest.mark.parametrize("packed", [False, True])
def test_round_trip(spark, encode, packed):
    rows = make_edge_case_rows(
        ["Hello world", "<|endoftext|> isn't special  \n\n here"]
    )
    expected = []
    for doc_id, text, *_ in rows:
        ids = encode(text or "")
        stored_ids = struct.pack(f"<{len(ids)}I", *ids) if packed else ids
        decoded = (text or "").encode()
        expected.append(
            {
                "doc_id": doc_id,
                "token_ids": stored_ids,
                "n_tokens": len(ids),
                "decoded": decoded,
            }
        )
    encoded_df = byte_bpe.encode(documents(spark, rows), packed=packed, chunk_chars=100)
    assert_same_rows(results(byte_bpe.decode(encoded_df), *expected[0]), expected)
    assert encode("Hello world") == [15496, 995]


def test_decode_handles_partial_characters_and_invalid_ids(spark, encode):
    id_lists = [encode("😀")[:1], None, [], [10**6], [-1], [None]]
    encoded_df = create_small_df(
        spark, enumerate(id_lists), "at int, token_ids array<int>"
    )
    decoded = [row.decoded for row in sorted(byte_bpe.decode(encoded_df).collect())]
    assert decoded == ["😀".encode()[:3], b"", b"", None, None, None]


def test_empty_table(spark):
    assert byte_bpe.decode(byte_bpe.encode(documents(spark, []))).collect() == []
