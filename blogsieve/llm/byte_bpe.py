"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blogsieve.llm.arrays import slice_by_weight, build_list_array, slice_by_text_bytes
from blogsieve.llm.rows import with_struct_fields

# Pre-tokenization pattern. BPE merges never cross the boundary between two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions where a pre-token always ends regardless of context: before whitespace, and after a run
# of letters or digits. Limited to characters whose category is stable across Unicode versions.
_SAFE_SPLIT_BOUNDARY = regex.compile(
    r"\S(?=[\t-\r ])"
    r"|[A-Za-z](?=[!-@\[-`{-~])"
    r"|[0-9](?=[!-/:-~])"
    r"|[ぁ-ゔ一-龥](?=[、。，])"
)

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

# Size limit for broadcasting a rank file. A 200,000-token vocabulary takes under 4 MB.
MAX_RANK_FILE_BYTES = 64 << 20

_BATCH_BYTES = 2 << 20
_ID_TYPE = np.dtype("<u4")


def split_into_safe_chunks(text: str, chunk_chars: int) -> Iterator[str]:
    """Split a text at the first safe boundary after every ``chunk_chars`` characters."""
    start = 0
    while boundary := _SAFE_SPLIT_BOUNDARY.search(text, start + chunk_chars - 1):
        yield text[start : boundary.end()]
        start = boundary.end()
    yield text[start:]


class ByteTokenizer:
    """Tokenizer that matches tiktoken without special tokens and supports texts of any length."""

    def __init__(self, rank_file: bytes, chunk_chars: int = 50_000):
        lines = map(bytes.split, filter(None, rank_file.splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._chunk_chars = chunk_chars
        self._encodings: dict[str, tiktoken.Encoding] = {}

    def _encoding(self, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
        if pattern not in self._encodings:
            self._encodings[pattern] = tiktoken.Encoding(
                "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
            )
        return self._encodings[pattern]

    def _encode_chunk(self, chunk: str) -> list[int]:
        if len(chunk) <= 2 * self._chunk_chars:
            return self._encoding().encode_ordinary(chunk)
        # A huge run of one character class overflows tiktoken's regex stack, so pre-tokenize here.
        no_split_encoding = self._encoding(r"(?s).+")
        matches = regex.finditer(SPLIT_PATTERN, chunk)
        return [
            token
            for match in matches
            for token in no_split_encoding.encode_ordinary(match[0])
        ]

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of the full text."""
        encoded_chunks = map(
            self._encode_chunk, split_into_safe_chunks(text, self._chunk_chars)
        )
        return np.concatenate(
            [np.fromiter(ids, _ID_TYPE, len(ids)) for ids in encoded_chunks]
        )

    def decode(self, ids: np.ndarray) -> bytes | None:
        """Decode token ids to bytes, or return None if any id is out of vocabulary."""
        try:
            return self._encoding().decode_bytes(ids.tolist())
        except (KeyError, OverflowError):
            return None


def _broadcast_ranks(df: DataFrame, rank_file: str | None) -> Broadcast:
    path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
    if path.stat().st_size > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{path} is too large to be a rank file.")
    return df.sparkSession.sparkContext.broadcast(path.read_bytes())


def encode(
    docs: DataFrame,
    rank_file: str | None = None,
    packed: bool = False,
    verify: bool = False,
    chunk_chars: int = 50_000,
) -> DataFrame:
    """Tokenize each full text, adding ``token_ids`` and the token count ``n_tokens``.

    ``rank_file`` is read on the driver, by default from the directory in the ``TOKENIZER_DIR``
    environment variable. With ``packed``, the ids are stored as one binary value of little-endian
    32-bit integers, the format training data loaders read, instead of an array. With ``verify``,
    the ids are decoded immediately, and ``round_trip`` reports whether they match the text's bytes.

    Long texts are encoded in chunks of about ``chunk_chars``, which does not change the result.
    Null and empty texts have no tokens. Rows are encoded independently, so document ids and
    duplicates have no effect. Empty input returns an empty result.
    """
    ranks = _broadcast_ranks(docs, rank_file)
    fields = [f"token_ids {'binary' if packed else 'array<int>'}", "n_tokens bigint"]

    def encode_batch(tokenizer: ByteTokenizer, texts: list[str]) -> pa.StructArray:
        batch_ids = [tokenizer.encode(text) for text in texts]
        counts = np.array([len(ids) for ids in batch_ids])
        if packed:
            columns = {"token_ids": [ids.tobytes() for ids in batch_ids]}
        else:
            columns = {
                "token_ids": build_list_array(
                    counts, np.concatenate(batch_ids).astype(np.int32)
                )
            }
        columns["n_tokens"] = counts
        if verify:
            columns["round_trip"] = [
                tokenizer.decode(ids) == text.encode()
                for ids, text in zip(batch_ids, texts)
            ]
        return pa.record_batch(columns).to_struct_array()

    @F.arrow_udf(", ".join(fields + ["round_trip boolean"] * verify))
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = ByteTokenizer(ranks.value, chunk_chars)
        for texts in batches:
            for batch_slice in slice_by_text_bytes(texts, _BATCH_BYTES):
                yield encode_batch(
                    tokenizer, texts[batch_slice].fill_null("").to_pylist()
                )

    return with_struct_fields(docs, encode_udf("text"))


def _unpack_token_ids(value: pa.Scalar) -> np.ndarray:
    """Read token ids from an array or packed binary value, using -1 for null or malformed ids."""
    if not value.is_valid:
        return np.empty(0, _ID_TYPE)
    if isinstance(value, pa.ListScalar):
        return value.values.fill_null(-1).to_numpy()
    data = value.as_buffer()
    return (
        np.array([-1])
        if data.size % _ID_TYPE.itemsize
        else np.frombuffer(data, _ID_TYPE)
    )


def decode(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Decode each row's ``token_ids``, packed or not, into the binary column ``decoded``.

    The output is binary because a slice of ids may end in the middle of a character. Null or empty
    ``token_ids`` decode to empty bytes, and a row containing a null or unknown id decodes to null.
    """
    ranks = _broadcast_ranks(encoded, rank_file)

    @F.arrow_udf("binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = ByteTokenizer(ranks.value)
        for batch in batches:
            batch_ids = [_unpack_token_ids(value) for value in batch]
            for batch_slice in slice_by_weight(
                [ids.nbytes for ids in batch_ids], _BATCH_BYTES
            ):
                yield pa.array(
                    [tokenizer.decode(ids) for ids in batch_ids[batch_slice]],
                    pa.binary(),
                )

    return with_struct_fields(
        encoded, F.struct(decode_udf("token_ids").alias("decoded"))
    )
