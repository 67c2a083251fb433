"""Byte-level BPE encoding and decoding with the tiktoken library and a local rank file."""

import base64
import re
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from varloom.llm.texts import TextFunction, map_texts

# Pre-tokenization pattern used by the public byte-level vocabularies. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions that always end a pre-token: whitespace after non-whitespace, and the end of a run of letters or
# digits. These are defined in terms of ASCII only, so they do not depend on the Unicode version.
_SAFE_BOUNDARY = re.compile(
    r"(?<=\S)(?=[ \t-\r])|(?<=[A-Za-z])(?=[!-@\[-`{-~])|(?<=[0-9])(?=[!-/:-~])"
)


class Codec:
    """BPE tokenizer built from the contents of a rank file, which has one base64 token and its id per line."""

    def __init__(self, rank_file: bytes):
        lines = map(bytes.split, filter(None, rank_file.splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._library = self._encoding(SPLIT_PATTERN)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    @cached_property
    def _without_splitting(self) -> tiktoken.Encoding:
        return self._encoding("(?s).+")

    def encode(self, text: str, chunk_chars: int = 1 << 15) -> bytes:
        """Encode text as little-endian uint32 token ids. The result does not depend on `chunk_chars`."""
        return b"".join(
            self._encode_part(chunk, 2 * chunk_chars)
            for chunk in _parts(text, chunk_chars)
        )

    def _encode_part(self, chunk: str, max_chars: int) -> bytes:
        if len(chunk) <= max_chars:
            return _encode_token_ids(self._library, chunk)
        # Pre-tokenize here because tiktoken's regex engine overflows its stack on very long runs of whitespace.
        return b"".join(
            _encode_token_ids(self._without_splitting, match[0])
            for match in regex.finditer(SPLIT_PATTERN, chunk)
        )

    def decode(self, ids: bytes) -> bytes:
        """Decode token ids to raw bytes, which may be invalid UTF-8 if the ids cover only part of a text."""
        token_ids = np.frombuffer(ids, dtype="<u4")
        chunk_size = 1 << 16
        chunks = (
            token_ids[start : start + chunk_size].tolist()
            for start in range(0, len(token_ids), chunk_size)
        )
        return b"".join(map(self._library.decode_bytes, chunks))


def _encode_token_ids(encoding: tiktoken.Encoding, text: str) -> bytes:
    return (
        encoding.encode_to_numpy(text, disallowed_special=())
        .astype("<u4", copy=False)
        .tobytes()
    )


def _parts(text: str, chunk_chars: int) -> Iterator[str]:
    """Split text into chunks, ending each at the first safe boundary after `chunk_chars` characters."""
    start = 0
    while start < len(text):
        boundary = _SAFE_BOUNDARY.search(text, start + chunk_chars)
        end = boundary.start() if boundary else len(text)
        yield text[start:end]
        start = end


def _shared(df: DataFrame, rank_file: str | Path) -> Broadcast:
    """Broadcast the rank file so executors do not need a local copy. Its size depends only on the vocabulary."""
    return df.sparkSession.sparkContext.broadcast(Path(rank_file).read_bytes())


def encode_texts(docs: DataFrame, rank_file: str | Path) -> DataFrame:
    """Tokenize each full text, adding `ids` (little-endian uint32 token ids) and `n_tokens`.

    No special tokens are added or recognized. Null and empty texts produce no ids. All rows are preserved,
    empty input produces empty output, and no shuffle occurs. Existing columns with these names are overwritten.
    """
    broadcast_ranks = _shared(docs, rank_file)

    def make_encoder() -> TextFunction:
        codec = Codec(broadcast_ranks.value)
        return lambda texts: pa.array(map(codec.encode, texts.to_pylist()), pa.binary())

    encoded_df = docs.withColumn("ids", map_texts(make_encoder, "binary"))
    return encoded_df.withColumn("n_tokens", expr("octet_length(ids) div 4"))


def decode_ids(encoded_df: DataFrame, rank_file: str | Path) -> DataFrame:
    """Decode `ids` into a binary `decoded` column. Null ids decode to empty bytes; an unknown id raises an error."""
    broadcast_ranks = _shared(encoded_df, rank_file)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(broadcast_ranks.value)
        for batch in batches:
            yield pa.array(
                (codec.decode(ids.as_py() or b"") for ids in batch), pa.binary()
            )

    return encoded_df.withColumn("decoded", arrow_udf(decode, "binary")("ids"))
