import base64
import hashlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.samples import read_column_by_id, documents
from tests.support import assert_same_rows, collect_rows
from varloom.llm import jobs
from varloom.llm.bpe import SPLIT_PATTERN, Codec, decode_ids, encode_texts

RANK_FILE = jobs.get_tokenizer_path("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def codec():
    return Codec(RANK_FILE.read_bytes())


@pytest.fixture(scope="module")
def library_ids():
    lines = map(bytes.split, RANK_FILE.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(
        encoding.encode_ordinary(text or ""), dtype="<u4"
    ).tobytes()


def test_job_matches_tiktoken_and_round_trips(spark, corpus, library_ids):
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(ids := library_ids(text)) // 4,
            "ids_sha256": hashlib.sha256(ids).hexdigest(),
            "decoded_sha256": hashlib.sha256((text or "").encode()).hexdigest(),
        }
        for doc_id, text in read_column_by_id(corpus, "documents", "text").items()
    ]
    assert_same_rows(jobs.encode_and_decode(spark, corpus), expected)


@settings(max_examples=400, deadline=None)
@given(st.text("aslre'é漢19٣.!  \n\t \x1c😀", max_size=40), st.integers(1, 6))
def test_chunking_at_safe_boundaries_preserves_token_ids(
    codec, library_ids, text, chunk_chars
):
    assert codec.encode(text, chunk_chars) == library_ids(text)


def test_round_trips_whitespace_run_too_long_for_tiktoken(codec):
    text = "a" + " " * 1_200_000 + "b"
    assert codec.decode(codec.encode(text)) == text.encode()


def test_partial_utf8_character_decodes_to_raw_bytes(codec):
    prefix = codec.decode(codec.encode("漢")[:4])
    assert prefix and prefix != "漢".encode() and "漢".encode().startswith(prefix)


def test_handles_duplicate_rows_column_collisions_and_empty_input(spark):
    docs = documents(spark, [(None, None), (1, "a b"), (1, "a b")]).withColumns(
        {"ids": lit(1), "decoded": lit(2)}
    )
    rows = collect_rows(decode_ids(encode_texts(docs, RANK_FILE), RANK_FILE))
    assert [(row.doc_id, row.n_tokens, row.decoded) for row in rows] == [
        (None, 0, b""),
        *[(1, 2, b"a b")] * 2,
    ]
    assert not collect_rows(
        decode_ids(encode_texts(docs.limit(0), RANK_FILE), RANK_FILE)
    )
