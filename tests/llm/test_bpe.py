"""Test chunked BPE encoding against unchunked tiktoken output, and round-trip decoding."""

import base64
import hashlib
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sheettrail.llm import bpe, queries
from sheettrail.llm.vocabulary import resolve_vocabulary_path
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df, sample_folder


@pytest.fixture(scope="module")
def whole():
    lines = map(
        bytes.split,
        Path(resolve_vocabulary_path(queries.BYTE_RANKS)).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.ByteBpe(resolve_vocabulary_path(queries.BYTE_RANKS))


@pytest.fixture(scope="module")
def tiny_chunks():
    return bpe.ByteBpe(resolve_vocabulary_path(queries.BYTE_RANKS), chunk_chars=3)


def test_sample_documents_match_tiktoken(spark, whole):
    reference_rows = [
        (row["doc_id"], whole(row["text"]), row["text"].encode())
        for row in read_sample_rows("documents")
    ]
    expected = [
        (doc_id, len(ids) // 4, *(hashlib.sha256(x).hexdigest() for x in (ids, data)))
        for doc_id, ids, data in reference_rows
    ]
    assert to_multiset(
        queries.byte_bpe_round_trip(spark, sample_folder("sf0.001"))
    ) == to_multiset(expected)


@settings(max_examples=400, deadline=None)
@given(st.text(" \n\t\r\x1c\x85 'stlvea19.,!/é水。"))
def test_chunking_at_safe_boundaries_preserves_token_ids(whole, tiny_chunks, text):
    assert tiny_chunks.encode(text).tobytes() == whole(text)


def test_edge_case_and_long_texts_round_trip(spark, whole, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        prose(100_000, 1),
        "ab" * 100_000,
        "水" * 70_000 + "。水",
    ]
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts),
        "token_ids",
        "n_tokens",
        "decoded",
        "extra.column",
    )
    rows_by_id = by_id(
        bpe.decode_tokens(bpe.encode_texts(documents_df, vocabulary), vocabulary)
    )
    for doc_id, text in enumerate(texts):
        row = rows_by_id[doc_id]
        assert (row.token_ids, 4 * row.n_tokens, row.decoded) == (
            whole(text),
            len(whole(text)),
            (text or "").encode(),
        )
        assert row["extra.column"] == "clash"


def test_long_whitespace_run_does_not_overflow_regex_engine(vocabulary):
    text = "a" + " " * 2_000_000 + "b"
    assert vocabulary.decode(vocabulary.encode(text)) == text.encode()


def test_partial_utf8_character_decodes_to_raw_bytes(vocabulary):
    decoded_prefix = vocabulary.decode(vocabulary.encode("👩")[:1])
    assert 0 < len(decoded_prefix) < 4 and "👩".encode().startswith(decoded_prefix)


@pytest.mark.parametrize("rows", [[], [(None, "a"), (1, "a"), (1, "a")]])
def test_encoding_returns_one_row_per_input_row(spark, vocabulary, rows):
    encoded_df = bpe.encode_texts(make_df(spark, DOCUMENT_SCHEMA, rows), vocabulary)
    assert to_multiset(encoded_df, "doc_id", "n_tokens") == to_multiset(
        (doc_id, 1) for doc_id, _ in rows
    )
