"""Tests for Elias-Fano encoding and for token file round trips, checked against whole-text tokenization."""

import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from sheettrail.llm import queries, token_files
from sheettrail.llm.elias_fano import EliasFano
from sheettrail.llm.token_files import (
    TokenEncoder,
    TokenShard,
    read_token_files,
    write_token_files,
)
from sheettrail.llm.vocabulary import resolve_vocabulary_path
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df, sample_folder


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder(
        resolve_vocabulary_path(queries.WORD_TOKENIZER), 2, by_word=True
    )


def expected_token_rows(
    texts: dict, tokenizer_name: str = queries.WORD_TOKENIZER, eos_id: int = 2
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(tokenizer_name))
    doc_ids = sorted(texts)
    ids = [
        [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, eos_id]
        for doc_id in doc_ids
    ]
    packed = [np.array(tokens, "<u4").tobytes() for tokens in ids]
    return list(
        zip(doc_ids, accumulate(map(len, ids), initial=0), map(len, ids), packed)
    )


@given(
    st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50), min_size=1),
    st.sampled_from([1, 150]),
)
def test_elias_fano_round_trip(values, copies):
    values = sorted(values * copies)[:1000]
    assert list(EliasFano.from_bytes(EliasFano.of(values).to_bytes())) == values


def test_elias_fano_size_is_near_theoretical_minimum():
    offsets = np.random.default_rng(0).integers(1, 2000, 20_000).cumsum()
    assert (
        8 * len(EliasFano.of(offsets).to_bytes()) / len(offsets)
        < np.log2(offsets[-1] / len(offsets)) + 2.3
    )


def test_sample_document_offsets_and_checksums_match_tokenizer(spark):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    expected = [
        (*location, zlib.crc32(ids)) for *location, ids in expected_token_rows(texts)
    ]
    assert to_multiset(
        queries.token_file_offsets(spark, sample_folder("sf0.001"))
    ) == to_multiset(expected)


def test_edge_case_rows_round_trip_across_shards(spark, encoder, tmp_path):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                prose(50_000, 0),
                *(prose(20, seed) for seed in range(300)),
            ],
            start=-5,
        )
    )
    texts |= {-(2**63): "first", 2**63 - 1: "last"}
    documents_df = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [*texts.items(), (None, "no id"), (9, texts[9]), (9, None)],
    ).repartition(5)
    folder = str(tmp_path / "token files")
    write_token_files(
        with_conflicting_columns(documents_df, "start", "data"),
        folder,
        encoder,
        shard_tokens=2000,
    )
    assert to_multiset(read_token_files(spark, folder)) == to_multiset(
        expected_token_rows(texts)
    )
    with pytest.raises(FileExistsError):
        write_token_files(documents_df, folder, encoder)


def test_random_access_with_bpe_tokenizer_and_wide_token_ids(spark, tmp_path):
    tokenizer_name = "byte_bpe_50k.json"
    texts = {3 * index: text for index, text in enumerate(EDGE_CASE_TEXTS)}
    encoder = TokenEncoder(resolve_vocabulary_path(tokenizer_name), 70_000)
    write_token_files(
        make_df(spark, DOCUMENT_SCHEMA, texts.items()), str(tmp_path), encoder
    )
    shards = [
        TokenShard(pa.memory_map(str(path))) for path in tmp_path.glob("shards/*.tok")
    ]
    actual = {
        i: ids.tobytes()
        for shard in shards
        for i in range(-1, 30)
        if (ids := shard.find(i)) is not None
    }
    assert actual == {
        doc_id: ids
        for doc_id, _, _, ids in expected_token_rows(texts, tokenizer_name, 70_000)
    }


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED_BYTES", 500)
    word_encoder, text_encoder = (
        TokenEncoder(resolve_vocabulary_path(queries.WORD_TOKENIZER), 2, by_word=mode)
        for mode in (True, False)
    )
    for text in (
        *filter(None, EDGE_CASE_TEXTS),
        *(prose(40, seed) for seed in range(20)),
    ):
        assert word_encoder.encode([text.encode()]) == text_encoder.encode(
            [text.encode()]
        )


def test_ignores_orphan_files_and_rejects_corrupt_shards(spark, encoder, tmp_path):
    write_token_files(make_documents_df(spark, ["one text"]), str(tmp_path), encoder)
    (shard,) = tmp_path.glob("shards/*.tok")
    # Simulate a partial file left by a failed task, then a corrupted byte.
    shard.with_name("from-0-unfinished.tok").write_bytes(shard.read_bytes()[:30])
    assert read_token_files(spark, str(tmp_path)).count() == 1
    shard.write_bytes(shard.read_bytes()[:-1] + b"\xff")
    with pytest.raises(PythonException, match="damaged"):
        read_token_files(spark, str(tmp_path)).collect()


def test_empty_input_round_trip(spark, encoder, tmp_path):
    write_token_files(make_documents_df(spark, []), str(tmp_path), encoder)
    assert read_token_files(spark, str(tmp_path)).count() == 0
