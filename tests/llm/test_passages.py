"""Test passage deduplication against a brute-force count of all minimum-length substrings."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sheettrail.llm import passages, queries
from sheettrail.llm.phrases import PhraseChunker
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


def brute_force_passage_dedup(texts: list, min_bytes: int) -> list[tuple[list, bytes]]:
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(data[offset : offset + min_bytes])
        for data in encoded
        for offset in range(len(data) - min_bytes + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - min_bytes + 1):
            if counts[hash(data[offset : offset + min_bytes])] > 1:
                duplicate_mask[offset : offset + min_bytes] = b"x" * min_bytes
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def assert_matches_brute_force(documents_df, texts, min_bytes):
    rows_by_id = by_id(
        passages.remove_repeated_passages(documents_df, min_bytes=min_bytes)
    )
    for doc_id, expected in enumerate(brute_force_passage_dedup(texts, min_bytes)):
        assert (
            list(map(tuple, rows_by_id[doc_id].spans)),
            rows_by_id[doc_id].kept,
        ) == expected


def test_sample_documents_match_brute_force(spark):
    rows = read_sample_rows("documents")
    sizes = [len(row["text"].encode()) for row in rows]
    expected = [
        (
            row["doc_id"],
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for row, size, (spans, retained_bytes) in zip(
            rows, sizes, brute_force_passage_dedup([row["text"] for row in rows], 400)
        )
    ]
    assert to_multiset(
        queries.repeated_passages(spark, sample_folder("sf0.001"))
    ) == to_multiset(expected)


def test_handles_edge_cases_and_duplicates_near_min_length(spark):
    rng = random.Random(1)
    shared_passage = prose(90, 2)
    long_text = prose(40_000, 3)
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 400,
        "b" * 401,
        "ab " * 900,
        long_text,
        long_text[5_000:90_000],
        *[prose(300, 4)] * 60,
    ]
    for size in (*range(396, 406), 480, 799):
        passage = "".join(rng.choices("abcdefgh", k=size))
        texts += [
            f"{prose(50, size)}<{passage}>{prose(50, -size - 1)}",
            f"{passage}]",
            f"[{passage}",
        ]
    text_to_split = "".join(rng.choices("abcdefgh", k=600))
    texts += [
        text_to_split[:300],
        text_to_split[300:],
        text_to_split,
        f"{prose(80, 5)} | {prose(80, 5)}",
    ]
    texts += [
        f"{prose(seed % 40, 100 + seed)} {shared_passage} {prose(20, 900 + seed)}"
        for seed in range(150)
    ]
    assert_matches_brute_force(
        with_conflicting_columns(
            make_documents_df(spark, texts), "spans", "kept", "data", "start"
        ),
        texts,
        400,
    )


@pytest.mark.parametrize("length", [10, 23, 64])
def test_texts_with_overlapping_fragments_match_brute_force(spark, length):
    rng = random.Random(length)
    source_text = "".join(rng.choices("abcé", k=150 * length))

    def sample_fragment():
        start = rng.randrange(len(source_text))
        return source_text[start : start + rng.randint(1, 2 * length)] * rng.choice(
            [1, 1, 1, 3]
        )

    texts = [
        "".join(sample_fragment() for _ in range(rng.randint(0, 6))) for _ in range(80)
    ]
    assert_matches_brute_force(make_documents_df(spark, texts), texts, length)


@given(
    st.binary(max_size=60),
    st.binary(max_size=60),
    st.binary(min_size=1, max_size=90),
    st.integers(10, 90),
)
def test_core_phrase_keys_are_independent_of_surrounding_bytes(
    prefix, suffix, pattern, length
):
    chunker = PhraseChunker(length)
    passage = (pattern * length)[:length]

    def get_core_keys(data, start):
        phrases = chunker.phrases(data)
        phrases = phrases[phrases["start"] >= start]
        assert phrases["start"][0] - start < chunker.gap
        return phrases["key"][
            : np.searchsorted(phrases["length"].cumsum(), chunker.core_bytes) + 1
        ].tolist()

    assert get_core_keys(prefix + passage + suffix, len(prefix)) == get_core_keys(
        passage, 0
    )


def test_strict_mode_also_removes_duplicate_ngrams_below_min_bytes(spark):
    rng = random.Random(7)
    source_words = prose(3_000, 8).split()
    min_bytes = 100
    ngram_size = 9
    starts = [rng.randrange(len(source_words)) for _ in range(180)]
    fragments = [
        " ".join(source_words[start : start + rng.randint(1, 3 * ngram_size)])
        for start in starts
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * ngram_size,
        "b " * (ngram_size + 1),
        *map("\n".join, zip(fragments[::2], fragments[1::2])),
    ]
    encoded = [(text or "").encode() for text in texts]

    def get_ngram_spans(data):
        word_spans = [match.span() for match in re.finditer(rb"\S+", data)]
        return [
            (start, end)
            for (start, _), (_, end) in zip(word_spans, word_spans[ngram_size - 1 :])
        ]

    counts = Counter(
        data[start:end] for data in encoded for start, end in get_ngram_spans(data)
    )
    documents_df = with_conflicting_columns(
        make_documents_df(spark, texts), "strict_spans", "strict_kept"
    )
    rows_by_id = by_id(
        passages.remove_repeated_passages(
            documents_df, min_bytes=min_bytes, strict_words=ngram_size
        )
    )
    for doc_id, (data, (spans, retained_bytes)) in enumerate(
        zip(encoded, brute_force_passage_dedup(texts, min_bytes))
    ):
        row, duplicate_mask = rows_by_id[doc_id], bytearray(len(data))
        for start, end in [
            *spans,
            *(span for span in get_ngram_spans(data) if counts[data[slice(*span)]] > 1),
        ]:
            duplicate_mask[start:end] = b"x" * (end - start)
        assert (list(map(tuple, row.spans)), row.kept) == (spans, retained_bytes)
        assert list(map(tuple, row.strict_spans)) == [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ]
        assert row.strict_kept == bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    assert any(row.strict_spans and not row.spans for row in rows_by_id.values())


def test_handles_null_ids_duplicate_ids_and_utf8_boundaries(spark):
    shared = "0123456789abcdef"
    rows = [
        (None, shared),
        (1, f"{shared}é"),
        (1, f"{shared}é"),
        (2, f"{shared}è!"),
        (3, "only here, though twice"),
    ]
    documents_df = make_df(spark, DOCUMENT_SCHEMA, [*rows, rows[-1]])
    deduplicated_df = passages.remove_repeated_passages(
        documents_df, min_bytes=12, whole_characters=True
    )
    expected = [(None, shared), (1, ""), (1, ""), (2, "!"), rows[-1], rows[-1]]
    assert to_multiset(
        deduplicated_df.selectExpr("doc_id", "string(kept)")
    ) == to_multiset(expected)


def test_empty_input_returns_no_rows(spark):
    assert passages.remove_repeated_passages(make_documents_df(spark, [])).count() == 0


def test_empty_input_returns_no_rows_in_strict_mode(spark):
    assert (
        passages.remove_repeated_passages(
            make_documents_df(spark, []), strict_words=51
        ).count()
        == 0
    )
