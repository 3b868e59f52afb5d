"""Tests for each stage of the corpus pipeline."""

import hashlib
from string import ascii_letters

import pytest

import corpus_pipeline
from sheettrail.llm.steps import settle
from tests.llm.support import by_id, prose, with_conflicting_columns
from tests.support import to_multiset, make_df

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
PASSAGE = prose(90, 500)


def write_corpus(spark, folder, texts: dict, labels: list) -> str:
    rows = [
        (i, text, None, ["a", "b", None][(i or 0) % 3], text and len(text) or 0)
        for i, text in texts.items()
    ]
    documents_df = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows + rows[:1]),
        "score",
        "spans",
        "copies",
        "token_ids",
    )
    documents_df.write.parquet(f"{folder}/documents.parquet")
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    texts = {doc_id: prose(60 + 5 * doc_id, doc_id) for doc_id in range(60)}
    # Add low-quality texts, an exact and a near duplicate, a shared passage (standalone and embedded), and edge cases.
    texts |= {
        100 + seed: prose(60 + 15 * seed, seed).upper().replace(" ", "!! ")
        for seed in range(20)
    }
    texts |= {200: texts[1], 201: f"{texts[2]} more", 202: PASSAGE}
    texts |= {203: f"{prose(80, 203)}<{PASSAGE}", 204: f"{PASSAGE}>{prose(80, 204)}"}
    texts |= {300: None, 301: "", 302: prose(30_000, 302), None: prose(50, 303)}
    labels = [(doc_id, int(doc_id < 100)) for doc_id in (*range(60), *range(100, 115))]
    folder = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        texts,
        labels + [(300, 1), (301, 1), (302, 1)],
    )
    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(settle(stage(spark, results[-1], folder)))
    return results


def dropped(before_df, after_df) -> set:
    return {
        doc_id
        for (doc_id,) in to_multiset(before_df, "doc_id").keys()
        - to_multiset(after_df, "doc_id").keys()
    }


def test_intermediate_stages_preserve_document_schema(stages):
    assert all(
        stage_df.dtypes == stages[0].select(*corpus_pipeline.COLUMNS).dtypes
        for stage_df in stages[1:-1]
    )


def test_quality_filter_drops_low_quality_documents(stages):
    assert dropped(*stages[0:2]) == set(range(100, 120))


def test_deduplication_keeps_one_document_per_group(stages):
    assert dropped(*stages[1:3]) == {200, 201, None}
    assert 0 in by_id(stages[2])


def test_removes_repeated_passages_and_preserves_other_texts(stages):
    before, after = map(by_id, stages[2:4])
    assert dropped(*stages[2:4]) == {202}
    changed = {
        doc_id: (row.text, row.n_chars)
        for doc_id, row in after.items()
        if row != before[doc_id]
    }
    expected_texts = {203: f"{prose(80, 203)}<", 204: f">{prose(80, 204)}"}
    assert changed == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }


def test_removes_repeated_passages_over_fifty_words_regardless_of_word_length(spark):
    # Synthetic inputs mapped to their expected output. The 51 letters take 101 bytes, the minimum for 51 words.
    letters = " ".join(ascii_letters[:51])
    fifty_words = " ".join(map(str, range(50)))
    lines = "\r\n".join(f"é\t{letter}" for letter in ascii_letters[:30])
    expected_texts = {
        f"one {letters} two": "one  two",
        f"{letters}\nthree": "\nthree",
        f"水 {lines}": "水 ",
        f"four {lines} five": "four  five",
        f"six {'or ' * 60}seven": "six  seven",
        f"eight {fifty_words} nine": f"eight {fifty_words} nine",
        f"ten {fifty_words} twelve": f"ten {fifty_words} twelve",
    }
    rows = [
        (doc_id, text, None, "a", len(text))
        for doc_id, text in enumerate([*expected_texts, letters])
    ]
    result_df = corpus_pipeline.cut_repeated_passages(
        spark, make_df(spark, DOCUMENT_SCHEMA, rows), ""
    )
    assert to_multiset(result_df, "text", "n_chars") == to_multiset(
        [(text, len(text)) for text in expected_texts.values()]
    )


def test_mixing_upsamples_whole_documents(stages):
    mixed_counts = to_multiset(stages[4])
    assert (
        mixed_counts.keys() <= to_multiset(stages[3]).keys()
        and max(mixed_counts.values()) == 2
    )


def test_tokenizes_every_document_copy(stages):
    expected = [
        (row.doc_id, hashlib.sha256((row.text or "").encode()).hexdigest())
        for row in stages[4].collect()
    ]
    assert to_multiset(stages[5], "doc_id", "decoded_sha256") == to_multiset(expected)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {}, [])).count() == 0
    )
