"""Tests for the quality rule ensemble: held-out accuracy and compiled scoring expressions."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import when

from sheettrail.llm import quality, queries
from sheettrail.llm.trees import Condition
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_final_plan, make_df, sample_folder

LABEL_SCHEMA = "doc_id bigint, quality int"


@pytest.fixture(scope="module")
def sample(spark):
    return [
        queries.read_table(spark, sample_folder("sf0.01"), name)
        for name in ("documents", "labels")
    ]


def test_held_out_accuracy(spark):
    scored = by_id(queries.quality_scores(spark, sample_folder("sf0.01")))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored.values()
    )
    held_out = [
        row
        for row in read_sample_rows("labels", "sf0.01")
        if scored[row["doc_id"]].held_out
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    scored[row["doc_id"]].predicted == label
                    for row in held_out
                    if row["quality"] == label
                ]
            )
            >= 0.9
        )


def test_held_out_labels_do_not_leak_into_training(sample):
    documents_df, labels_df = sample
    flipped_df = labels_df.withColumn(
        "quality",
        when(queries.is_held_out(), 1 - labels_df.quality).otherwise(labels_df.quality),
    )
    original_scores, flipped_scores = (
        to_multiset(queries.with_quality(documents_df, df), "doc_id", "score")
        for df in (labels_df, flipped_df)
    )
    assert original_scores == flipped_scores


def test_lasso_model_is_sparse_and_scoring_avoids_shuffle(sample):
    model = quality.fit_quality_rules(*sample)
    assert 0 < len(model.weights) <= 15 and str(model).count(" if ") == len(
        model.weights
    )
    assert not quality.fit_quality_rules(*sample, penalty=1.0).weights
    assert "Exchange" not in get_final_plan(quality.score_quality(sample[0], model))


def test_compiled_rules_apply_their_weights(spark):
    words_index, digit_share_index = (
        quality.STATISTICS.index(name) for name in ("words", "digit_share")
    )
    rule = (Condition(words_index, True, 1.5), Condition(digit_share_index, False, 0.1))
    model = quality.RuleEnsemble(-1.0, {rule: 3.0})
    scored = by_id(
        quality.score_quality(make_documents_df(spark, ["a", "a b", "a 1"]), model)
    )
    assert [scored[doc_id].score for doc_id in range(3)] == pytest.approx(
        1 / (1 + np.exp([1, -2, 1]))
    )


def test_scores_edge_case_rows(spark):
    # The all-caps texts represent low-quality documents.
    texts = [
        *EDGE_CASE_TEXTS,
        prose(100_000, 0),
        *(prose(50, seed) for seed in range(30)),
        *["BUY!! NOW!! " * 20] * 30,
    ]
    documents_df = make_df(
        spark, DOCUMENT_SCHEMA, [*enumerate(texts), (None, texts[-1]), (8, texts[8])]
    )
    documents_df = with_conflicting_columns(
        documents_df, "score", "statistics", "quality", "predicted"
    )
    labels = [(doc_id, int(doc_id < 38)) for doc_id in range(8, 68)] + [
        (0, None),
        (None, 1),
        (1, 7),
        (8, 1),
        (999, 0),
    ]
    model = quality.fit_quality_rules(
        documents_df,
        with_conflicting_columns(make_df(spark, LABEL_SCHEMA, labels), "text"),
        sample_rows=50,
    )
    scored = quality.score_quality(documents_df, model).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(texts) + 2 and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] and scores[None] == scores[67] < 0.3 < scores[8]


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(0, 1)], 0.75)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    documents_df = make_documents_df(spark, ["a", "b c"])
    model = quality.fit_quality_rules(
        documents_df, make_df(spark, LABEL_SCHEMA, labels)
    )
    assert to_multiset(quality.score_quality(documents_df, model), "score") == {
        (score,): 2
    }
    empty_df = make_documents_df(spark, [])
    assert (
        queries.with_quality(empty_df, make_df(spark, LABEL_SCHEMA, labels)).count()
        == 0
    )
