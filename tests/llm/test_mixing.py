"""Test source targets against a reference calculation, and Pareto sampling size, inclusion probabilities and determinism."""

import random
from collections import defaultdict
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import col

from sheettrail.llm import mixing, queries
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    prose,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, make_df, sample_folder

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def compute_source_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source or "")),
            cycle([5, 2, 1]),
        )
    )
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while True:
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_targets = {
            source: 2 * sizes[source]
            for source in allocations
            if allocations[source] > 2 * sizes[source]
        }
        if not capped_targets:
            return targets | allocations
        targets, remaining_budget = targets | capped_targets, remaining_budget - sum(
            capped_targets.values()
        )
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }


def assert_valid_mix(plan_df, input_rows):
    rows_by_id = by_id(plan_df)
    rows_by_source = defaultdict(list)
    assert len(rows_by_id) == len(input_rows)
    for doc_id, text, source in input_rows:
        assert rows_by_id[doc_id]["size"] == len(split_words(text))
        rows_by_source[source].append(rows_by_id[doc_id])
    sizes = {
        source: sum(row["size"] for row in group)
        for source, group in rows_by_source.items()
    }
    for source, target in compute_source_targets(sizes).items():
        group = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in group
        )
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row["size"] for row in group) / 2 + 1e-6
        )
        sampling_rate = target / (sizes[source] or 1)
        assert all(
            row.taken == row.copies * row["size"]
            and abs(row.copies - sampling_rate) < 1
            for row in group
        )


def test_sample_documents_produce_valid_mix(spark):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_sample_rows("documents", "sf0.01")
    ]
    assert_valid_mix(queries.source_mix(spark, sample_folder("sf0.01")), rows)


def test_mix_with_edge_cases_and_skew_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    sources = ["hot"] * 6 + [None, "", "Z", "a", "￮", "😀"]
    texts = [
        *EDGE_CASE_TEXTS,
        prose(30_000, 0),
        *(prose(rng.randint(1, 90), seed % 50) for seed in range(2000)),
    ]
    rows = [
        *((doc_id, text, rng.choice(sources)) for doc_id, text in enumerate(texts)),
        (-1, None, "wordless"),
    ]
    documents_df = with_conflicting_columns(
        make_df(spark, SOURCE_DOCUMENT_SCHEMA, rows),
        "size",
        "target",
        "copies",
        "liking",
        "row",
    )
    plan_df = mixing.plan_mix(documents_df, queries.training_mix())
    assert_valid_mix(plan_df, rows)
    assert to_multiset(
        mixing.plan_mix(documents_df.repartition(7), queries.training_mix())
    ) == to_multiset(plan_df)
    mixed_df = mixing.mix_documents(documents_df, queries.training_mix())
    assert mixed_df.columns == documents_df.columns
    assert to_multiset(mixed_df, "doc_id") == {
        (row.doc_id,): row.copies for row in plan_df.collect() if row.copies
    }


def test_preferred_documents_are_sampled_at_expected_rate(spark):
    columns = "id AS doc_id", "'one word' AS text", "IF(id < 30000, 'a', 'b') AS source"
    documents_df = spark.range(40_000).selectExpr(*columns)
    plan_df = mixing.plan_mix(
        documents_df,
        mixing.MixConfig({"a": 1}, budget=0.375, preference=col("doc_id") % 2),
    )
    sampled_ids = np.array(
        [
            doc_id
            for (doc_id,) in plan_df.filter("copies = 1").select("doc_id").collect()
        ]
    )
    assert len(sampled_ids) == 15_000 and sampled_ids.max() < 30_000
    assert np.mean(sampled_ids % 2) == pytest.approx(0.5 + mixing.TILT / 8, abs=0.012)


def test_drops_null_ids_and_deduplicates_by_id(spark):
    documents_df = make_df(
        spark,
        SOURCE_DOCUMENT_SCHEMA,
        [(None, "a", "s"), (1, "a b", "s"), (1, "a b", "s"), (1, "a", "s")],
    )
    assert to_multiset(
        mixing.plan_mix(documents_df, mixing.MixConfig([1], budget=5.0))
    ) == to_multiset([(1, 2, 2, 4.0, 4, 2)])


def test_empty_input_returns_no_rows(spark):
    assert (
        mixing.plan_mix(
            make_df(spark, SOURCE_DOCUMENT_SCHEMA, []), queries.training_mix()
        ).count()
        == 0
    )
