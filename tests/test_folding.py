"""Tests for deduplicating identical rows in size-bounded partitions."""

from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from sheettrail.operators import folding
from tests.support import to_multiset, make_df

SCHEMA = "uuid string, value string"


@pytest.mark.parametrize("values, length", [(400, 100), (4_000, 100), (400, 1_000)])
def test_partition_size_stays_bounded_for_skewed_key(
    spark, monkeypatch, values, length
):
    monkeypatch.setattr(folding, "TASK_BYTES", 20_000)
    df = make_df(spark, SCHEMA, [("nan", str(n).ljust(length)) for n in range(values)])
    rows_per_partition = to_multiset(
        folding.deduplicate_with_counts(df, ["uuid"]).select(spark_partition_id())
    )
    assert rows_per_partition.total() == values
    assert max(rows_per_partition.values()) * length < 2 * folding.TASK_BYTES


def test_deduplicates_regardless_of_range_partition_boundaries(spark, monkeypatch):
    monkeypatch.setattr(folding, "TASK_BYTES", 1_000)
    values = [None, "", "nan", "a"]
    rows = [
        (uuid, value)
        for i, uuid in enumerate(values, 1)
        for value in values
        for _ in range(i**3)
    ]
    deduplicated_df = folding.deduplicate_with_counts(
        make_df(spark, SCHEMA, rows).repartition(4), ["uuid"]
    )
    assert to_multiset(deduplicated_df) == to_multiset(
        (*row, count) for row, count in Counter(rows).items()
    )


def test_empty_input_returns_no_rows(spark):
    assert folding.deduplicate_with_counts(
        make_df(spark, SCHEMA, []), ["uuid"]
    ).isEmpty()
