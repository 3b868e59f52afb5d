"""Tests that sketches and samples stay within their error bounds, even when the data exceeds the sketch capacity."""

import json
import math
import random
from collections import Counter, defaultdict
from datetime import date
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit, struct, to_json, when

from sheettrail.functions.columns import timestamp_ntz_lit
from sheettrail.operators import estimates
from sheettrail.operators.activity import audit_sample
from tests.awkward import generate_edge_case_tables
from tests.support import to_multiset, day, edit, make_table_df

SAMPLE_COLUMNS = (
    "entity",
    "uuid",
    "field_name",
    "old_value",
    "new_value",
    "changed_at",
)


@pytest.fixture(scope="module")
def awkward():
    return generate_edge_case_tables(seed=1)


def filter_edits(log_rows):
    return [
        row
        for row in log_rows
        if not row["field_name"].startswith(("NEW_", "DELETED_"))
    ]


def make_edit_log(spark, start, end, day_number):
    """Build a change log with one edit per uuid in the range [start, end)."""
    constants = {"entity": "tech", "field_name": "f", "old_value": "x"}
    df = spark.range(start, end).withColumns(
        {name: lit(value) for name, value in constants.items()}
    )
    return df.withColumns(
        {
            "uuid": col("id").cast("string"),
            "changed_at": timestamp_ntz_lit(day(day_number)),
        }
    )


def test_estimates_changed_keys_for_small_log(spark, awkward):
    uuids_by_month = defaultdict(list)
    for row in (
        row for row in filter_edits(awkward["change_log"]) if row["uuid"] is not None
    ):
        uuids_by_month[row["entity"], row["changed_at"].date().replace(day=1)].append(
            row["uuid"]
        )
    sketches_df = estimates.monthly_key_sketches(
        make_table_df(spark, "change_log", awkward["change_log"])
    )
    actual = estimates.estimate_changed_keys_by_month(sketches_df).collect()
    assert len(actual) == len(uuids_by_month)
    for entity, month, change_count, month_keys, keys_to_date in actual:
        cumulative_uuids = {
            uuid
            for key, uuids in uuids_by_month.items()
            if key[0] == entity and key[1] <= month
            for uuid in uuids
        }
        assert change_count == len(uuids_by_month[entity, month])
        assert (month_keys, keys_to_date) == pytest.approx(
            (len(set(uuids_by_month[entity, month])), len(cumulative_uuids)), abs=1
        )


def test_estimates_changed_keys_for_large_overlapping_key_sets(spark):
    log_df = make_edit_log(spark, 0, 300_000, 1).union(
        make_edit_log(spark, 200_000, 400_000, 40)
    )
    sketches_df = estimates.monthly_key_sketches(
        log_df.union(make_edit_log(spark, 350_000, 900_000, 70))
    )
    cumulative_counts = [
        row.keys_to_date
        for row in estimates.estimate_changed_keys_by_month(sketches_df)
        .orderBy("month")
        .collect()
    ]
    assert cumulative_counts == pytest.approx([300_000, 400_000, 900_000], rel=0.03)
    period_estimate = estimates.estimate_changed_keys_between(
        sketches_df, date(2025, 7, 1), date(2025, 8, 1)
    ).first()
    assert (period_estimate.change_count, period_estimate.key_count) == (
        750_000,
        pytest.approx(700_000, rel=0.03),
    )


@pytest.mark.parametrize("keys", [1_000, 50_000])
def test_changed_key_estimates_ignore_duplicates_and_row_order(spark, keys):
    def estimate(df):
        return to_multiset(
            estimates.estimate_changed_keys_by_month(
                estimates.monthly_key_sketches(df)
            ),
            "month_keys",
            "keys_to_date",
        )

    log_df = make_edit_log(spark, 0, keys, 1).union(
        make_edit_log(spark, keys // 2, keys * 2, 40)
    )
    assert (
        estimate(log_df.coalesce(1))
        == estimate(log_df.union(log_df).repartition(7))
        == estimate(log_df.repartition(1))
    )


def test_gap_quantile_rank_error_is_within_one_percent(spark, awkward):
    rng = random.Random(2)
    log_rows = awkward["change_log"] + [
        edit(f"k{n % 5_000}", "f", "x", "y", rng.expovariate(0.02))
        for n in range(40_000)
    ]
    change_times = defaultdict(set)
    gaps = defaultdict(list)
    for row in (
        row for row in filter_edits(log_rows) if row["uuid"] not in (None, "nan")
    ):
        change_times[row["entity"], row["field_name"], row["uuid"]].add(
            row["changed_at"]
        )
    for cell_key, timestamps in change_times.items():
        gaps[cell_key[:2]] += [
            (later - earlier).total_seconds() / 3600
            for earlier, later in pairwise(sorted(timestamps))
        ]

    actual = estimates.estimate_change_gap_quantiles(
        make_table_df(spark, "change_log", log_rows)
    ).collect()
    assert {row[:2]: row.gap_count for row in actual} == {
        field: len(hours) for field, hours in gaps.items() if hours
    }
    for row in actual:
        hours, n = sorted(gaps[row[:2]]), row.gap_count
        for name, q in estimates.GAP_QUANTILES.items():
            min_rank = max(math.floor((q - 0.01) * n), 1)
            max_rank = min(math.ceil((q + 0.01) * n), n)
            assert hours[min_rank - 1] - 1e-6 <= row[name] <= hours[max_rank - 1] + 1e-6


@pytest.mark.parametrize("scatter", [1, 7_919], ids=["bunched", "scattered"])
def test_finds_frequent_values_in_high_cardinality_column(spark, scatter):
    position = col("id") * scatter % 200_000
    value = (
        when(position < 10_000, "")
        .when(position < 17_900, "under 4%")
        .when(position < 90_000, "nan")
    )
    log_df = make_edit_log(spark, 0, 200_000, 1).withColumn(
        "new_value", value.otherwise(col("uuid"))
    )
    actual = {
        row.new_value: row.estimated_count
        for row in estimates.estimate_frequent_values(log_df, 0.045).collect()
    }
    assert actual == pytest.approx({"": 10_000, "nan": 72_100}, abs=1_000)


def test_snapshot_overlap_is_exact_for_small_archive(spark, awkward):
    keys = defaultdict(set)
    contents = defaultdict(set)
    null_key_rows = [
        {"entity": "tech", "snapshot_at": day(day_number), "uuid": None, "data": "{}"}
        for day_number in (50, 51)
    ]
    archive_rows = awkward["main_history"] + null_key_rows
    for row in archive_rows:
        keys[row["entity"], row["snapshot_at"]] |= {row["uuid"]} - {None}
        contents[row["entity"], row["snapshot_at"]].add(
            frozenset(json.loads(row["data"]).items())
        )

    def jaccard_similarity(left, right):
        return len(left & right) / len(left | right) if left | right else 1.0

    pairs = [(a, b) for a in keys for b in keys if a[0] == b[0] and a < b]
    expected = [
        (
            *a,
            b[1],
            jaccard_similarity(keys[a], keys[b]),
            jaccard_similarity(contents[a], contents[b]),
        )
        for a, b in pairs
    ]
    sketches_df = estimates.snapshot_sketches(
        make_table_df(spark, "main_history", archive_rows)
    )
    assert to_multiset(estimates.estimate_snapshot_overlap(sketches_df)) == to_multiset(
        expected
    )


def test_estimates_overlap_for_large_snapshots(spark):
    df = make_edit_log(spark, 0, 90_000, 1).union(
        make_edit_log(spark, 30_000, 120_000, 2)
    )
    archive_df = df.union(
        make_edit_log(spark, 30_000, 120_000, 3).repartition(3)
    ).withColumns({"snapshot_at": col("changed_at"), "data": to_json(struct("uuid"))})
    actual = (
        estimates.estimate_snapshot_overlap(estimates.snapshot_sketches(archive_df))
        .orderBy("earlier_at")
        .collect()
    )
    assert [*actual[0][3:], *actual[1][3:]] == pytest.approx([0.5] * 4, abs=0.02)
    assert actual[2][3:] == (1.0, 1.0)


def test_audit_sample_is_order_independent_subset_of_requested_size(spark, awkward):
    log_rows = awkward["change_log"]
    log_df = make_table_df(spark, "change_log", log_rows)
    sample_df = audit_sample(log_df, size=100)
    strata = to_multiset(sample_df, "entity", "kind", "stratum_rows")
    assert all(
        sample_count == min(100, stratum[2]) for stratum, sample_count in strata.items()
    )
    assert sum(stratum[2] for stratum in strata) == len(log_rows)
    assert to_multiset(sample_df, *SAMPLE_COLUMNS) <= to_multiset(
        log_df, *SAMPLE_COLUMNS
    )
    assert to_multiset(
        audit_sample(
            make_table_df(spark, "change_log", log_rows[::-1]).repartition(5), 100
        )
    ) == to_multiset(sample_df)
    assert to_multiset(audit_sample(log_df, 100, seed=1)) != to_multiset(sample_df)


def test_duplicate_rows_are_sampled_proportionally(spark):
    log_df = make_edit_log(spark, 0, 90_000, 1).withColumn("new_value", lit("y"))
    log_df = log_df.withColumn(
        "uuid", when(col("id") < 30_000, "copy").otherwise(col("uuid"))
    )
    sample_counts = Counter(
        row.uuid for row in audit_sample(log_df, size=900).collect()
    )
    assert sample_counts.pop("copy") == pytest.approx(300, abs=50)
    assert set(sample_counts.values()) == {1}
    assert sum(int(uuid) < 60_000 for uuid in sample_counts) == pytest.approx(
        300, abs=50
    )
