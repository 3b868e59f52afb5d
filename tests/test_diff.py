"""Tests for the state diff, checked against a brute-force pairwise comparison."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, length, lit, repeat, right, when

from sheettrail.operators import diff, skew
from sheettrail.operators.diff import (
    compare_states,
    build_snapshot_state,
    build_table_state,
)
from tests.support import to_multiset, get_final_plan, make_df

COLUMNS = ("uuid", "label", "a.b é")
STATE_SCHEMA = "uuid string, label string, `a.b é` string"
STATE_FORMAT_PAIRS = [
    ("table", "table"),
    ("documents", "table"),
    ("documents", "documents"),
]
RESULT_COLUMNS = ("uuid", "kind", "label", "field_name", "old_value", "new_value")


def brute_force_diff(old_rows, new_rows, known_uuids):
    changes = Counter()
    for old_row in old_rows:
        matches = [
            new_row
            for new_row in new_rows
            if old_row["uuid"] is not None and new_row["uuid"] == old_row["uuid"]
        ]
        if not matches:
            changes[
                old_row["uuid"], "deleted", old_row.get("label"), None, None, None
            ] += 1
        for new_row in matches:
            changed_fields = (
                name for name in old_row if old_row[name] != new_row.get(name)
            )
            changes.update(
                (
                    new_row["uuid"],
                    "changed",
                    new_row.get("label"),
                    n,
                    old_row[n],
                    new_row.get(n),
                )
                for n in changed_fields
            )
    seen_uuids = {*known_uuids, *(old_row["uuid"] for old_row in old_rows)} - {None}
    changes.update(
        (row["uuid"], "new", row.get("label"), None, None, None)
        for row in new_rows
        if row["uuid"] not in seen_uuids
    )
    return changes


def random_state(spark, rng, state_format, uuids):
    values = [None, "nan", "", "x", "X"]
    rows = [
        dict(zip(COLUMNS, (rng.choice(uuids), rng.choice(values), rng.choice(values))))
        for _ in range(70)
    ]
    if state_format == "table":
        return rows, build_table_state(
            make_df(spark, STATE_SCHEMA, [tuple(row.values()) for row in rows])
        )
    for index, row in enumerate(rows):
        fields = [*row.items(), ("retired", rng.choice(values))]
        rows[index] = dict(rng.sample(fields, rng.choice([2, 3, 4]))) | {
            "uuid": row["uuid"]
        }
    return rows, build_snapshot_state(
        make_df(
            spark,
            "uuid string, data string",
            [(r["uuid"], json.dumps(r)) for r in rows],
        )
    )


@pytest.mark.parametrize(
    "crowded_pairs, crowded_rows",
    [(10**6, 10**6), (20, 6), (0, 0)],
    ids=["none", "some", "all"],
)
@pytest.mark.parametrize("forms", STATE_FORMAT_PAIRS, ids="-".join)
def test_diff_matches_brute_force_for_any_skew_threshold(
    spark, monkeypatch, forms, crowded_pairs, crowded_rows
):
    monkeypatch.setattr(diff, "CROWDED_PAIRS", crowded_pairs)
    monkeypatch.setattr(skew, "CROWDED_ROWS", crowded_rows)
    rng = random.Random(5)
    shared_uuids = [None, "nan"] * 4 + [f"u{i}" for i in range(14)]
    old_rows, old_state = random_state(
        spark, rng, forms[0], shared_uuids + ["left"] * 4
    )
    new_rows, new_state = random_state(
        spark, rng, forms[1], shared_uuids + ["arrived", "returned"] * 4
    )
    known_uuids = ["returned", "returned", "left", "u1", None]
    known_keys_df = make_df(spark, "uuid string", zip(known_uuids))
    assert to_multiset(
        compare_states(old_state, new_state, carry=["label"], known_keys=known_keys_df),
        *RESULT_COLUMNS,
    ) == brute_force_diff(old_rows, new_rows, known_uuids)


def test_states_and_known_keys_are_each_shuffled_once(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    old_df, new_df, known_keys_df = (
        spark.range(size).select(col("id").cast("string").alias("uuid"))
        for size in (50, 70, 60)
    )
    diff_df = compare_states(
        build_table_state(old_df), build_table_state(new_df), known_keys=known_keys_df
    )
    assert get_final_plan(diff_df).count("Exchange") == 3
    assert to_multiset(diff_df, "kind") == {("new",): 10}


def test_skewed_key_does_not_cause_join_explosion(spark):
    """A naive join on the skewed key would yield ten billion pairs. Its one edited row differs from each old row."""
    uuid = (
        when(col("id") < 100_000, "nan")
        .otherwise(col("id").cast("string"))
        .alias("uuid")
    )
    old_df = spark.range(300_000).select(uuid, lit("same").alias("value"))
    new_df = spark.range(300_000).select(
        uuid, when(col("id") == 7, "edited").otherwise("same").alias("value")
    )
    counts_df = (
        compare_states(build_table_state(old_df), build_table_state(new_df))
        .groupBy("uuid", "old_value", "new_value")
        .count()
    )
    assert to_multiset(counts_df) == to_multiset([("nan", "same", "edited", 100_000)])


def test_long_values_are_compared_without_truncation(spark):
    def make_state(suffix):
        document = concat(
            lit('{"comment": "'),
            repeat(col("id").cast("string"), 21_000_000),
            lit(suffix),
        )
        return build_snapshot_state(
            spark.range(1).select(lit("a").alias("uuid"), document.alias("data"))
        )

    diff_df = compare_states(make_state('x"}'), make_state('y"}'), unique=True)
    assert to_multiset(
        diff_df.select(length("old_value"), right("new_value", lit(1)))
    ) == to_multiset([(21_000_001, "y")])
