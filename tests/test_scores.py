"""Evaluate edit prediction on a time-based holdout and anomaly scoring on injected errors."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import avg, col

from sheettrail.functions.changes import is_edit
from sheettrail.functions.columns import timestamp_ntz_lit
from sheettrail.operators.anomalies import rank_anomalies, score_changes
from sheettrail.operators.prediction import predict_edits
from sheettrail.sources.tables import Tables
from tests.support import (
    to_multiset,
    day,
    make_archive_row,
    edit,
    sample_folder,
    make_table_df,
)

CUTOFF = datetime(2025, 3, 1)
HORIZON = timedelta(days=30)


@pytest.fixture(scope="module")
def sample(spark):
    return Tables(spark, sample_folder("sf0.01"))


def area_under_curve(scores, labels):
    positives = [score for score, label in zip(scores, labels) if label]
    negatives = [score for score, label in zip(scores, labels) if not label]
    return sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        len(positives) * len(negatives)
    )


def test_predictions_outperform_edit_count_baseline_on_holdout_month(sample):
    holdout_df = sample.log.filter(
        is_edit()
        & col("changed_at").between(
            timestamp_ntz_lit(CUTOFF), timestamp_ntz_lit(CUTOFF + HORIZON)
        )
    )
    edited_keys = set(to_multiset(holdout_df, "entity", "uuid"))
    rows = predict_edits(sample.log, CUTOFF, HORIZON).collect()
    labels = [row[:2] in edited_keys for row in rows]
    model_auc, baseline_auc = (
        area_under_curve([row[name] for row in rows], labels)
        for name in ("score", "past_edit_runs")
    )
    assert model_auc > baseline_auc + 0.03
    assert all(0 < row.score < 1 for row in rows)


def test_predictions_are_independent_of_future_rows_and_row_order(sample):
    history_df = sample.log.filter(
        col("changed_at") < timestamp_ntz_lit(CUTOFF)
    ).repartition(5)
    assert to_multiset(predict_edits(history_df, CUTOFF, HORIZON)) == to_multiset(
        predict_edits(sample.log, CUTOFF, HORIZON)
    )


def test_active_rows_are_scored_with_insufficient_training_data(spark):
    log = [
        edit(uuid, "f", "x", "y", day_num)
        for uuid in ("busy", "busy", "gone", "nan", None)
        for day_num in (1, 2, 3)
    ]
    log += [
        edit("calm", "NEW_TECH_ROW", None, "x", 1),
        edit("gone", "DELETED_TECH_ROW", "x", None, 2),
    ]
    log += [
        edit("calm", "DELETED_TECH_ROW", "x", None, 5),
        edit("later", "f", "x", "y", 5),
    ]
    rows = (
        predict_edits(make_table_df(spark, "change_log", log), day(5), HORIZON)
        .orderBy("score")
        .collect()
    )
    assert [(row.uuid, row.past_edit_runs) for row in rows] == [
        ("calm", 0),
        ("busy", 3),
    ]


def test_injected_errors_are_flagged_with_expected_reason(spark, sample):
    # Synthetic corrupted values, plus two valid edits.
    injected_changes = {
        "typo": ("prospect_department", "Finance", "Finacne"),
        "nan": ("prospect_department", "Finance", "Fimance"),
        None: ("prospect_department", "Finance", "Finanse"),
        **{
            f"typo {size}": (
                "prospect_title",
                "A" + "b" * size,
                "Ac" + "b" * (size - 1),
            )
            for size in (19, 200, 39_999)
        },
        "emptied": ("prospect_full_name", "Ana Old", "nan"),
        "space": ("prospect_department", "Finance", "Fin ance"),
        "prose": (
            "prospect_title",
            "Long " * 60_000 + "story",
            "Long " * 60_000 + "story\n",
        ),
        "pasted": ("prospect_level", "Director", "Engineering"),
        "garbled": ("prospect_country", "nan", "12/(7)"),
        "routine": ("prospect_department", "Finance", "Engineering"),
        "correction": ("prospect_department", "Enginering", "Engineering"),
    }
    rows = [
        edit(uuid, *change, 40, "prospects")
        for uuid, change in injected_changes.items()
    ]
    rows += [edit("swap", "prospect_first_name", "Qa", "Qwertz", 40, "prospects")]
    rows += [edit("swap", "prospect_last_name", "Qwertz", "Qa", 40, "prospects")]
    log_df = sample.log.union(make_table_df(spark, "change_log", rows))
    scored_df = score_changes(log_df, sample.archive)
    anomalies_df = rank_anomalies(scored_df)
    injected_anomalies_df = anomalies_df.filter(
        col("changed_at") == timestamp_ntz_lit(day(40))
    )
    assert to_multiset(
        injected_anomalies_df, "uuid", "reason", "likely_field"
    ) == to_multiset(
        [
            ("typo", "typing_error", None),
            *(
                (uuid, "typing_error", None)
                for uuid in ("nan", None, "typo 19", "typo 200", "typo 39999")
            ),
            ("emptied", "cleared_cell", None),
            ("space", "stray_formatting", None),
            ("prose", "stray_formatting", None),
            ("pasted", "shifted_column", "prospect_department"),
            ("garbled", "unusual_format", None),
            ("swap", "shifted_column", "prospect_first_name"),
            ("swap", "shifted_column", "prospect_last_name"),
        ]
    )
    assert (
        scored_df.agg(avg((col("reason") == "ordinary").cast("int"))).first()[0] > 0.7
    )
    assert scored_df.count() == log_df.filter(is_edit()).count()
    ranks, scores = zip(*sorted(anomalies_df.select("rank", "score").collect()))
    assert ranks == tuple(
        range(1, scored_df.filter("reason != 'ordinary'").distinct().count() + 1)
    )
    assert list(scores) == sorted(scores, reverse=True)


def test_value_seen_only_in_old_snapshot_is_not_anomalous(spark):
    status_by_day = {1: "Retired", 2: "Active"}
    archive = [
        make_archive_row(day_num, {"uuid": f"u{n}", "status": status})
        for day_num, status in status_by_day.items()
        for n in range(50)
    ]
    log_df = make_table_df(
        spark,
        "change_log",
        [edit(value, "status", "Active", value, 3) for value in ("Retired", "Unheard")],
    )
    assert to_multiset(
        rank_anomalies(
            score_changes(log_df, make_table_df(spark, "main_history", archive))
        ),
        "uuid",
    ) == to_multiset([["Unheard"]])
