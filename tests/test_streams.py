"""Tests that streaming results match the reference SQL regardless of arrival order or micro-batch failures."""

import random
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from sheettrail import schemas
from sheettrail.entities import ACCOUNTS, FUNCTIONS, TECH
from sheettrail.jobs.setup import adopt_tables
from sheettrail.plans import streams_sql
from sheettrail.plans.streams import stream_latest_cells
from sheettrail.sources import appending
from sheettrail.sources.ledger import ARCHIVE, LOG, MAIN, Ledger
from sheettrail.sources.store import Store
from sheettrail.streaming import alerts, pulls, runner, summaries
from sheettrail.streaming.runner import read_parquet_stream
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    to_multiset,
    day,
    edit,
    read_stored_rows,
    make_table_df,
    write_table,
)

SESSIONS = summaries.edit_sessions(timedelta(days=10))

# SQL statement name -> (source table, function that runs the stream, function that reads the result).
ROW_STREAMS = {
    "STREAM_CHANGE_COUNTS": (
        "change_log",
        summaries.daily_counts().follow,
        summaries.daily_counts().read,
    ),
    "STREAM_LATEST_CELLS": (
        "change_log",
        summaries.latest_cells().follow,
        summaries.latest_cells().read,
    ),
    "STREAM_EDIT_SESSIONS": ("change_log", SESSIONS.follow, SESSIONS.read),
    "STREAM_KEY_REGISTRY": (
        "main_history",
        summaries.key_registry().follow,
        summaries.registered_keys,
    ),
    "STREAM_RENAME_PROPAGATION": (
        "change_log",
        lambda log_df, store: alerts.stream_rename_matches(
            log_df, store, timedelta(days=30)
        ),
        alerts.followed_renames,
    ),
    "STREAM_DELETION_ALERTS": (
        "change_log",
        lambda log_df, store: alerts.follow_deletions(
            log_df, Ledger(store.begin(), ACCOUNTS).read(MAIN), store
        ),
        alerts.deletion_alerts,
    ),
}


class CrashingStore(Store):
    """Store that simulates a crash immediately before or after a chosen commit is applied."""

    def __init__(self, store, takes_effect, at_commit=1):
        super().__init__(store.spark, store.root)
        self.takes_effect = takes_effect
        self.commits_left = at_commit

    def commit(self, base, changes):
        self.commits_left -= 1
        should_crash = self.commits_left == 0
        if self.takes_effect or not should_crash:
            super().commit(base, changes)
        if should_crash:
            raise OSError("made-up crash")


def crash_and_restart(run_stream, crashing_store):
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_stream(crashing_store)
    run_stream(Store(crashing_store.spark, crashing_store.root))


@pytest.mark.parametrize("statement", ROW_STREAMS)
def test_stream_matches_sql_with_out_of_order_rows_and_crashes(
    spark, store, tables_of, tmp_path, statement
):
    table_name, start_query, read_result = ROW_STREAMS[statement]
    table_data = generate_edge_case_tables(seed=1)
    adopt_tables(store, tables_of(**table_data), [ACCOUNTS], [MAIN])
    input_dir = tmp_path / "inbox"
    schema = schemas.LOG if table_name == "change_log" else schemas.ARCHIVE
    rows = random.Random(0).sample(table_data[table_name], len(table_data[table_name]))

    def run_stream(target_store):
        start_query(read_parquet_stream(spark, str(input_dir), schema), target_store)

    write_table(input_dir / "0.parquet", table_name, rows[0::3])
    run_stream(store)
    for file_num, takes_effect in ((1, False), (2, True)):
        write_table(input_dir / f"{file_num}.parquet", table_name, rows[file_num::3])
        crash_and_restart(run_stream, CrashingStore(store, takes_effect))
    assert (
        assert_matches_sql(
            read_result(store),
            getattr(streams_sql, statement),
            str(tmp_path / "tables"),
        )
        > 0
    )


def deliver(input_dir, header, rows):
    """Write one pull to the input directory: rows first, then the header."""
    pull_rows = [row for row in rows if row["pull_id"] == header["pull_id"]]
    write_table(
        input_dir / "rows" / f"{header['pull_id']}.parquet", "sheet_rows", pull_rows
    )
    write_table(
        input_dir / "headers" / f"{header['pull_id']}.parquet", "sheet_pulls", [header]
    )


def test_pulls_are_synced_exactly_once_despite_crashes(
    spark, store, tables_of, tmp_path
):
    table_data = generate_edge_case_tables(seed=1)
    input_dir = tmp_path / "inbox"
    adopt_tables(store, tables_of(**table_data), [TECH], [MAIN, ARCHIVE])

    def run_stream(target_store):
        pulls.stream_pull_sync(
            read_parquet_stream(spark, str(input_dir / "headers"), schemas.PULLS),
            str(input_dir / "rows"),
            target_store,
            [TECH],
        )

    headers = [
        header for header in table_data["sheet_pulls"] if header["worksheet"] == "tech"
    ]
    for i, header in enumerate(sorted(headers, key=lambda pull: pull["pulled_at"])):
        deliver(input_dir, header, table_data["sheet_rows"])
        crash_and_restart(
            run_stream, CrashingStore(store, takes_effect=i > 0, at_commit=1 + i % 2)
        )
    log_df = Ledger(store.begin(), TECH).read(LOG).select(*schemas.log_columns(TECH))
    assert (
        assert_matches_sql(
            log_df, streams_sql.STREAM_SYNC_PULLS, str(tmp_path / "tables")
        )
        > 0
    )


@pytest.mark.parametrize("per_batch", [1, 5])
def test_main_table_reflects_latest_valid_pull(spark, store, tmp_path, per_batch):
    pull_specs = [(2, "uuid"), (4, "uuid"), (3, "uuid"), (9, "unknown"), (5, "uuid")]
    rows = [
        {"pull_id": pull_id, "row_no": 1, "cells": [f"day {day_num}"]}
        for pull_id, (day_num, _) in enumerate(pull_specs, 1)
    ]
    for pull_id, (day_num, column) in enumerate(pull_specs, 1):
        deliver(
            tmp_path,
            {
                "pull_id": pull_id,
                "worksheet": "functions",
                "pulled_at": day(day_num),
                "header": [column],
            },
            rows,
        )
        if pull_id % per_batch == 0:
            headers_df = read_parquet_stream(
                spark, str(tmp_path / "headers"), schemas.PULLS
            )
            pulls.stream_table_refresh(
                headers_df, str(tmp_path / "rows"), Store(spark, store.root)
            )
    outcomes = pulls.pull_outcomes(store).orderBy("pull_id").collect()
    assert [row.outcome for row in outcomes] == [
        "applied",
        "applied",
        "stale",
        "refused",
        "applied",
    ]
    assert [row.pull_id for row in outcomes if row.is_current] == [5]
    assert read_stored_rows(store, FUNCTIONS, MAIN, "uuid") == to_multiset([["day 5"]])


def test_compaction_skips_large_part_until_small_parts_reach_its_size(
    spark, store, monkeypatch
):
    monkeypatch.setattr(appending, "MOST_PARTS", 3)
    summary, part_sizes = summaries.latest_cells(), []
    batches = [[edit(f"u{n}", "f", None, "first", 1) for n in range(10)]]
    batches += [
        [edit("u0", "f", None, f"day {day_num}", day_num)] for day_num in (3, 4)
    ]
    batches += [
        [edit(f"v{n}", "f", None, "more", 1) for n in range(10)],
        [edit("u0", "f", None, "day 2", 2)],
    ]
    for batch in batches:
        with store.begin() as txn:
            summary.upsert(make_table_df(spark, "change_log", batch), txn)
        part_sizes.append([part.rows for part in txn.table(summary.name).parts])
    assert part_sizes == [[10], [10, 1], [10, 1, 1], [10, 1, 10], [20, 1]]
    assert to_multiset(
        summary.read(store).filter("uuid = 'u0'"), "value", "change_count"
    ) == to_multiset([("day 4", 4)])


@pytest.mark.parametrize("recent_rows, folded_rows", [(2, 3), (1, 52)])
def test_merge_on_read_is_limited_to_recent_keys_within_threshold(
    spark, store, monkeypatch, recent_rows, folded_rows
):
    monkeypatch.setattr(runner, "RECENT_ROWS", recent_rows)
    summary = summaries.latest_cells()
    merged_row_counts = []
    first_batch = [edit(f"u{n}", "f", None, "first", 1) for n in range(50)]
    second_batch = [edit(uuid, "f", None, "second", 2) for uuid in ("u0", "new")]
    for batch in (first_batch, second_batch):
        with store.begin() as txn:
            summary.upsert(make_table_df(spark, "change_log", batch), txn)
    summary_spy = replace(
        summary,
        combine=lambda df: merged_row_counts.append(df.count()) or summary.combine(df),
    )
    assert to_multiset(summary_spy.read(store)) == to_multiset(
        summary.summarize(
            make_table_df(spark, "change_log", first_batch + second_batch)
        )
    )
    assert merged_row_counts == [folded_rows]


def test_plan_with_persistent_store_ingests_only_new_files(spark, store, tmp_path):
    for file_num in (1, 2):
        write_table(
            tmp_path / "change_log.parquet" / f"{file_num}.parquet",
            "change_log",
            [edit("a", "f", "x", "y", 1)],
        )
        assert (
            stream_latest_cells(spark, str(tmp_path), store.root).first().change_count
            == file_num
        )


def test_backlog_is_processed_in_bounded_micro_batches(spark, store, tmp_path):
    for file_num in range(3):
        write_table(
            tmp_path / "in[box]" / f"{file_num}.parquet",
            "change_log",
            [edit("a", "f", "x", "y", 8 * file_num)],
        )
    SESSIONS.follow(
        read_parquet_stream(
            spark, str(tmp_path / "in[box]"), schemas.LOG, batch_bytes=1
        ),
        store,
    )
    assert len(store.begin().table(SESSIONS.name).parts) == 3
    assert to_multiset(
        SESSIONS.read(store), "started_at", "ended_at", "change_count"
    ) == to_multiset([(day(0), day(16), 3)])


def test_running_query_ingests_files_as_they_arrive(spark, store, tmp_path):
    summary = summaries.daily_counts()
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = summary.follow(
        read_parquet_stream(spark, str(input_dir), schemas.LOG),
        store,
        every="100 milliseconds",
    )
    try:
        for file_num in (1, 2):
            write_table(
                tmp_path / "whole.parquet", "change_log", [edit("a", "f", "x", "y", 1)]
            )
            (tmp_path / "whole.parquet").rename(input_dir / f"{file_num}.parquet")
            query.processAllAvailable()
            assert summary.read(store).first().change_count == file_num
    finally:
        query.stop()
