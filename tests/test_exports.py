"""Tests for the message feed, per-entity table exports and change log delivery to streams."""

import gzip
import json
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull

from sheettrail import schemas
from sheettrail.entities import FUNCTIONS
from sheettrail.jobs import exports
from sheettrail.jobs.setup import adopt_tables, copy_tables
from sheettrail.jobs.sync import sync_pull
from sheettrail.operators.feed import build_feed_lines, get_message_headers
from sheettrail.plans.upkeep import export_change_feed
from sheettrail.sources.ledger import LOG
from sheettrail.sources.tables import StoreTables, open_tables
from sheettrail.streaming import summaries
from sheettrail.streaming.runner import read_parquet_stream
from tests.awkward import generate_edge_case_tables
from tests.support import to_multiset, edit, get_final_plan, make_pull, make_table_df


def test_feed_contains_changed_values_and_reexport_overwrites(spark, store):
    log_df = make_table_df(
        spark,
        "change_log",
        [edit("a", "city", None, "Oslo", 1), edit("a", "area", "x", None, 1)] * 2,
    )
    exports.export_feed(store, log_df)
    feed_path = exports.export_feed(store, log_df)
    assert store.begin().note(exports.FEED) == {"path": feed_path}

    (file,) = Path(urlparse(store.root).path).glob(
        f"{exports.FEED}/*/entity=tech/month=2025-06-01/*.json"
    )
    lines = [json.loads(line) for line in file.read_text().splitlines()]
    expected_header = {"sequence_no": 1, "fields": ["area", "city"], "change_count": 2}
    assert [line["head"] for line in lines] == [expected_header, None, None]
    assert [line["change"] for line in lines[1:]] == [
        {"field_name": "area", "old_value": "x", "new_value": None},
        {"field_name": "city", "old_value": None, "new_value": "Oslo"},
    ]


def test_large_message_round_trips_with_standard_layout(spark, store):
    skewed_edits = [
        edit(uuid, f"field{n % 3}", str(n), None, 1)
        for uuid in ("nan", None)
        for n in range(20_001)
    ]
    log_df = make_table_df(
        spark,
        "change_log",
        [*skewed_edits, *skewed_edits[:50], edit("nan", "NEW_TECH_ROW", None, "x", 1)],
    )
    feed_df = exports.read_feed(spark, exports.export_feed(store, log_df))
    headers = to_multiset(
        get_message_headers(feed_df), "uuid", "sequence_no", "change_count"
    )
    assert headers == to_multiset(
        [("nan", 1, 1), ("nan", 2, 20_001), (None, 1, 20_001)]
    )
    changes_df = feed_df.filter(isnull("head")).select("uuid", "change.*")
    assert to_multiset(changes_df) == to_multiset(
        log_df.select(changes_df.columns).distinct()
    )


def test_compressed_feed_is_smaller_and_has_same_lines(spark, store, tables_of):
    tables = tables_of(
        change_log=[
            edit(f"row{n % 300}", f"field{n % 7}", None, str(n), 1) for n in range(900)
        ]
    )
    uncompressed_df = exports.read_feed(spark, exports.export_feed(store, tables.log))
    messages_df = export_change_feed(spark, tables.folder)
    assert to_multiset(messages_df) == to_multiset(get_message_headers(uncompressed_df))

    raw_bytes, gzip_bytes = (
        Path(urlparse(file).path).read_bytes()
        for file in (*uncompressed_df.inputFiles(), *messages_df.inputFiles())
    )
    assert len(gzip_bytes) < len(raw_bytes) / 5
    assert sorted(gzip.decompress(gzip_bytes).splitlines()) == sorted(
        raw_bytes.splitlines()
    )


def test_feed_has_no_map_side_aggregation_in_scan_stage(tables_of):
    plan = get_final_plan(
        build_feed_lines(tables_of(change_log=[edit("a", "city", None, "Oslo", 1)]).log)
    )
    *fragments_above_scans, _ = plan.split("FileScan")
    assert fragments_above_scans
    assert not [
        fragment
        for fragment in fragments_above_scans
        if "Aggregate" in fragment.rpartition("Exchange")[2]
    ]


def test_exported_entity_tables_can_be_copied_into_store(
    spark, store, tables_of, tmp_path
):
    tables = tables_of(**generate_edge_case_tables(seed=2))
    assert exports.export_entity_tables(tables, str(tmp_path / "dump")).count() == 18
    centers_log_df = spark.read.parquet(
        str(tmp_path / "dump" / "center_main_change_log.parquet")
    )
    assert centers_log_df.columns == [
        "uuid",
        "cn_unique_key",
        "account_global_legal_name",
        *schemas.CHANGE_COLUMNS,
    ]

    exported = open_tables(spark, str(tmp_path / "dump"))
    with pytest.raises(ValueError, match="copy them"):
        adopt_tables(store, exported)
    copied = StoreTables(copy_tables(store, exported))
    assert (to_multiset(copied.archive), to_multiset(copied.log)) == (
        to_multiset(tables.archive),
        to_multiset(tables.log),
    )


def test_stream_receives_only_published_runs_exactly_once(spark, store, tmp_path):
    outbox = str(tmp_path / "outbox")
    daily_counts = summaries.daily_counts()

    def deliver_and_count():
        run_count = exports.deliver_log(StoreTables(store), outbox)
        daily_counts.follow(read_parquet_stream(spark, outbox, schemas.LOG), store)
        return run_count, daily_counts.read(store).agg(F.sum("change_count")).first()[0]

    second_pull = make_pull(spark, FUNCTIONS, 2, ["uuid"], "abcde")
    sync_pull(store, FUNCTIONS, make_pull(spark, FUNCTIONS, 1, ["uuid"], "ab"))
    sync_pull(store, FUNCTIONS, second_pull, stop_after=LOG)
    assert deliver_and_count() == (1, 2)
    assert deliver_and_count() == (0, 2)
    sync_pull(store, FUNCTIONS, second_pull)
    assert deliver_and_count() == (1, 5)
