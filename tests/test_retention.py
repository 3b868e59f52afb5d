"""Tests for the snapshot, row versioning, compaction, expiry and purge jobs."""

import json
import random
from collections import Counter

import pytest

from sheettrail.entities import FUNCTIONS, PROSPECTS, TECH
from sheettrail.jobs import repair, retention
from sheettrail.jobs.loads import refresh_main
from sheettrail.jobs.setup import adopt_tables, copy_tables
from sheettrail.jobs.sync import SyncOptions, sync_pull
from sheettrail.operators import folding
from sheettrail.operators.snapshots import Timeline, select_snapshots
from sheettrail.sources.ledger import ARCHIVE, EXPIRED_KEYS, LOG
from sheettrail.sources.store import Store
from sheettrail.sources.tables import StoreTables
from tests.awkward import generate_edge_case_tables
from tests.support import (
    to_multiset,
    day,
    make_archive_row,
    edit,
    make_pull,
    read_stored_rows,
)


def snapshots(*uuids_by_day, entity="tech"):
    return [
        make_archive_row(day_num, {"uuid": uuid}, entity)
        for day_num, uuids in enumerate(uuids_by_day, start=1)
        for uuid in uuids
    ]


def test_archive_mains_appends_snapshot_and_rejects_duplicate(store, tables_of):
    # Synthetic value covering the kinds of characters that JSON must escape.
    row = dict.fromkeys(TECH.columns) | {
        "uuid": "a",
        "software_vendor": 'q"\\\n\x01é\U0001f600',
    }
    adopt_tables(store, tables_of(main_history=snapshots("z"), tech_main=[row]))
    assert json.loads(retention.archive_mains(store, day(2)).first().data) == row
    with pytest.raises(ValueError, match="already has a snapshot"):
        retention.archive_mains(store, day(2))
    assert read_stored_rows(store, TECH, ARCHIVE, "uuid", "snapshot_at") == to_multiset(
        [("z", day(1)), ("a", day(2))]
    )


def test_update_row_versions_tracks_main_table_and_is_idempotent(spark, store):
    def update_versions():
        versions_df = retention.update_row_versions(store, FUNCTIONS)
        return to_multiset(
            versions_df, "uuid", "function_name", "version", "valid_from", "valid_to"
        )

    def make_functions_pull(day_num, *rows):
        return make_pull(spark, FUNCTIONS, day_num, ["uuid", "function_name"], rows)

    sync_pull(store, FUNCTIONS, make_functions_pull(1, "ax", "bx"))
    assert update_versions() == to_multiset(
        [("a", "x", 1, None, None), ("b", "x", 1, None, None)]
    )
    sync_pull(store, FUNCTIONS, make_functions_pull(2, "ax", "by"))
    closed_version = ("b", "x", 1, None, day(2))
    assert (
        update_versions()
        == update_versions()
        == to_multiset(
            [("a", "x", 1, None, None), closed_version, ("b", "y", 2, day(2), None)]
        )
    )
    refresh_main(store, FUNCTIONS, make_functions_pull(3, "bx"))
    assert update_versions() == to_multiset(
        [("a", "x", 1, None, day(2)), ("b", "x", 1, None, None)]
    )


def test_incremental_version_merge_matches_full_rebuild(spark, store, tmp_path):
    rng = random.Random(1)
    for day_num in range(1, 8):
        rows = [(f"u{rng.randrange(12)}", rng.choice("xxxy")) for _ in range(16)]
        sync_pull(
            store,
            FUNCTIONS,
            make_pull(spark, FUNCTIONS, day_num, ["uuid", "function_name"], rows),
        )
        if day_num in (1, 2, 5, 7):
            merged = to_multiset(retention.update_row_versions(store, FUNCTIONS))
    rebuild_store = adopt_tables(
        Store(spark, str(tmp_path / "at once")), StoreTables(store)
    )
    assert merged == to_multiset(
        retention.update_row_versions(rebuild_store, FUNCTIONS)
    )

    retention.expire_snapshots(store, keep=1)
    assert merged == to_multiset(retention.update_row_versions(store, FUNCTIONS))


def test_compact_archive_reduces_row_count_and_is_lossless(store, tables_of):
    def collect_documents(df):
        return Counter(
            (r.snapshot_at, r.uuid, frozenset(json.loads(r.data).items()))
            for r in df.collect()
        )

    archive_df = tables_of(**generate_edge_case_tables(seed=1)).archive
    retention.compact_archive(store, archive_df)
    assert store.read(retention.COMPACT_DOCUMENTS).count() < archive_df.count()
    all_snapshots = list(Timeline(archive_df).snapshots())
    snapshots_to_check = [
        (entity, snapshot_at)
        for entity in (FUNCTIONS, TECH)
        for name, snapshot_at, _ in all_snapshots
        if name == entity.name
    ]
    assert len(snapshots_to_check) > 4
    for entity, snapshot_at in snapshots_to_check:
        original_df = select_snapshots(archive_df, {entity.name: snapshot_at})
        assert collect_documents(
            retention.restore_snapshot(store, entity, snapshot_at)
        ) == collect_documents(original_df)


def test_recompaction_preserves_expired_snapshots(spark, store, tables_of):
    adopt_tables(
        store,
        tables_of(main_history=snapshots("ab", "ac", "ad"), tech_main=[{"uuid": "e"}]),
    )
    retention.compact_archive(store, StoreTables(store).archive)
    retention.expire_snapshots(store, keep=1)
    sync_pull(store, TECH, make_pull(spark, TECH, 4, ["uuid"], "f"))
    retention.expire_snapshots(store, keep=1)
    results = [
        to_multiset(retention.compact_archive(store, StoreTables(store).archive))
        for _ in range(2)
    ]
    assert results[0] == results[1] and results[0].total() == 9
    for day_num, uuids in enumerate(["ab", "ac", "ad", "e"], start=1):
        assert to_multiset(
            retention.restore_snapshot(store, TECH, day(day_num)), "uuid"
        ) == to_multiset(uuids)


def test_row_versions_are_preserved_after_expiry_and_schema_evolution(spark, store):
    for day_num, row in enumerate(["ax", "ay", "az"], start=1):
        sync_pull(
            store,
            FUNCTIONS,
            make_pull(spark, FUNCTIONS, day_num, ["uuid", "function_name"], [row]),
        )
    retention.update_row_versions(store, FUNCTIONS)
    pull_with_new_column = make_pull(
        spark, FUNCTIONS, 4, ["uuid", "function_name", "size"], ["az9"]
    )
    sync_pull(
        store, FUNCTIONS, pull_with_new_column, SyncOptions(unknown_columns="add")
    )
    retention.expire_snapshots(store, keep=1)
    versions_df = retention.update_row_versions(store, FUNCTIONS)
    assert to_multiset(
        versions_df, "version", "function_name", "size", "valid_from"
    ) == to_multiset(
        [
            (1, "x", None, None),
            (2, "y", None, day(2)),
            (3, "z", None, day(3)),
            (4, "z", "9", day(4)),
        ]
    )


def test_compact_log_writes_one_file_per_entity_month_partition(store, tables_of):
    log = [
        edit(uuid, "f", None, "x", day_num)
        for day_num in (1, 2, 40)
        for uuid in "aabcdef"
    ]
    compacted_df = retention.compact_log(
        store, tables_of(change_log=log).log.repartition(4)
    )
    partition_dirs = sorted(
        path.split("/")[-3:-1] for path in compacted_df.inputFiles()
    )
    assert partition_dirs == [
        ["entity=tech", "month=2025-06-01"],
        ["entity=tech", "month=2025-07-01"],
    ]
    assert to_multiset(compacted_df, "copies") == {(2,): 3, (1,): 15}


@pytest.mark.parametrize("changes", [1_000, 5_000])
def test_compact_log_bounds_file_size_as_partition_grows(
    store, tables_of, monkeypatch, changes
):
    monkeypatch.setattr(folding, "TASK_BYTES", 100_000)
    log = [edit("nan", "f", None, str(n), 1) for n in range(changes)]
    compacted_df = retention.compact_log(
        store, tables_of(change_log=log + log[::10]).log
    )
    assert to_multiset(compacted_df, "copies") == {
        (2,): changes // 10,
        (1,): changes - changes // 10,
    }
    assert max(to_multiset(compacted_df.selectExpr("input_file_name()")).values()) < 800


@pytest.mark.parametrize("start_from", [adopt_tables, copy_tables])
def test_expired_keys_accumulate_across_expiry_runs(
    spark, store, tables_of, start_from
):
    tables = tables_of(
        main_history=snapshots("ab", "ac", "ad") + snapshots("b", entity="functions")
    )
    start_from(store, tables)
    assert to_multiset(
        retention.expire_snapshots(store, keep=2), "entity", "uuid"
    ) == to_multiset([("tech", "b")])
    assert retention.expire_snapshots(store, keep=2).isEmpty()
    retention.expire_snapshots(store, keep=1)
    assert read_stored_rows(store, TECH, EXPIRED_KEYS, "uuid") == to_multiset("bc")
    assert read_stored_rows(store, TECH, ARCHIVE, "uuid", "snapshot_at") == to_multiset(
        [("a", day(3)), ("d", day(3))]
    )
    assert read_stored_rows(store, FUNCTIONS, ARCHIVE, "uuid") == to_multiset("b")
    assert tables.archive.count() == 7

    sync_pull(store, TECH, make_pull(spark, TECH, 4, ["uuid"], "abcde"))
    assert read_stored_rows(store, TECH, LOG, "uuid", "field_name") == to_multiset(
        [("e", TECH.new_marker)]
    )


def test_expire_snapshots_deletes_store_owned_files(store, tables_of):
    retention.expire_snapshots(
        copy_tables(store, tables_of(main_history=snapshots("a", "a", "a"))), keep=1
    )
    assert store.retired_paths() == []
    with pytest.raises(ValueError, match="must be kept"):
        retention.expire_snapshots(store, keep=0)


def test_purge_removes_only_deleted_uuids_from_all_tables(store, tables_of):
    archive = snapshots(
        ["gone", "stays", "nan", None], ["stays"], ["recent"], entity="prospects"
    ) + snapshots(["gone"])
    log = [
        edit(uuid, "prospect_city", "x", "y", 1, "prospects")
        for uuid in ("gone", "gone", "stays")
    ]
    adopt_tables(
        store,
        tables_of(
            main_history=archive, change_log=log, prospects_main=[{"uuid": "stays"}]
        ),
    )
    retention.update_row_versions(store, PROSPECTS)
    repair.restore_deleted(store, PROSPECTS)
    retention.compact_archive(store, StoreTables(store).archive)

    assert to_multiset(
        retention.purge_departed(store, PROSPECTS, day(3))
    ) == to_multiset([("gone", day(1), 1, 2)])
    assert read_stored_rows(store, PROSPECTS, ARCHIVE, "uuid") == to_multiset(
        zip(["stays", "stays", "nan", None, "recent"])
    )
    assert read_stored_rows(store, PROSPECTS, LOG, "uuid") == to_multiset([["stays"]])
    for role in (retention.VERSIONS, repair.RESTORED):
        assert ("gone",) not in read_stored_rows(store, PROSPECTS, role, "uuid")
    assert read_stored_rows(store, TECH, ARCHIVE, "uuid") == to_multiset([["gone"]])
    assert to_multiset(
        store.read(retention.COMPACT_DOCUMENTS).filter("uuid = 'gone'"), "entity"
    ) == to_multiset([["tech"]])
    assert retention.purge_departed(store, PROSPECTS, day(3)).isEmpty()


def test_purge_physically_deletes_rows_from_store_owned_files(spark, store, tables_of):
    log = [edit("gone", "prospect_city", "x", "y", 1, "prospects")]
    copy_tables(
        store,
        tables_of(
            main_history=snapshots(["gone"], ["recent"], entity="prospects"),
            change_log=log,
        ),
    )
    retention.purge_departed(store, PROSPECTS, day(2))
    reader = spark.read.schema("entity string, uuid string")
    on_disk_df = reader.parquet(
        store.root, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    assert to_multiset(on_disk_df.dropna()) == to_multiset([("prospects", "recent")])
