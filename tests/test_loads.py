"""Tests for store initialization and for loads that bypass the full sync."""

import pytest

from sheettrail.entities import ACCOUNTS, ENTITIES, FUNCTIONS, TECH
from sheettrail.jobs import loads
from sheettrail.jobs.setup import adopt_tables, copy_tables
from sheettrail.sources.ledger import MAIN, Ledger, StoredTimeline
from sheettrail.sources.tables import open_tables
from tests.awkward import generate_edge_case_tables
from tests.support import (
    to_multiset,
    day,
    make_archive_row,
    make_pull,
    read_stored_rows,
    make_table_df,
)

ACCOUNT_COLUMNS = ("uuid", "account_global_legal_name", "account_type")


@pytest.mark.parametrize("start_from", [adopt_tables, copy_tables])
def test_initialized_store_matches_source_tables(spark, store, tables_of, start_from):
    source_tables = tables_of(**generate_edge_case_tables(seed=4))
    store_tables = open_tables(spark, start_from(store, source_tables).root)
    assert to_multiset(store_tables.archive) == to_multiset(source_tables.archive)
    assert to_multiset(store_tables.log) == to_multiset(source_tables.log)
    assert all(
        to_multiset(store_tables.main(entity))
        == to_multiset(source_tables.main(entity))
        for entity in ENTITIES
    )
    with pytest.raises(ValueError, match="already hold rows"):
        start_from(store, source_tables)


def test_reading_copied_snapshot_scans_only_its_own_file(store, tables_of):
    day_numbers = (1, 1.5, 2.0000001)
    copy_tables(
        store,
        tables_of(
            main_history=[
                make_archive_row(day_number, {"uuid": str(day_number)})
                for day_number in day_numbers
            ]
        ),
    )
    ledger = Ledger(store.begin(), TECH)
    assert [
        snapshot_at for _, snapshot_at, _ in StoredTimeline([ledger]).snapshots()
    ] == [day(day_number) for day_number in day_numbers]
    for day_number in day_numbers:
        snapshot_df = ledger.snapshot(day(day_number))
        assert (to_multiset(snapshot_df, "uuid"), len(snapshot_df.inputFiles())) == (
            to_multiset([[str(day_number)]]),
            1,
        )


def test_refresh_overwrites_all_rows_unless_rejected(spark, store):
    assert loads.refresh_main(
        store, FUNCTIONS, make_pull(spark, FUNCTIONS, 1, ["uuid"], [["a"], ["a"]])
    )
    assert not loads.refresh_main(
        store, FUNCTIONS, make_pull(spark, FUNCTIONS, 2, ["uuid", "extra"], [["b"]])
    )
    assert read_stored_rows(store, FUNCTIONS, MAIN) == {("a", None, None): 2}
    assert loads.refresh_main(
        store, FUNCTIONS, make_pull(spark, FUNCTIONS, 3, ["uuid"], [[""]])
    )
    assert not read_stored_rows(store, FUNCTIONS, MAIN)


def test_schema_evolution_keeps_added_column_missing_from_later_pull(spark, store):
    def load(header, *rows):
        return loads.refresh_main(
            store,
            FUNCTIONS,
            make_pull(spark, FUNCTIONS, 1, header, rows),
            add_columns=True,
        )

    assert load(["uuid", "", "", "Größe"], "a--9")
    assert read_stored_rows(store, FUNCTIONS, MAIN, "uuid", "größe") == to_multiset(
        [("a", "9")]
    )
    assert not load(["New", "new"])
    assert load(["uuid"], "a")
    assert read_stored_rows(store, FUNCTIONS, MAIN) == to_multiset(
        [("a", None, None, None)]
    )


def test_merge_matches_full_refresh_and_rerun_skips_table_write(spark, store):
    loads.refresh_main(
        store,
        ACCOUNTS,
        make_pull(spark, ACCOUNTS, 1, ACCOUNT_COLUMNS, ["aAx", "bBx", "cCx"]),
    )
    pull = make_pull(spark, ACCOUNTS, 2, ACCOUNT_COLUMNS, ["aAx", "bZy", "dDx"])
    assert to_multiset(loads.merge_into_main(store, ACCOUNTS, pull)) == to_multiset(
        [
            ("a", "keep", 0, "A"),
            ("b", "update", 2, "Z"),
            ("c", "delete", None, "C"),
            ("d", "insert", None, "D"),
        ]
    )
    assert read_stored_rows(store, ACCOUNTS, MAIN) == to_multiset(
        pull.as_table(ACCOUNTS.columns)
    )

    merged_table = Ledger(store.begin(), ACCOUNTS).table(MAIN)
    assert to_multiset(loads.merge_into_main(store, ACCOUNTS, pull), "action") == {
        ("keep",): 3
    }
    assert (
        loads.merge_into_main(
            store,
            ACCOUNTS,
            make_pull(spark, ACCOUNTS, 3, ACCOUNT_COLUMNS, ["aAx", "aBx"]),
        )
        is None
    )
    assert Ledger(store.begin(), ACCOUNTS).table(MAIN) == merged_table


def test_merge_requires_primary_key(spark, store):
    with pytest.raises(ValueError, match="no primary key"):
        loads.merge_into_main(store, TECH, make_pull(spark, TECH, 1, ["uuid"], [["a"]]))


def test_quarantined_rows_keep_their_raw_cells(spark, store):
    headers = [
        {
            "pull_id": 1,
            "worksheet": "accounts",
            "pulled_at": day(1),
            "header": ["Name", "UUID"],
        }
    ]
    cells = [["Acme", "a"], ["Acme", "a", "beyond"], ["Zed", "A"], ["Lone"]]
    rows = [
        {"pull_id": 1, "row_no": row_no, "cells": row}
        for row_no, row in enumerate(cells)
    ]
    loads.quarantine_key_violations(
        store,
        make_table_df(spark, "sheet_pulls", headers),
        make_table_df(spark, "sheet_rows", rows),
    )
    assert to_multiset(store.read(loads.QUARANTINE), "row_no", "cells") == to_multiset(
        enumerate(cells[:2])
    )
