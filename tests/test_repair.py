"""Tests for the tables that the repair jobs write to the store."""

import pytest

from sheettrail.entities import ACCOUNT, ACCOUNTS, TECH
from sheettrail.jobs import repair
from sheettrail.jobs.retention import expire_snapshots
from sheettrail.jobs.setup import adopt_tables
from sheettrail.sources.ledger import ARCHIVE, LOG, MAIN
from tests.support import to_multiset, day, make_archive_row, edit, read_stored_rows

SOFTWARE_COLUMN = "software_in_use"
CHANGE_COLUMNS = ("uuid", "field_name", "old_value", "new_value", "changed_at")


def snapshot(day_num, **software_by_uuid):
    return [
        make_archive_row(day_num, {"uuid": uuid, SOFTWARE_COLUMN: name})
        for uuid, name in software_by_uuid.items()
    ]


def main(**software_by_uuid):
    return [
        {"uuid": uuid, SOFTWARE_COLUMN: name} for uuid, name in software_by_uuid.items()
    ]


def test_log_pending_changes_is_idempotent_and_only_modifies_log(store, tables_of):
    archive = snapshot(1, a="Old", back="Base") + snapshot(2, a="Mid")
    log = [edit("a", SOFTWARE_COLUMN, "Old", "Mid", 1)]
    adopt_tables(
        store,
        tables_of(
            main_history=archive, change_log=log, tech_main=main(a="New", back="Base")
        ),
    )
    rows_before = [read_stored_rows(store, TECH, role) for role in (MAIN, ARCHIVE)]
    repair.log_pending_changes(store, day(3))
    assert repair.log_pending_changes(store, day(4)).isEmpty()
    expected = [
        ("a", SOFTWARE_COLUMN, "Old", "Mid", day(1)),
        ("a", SOFTWARE_COLUMN, "Mid", "New", day(3)),
    ]
    assert read_stored_rows(store, TECH, LOG, *CHANGE_COLUMNS) == to_multiset(expected)
    assert [
        read_stored_rows(store, TECH, role) for role in (MAIN, ARCHIVE)
    ] == rows_before


def test_backfill_appends_only_missing_changes_and_is_idempotent(store, tables_of):
    archive = (
        snapshot(1, a="One", b="Base")
        + snapshot(2, a="Two", b="Base")
        + snapshot(3, a="Three", c="Calc")
    )
    adopt_tables(
        store,
        tables_of(
            main_history=archive,
            change_log=[edit("a", SOFTWARE_COLUMN, "One", "Two", 1.01)],
        ),
    )
    assert to_multiset(
        repair.backfill_log(store), SOFTWARE_COLUMN, *CHANGE_COLUMNS
    ) == to_multiset(
        [
            ("Three", "a", SOFTWARE_COLUMN, "Two", "Three", day(2)),
            ("Base", "b", TECH.deleted_marker, "Base", None, day(2)),
            ("Calc", "c", TECH.new_marker, None, "Calc", day(2)),
        ]
    )
    assert repair.backfill_log(store).isEmpty()
    assert read_stored_rows(store, TECH, LOG).total() == 4


def test_backfill_does_not_log_expired_uuid_as_new(store, tables_of):
    archive = snapshot(1, a="One", back="Base") + snapshot(2, a="One")
    adopt_tables(
        store,
        tables_of(main_history=archive, tech_main=main(a="One", back="Base", c="Calc")),
    )
    expire_snapshots(store, keep=1)
    repair.roll_back(store, TECH, to=day(2), now=day(3))
    assert to_multiset(repair.backfill_log(store), "uuid", "field_name") == to_multiset(
        [("c", TECH.new_marker)]
    )


def test_restore_deleted_writes_last_archived_values(store, tables_of):
    archive = snapshot(1, a="One", b="Old") + snapshot(2, a="One", b="Last")
    repair.restore_deleted(
        adopt_tables(store, tables_of(main_history=archive, tech_main=main(a="One"))),
        TECH,
    )
    assert read_stored_rows(
        store, TECH, repair.RESTORED, "uuid", SOFTWARE_COLUMN, "last_archived_at"
    ) == to_multiset([("b", "Last", day(2))])


def test_rollback_archives_replaced_state_and_is_reversible(store, tables_of):
    archive = snapshot(1, a="Older") + snapshot(3, a="Good", b="Base")
    adopt_tables(
        store, tables_of(main_history=archive, tech_main=main(a="Bad", c="Calc"))
    )
    actions_df = repair.roll_back(store, TECH, to=day(2), now=day(5))
    assert to_multiset(actions_df, "uuid", "action") == to_multiset(
        [("a", "reverted"), ("b", "restored"), ("c", "removed")]
    )
    assert read_stored_rows(store, TECH, MAIN, "uuid", SOFTWARE_COLUMN) == to_multiset(
        [("a", "Good"), ("b", "Base")]
    )

    for day_num in (5, 6, 6):
        assert repair.roll_back(store, TECH, to=day(2), now=day(day_num)).isEmpty()
    assert repair.roll_back(store, TECH, to=day(9), now=day(10)).isEmpty()
    assert read_stored_rows(store, TECH, ARCHIVE, "snapshot_at") == {
        (day(1),): 1,
        (day(3),): 2,
        (day(5),): 2,
        (day(6),): 2,
    }
    repair.roll_back(store, TECH, to=day(4), now=day(7))
    assert read_stored_rows(store, TECH, MAIN, "uuid", SOFTWARE_COLUMN) == to_multiset(
        [("a", "Bad"), ("c", "Calc")]
    )


def test_undo_reverts_and_logs_only_cells_unchanged_since_run(store, tables_of):
    accounts = [
        {"uuid": "a", ACCOUNT: "New Co", "account_type": "x"},
        {"uuid": "b", "account_type": "since"},
    ]
    log = [
        edit("a", "account_source", "earlier", None, 1, "accounts"),
        edit("a", ACCOUNT, "Old Co", "New Co", 2, "accounts"),
        edit("a", "account_type", None, "x", 2, "accounts"),
        edit("b", "account_type", "y", "z", 2, "accounts"),
    ]
    adopt_tables(store, tables_of(accounts_main=accounts, change_log=log))
    for _ in range(2):
        repair.undo_run(store, ACCOUNTS, now=day(3))
    main_rows = read_stored_rows(
        store, ACCOUNTS, MAIN, "uuid", ACCOUNT, "account_type", "account_source"
    )
    assert main_rows == to_multiset(
        [("a", "Old Co", None, None), ("b", None, "since", None)]
    )
    assert read_stored_rows(
        store, ACCOUNTS, ARCHIVE, "uuid", "snapshot_at"
    ) == to_multiset([("a", day(3)), ("b", day(3))])
    new_log_rows = {
        row
        for row in read_stored_rows(store, ACCOUNTS, LOG, ACCOUNT, *CHANGE_COLUMNS)
        if row[-1] == day(3)
    }
    assert new_log_rows == {
        ("Old Co", "a", ACCOUNT, "New Co", "Old Co", day(3)),
        ("Old Co", "a", "account_type", "x", None, day(3)),
    }


def test_undo_takes_snapshot_even_when_no_cell_is_reverted(store, tables_of):
    log = [edit("a", "account_type", "x", "y", 2, "accounts")]
    repair.undo_run(
        adopt_tables(store, tables_of(accounts_main=[{"uuid": "a"}], change_log=log)),
        ACCOUNTS,
        now=day(3),
    )
    assert read_stored_rows(
        store, ACCOUNTS, ARCHIVE, "uuid", "snapshot_at"
    ) == to_multiset([("a", day(3))])
    assert read_stored_rows(store, ACCOUNTS, LOG).total() == 1


def test_undo_requires_unique_uuids(store):
    with pytest.raises(ValueError, match="need not be unique"):
        repair.undo_run(store, TECH, now=day(1))
