"""Tests that backfilling late-arriving pulls produces the same store state as syncing in order."""

import pytest

from sheettrail.entities import FUNCTIONS
from sheettrail.jobs import late, retention
from sheettrail.jobs.sync import get_runs_or_raise, run_report, sync_entities, sync_pull
from sheettrail.sources.ledger import ARCHIVE, LOG, MAIN, Ledger
from sheettrail.sources.store import Store
from sheettrail.sources.tables import StoreTables
from tests.support import to_multiset, day, make_pull, read_stored_rows


@pytest.fixture
def pull(spark):
    return lambda day_number, *rows: make_pull(
        spark, FUNCTIONS, day_number, ["uuid", "function_name"], rows
    )


def sync_pulls_into_store(store, pulls):
    get_runs_or_raise(sync_entities(store, {FUNCTIONS: pulls}))
    return store


def read_store_state(store):
    return [read_stored_rows(store, FUNCTIONS, role) for role in (MAIN, ARCHIVE, LOG)]


def compute_derived_tables(store):
    compacted_df = retention.compact_archive(store, StoreTables(store).archive)
    return to_multiset(compacted_df), to_multiset(
        retention.update_row_versions(store, FUNCTIONS)
    )


def test_backfilling_late_pulls_matches_in_order_sync(spark, store, tmp_path, pull):
    pulls = [
        pull(1, "ax", "bx"),
        pull(2, "ay", "bx", "cx", "dx"),
        pull(3, "ay", "bx"),
        pull(4),
        pull(5, "az", "cx"),
    ]
    expected_store = sync_pulls_into_store(
        Store(spark, str(tmp_path / "in order")), pulls
    )
    compute_derived_tables(sync_pulls_into_store(store, pulls[::2]))
    first_log_part = Ledger(store.begin(), FUNCTIONS).table(LOG).parts[0]
    assert not sync_pull(store, FUNCTIONS, pulls[1]).accepted

    corrections = to_multiset(late.add_late_pulls(store, {FUNCTIONS: pulls[1::2]}))
    assert read_store_state(store) == read_store_state(expected_store) and to_multiset(
        run_report(store)
    ) == to_multiset(run_report(expected_store))
    assert compute_derived_tables(store) == compute_derived_tables(expected_store)
    assert Ledger(store.begin(), FUNCTIONS).table(LOG).parts[0] == first_log_part
    change = ("a", "function_name", "x", "y")
    expected_corrections = {
        ("functions", day(2), *change, 0, 1),
        ("functions", day(3), *change, 1, 0),
    }
    assert expected_corrections <= corrections.keys()

    assert late.add_late_pulls(store, {FUNCTIONS: pulls[1::2]}).isEmpty()
    assert (
        read_store_state(store) == read_store_state(expected_store)
        and to_multiset(store.read(late.CORRECTIONS)) == corrections
    )


def test_rejected_or_failed_backfills_leave_tables_unchanged(
    spark, store, pull, monkeypatch
):
    retention.expire_snapshots(
        sync_pulls_into_store(store, [pull(1, "ax"), pull(3, "ay"), pull(5, "az")]),
        keep=1,
    )
    initial_state = read_store_state(store)
    invalid_pull = make_pull(spark, FUNCTIONS, 4, ["colour"], ["r"])
    expired_pull = pull(2, "aq")
    assert late.add_late_pulls(
        store, {FUNCTIONS: [invalid_pull, expired_pull]}
    ).isEmpty()
    rejection_reasons = dict(run_report(store).select("pulled_at", "refusal").collect())
    assert (
        "name no column" in rejection_reasons[day(4)]
        and "expired" in rejection_reasons[day(2)]
    )

    monkeypatch.setattr(late, "record_runs", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        late.add_late_pulls(store, {FUNCTIONS: [pull(4, "aq")]})
    assert read_store_state(store) == initial_state
