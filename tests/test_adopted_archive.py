"""Tests that an adopted archive (read in place) is scanned once per backlog or batch of late pulls, not once per run."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from sheettrail.entities import FUNCTIONS, SERVICES, TECH
from sheettrail.jobs.late import add_late_pulls
from sheettrail.jobs.setup import adopt_tables
from sheettrail.jobs.sync import get_runs_or_raise, run_report, sync_entities, sync_pull
from sheettrail.sources.ledger import ARCHIVE, LOG, MAIN, Ledger
from sheettrail.sources.runs import COUNT_COLUMNS
from sheettrail.sources.store import Store, Table
from tests.support import to_multiset, make_archive_row, make_pull, read_stored_rows


@pytest.fixture
def backlog(spark):
    """Return a factory for an entity's daily pulls, starting on day 10, each built from (uuid, display value) rows."""
    return lambda entity, *rows_per_pull: [
        make_pull(spark, entity, at, ["uuid", entity.display], rows)
        for at, rows in enumerate(rows_per_pull, start=10)
    ]


@pytest.fixture
def opened(monkeypatch):
    """Record the path of every table part each time it is read."""
    paths, original_read = [], Table.read

    def spy_read(table, spark):
        paths.extend(part.path for part in table.parts)
        return original_read(table, spark)

    monkeypatch.setattr(Table, "read", spy_read)
    return paths


def archived(entity, at, *uuids):
    return [
        make_archive_row(at, {"uuid": uuid, entity.display: "x"}, entity.name)
        for uuid in uuids
    ]


def read_store_state(store, entities):
    tables = [
        read_stored_rows(store, entity, role)
        for entity in entities
        for role in (MAIN, ARCHIVE, LOG)
    ]
    return [*tables, to_multiset(run_report(store))]


def test_backlog_sync_reads_archive_once_across_entities_and_runs(
    store, tables_of, backlog, opened
):
    tables = tables_of(
        main_history=[*archived(FUNCTIONS, 1, "a", "b"), *archived(TECH, 2, "c")],
        functions_main=[{"uuid": "a", "function_name": "x"}],
        tech_main=[{"uuid": "d"}],
    )
    pulls = {
        FUNCTIONS: backlog(FUNCTIONS, ["ax", "cx"], [], ["ay", "bx"]),
        TECH: backlog(TECH, ["ax", "cx"]),
    }
    adopt_tables(store, tables)
    for _ in range(2):
        get_runs_or_raise(sync_entities(store, pulls))
    assert opened.count(tables.path("main_history")) == 1
    assert to_multiset(run_report(store), *COUNT_COLUMNS) == to_multiset(
        [(1, 2, 0, 1, 0), (2, 0, 0, 0, 2), (0, 2, 1, 0, 1), (1, 2, 0, 1, 1)]
    )


@pytest.mark.parametrize(
    "newest", [2, 11, 20], ids=["before the pulls", "at a pull", "after the pulls"]
)
def test_backlog_sync_matches_sequential_syncs_with_edge_case_rows(
    spark, store, tmp_path, tables_of, backlog, newest
):
    history = [
        *archived(FUNCTIONS, 1, "gone", None, "", "nan"),
        *archived(FUNCTIONS, newest, "a", "a", None, "z"),
    ]
    tables = tables_of(
        main_history=history,
        functions_main=[{"uuid": uuid} for uuid in ("a", "a", None)],
    )
    pulls = {
        FUNCTIONS: backlog(
            FUNCTIONS,
            ["ax", "ax", ["", "x"], ["gone", "x"], None],
            [],
            ["ay", "ay", "nx", "nx", "zx"],
        ),
        TECH: backlog(TECH, ["ax"]),
    }
    sequential_store = adopt_tables(Store(spark, str(tmp_path / "singly")), tables)
    for entity in pulls:
        for pull in pulls[entity]:
            sync_pull(sequential_store, entity, pull)
    get_runs_or_raise(sync_entities(adopt_tables(store, tables), pulls))
    assert read_store_state(store, pulls) == read_store_state(sequential_store, pulls)


def test_corrupt_archive_fails_only_entities_that_adopted_it(store, tables_of, backlog):
    tables = tables_of(main_history=archived(FUNCTIONS, 1, "a"))
    adopt_tables(store, tables, [FUNCTIONS])
    # Simulate a corrupt archive file.
    Path(urlparse(tables.path("main_history")).path).write_bytes(
        b"corrupted for the test"
    )
    failed, synced = sync_entities(
        store,
        {entity: backlog(entity, ["ax"], ["ay"]) for entity in (FUNCTIONS, SERVICES)},
    )
    assert failed.error and not failed.runs
    assert not synced.error and [run.accepted for run in synced.runs] == [True, True]


@pytest.mark.parametrize("index_is_taken_back", [False, True])
def test_late_pulls_reuse_stored_key_index_and_main_table(
    spark, store, tmp_path, tables_of, backlog, opened, index_is_taken_back
):
    history = archived(FUNCTIONS, 1, "g", "g", None, "")
    tables = tables_of(
        main_history=history,
        functions_main=[{"uuid": uuid} for uuid in ("a", "a", None)],
    )
    pulls = backlog(
        FUNCTIONS,
        ["ax", "ax", "nx", None],
        ["ay", ["", "x"]],
        [],
        ["az", "gx", "nx", "nx", ["", "y"]],
    )
    in_order_store = adopt_tables(Store(spark, str(tmp_path / "in order")), tables)
    get_runs_or_raise(sync_entities(in_order_store, {FUNCTIONS: pulls}))
    get_runs_or_raise(
        sync_entities(adopt_tables(store, tables), {FUNCTIONS: pulls[1::2]})
    )
    if index_is_taken_back:
        with store.begin() as transaction:
            Ledger(transaction, FUNCTIONS).index_keys()
    main_table = Ledger(store.begin(), FUNCTIONS).table(MAIN)

    opened.clear()
    add_late_pulls(store, {FUNCTIONS: pulls[::2]})
    assert opened.count(tables.path("main_history")) == (
        1 if index_is_taken_back else 0
    )
    assert Ledger(store.begin(), FUNCTIONS).table(MAIN) == main_table
    assert read_store_state(store, [FUNCTIONS]) == read_store_state(
        in_order_store, [FUNCTIONS]
    )


def test_late_pull_does_not_repopulate_emptied_table(store, tables_of, backlog):
    first, late, last = backlog(FUNCTIONS, ["ax"], ["ax", "bx"], [])
    adopt_tables(store, tables_of(main_history=archived(FUNCTIONS, 1, "a")))
    get_runs_or_raise(sync_entities(store, {FUNCTIONS: [first, last]}))
    corrections = to_multiset(
        add_late_pulls(store, {FUNCTIONS: [late]}),
        "uuid",
        "field_name",
        "rows_before",
        "rows_after",
    )
    assert corrections == to_multiset(
        [("b", FUNCTIONS.new_marker, 0, 1), ("b", FUNCTIONS.deleted_marker, 0, 1)]
    )
    assert not read_stored_rows(store, FUNCTIONS, MAIN)


@pytest.mark.parametrize("newest", [11, 11.5], ids=["at its time", "after it"])
def test_rejects_late_pull_at_or_before_latest_adopted_snapshot(
    store, tables_of, backlog, newest
):
    first, late, last = backlog(FUNCTIONS, ["ax"], ["ay"], ["az"])
    adopt_tables(store, tables_of(main_history=archived(FUNCTIONS, newest, "a")))
    get_runs_or_raise(sync_entities(store, {FUNCTIONS: [first, last]}))
    assert add_late_pulls(store, {FUNCTIONS: [late]}).isEmpty()
    assert (
        "not made by the sync"
        in dict(run_report(store).select("pull_id", "refusal").collect())[late.pull_id]
    )
