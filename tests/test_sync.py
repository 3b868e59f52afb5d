"""End-to-end sync tests: change logging, pull validation, and recovery from interrupted runs."""

import json
import random
from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import array, col, raise_error

from sheettrail.entities import ACCOUNTS, CENTERS, FUNCTIONS, SERVICES, TECH, Entity
from sheettrail.jobs import sync
from sheettrail.jobs.loads import refresh_main
from sheettrail.jobs.retention import expire_snapshots
from sheettrail.jobs.sync import (
    STEPS,
    SyncOptions,
    get_runs_or_raise,
    read_logged_rows,
    run_report,
    sync_entities,
    sync_pull,
)
from sheettrail.sources import appending
from sheettrail.sources.ledger import ARCHIVE, LOG, MAIN, Ledger
from sheettrail.sources.pulls import Pull
from sheettrail.sources.runs import COUNT_COLUMNS, RUN_REPORTS
from sheettrail.sources.store import ConcurrentModificationError, Store
from tests.support import to_multiset, day, make_pull, read_stored_rows

NEW = FUNCTIONS.new_marker
DELETED = FUNCTIONS.deleted_marker
CHANGE_COLUMNS = ("uuid", "field_name", "old_value", "new_value")


@pytest.fixture
def pull(spark):
    """Return a factory that builds a functions worksheet pull from (uuid, center code, function) rows."""
    return lambda day_number, *rows: make_pull(
        spark,
        FUNCTIONS,
        day_number,
        (" UUID", "CN Unique\nKey", "Function Name*"),
        rows,
    )


@pytest.fixture
def logged(spark, store):
    """Return a helper that syncs a pull and returns the change log rows it wrote."""

    def sync_and_get_changes(pull, entity=FUNCTIONS, columns=CHANGE_COLUMNS, **options):
        return to_multiset(
            read_logged_rows(
                spark, [sync_pull(store, entity, pull, SyncOptions(**options))]
            ),
            *columns,
        )

    return sync_and_get_changes


def read_store_state(store, entity=FUNCTIONS):
    return [read_stored_rows(store, entity, role) for role in (MAIN, ARCHIVE, LOG)]


def test_first_run_logs_all_rows_as_new_and_archives_nothing(store, pull, logged):
    rows = ["a", "c1", "HR"], ["a", "c1", "HR"], [None, "", None], ["b"]
    assert logged(pull(1, *rows)) == to_multiset(
        [("a", NEW, None, "HR")] * 2 + [("b", NEW, None, "nan")]
    )
    assert read_stored_rows(store, FUNCTIONS, MAIN) == to_multiset(
        [("a", "c1", "HR")] * 2 + [("b", "nan", "nan")]
    )
    assert not read_stored_rows(store, FUNCTIONS, ARCHIVE)


def test_sync_archives_old_rows_and_logs_inserts_updates_and_deletes(
    store, pull, logged
):
    logged(pull(1, ["a", "c1", "HR"], ["b", "c2", "IT"], ["c", "c3", "Tax"]))
    changes = logged(pull(2, ["a", "c1", "HR"], ["b", "c9", "Ops"], ["d", "c4", "Law"]))
    assert changes == to_multiset(
        [
            ("b", "cn_unique_key", "c2", "c9"),
            ("b", "function_name", "IT", "Ops"),
            ("c", DELETED, "Tax", None),
            ("d", NEW, None, "Law"),
        ]
    )
    assert read_stored_rows(
        store, FUNCTIONS, ARCHIVE, "uuid", "snapshot_at"
    ) == to_multiset((uuid, day(2)) for uuid in "abc")
    assert read_stored_rows(store, FUNCTIONS, LOG, "changed_at") == {
        (day(1),): 3,
        (day(2),): 4,
    }
    assert to_multiset(run_report(store), *COUNT_COLUMNS) == to_multiset(
        [(0, 3, 0, 3, 0), (3, 3, 2, 1, 1)]
    )


def test_labels_use_new_row_for_updates_and_old_row_for_deletes(spark, logged):
    header = ("uuid", "cn_unique_key", "account_global_legal_name", "center_name")
    logged(
        make_pull(
            spark,
            CENTERS,
            1,
            header,
            [["a", "c1", "Old Co", "North"], ["b", "c2", "Co", "South"]],
        ),
        CENTERS,
    )
    columns = ("account_global_legal_name", "center_name", *CHANGE_COLUMNS)
    assert logged(
        make_pull(spark, CENTERS, 2, header, [["a", "c1", "New Co", "North"]]),
        CENTERS,
        columns,
    ) == to_multiset(
        [
            ("New Co", None, "a", "account_global_legal_name", "Old Co", "New Co"),
            ("Co", None, "b", "DELETED_CENTER", "South", None),
        ]
    )


def test_blank_cell_differs_from_missing_column(spark, store, pull, logged):
    logged(make_pull(spark, FUNCTIONS, 1, ["uuid", "function_name"], [["a", "HR"]]))
    assert logged(pull(2, ["a", "", "HR"])) == to_multiset(
        [("a", "cn_unique_key", None, "nan")]
    )
    archived_json = Ledger(store.begin(), FUNCTIONS).read(ARCHIVE).first().data
    assert json.loads(archived_json) == {
        "uuid": "a",
        "cn_unique_key": None,
        "function_name": "HR",
    }


def test_blank_uuids_join_many_to_many(pull, logged):
    rows = ["", "c1", "HR"], ["", "c1", "IT"]
    logged(pull(1, *rows))
    assert logged(pull(2, *rows)) == to_multiset(
        [("nan", "function_name", "HR", "IT"), ("nan", "function_name", "IT", "HR")]
    )


def test_blanks_stored_as_nulls_never_match(store, pull, logged):
    logged(pull(1, ["", "", "HR"]), blank=None)
    assert read_stored_rows(store, FUNCTIONS, MAIN) == to_multiset([(None, None, "HR")])
    assert logged(pull(2, ["", "", "HR"]), blank=None) == to_multiset(
        [(None, NEW, None, "HR"), (None, DELETED, "HR", None)]
    )


@pytest.mark.parametrize("log_returning_keys", [False, True])
def test_returning_uuid_is_logged_as_new_only_when_enabled(
    pull, logged, log_returning_keys
):
    logged(pull(1, ["a", "c1", "HR"], ["b", "c1", "IT"]))
    logged(pull(2, ["a", "c1", "HR"]))
    changes = logged(
        pull(3, ["a", "c1", "HR"], ["b", "c1", "Ops"]),
        log_returning_keys=log_returning_keys,
    )
    assert changes == to_multiset([("b", NEW, None, "Ops")] * log_returning_keys)


def test_sync_after_empty_pull_diffs_against_latest_snapshot(store, pull, logged):
    logged(pull(1, ["a", "c1", "HR"], ["b", "c1", "IT"]))
    assert logged(pull(2)).total() == 2
    assert logged(pull(3, ["a", "c1", "Ops"])) == to_multiset(
        [("a", "function_name", "HR", "Ops"), ("b", DELETED, "IT", None)]
    )
    assert read_stored_rows(store, FUNCTIONS, ARCHIVE, "snapshot_at") == {(day(2),): 2}


@pytest.mark.parametrize(
    "entity, header, rows, reason",
    [
        (TECH, ["uuid", "Colour"], [["b", "red"]], "name no column: ['colour']"),
        (TECH, ["uuid", None], [["b"]], "name no column: ['']"),
        (TECH, ["uuid", "UUID "], [["b", "b"]], "same column: ['uuid']"),
        (ACCOUNTS, ["uuid"], [["b"], ["b"], ["c"]], "uuid is 'b' in 2 rows"),
        (
            ACCOUNTS,
            ["uuid", "account_type"],
            [["", "x"], [None, "y"]],
            "uuid is 'nan' in 2 rows",
        ),
        (CENTERS, ["uuid"], [["b"]], "cn_unique_key is None in 1 rows"),
    ],
)
def test_rejected_pull_reports_reason_and_leaves_tables_unchanged(
    spark, store, entity, header, rows, reason
):
    sync_pull(
        store,
        entity,
        make_pull(spark, entity, 1, entity.columns[:3], [["a", "x", "y"]]),
    )
    state_before = read_store_state(store, entity)
    run = sync_pull(store, entity, make_pull(spark, entity, 2, header, rows))
    assert reason in run.refusal
    assert read_store_state(store, entity) == state_before
    assert to_multiset(run_report(store), "accepted", "loaded_rows") == to_multiset(
        [(True, 1), (False, 0)]
    )


def test_unknown_columns_are_ignored_or_added_and_diffed_from_next_run(
    spark, store, logged
):
    def make_pull_with_size(day_number, size):
        return make_pull(spark, FUNCTIONS, day_number, ["uuid", "Größe"], [["a", size]])

    logged(make_pull_with_size(1, "8"), unknown_columns="ignore")
    assert read_stored_rows(store, FUNCTIONS, MAIN) == to_multiset([("a", None, None)])
    assert not logged(make_pull_with_size(2, "9"), unknown_columns="add")
    assert logged(make_pull_with_size(3, "10")) == to_multiset(
        [("a", "größe", "9", "10")]
    )


def test_late_arriving_pull_does_not_overwrite_newer_data(store, pull):
    sync_pull(store, FUNCTIONS, pull(2, ["a", "c1", "HR"]))
    assert (
        "already applied"
        in sync_pull(store, FUNCTIONS, pull(1, ["b", "c1", "IT"])).refusal
    )
    assert read_stored_rows(store, FUNCTIONS, MAIN, "uuid") == to_multiset(["a"])


def test_mass_deletion_is_held_until_threshold_is_raised(store, pull):
    sync_pull(store, FUNCTIONS, pull(1, *([uuid, "c1", "HR"] for uuid in "abcd")))
    state_before = read_store_state(store)
    truncated_pull = pull(2, ["a", "c1", "HR"], ["b", "c1", "HR"])
    held_run = sync_pull(
        store, FUNCTIONS, truncated_pull, SyncOptions(max_deleted_share=0.25)
    )
    assert (held_run.refusal, read_store_state(store)) == (
        "it would delete 2 of 4 uuids",
        state_before,
    )
    assert (
        sync_pull(
            store, FUNCTIONS, truncated_pull, SyncOptions(max_deleted_share=0.5)
        ).deleted_rows
        == 2
    )


def test_deletion_guard_counts_distinct_uuids_before_writing(store, pull, monkeypatch):
    options = SyncOptions(blank=None, max_deleted_share=0.25)
    sync_pull(
        store,
        FUNCTIONS,
        pull(1, *([uuid, "c1", "HR"] for uuid in [*"abcddd", "", "", ""])),
        options,
    )
    run = sync_pull(
        store, FUNCTIONS, pull(2, *([uuid, "c1", "HR"] for uuid in "abc")), options
    )
    assert (run.outcome, run.main_keys, run.lost_keys, run.deleted_rows) == (
        "applied",
        4,
        1,
        6,
    )

    written_tables, original_write = [], Store.write
    monkeypatch.setattr(
        Store,
        "write",
        lambda self, name, *args: written_tables.append(name)
        or original_write(self, name, *args),
    )
    assert [
        sync_pull(store, FUNCTIONS, pull(3, "a"), options).outcome for _ in range(2)
    ] == ["held", "held"]
    assert written_tables == [f"functions/{RUN_REPORTS}"]


def test_replaying_markers_with_returning_keys_rebuilds_key_set_across_empty_pull(
    pull, logged
):
    key_counts = Counter()
    for day_number, uuids in enumerate(["ab", "", "ac", "b"], start=1):
        for uuid, marker in logged(
            pull(day_number, *uuids),
            columns=CHANGE_COLUMNS[:2],
            log_returning_keys=True,
        ).elements():
            key_counts[uuid] += 1 if marker == NEW else -1
        assert key_counts == Counter(uuids)


def test_run_reports_are_migrated_from_notes_to_compacted_table(
    store, pull, monkeypatch
):
    monkeypatch.setattr(appending, "MOST_PARTS", 2)
    legacy_report = {
        "pull_id": 7,
        "worksheet": "functions",
        "pulled_at": day(9).isoformat(),
        "refusal": None,
    }
    with store.begin() as txn:
        txn.set_note("functions/runs", [legacy_report])
    sync_entities(
        store, {FUNCTIONS: [pull(day_number, "a") for day_number in (1, 2, 3, 10)]}
    )
    expected = [(7, True), (100, False), (200, False), (300, False), (1000, True)]
    assert to_multiset(run_report(store), "pull_id", "accepted") == to_multiset(
        expected
    )
    assert len(Ledger(store.begin(), FUNCTIONS).table(RUN_REPORTS).parts) <= 2
    assert json.dumps(store.begin().base["notes"]).count("pulled_at") == 1


def test_held_pull_can_be_corrected_and_resubmitted(store, pull, logged):
    logged(pull(1, ["a", "c1", "HR"], ["b", "c1", "HR"]))
    assert not logged(pull(2, ["a", "c1", "IT"]), max_deleted_share=0.25)
    assert logged(pull(2, ["a", "c1", "IT"], ["b", "c1", "HR"])) == to_multiset(
        [("a", "function_name", "HR", "IT")]
    )


@pytest.mark.parametrize("stop", STEPS)
def test_interrupted_run_commits_nothing_and_resumes_without_duplicate_writes(
    spark, tmp_path, pull, monkeypatch, stop
):
    first_pull = pull(1, ["a", "c1", "HR"], ["b", "c1", "IT"])
    second_pull = pull(2, ["a", "c1", "Ops"], ["c", "c1", "Tax"])
    baseline_store, interrupted_store = (
        Store(spark, str(tmp_path / name)) for name in ("undisturbed", "stopped")
    )
    sync_entities(baseline_store, {FUNCTIONS: [second_pull, first_pull]})
    sync_pull(interrupted_store, FUNCTIONS, first_pull)
    state_before = read_store_state(interrupted_store)

    written_tables, original_write = [], Store.write
    monkeypatch.setattr(
        Store,
        "write",
        lambda self, name, *args: written_tables.append(name)
        or original_write(self, name, *args),
    )
    assert sync_pull(interrupted_store, FUNCTIONS, second_pull, stop_after=stop) is None
    assert read_store_state(interrupted_store) == state_before
    resumed_run, repeated_run = (
        sync_pull(Store(spark, interrupted_store.root), FUNCTIONS, second_pull)
        for _ in range(2)
    )
    assert resumed_run == repeated_run
    assert sorted(written_tables) == sorted(
        f"functions/{step}" for step in (*STEPS, RUN_REPORTS)
    )
    assert read_store_state(interrupted_store) == read_store_state(baseline_store)


def test_interrupted_run_restarts_if_table_has_changed(store, pull, logged):
    logged(pull(1, ["a", "c1", "HR"]))
    sync_pull(store, FUNCTIONS, pull(3, ["a", "c1", "Tax"]), stop_after=LOG)
    logged(pull(2, ["a", "c1", "IT"]))
    assert logged(pull(3, ["a", "c1", "Tax"])) == to_multiset(
        [("a", "function_name", "IT", "Tax")]
    )
    # Two superseded versions of the main table and the three abandoned writes are pending cleanup.
    assert sorted(path.split("/")[-2] for path in store.retired_paths()) == [
        ARCHIVE,
        LOG,
        MAIN,
        MAIN,
        MAIN,
    ]


def test_run_commits_nothing_on_concurrent_modification(store, pull, monkeypatch):
    sync_pull(store, FUNCTIONS, pull(1, ["a", "c1", "HR"]))
    original_write_log = Ledger.write_log

    def write_log_with_conflict(ledger, log_df):
        refresh_main(store, FUNCTIONS, pull(9, ["z", "c1", "Law"]))
        return original_write_log(ledger, log_df)

    monkeypatch.setattr(Ledger, "write_log", write_log_with_conflict)
    with pytest.raises(ConcurrentModificationError):
        sync_pull(store, FUNCTIONS, pull(2, ["a", "c1", "IT"]))
    assert (
        read_stored_rows(store, FUNCTIONS, MAIN, "uuid"),
        read_stored_rows(store, FUNCTIONS, ARCHIVE),
    ) == (to_multiset(["z"]), {})


def test_retried_tasks_count_and_store_each_row_exactly_once(spark, store):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    cells_df = spark.range(30_000, numPartitions=2).select(
        array(col("id").cast("string")).alias("cells")
    )
    run = sync_pull(
        store,
        FUNCTIONS,
        Pull(
            1,
            "functions",
            day(1),
            ("uuid",),
            cells_df.mapInArrow(fail_first_attempt, cells_df.schema),
        ),
    )
    assert (run.loaded_rows, run.new_rows) == (30_000, 30_000)
    assert read_stored_rows(store, FUNCTIONS, MAIN, "uuid") == to_multiset(
        [str(i)] for i in range(30_000)
    )


def test_failing_entity_does_not_block_other_entities(spark, store, pull):
    failing_df = spark.range(1).select(
        array(raise_error("unreadable").cast("string")).alias("cells")
    )
    pulls = {
        SERVICES: [Pull(1, "services", day(1), ("uuid",), failing_df)],
        FUNCTIONS: [pull(1, ["a", "c1", "HR"])],
    }
    failed, synced = outcomes = sync_entities(store, pulls)
    assert (
        failed.error and not failed.runs and not read_stored_rows(store, SERVICES, MAIN)
    )
    assert not synced.error and read_stored_rows(store, FUNCTIONS, MAIN)
    with pytest.raises(ExceptionGroup, match="services"):
        get_runs_or_raise(outcomes)


def test_custom_entity_syncs_from_its_definition_alone(spark, logged):
    vendors = Entity(
        "vendors",
        ("uuid", "vendor", "city"),
        (),
        "vendor",
        "NEW_VENDOR",
        "DELETED_VENDOR",
    )
    logged(
        make_pull(spark, vendors, 1, vendors.columns, [["a", "Acme", "Oslo"]]), vendors
    )
    changes = logged(
        make_pull(
            spark,
            vendors,
            2,
            vendors.columns,
            [["a", "Acme", "Rome"], ["b", "Zed", ""]],
        ),
        vendors,
    )
    assert changes == to_multiset(
        [("a", "city", "Oslo", "Rome"), ("b", "NEW_VENDOR", None, "Zed")]
    )


def test_change_log_matches_row_by_row_diff_over_many_runs(
    store, pull, logged, monkeypatch
):
    """Run enough syncs for the key index to be built, invalidated by snapshot expiry, and rebuilt."""
    monkeypatch.setattr(sync, "UNINDEXED_SNAPSHOTS", 1)
    rng, old_rows, archived_keys = random.Random(3), [], set()
    for day_number in range(1, 11):
        new_rows = [
            (f"u{rng.randrange(14)}", rng.choice("xy"), rng.choice("pq"))
            for _ in range(0 if day_number == 4 else 5)
        ]
        archived_keys |= {row[0] for row in old_rows}
        expected = Counter(
            (row[0], NEW, None, row[2])
            for row in new_rows
            if row[0] not in archived_keys
        )
        expected.update(
            (row[0], DELETED, row[2], None)
            for row in old_rows
            if all(row[0] != new_row[0] for new_row in new_rows)
        )
        for before, after in (
            (before, after)
            for before in old_rows
            for after in new_rows
            if before[0] == after[0]
        ):
            cells = zip(FUNCTIONS.columns, before, after)
            expected.update((before[0], *cell) for cell in cells if cell[1] != cell[2])

        assert logged(pull(day_number, *new_rows)) == expected
        assert len(Ledger(store.begin(), FUNCTIONS).unindexed_parts()) <= 2
        old_rows = new_rows or old_rows
        if day_number == 7:
            expire_snapshots(store, keep=2)
