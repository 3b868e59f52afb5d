"""End-to-end CLI tests, from store initialization to reporting."""

import pytest

from sheettrail.cli import OK, REFUSED, main
from sheettrail.entities import ACCOUNTS, FUNCTIONS, TECH
from sheettrail.plans.catalog import PLANS
from sheettrail.sources.ledger import ARCHIVE, MAIN
from tests.support import to_multiset, sample_folder, read_stored_rows


@pytest.fixture
def command(spark, store):
    """Return a function that runs a CLI command against the test store."""
    return lambda name, *args: main([name, store.root, *map(str, args)], spark)


def test_loads_csv_exports_and_queries_changes(spark, store, command, tmp_path, capsys):
    command("init")
    for day_number, text in enumerate(
        ["UUID,Function Name\na,HR\n", "UUID,Function Name\na,IT\n", "Typo\nx\n"],
        start=1,
    ):
        export_path = tmp_path / f"{day_number}.csv"
        export_path.write_text(text)
        assert command(
            "load", "functions", export_path, "--at", f"2025-06-0{day_number}"
        ) == (REFUSED if day_number == 3 else OK)
    assert "refused, as headers name no column: ['typo']" in capsys.readouterr().out

    query = "SELECT old_value, new_value FROM function_main_change_log JOIN functions_main_history USING (uuid)"
    command("sql", query, "--out", tmp_path / "changes")
    assert to_multiset(spark.read.parquet(str(tmp_path / "changes"))) == to_multiset(
        [(None, "HR"), ("HR", "IT")]
    )
    main(
        [
            "run",
            "state_as_of",
            store.root,
            "--set",
            "entity=functions",
            "--set",
            "at=2025-06-01T12:00",
        ],
        spark,
    )
    assert " HR|" in capsys.readouterr().out
    command("rollback", "functions", "--to", "2025-06-01T12:00")
    assert read_stored_rows(store, FUNCTIONS, MAIN, "function_name") == to_multiset(
        [["HR"]]
    )


def test_adopts_syncs_and_maintains_existing_tables(store, command, tmp_path, capsys):
    tables_folder = sample_folder("sf0.001")
    steps = [
        ("init", "--tables", tables_folder),
        ("finish", "--at", "2025-07-01"),
        ("backfill", "--entities", "tech"),
        ("undo", "accounts", "--at", "2025-07-02"),
        ("sync", tables_folder, "--entities", "functions"),
        ("follow", tables_folder, "--entities", "tech", "--max-deleted-share", "0.25"),
        ("snapshot", "--entities", "accounts,tech"),
        ("restore", "prospects"),
        ("versions", "functions"),
        ("purge", "prospects", "--seen-before", "2025-06-15"),
        ("expire", "--keep", "2", "--entities", "accounts,tech"),
        ("compact",),
        ("feed",),
        ("export", tmp_path / "dump"),
        ("deliver", tmp_path / "outbox"),
        ("retired",),
        ("runs",),
    ]
    assert [command(*step) for step in steps] == [OK] * len(steps)
    output = capsys.readouterr().out
    assert "it would delete" in output and "functions_main.parquet" in output
    assert [
        len(read_stored_rows(store, entity, ARCHIVE, "snapshot_at"))
        for entity in (ACCOUNTS, TECH)
    ] == [2, 2]


def test_lists_every_plan_with_description(capsys):
    assert main(["plans"]) == OK
    assert len(capsys.readouterr().out.splitlines()) == 2 * len(PLANS)


def test_invalid_usage_exits_with_error_message(spark, store, command):
    with pytest.raises(SystemExit, match="create it with 'init'"):
        command("runs")
    with pytest.raises(SystemExit, match=r"takes \['top'\], not 'size'"):
        main(["run", "top_changed_keys", store.root, "--set", "size=3"], spark)
    with pytest.raises(SystemExit, match="'people' is none of accounts"):
        main(["run", "state_as_of", store.root, "--set", "entity=people"], spark)
