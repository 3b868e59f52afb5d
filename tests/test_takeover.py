"""Tests for importing database dumps and adding a worksheet to an existing store."""

import json
from dataclasses import asdict, replace
from datetime import datetime

import pytest

from sheettrail.cli import main
from sheettrail.entities import ENTITIES, FUNCTIONS, TECH, Entity
from sheettrail.jobs.setup import adopt_tables, declare_entity, import_dumps
from sheettrail.jobs.sync import sync_pull
from sheettrail.sources.dumps import dump_columns, write_dumps
from sheettrail.sources.ledger import ARCHIVE, LOG, MAIN
from sheettrail.sources.tables import StoreTables, entity_table_name
from tests.support import to_multiset, day, edit, make_pull, read_stored_rows

VENDORS = Entity(
    "vendors",
    ("uuid", "vendor", "city"),
    ("city",),
    "vendor",
    "NEW_VENDOR",
    "DELETED_VENDOR",
)
# Synthetic edge-case values that CSV round trips tend to corrupt.
CELLS = [
    None,
    "",
    "nan",
    " padded ",
    '"',
    '""',
    'a,"b"\\',
    "\\",
    "x\r\ny",
    "\r",
    "\n",
    "#note",
    "\x00",
    "é" * 50_000,
]


def test_dump_import_is_lossless_and_idempotent_and_sync_continues(
    spark, store, tables_of, tmp_path
):
    main_rows = [
        {"uuid": cell, "cn_unique_key": cell, "function_name": cell}
        for cell in CELLS * 2
    ]
    snapshot_at = datetime(2025, 3, 9, 2, 30, 0, 1)
    raw_json = '{ "b" : "\\u00e9",\n"uuid":null }'
    archive_rows = [
        {
            "entity": "functions",
            "snapshot_at": snapshot_at,
            "uuid": "gone",
            "data": raw_json,
        }
    ]
    log_rows = [
        edit(cell, "f", cell, "", 1.000001, software_in_use=cell) for cell in CELLS
    ]
    tables = tables_of(
        functions_main=main_rows, main_history=archive_rows, change_log=log_rows
    )
    dump_dir = str(tmp_path / "dumps")
    write_dumps(tables, dump_dir)
    for _ in range(2):
        import_dumps(store, dump_dir)
    imported = StoreTables(store)
    assert to_multiset(imported.main(FUNCTIONS)) == to_multiset(tables.main(FUNCTIONS))
    assert (to_multiset(imported.archive), to_multiset(imported.log)) == (
        to_multiset(tables.archive),
        to_multiset(tables.log),
    )
    assert (
        sync_pull(
            store,
            FUNCTIONS,
            make_pull(spark, FUNCTIONS, 2, ["uuid"], [["gone"], ["fresh"]]),
        ).new_rows
        == 1
    )


@pytest.mark.parametrize(
    "content, complaint",
    [
        (None, "tech_main_history.csv is missing"),
        ("uuid,data\n", "tech_main_history.csv has the columns"),
        ("data,uuid,snapshot_at\r\n{},a,yesterday\r\n", "snapshot_at that is no time"),
        ("data,uuid,snapshot_at\n{},a,2025-06-01 00:00:00,more\n", "not imported"),
    ],
)
def test_invalid_dump_raises_and_commits_nothing(store, tmp_path, content, complaint):
    for entity, role in (
        (entity, role) for entity in ENTITIES for role in (MAIN, ARCHIVE, LOG)
    ):
        csv_text = (
            content
            if (entity, role) == (TECH, ARCHIVE)
            else ",".join(dump_columns(entity, role)) + "\n"
        )
        if csv_text:
            (tmp_path / f"{entity_table_name(entity, role)}.csv").write_bytes(
                csv_text.encode()
            )
    with pytest.raises(ValueError, match=complaint):
        import_dumps(store, str(tmp_path))
    assert store.is_new


def test_declared_worksheet_adds_its_label_columns_to_change_log(
    spark, store, tables_of, tmp_path
):
    adopt_tables(
        store,
        tables_of(change_log=[edit("a", "f", "x", "y", 1, software_in_use="Base")]),
    )
    (tmp_path / "vendors.json").write_text(json.dumps(asdict(VENDORS)))
    (tmp_path / "vendors.csv").write_bytes(
        b'UUID,Vendor,City\r\na,"Acme\r\nLtd",Oslo\r\nb,Zed,\r\n'
    )
    for _ in range(2):
        main(["declare", store.root, str(tmp_path / "vendors.json")], spark)
    options = ["--at", "2025-06-02", "--blanks-as-nulls"]
    main(
        ["load", store.root, "vendors", str(tmp_path / "vendors.csv"), *options], spark
    )
    assert read_stored_rows(store, VENDORS, MAIN) == to_multiset(
        [("a", "Acme\r\nLtd", "Oslo"), ("b", "Zed", None)]
    )
    assert to_multiset(
        StoreTables(store).log,
        "entity",
        "uuid",
        "software_in_use",
        "city",
        "changed_at",
    ) == to_multiset(
        [
            ("tech", "a", "Base", None, day(1)),
            ("vendors", "a", None, "Oslo", day(2)),
            ("vendors", "b", None, None, day(2)),
        ]
    )


@pytest.mark.parametrize(
    "changes",
    [
        {"name": "tech"},
        {"name": "../up"},
        {"labels": ("colour",)},
        {"new_marker": "ADDED"},
        {"display": "uuid"},
    ],
)
def test_invalid_entity_declaration_is_rejected(store, changes):
    with pytest.raises(ValueError):
        declare_entity(store, replace(VENDORS, **changes))
    assert store.is_new
