"""Small synthetic edge-case tables, generated from low-cardinality value pools to force collisions.

They cover null, blank, empty and duplicate keys, duplicate rows, timestamp ties, timestamps on the plans'
boundaries and around DST transitions, ragged rows, and JSON documents with varying fields, key order
and escaping. One uuid is a hot key with enough rows to trigger value-by-value comparison.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from sheettrail.entities import ENTITIES, LABELS, Entity

ACCOUNT_NAME_COLUMN = "account_global_legal_name"
UUIDS = [
    None,
    "nan",
    "",
    "A",
    "a",
    "é",
    "\U0001f600",
    "\uff5e",
    *(f"u{number}" for number in range(14)),
]
NAMES = [None, "nan", "Acme Holding", "acme  holding", "Acme Holdings", "Acme-Holdinx"]
NAMES += ["Börk & Söhne AG", "Bork Sohne AG", "Zed"]
CODES = [None, "nan", "c 1", "C1", *(f"c{number}" for number in range(9))]
VALUES = [
    None,
    "nan",
    "",
    " ",
    "x",
    "X",
    "x\u00a0",
    "1,200",
    "1200.0",
    "1 200",
    "7",
    "7\n",
]
VALUES += ['q"\\,\r\nz', "#N/A", "Ü", "ü"]
SNAPSHOT_TIMES = [
    datetime(2025, 5, 20, 1, 2, 3, 450),
    datetime(2025, 6, 1),
    datetime(2025, 6, 10),
    datetime(2025, 6, 15),
    datetime(2025, 6, 29, 6),
]
LOG_TIMES = [
    *SNAPSHOT_TIMES,
    *(snapshot_at + timedelta(seconds=1) for snapshot_at in SNAPSHOT_TIMES),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 20, 2, 30),
    datetime(2024, 3, 24, 2, 30),
    datetime(2024, 4, 9, 2, 30),
    datetime(2024, 10, 1),
    datetime(2024, 10, 25, 1),
    datetime(2024, 11, 4, 1, 0, 0, 1),
    datetime(2024, 12, 31, 23, 59, 59, 999999),
    datetime(2025, 1, 1),
    datetime(2025, 2, 1),
    datetime(2025, 4, 1),
]
CROWDED_ROWS = 36


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {"main_history": [], "change_log": [], "sheet_pulls": [], "sheet_rows": []}
    for entity in ENTITIES:
        rows = [_row(rng, entity) for _ in range(20)]
        if entity.name in ("functions", "tech"):
            rows += [_row(rng, entity) | {"uuid": "nan"} for _ in range(CROWDED_ROWS)]
        for snapshot_at in sorted(
            rng.sample(SNAPSHOT_TIMES, rng.choice([0, 1, 4, 5, 5, 5, 5, 5]))
        ):
            tables["main_history"] += [
                _make_archive_row(rng, entity, snapshot_at, row) for row in rows
            ]
            rows = _mutate_rows(rng, entity, rows)
        tables[f"{entity.name}_main"] = (
            [] if rng.random() < 0.15 else _enforce_primary_key(entity, rows)
        )
        for day_offset in rng.sample(range(20), 3):
            rows = _mutate_rows(rng, entity, rows)
            _add_pull(
                rng,
                tables,
                entity,
                datetime(2025, 7, 2) + timedelta(days=day_offset),
                rows,
            )
        log_rows = [_make_log_row(rng, entity) for _ in range(900)]
        tables["change_log"] += log_rows + rng.sample(log_rows, 60)
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _value(rng: random.Random, column: str) -> str | None:
    return rng.choice(
        {"uuid": UUIDS, ACCOUNT_NAME_COLUMN: NAMES, "cn_unique_key": CODES}.get(
            column, VALUES
        )
    )


def _row(rng: random.Random, entity: Entity) -> dict:
    return {column: _value(rng, column) for column in entity.columns}


def _mutate_rows(rng: random.Random, entity: Entity, rows: list[dict]) -> list[dict]:
    retained_rows = [
        dict(row) for row in rows if rng.random() < 0.93 or row["uuid"] == "nan"
    ]
    for row in rng.sample(retained_rows, 4):
        column = rng.choice(entity.columns[1:])
        row[column] = _value(rng, column)
    return [*retained_rows, _row(rng, entity), dict(rng.choice(retained_rows))]


def _enforce_primary_key(entity: Entity, rows: list[dict]) -> list[dict]:
    """Deduplicate rows on the entity's primary key, if it has one, dropping null and empty keys."""
    if not entity.primary_key:
        return rows
    return list(
        {
            row[entity.primary_key]: row for row in rows if row[entity.primary_key]
        }.values()
    )


def _make_archive_row(
    rng: random.Random, entity: Entity, snapshot_at: datetime, row: dict
) -> dict:
    fields = list(row.items())
    if snapshot_at.day in (10, 29) and rng.random() < 0.8:
        fields = fields[:-1]
    if snapshot_at.day == 1:
        fields.append(("Retired.Field é", rng.choice([None, "x"])))
    if rng.random() < 0.02:
        fields = []
    if rng.random() < 0.3:
        rng.shuffle(fields)
    data = json.dumps(
        dict(fields),
        ensure_ascii=rng.random() < 0.5,
        indent=rng.choice([None, None, 1]),
    )
    return {
        "entity": entity.name,
        "snapshot_at": snapshot_at,
        "uuid": row["uuid"],
        "data": data,
    }


def _random_header_variant(rng: random.Random, column: str) -> str:
    title_case = column.title().replace("_", " ")
    return rng.choice(
        [column, column.upper(), f"\u00a0{title_case}?\n", column.replace("_", "\n")]
    )


def _add_pull(
    rng: random.Random,
    tables: dict,
    entity: Entity,
    pulled_at: datetime,
    rows: list[dict],
) -> None:
    pull_id = rng.randrange(2**40)
    columns = rng.sample(entity.columns, len(entity.columns) - rng.choice([0, 0, 1]))
    header = [_random_header_variant(rng, column) for column in columns]
    header += rng.choice(
        [[]] * 9 + [[None], ["Extra (é)", ""], [columns[0]], ["Extra", "extra*"]]
    )
    pull_rows = rng.choice([_enforce_primary_key(entity, rows)] * 6 + [rows, []])
    cells = [
        [row[column] for column in columns] + ["more", "past the end"]
        for row in pull_rows
    ]
    cells = [
        row[: rng.choice([len(row)] * 8 + [len(header), len(columns) - 1])]
        for row in cells
    ]
    cells += [None, [], [None, ""], [""] * len(header) + ["past the end"]]
    tables["sheet_pulls"].append(
        dict(pull_id=pull_id, worksheet=entity.name, pulled_at=pulled_at, header=header)
    )
    tables["sheet_rows"] += [
        {"pull_id": pull_id, "row_no": 3 * n, "cells": row}
        for n, row in enumerate(cells)
    ]


def _make_log_row(rng: random.Random, entity: Entity) -> dict:
    tracked_columns = (
        ACCOUNT_NAME_COLUMN,
        "cn_unique_key",
        "center_status",
        "center_employees",
        "prospect_title",
        "software_in_use",
    )
    fields = [column for column in entity.columns if column in tracked_columns] + [
        entity.columns[-1],
        "retired_field",
    ]
    field_name = rng.choice(
        [*fields, *fields, entity.new_marker, entity.deleted_marker]
    )
    return {
        "entity": entity.name,
        "uuid": rng.choice(UUIDS + [f"rare{rng.randrange(60)}"] * 4),
        **{
            label: _value(rng, label)
            for label in LABELS
            if label in entity.labels and rng.random() < 0.3
        },
        "field_name": field_name,
        "old_value": (
            None if field_name == entity.new_marker else _value(rng, field_name)
        ),
        "new_value": (
            None if field_name == entity.deleted_marker else _value(rng, field_name)
        ),
        "changed_at": rng.choice(LOG_TIMES),
    }
