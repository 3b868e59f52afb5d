"""Initialize a store, either empty or from existing tables or dumps, and register worksheets."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import asdict
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from sheettrail import schemas
from sheettrail.entities import ENTITIES, KEY, Entity
from sheettrail.functions.text import clean_header
from sheettrail.operators.snapshots import filter_by_entity
from sheettrail.session import run_concurrently
from sheettrail.sources.dumps import DumpTables
from sheettrail.sources.ledger import (
    ARCHIVE,
    DECLARED_ENTITIES,
    EXPIRED_KEYS,
    LOG,
    MAIN,
    Ledger,
    append_by_entity,
    append_snapshots,
    open_ledgers,
    get_tracked_entities,
)
from sheettrail.sources.store import Draft, Store
from sheettrail.sources.tables import Tables

ROLES = (MAIN, ARCHIVE, LOG)
IMPORTED_FROM = "imported_from"

# Marks the start of the Java stack trace in an error message.
_STACK_TRACE_MARKER = "\n\tat "


def create_tables(store: Store, entities: Iterable[Entity] = ENTITIES) -> Store:
    """Create an empty main table, archive and log for each entity if they don't exist."""
    with store.begin() as draft:
        _create_missing_tables(draft, entities)
    return store


def declare_entity(store: Store, entity: Entity) -> None:
    """Register a worksheet and create its empty tables. Repeating the same declaration is a no-op.

    The declaration is persisted in the store, so subsequent commands, views and reports include the
    entity. The unified log gains the new label columns, which are null for existing rows; no rows are rewritten.
    """
    if errors := _get_declaration_errors(entity):
        raise ValueError(f"{entity.name} can't be tracked: {'; '.join(errors)}")
    with store.begin() as draft:
        _declare_entities(draft, [entity])
        _create_missing_tables(draft, [entity])


def import_dumps(store: Store, dump_dir: str) -> None:
    """Atomically load a directory of database dumps (see ``sources.dumps``) into an empty store.

    Raises ``ValueError`` if a dump is missing or malformed. Reimporting the same directory is a no-op.
    """
    dumps = DumpTables(store.spark, dump_dir)
    with store.begin() as draft:
        if draft.note(IMPORTED_FROM) != dumps.folder:
            try:
                _copy_tables(draft, dumps, dumps.entities, ROLES)
            except (PySparkException, Py4JJavaError) as error:
                reason = str(error).partition(_STACK_TRACE_MARKER)[0]
                raise ValueError(
                    f"The dumps in {dump_dir} were not imported: {reason}"
                ) from error
            draft.set_note(IMPORTED_FROM, dumps.folder)


def adopt_tables(
    store: Store,
    tables: Tables,
    entities: Iterable[Entity] = ENTITIES,
    roles: Sequence[str] = ROLES,
) -> Store:
    """Register existing tables in the store without copying data.

    The store reads the source files in place and never modifies them; all writes go to its own
    directories. The source files must not be moved or deleted while the store references them.
    """
    with store.begin() as draft:
        for ledger in _open_empty_ledgers(draft, entities, roles):
            for role in (*roles, EXPIRED_KEYS) if ARCHIVE in roles else roles:
                draft.set_table(ledger.name(role), tables.source(ledger.entity, role))
    return store


def copy_tables(
    store: Store,
    tables: Tables,
    entities: Sequence[Entity] = ENTITIES,
    roles: Sequence[str] = ROLES,
) -> Store:
    """Copy existing tables into the store, partitioning the archive by snapshot.

    With this layout, reading a snapshot scans only its partition and expiring one requires no rewrite.
    """
    with store.begin() as draft:
        _copy_tables(draft, tables, entities, roles)
    return store


def _create_missing_tables(draft: Draft, entities: Iterable[Entity]) -> None:
    for ledger in open_ledgers(draft, entities):
        for role in ROLES:
            if draft.table(ledger.name(role)) is None:
                ledger.set_parts(role, ())


def _declare_entities(draft: Draft, entities: Iterable[Entity]) -> None:
    for entity in entities:
        existing_entity = next(
            (
                tracked
                for tracked in get_tracked_entities(draft)
                if tracked.name == entity.name
            ),
            None,
        )
        if existing_entity is None:
            draft.set_note(
                DECLARED_ENTITIES,
                [*(draft.note(DECLARED_ENTITIES) or ()), asdict(entity)],
            )
        elif existing_entity != entity:
            raise ValueError(
                f"The store already tracks another entity named {entity.name}"
            )


def _get_declaration_errors(entity: Entity) -> list[str]:
    display_cols = {*entity.labels, entity.display}
    reserved_cols = {"entity", "kind", KEY, *schemas.CHANGE_COLUMNS}
    rules = {
        "its name must be of a-z, 0-9 and _": re.fullmatch(
            r"[a-z][a-z0-9_]*", entity.name
        ),
        "columns must be cleaned header names": all(
            name and clean_header(name) == name for name in entity.columns
        ),
        "no column or label may repeat": all(
            len({*names}) == len(names) for names in (entity.columns, entity.labels)
        ),
        "uuid, key, labels and display must be columns": {
            KEY,
            entity.primary_key or KEY,
            *display_cols,
        }
        <= {*entity.columns},
        f"labels and display must be none of {sorted(reserved_cols)}": not display_cols
        & reserved_cols,
        "the marker of new rows must start with NEW_": entity.new_marker.startswith(
            "NEW_"
        ),
        "the marker of deleted rows must start with DELETED_": entity.deleted_marker.startswith(
            "DELETED_"
        ),
    }
    return [rule for rule, passed in rules.items() if not passed]


def _copy_tables(
    draft: Draft, tables: Tables, entities: Sequence[Entity], roles: Sequence[str]
) -> None:
    ledgers = _open_empty_ledgers(draft, entities, roles)
    copy_tasks = []
    if MAIN in roles:
        copy_tasks += [
            partial(ledger.replace, MAIN, tables.main(ledger.entity))
            for ledger in ledgers
        ]
    if ARCHIVE in roles:
        copy_tasks.append(
            partial(
                append_snapshots, ledgers, filter_by_entity(tables.archive, *entities)
            )
        )
        for ledger in ledgers:
            if (expired_keys_table := tables.source(ledger.entity, EXPIRED_KEYS)).parts:
                copy_tasks.append(
                    partial(
                        ledger.replace,
                        EXPIRED_KEYS,
                        expired_keys_table.read(draft.spark),
                    )
                )
    if LOG in roles:
        copy_tasks.append(
            partial(
                append_by_entity, ledgers, LOG, filter_by_entity(tables.log, *entities)
            )
        )
    run_concurrently(draft.spark, lambda task: task(), copy_tasks)


def _open_empty_ledgers(
    draft: Draft, entities: Iterable[Entity], roles: Sequence[str]
) -> list[Ledger]:
    ledgers = open_ledgers(draft, entities)
    if non_empty_tables := [
        ledger.name(role)
        for ledger in ledgers
        for role in roles
        if ledger.has_rows(role)
    ]:
        raise ValueError(
            f"These tables already hold rows: {', '.join(non_empty_tables)}"
        )
    _declare_entities(draft, (ledger.entity for ledger in ledgers))
    return ledgers
