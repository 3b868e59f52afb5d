"""Explicit table schemas, so that reads don't rely on schema inference."""

from __future__ import annotations

from collections.abc import Iterable

from sheettrail.entities import KEY, LABELS, Entity
from sheettrail.functions.columns import quoted

CHANGE_COLUMNS = ("field_name", "old_value", "new_value", "changed_at")
LOG_COLUMNS = ("entity", KEY, *LABELS, *CHANGE_COLUMNS)


def text_schema(columns: Iterable[str]) -> str:
    """Return a DDL schema with every column typed as string."""
    return ", ".join(f"{quoted(column)} string" for column in columns)


def log_columns(entity: Entity) -> tuple[str, ...]:
    """Return the change log columns that an entity populates."""
    return (KEY, *entity.labels, *CHANGE_COLUMNS)


def log_labels(entities: Iterable[Entity]) -> list[str]:
    """Return the label columns of a unified log: standard labels first, then entity-specific ones."""
    return list(
        dict.fromkeys(
            [*LABELS, *(label for entity in entities for label in entity.labels)]
        )
    )


def log_schema(entities: Iterable[Entity]) -> str:
    """Return the DDL schema of a unified change log for the given entities."""
    return f"{text_schema(['entity', KEY, *log_labels(entities), *CHANGE_COLUMNS[:-1]])}, changed_at timestamp_ntz"


PULLS = (
    "pull_id bigint, worksheet string, pulled_at timestamp_ntz, header array<string>"
)
PULL_ROWS = "pull_id bigint, row_no bigint, cells array<string>"
ARCHIVE = "entity string, snapshot_at timestamp_ntz, uuid string, data string"
LOG = log_schema([])
KEYS = "entity string, uuid string"
EXPIRED_KEYS = f"{KEYS}, first_archived_at timestamp_ntz, last_archived_at timestamp_ntz, expired_rows bigint"
