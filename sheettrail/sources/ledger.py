"""Storage for an entity's tables: main table, snapshot archive, change log and archived-key tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, translate, when

from sheettrail import schemas
from sheettrail.entities import ENTITIES, KEY, Entity
from sheettrail.frames import create_metadata_df
from sheettrail.functions.changes import is_deletion, is_new
from sheettrail.operators.snapshots import (
    SNAPSHOT_KEY,
    Timeline,
    filter_by_entity,
    select_snapshots,
    take_snapshot,
)
from sheettrail.sources.store import Draft, Part, Table

MAIN, ARCHIVE, LOG = "main", "archive", "log"
# Tables of the uuids found only in expired snapshots, and of the distinct uuids in older archive parts.
EXPIRED_KEYS = "expired_keys"
KEY_INDEX = "key_index"

# Manifest metadata key listing the entities declared in addition to the built-in ones.
DECLARED_ENTITIES = "declared_entities"

_LOGGED_MAIN = "logged_main"
_NEWEST_ADOPTED = "newest_adopted"
_SHARED_SCHEMAS = {
    ARCHIVE: schemas.ARCHIVE,
    EXPIRED_KEYS: schemas.EXPIRED_KEYS,
    KEY_INDEX: schemas.KEYS,
}


def get_role_schema(entity: Entity, role: str) -> str:
    """Return the initial schema for one of an entity's standard tables."""
    entity_schemas = {
        MAIN: schemas.text_schema(entity.columns),
        LOG: schemas.log_schema([entity]),
    }
    return (_SHARED_SCHEMAS | entity_schemas)[role]


def get_tracked_entities(draft: Draft) -> tuple[Entity, ...]:
    """Return the built-in entities followed by those declared in the store."""
    return (
        *ENTITIES,
        *map(Entity.from_declaration, draft.note(DECLARED_ENTITIES) or ()),
    )


class Ledger:
    """Reads an entity's tables and stages changes to them within a draft."""

    def __init__(self, draft: Draft, entity: Entity):
        self.draft = draft
        self.entity = entity

    def name(self, role: str) -> str:
        """Return the entity-qualified name of a table or metadata entry."""
        return f"{self.entity.name}/{role}"

    def table(self, role: str) -> Table:
        """Return the table for ``role``. Standard roles default to an empty table until first written."""
        return self.draft.table(self.name(role)) or Table(
            get_role_schema(self.entity, role)
        )

    def has_rows(self, role: str) -> bool:
        return self.draft.has_rows(self.name(role))

    def set_parts(self, role: str, parts: Iterable[Part]) -> None:
        self.draft.set_table(
            self.name(role), Table(self.table(role).schema).plus(*parts)
        )

    def add(self, role: str, part: Part) -> None:
        self.set_parts(role, (*self.table(role).parts, part))

    def read(self, role: str, parts: Iterable[Part] | None = None) -> DataFrame:
        """Read the entity's rows from a table, optionally limited to ``parts``."""
        table = self.table(role)
        df = (table if parts is None else Table(table.schema).plus(*parts)).read(
            self.draft.spark
        )
        # An external archive or log, registered in place, also contains other entities' rows.
        return filter_by_entity(df, self.entity) if role in (ARCHIVE, LOG) else df

    def replace(self, role: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written data."""
        return self.draft.replace(self.name(role), rows)

    def snapshot(self, snapshot_at: datetime | None) -> DataFrame:
        """Read one snapshot, skipping parts known to belong to other snapshots."""
        return StoredTimeline([self]).rows_at(
            {self.entity.name: snapshot_at} if snapshot_at else {}
        )

    def has_snapshot(self, snapshot_at: datetime) -> bool:
        """Return whether the archive has a snapshot at ``snapshot_at``, ignoring external parts."""
        return any(
            part.snapshot_at == snapshot_at.isoformat()
            for part in self.table(ARCHIVE).parts
        )

    def newest_in(self, part: Part) -> datetime | None:
        """Return the entity's latest snapshot timestamp in an archive part, if the manifest records it."""
        iso_timestamp = part.snapshot_at or (
            self.draft.note(self.name(_NEWEST_ADOPTED)) or {}
        ).get(part.path)
        return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None

    def parts_from(self, start: datetime | None) -> list[Part]:
        """Return the archive parts, excluding those known to end before ``start``."""
        return [
            part
            for part in self.table(ARCHIVE).parts
            if not start or (self.newest_in(part) or start) >= start
        ]

    def write_snapshot(self, snapshot_at: datetime) -> Part:
        """Write a snapshot of the main table and return the part to add to the archive.

        A duplicate timestamp raises ``ValueError``, because the two snapshots would be read as one.
        """
        if not self.has_rows(MAIN):
            return Part("", {"rows": 0})
        if self.has_snapshot(snapshot_at):
            raise ValueError(
                f"{self.entity.name} already has a snapshot at {snapshot_at}"
            )
        snapshot_df = take_snapshot(self.read(MAIN), self.entity, snapshot_at)
        return replace(
            self.draft.store.write(self.name(ARCHIVE), snapshot_df),
            snapshot_at=snapshot_at.isoformat(),
        )

    def archive_main(self, snapshot_at: datetime) -> Part:
        """Append a snapshot of the main table to the archive."""
        part = self.write_snapshot(snapshot_at)
        self.add(ARCHIVE, part)
        return part

    def write_log(self, rows: DataFrame) -> Part:
        """Write change log rows, counting inserts and deletes, and return the part to add to the log."""
        metrics = count_if(is_new()).alias("new_rows"), count_if(is_deletion()).alias(
            "deleted_rows"
        )
        return self.draft.store.write(self.name(LOG), rows, *metrics)

    def mark_logged(self) -> None:
        """Record that the change log is up to date with the current main table."""
        self.draft.set_note(self.name(_LOGGED_MAIN), self._main_paths())

    def is_logged(self) -> bool:
        """Return whether the main table is unchanged since the last ``mark_logged`` call."""
        return self.draft.note(self.name(_LOGGED_MAIN)) == self._main_paths()

    def uncovered_parts(self, role: str, summary_name: str) -> tuple[Part, ...]:
        """Return the parts not yet processed into a summary, or all parts if a processed one was removed."""
        parts = self.table(role).parts
        count, last_path = self.draft.note(self.name(summary_name)) or (0, None)
        is_checkpoint_valid = (
            0 < count <= len(parts) and parts[count - 1].path == last_path
        )
        return parts[count:] if is_checkpoint_valid else parts

    def mark_covered(
        self, role: str, summary_name: str, count: int | None = None
    ) -> None:
        """Record that a summary includes all of the table's current parts, or only the first ``count``."""
        parts = self.table(role).parts[:count]
        self.draft.set_note(self.name(summary_name), [len(parts), parts[-1].path])

    def unindexed_parts(self) -> tuple[Part, ...]:
        """Return the archive parts not yet included in the key index."""
        return self.uncovered_parts(ARCHIVE, KEY_INDEX)

    def index_lacks_adopted_part(self) -> bool:
        """Return whether ``read_archived_keys`` must scan all entities and snapshots of an external archive."""
        return any(part.rows is None for part in self.unindexed_parts())

    def index_keys(self) -> None:
        """Deduplicate archived uuids into the key index, so ``read_archived_keys`` need not scan every snapshot."""
        if self.unindexed_parts():
            self.replace(KEY_INDEX, _read_index_and_unindexed_keys([self]).distinct())
            self.mark_covered(ARCHIVE, KEY_INDEX)

    def _main_paths(self) -> list[str]:
        return [part.path for part in self.table(MAIN).parts]


class StoredTimeline(Timeline):
    """A timeline that gets snapshot timestamps and row counts from the manifest, scanning only external parts."""

    def __init__(self, ledgers: Sequence[Ledger]):
        self._ledgers, self._states = ledgers, {}

    @cached_property
    def archive(self) -> DataFrame:
        """All snapshots. File listing is deferred until first access."""
        return read_combined(self._ledgers, ARCHIVE)

    def sizes(self) -> DataFrame:
        manifest_sizes = [
            (ledger.entity.name, datetime.fromisoformat(part.snapshot_at), part.rows)
            for ledger in self._ledgers
            for part in ledger.table(ARCHIVE).parts
            if part.snapshot_at
        ]
        scanned_df = Timeline(self._parts_at({})).sizes()
        sizes_df = scanned_df.union(
            create_metadata_df(
                scanned_df.sparkSession, manifest_sizes, scanned_df.schema.toDDL()
            )
        )
        return (
            sizes_df.groupBy(*SNAPSHOT_KEY).agg(F.sum("state_rows").alias("state_rows"))
            if manifest_sizes
            else scanned_df
        )

    def rows_at(self, snapshot_times: Mapping[str, datetime]) -> DataFrame:
        return select_snapshots(self._parts_at(snapshot_times), snapshot_times)

    def newest(self, until: datetime | None = None) -> dict[str, datetime]:
        end_times = {
            ledger.entity.name: list(map(ledger.newest_in, ledger.table(ARCHIVE).parts))
            for ledger in self._ledgers
        }
        if until or any(None in timestamps for timestamps in end_times.values()):
            return super().newest(until)
        return {
            name: max(timestamps)
            for name, timestamps in end_times.items()
            if timestamps
        }

    def snapshots(
        self, start: datetime | None = None
    ) -> Iterator[tuple[str, datetime, int]]:
        parts = [
            (ledger.entity.name, part)
            for ledger in self._ledgers
            for part in ledger.parts_from(start)
        ]
        if not all(part.snapshot_at for _, part in parts):
            return super().snapshots(start)
        row_counts = Counter()
        for name, part in parts:
            row_counts[datetime.fromisoformat(part.snapshot_at), name] += part.rows
        return (
            (name, snapshot_at, row_count)
            for (snapshot_at, name), row_count in sorted(row_counts.items())
        )

    def _sightings(self) -> DataFrame:
        return self.sizes()

    def _parts_at(self, snapshot_times: Mapping[str, datetime]) -> DataFrame:
        """Read the parts that may contain each entity's requested snapshot."""

        def select_parts(ledger: Ledger) -> Iterable[Part]:
            ts = snapshot_times.get(ledger.entity.name)
            return (
                part
                for part in ledger.parts_from(ts)
                if part.snapshot_at in (None, ts and ts.isoformat())
            )

        return read_combined(self._ledgers, ARCHIVE, select_parts)


def open_ledgers(draft: Draft, entities: Iterable[Entity]) -> list[Ledger]:
    """Open a ledger per entity on the same draft, so their changes are committed atomically."""
    return [Ledger(draft, entity) for entity in entities]


def read_archived_keys(ledgers: Sequence[Ledger]) -> DataFrame:
    """Return every uuid ever archived for the entities, including duplicates, without reading the documents."""
    keys_df = _read_index_and_unindexed_keys(ledgers)
    has_expired_keys = any(ledger.has_rows(EXPIRED_KEYS) for ledger in ledgers)
    return (
        keys_df.union(read_combined(ledgers, EXPIRED_KEYS).select(keys_df.columns))
        if has_expired_keys
        else keys_df
    )


def index_adopted_archive(ledgers: Sequence[Ledger]) -> None:
    """Initialize key indexes from an unindexed external archive, in a single scan for all entities.

    The same scan records each entity's latest snapshot timestamp, so queries for later snapshots can skip that archive.
    """
    ledgers = [ledger for ledger in ledgers if ledger.index_lacks_adopted_part()]
    if not ledgers:
        return
    # An external part can only be registered in an empty archive, so it is always the first part.
    external_parts = {
        ledger.entity.name: ledger.table(ARCHIVE).parts[0] for ledger in ledgers
    }
    archive_df = read_combined(
        ledgers, ARCHIVE, lambda ledger: [external_parts[ledger.entity.name]]
    )
    keys_df = archive_df.groupBy("entity", KEY).agg(
        F.max("snapshot_at").alias("last_at")
    )
    metrics = (
        F.max(when(col("entity") == name, col("last_at"))).cast("string").alias(name)
        for name in external_parts
    )
    observation = Observation()
    for ledger in ledgers:
        ledger.set_parts(KEY_INDEX, ())
    append_by_entity(
        ledgers, KEY_INDEX, keys_df.observe(observation, *metrics).drop("last_at")
    )
    for ledger, (name, part) in zip(ledgers, external_parts.items()):
        ledger.mark_covered(ARCHIVE, KEY_INDEX, count=1)
        if max_ts := observation.get[name]:
            ledger.draft.set_note(
                ledger.name(_NEWEST_ADOPTED),
                {part.path: datetime.fromisoformat(max_ts).isoformat()},
            )


def read_combined(
    ledgers: Sequence[Ledger],
    role: str,
    select_parts: Callable[[Ledger], Iterable[Part]] | None = None,
) -> DataFrame:
    """Union several entities' tables for ``role``, optionally limited to the parts from ``select_parts``.

    A shared external part is scanned once. A combined log includes the label columns of all the entities.
    """
    schema = (
        schemas.log_schema(ledger.entity for ledger in ledgers)
        if role == LOG
        else ledgers[0].table(role).schema
    )
    spark = ledgers[0].draft.spark
    empty_table = Table(schema)
    managed_parts: list[Part] = []
    entities_by_external_path: dict[str, list[Entity]] = {}
    for ledger in ledgers:
        for part in select_parts(ledger) if select_parts else ledger.table(role).parts:
            if part.rows is None:
                entities_by_external_path.setdefault(part.path, []).append(
                    ledger.entity
                )
            else:
                managed_parts.append(part)
    combined_df = empty_table.plus(*managed_parts).read(spark)
    for path, entities in entities_by_external_path.items():
        combined_df = combined_df.union(
            filter_by_entity(empty_table.plus(Part(path)).read(spark), *entities)
        )
    return combined_df


def append_by_entity(
    ledgers: Sequence[Ledger], role: str, rows: DataFrame
) -> DataFrame:
    """Append rows to each entity's table in a single partitioned write and return the written data."""
    store = ledgers[0].draft.store
    entity_names = [ledger.entity.name for ledger in ledgers]
    count_metrics = (
        count_if(col("entity") == name).alias(name) for name in entity_names
    )
    output_part = store.write(
        role,
        rows.withColumn("owner", col("entity")),
        *count_metrics,
        partition_by=["owner"],
    )
    parts = [
        Part(f"{output_part.path}/owner={name}", {"rows": output_part.counts[name]})
        for name in entity_names
    ]
    for ledger, part in zip(ledgers, parts):
        ledger.add(role, part)
    return read_combined(ledgers, role, lambda ledger: [parts[ledgers.index(ledger)]])


def append_snapshots(ledgers: Sequence[Ledger], archive: DataFrame) -> None:
    """Append archive rows in a single write, creating one part per entity and snapshot timestamp.

    Row counts come from the written files, so the input is parsed or computed only once.
    """
    store = ledgers[0].draft.store
    # Unlike formatting, casting to string is independent of the time zone. It trims trailing fractional zeros.
    partition_value = translate(col("snapshot_at").cast("string"), " :", "_-")
    output_df = archive.withColumns({"owner": col("entity"), "taken": partition_value})
    output_part = store.write(ARCHIVE, output_df, partition_by=["owner", "taken"])
    snapshots = list(
        Timeline(Table(schemas.ARCHIVE).plus(output_part).read(store.spark)).snapshots()
    )

    def build_part(entity_name: str, snapshot_at: datetime, row_count: int) -> Part:
        fraction = f".{snapshot_at:%f}".rstrip("0").rstrip(".")
        path = f"{output_part.path}/owner={entity_name}/taken={snapshot_at:%Y-%m-%d_%H-%M-%S}{fraction}"
        return Part(path, {"rows": row_count}, snapshot_at.isoformat())

    for ledger in ledgers:
        new_parts = (
            build_part(*snapshot)
            for snapshot in snapshots
            if snapshot[0] == ledger.entity.name
        )
        ledger.set_parts(ARCHIVE, (*ledger.table(ARCHIVE).parts, *new_parts))


def _read_index_and_unindexed_keys(ledgers: Sequence[Ledger]) -> DataFrame:
    """Read the key index and unindexed snapshots in one scan, using the two columns they share."""

    def select_parts(ledger: Ledger) -> Iterable[Part]:
        unindexed = ledger.unindexed_parts()
        is_indexed = unindexed != ledger.table(ARCHIVE).parts
        return (*ledger.table(KEY_INDEX).parts, *unindexed) if is_indexed else unindexed

    return read_combined(ledgers, KEY_INDEX, select_parts)
