"""Source tables for reports, read from a directory of Parquet tables or from a store."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sheettrail import schemas
from sheettrail.entities import ENTITIES, Entity
from sheettrail.operators.snapshots import Timeline, filter_by_entity
from sheettrail.sources.files import FileSystem
from sheettrail.sources.ledger import (
    ARCHIVE,
    EXPIRED_KEYS,
    LOG,
    MAIN,
    Ledger,
    StoredTimeline,
    open_ledgers,
    read_combined,
    get_role_schema,
    get_tracked_entities,
)
from sheettrail.sources.pulls import Pull, read_pulls
from sheettrail.sources.store import MANIFESTS, Part, Store, Table

PULL_HEADERS = "sheet_pulls"
PULL_ROWS = "sheet_rows"
UNIFIED_TABLE_NAMES = {ARCHIVE: "main_history", LOG: "change_log"}


def entity_table_name(entity: Entity, role: str) -> str:
    """Return the entity's table name for ``role``, such as ``centers_main_history`` or ``center_main_change_log``."""
    plural = entity.name
    singular = entity.name.removesuffix("s")
    return {
        MAIN: f"{plural}_main",
        ARCHIVE: f"{plural}_main_history",
        LOG: f"{singular}_main_change_log",
    }[role]


class Tables:
    """A directory containing ``<entity>_main``, ``main_history``, ``change_log``, ``sheet_pulls`` and ``sheet_rows``.

    Each table is a Parquet file or directory with a ``.parquet`` suffix. Access is read-only.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.folder = FileSystem(spark, base_path).absolute(base_path)
        self.entities = ENTITIES

    def path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"

    def main(self, entity: Entity) -> DataFrame:
        return self.source(entity, MAIN).read(self.spark)

    def mains(
        self, entities: Iterable[Entity] | None = None
    ) -> dict[Entity, DataFrame]:
        return {entity: self.main(entity) for entity in entities or self.entities}

    @cached_property
    def archive(self) -> DataFrame:
        """The snapshot archive for all entities."""
        return self._unified(ARCHIVE, schemas.ARCHIVE)

    def timeline(self, *entities: Entity) -> Timeline:
        """Return the snapshot timeline for the given entities, or for all entities by default."""
        return Timeline(
            filter_by_entity(self.archive, *entities) if entities else self.archive
        )

    @cached_property
    def log(self) -> DataFrame:
        """The change log for all entities."""
        return self._unified(LOG, schemas.LOG)

    @cached_property
    def pull_headers(self) -> DataFrame:
        return self._read(PULL_HEADERS, schemas.PULLS)

    @cached_property
    def pull_rows(self) -> DataFrame:
        return self._read(PULL_ROWS, schemas.PULL_ROWS)

    def pulls(self, entity: Entity) -> list[Pull]:
        """Return the pending pulls for an entity's worksheet, oldest first."""
        return [pull for pull in self._pulls if pull.worksheet == entity.name]

    def by_entity(
        self, entities: Iterable[Entity] | None = None
    ) -> dict[str, DataFrame]:
        """Return each entity's main table, archive and log by table name, with only the columns it populates."""
        tables = {}
        for entity in entities or self.entities:
            tables[entity_table_name(entity, MAIN)] = self.main(entity)
            tables[entity_table_name(entity, ARCHIVE)] = filter_by_entity(
                self.archive, entity
            ).drop("entity")
            tables[entity_table_name(entity, LOG)] = filter_by_entity(
                self.log, entity
            ).select(*schemas.log_columns(entity))
        return tables

    def register_views(self) -> None:
        """Register the unified archive, unified log and every ``by_entity`` table as temporary views."""
        for name, df in {
            UNIFIED_TABLE_NAMES[ARCHIVE]: self.archive,
            UNIFIED_TABLE_NAMES[LOG]: self.log,
            **self.by_entity(),
        }.items():
            df.createOrReplaceTempView(name)

    def source(self, entity: Entity, role: str) -> Table:
        """Return the schema and location of an entity's table, so a store can register it in place."""
        table = Table(get_role_schema(entity, role))
        if role == EXPIRED_KEYS:
            return table
        return table.plus(
            Part(
                self.path(
                    UNIFIED_TABLE_NAMES.get(role) or entity_table_name(entity, role)
                )
            )
        )

    @cached_property
    def _pulls(self) -> list[Pull]:
        return read_pulls(self.pull_headers, self.pull_rows)

    def _unified(self, role: str, schema: str) -> DataFrame:
        return self._read(UNIFIED_TABLE_NAMES[role], schema)

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(table_name))


class EntityTables(Tables):
    """A directory, such as a database export, with three tables per entity named as in ``Tables.by_entity``."""

    def source(self, entity: Entity, role: str) -> Table:
        if role in UNIFIED_TABLE_NAMES:
            raise ValueError(
                "Tables without an entity column can't be read in place; copy them into the store"
            )
        return super().source(entity, role)

    def _unified(self, role: str, schema: str) -> DataFrame:
        # With the unified schema, label columns missing from an entity's files are read as null.
        entity_dfs = (
            self._read(entity_table_name(e, role), schema).withColumn(
                "entity", lit(e.name)
            )
            for e in ENTITIES
        )
        return reduce(DataFrame.union, entity_dfs)


class StoreTables(Tables):
    """Tables read from a single version of a store."""

    def __init__(self, store: Store):
        super().__init__(store.spark, store.root)
        self._draft = store.begin()
        self.entities = get_tracked_entities(self._draft)

    def ledgers(self, *entities: Entity) -> list[Ledger]:
        """Return the ledgers for the given entities, or for all entities by default."""
        return open_ledgers(self._draft, entities or self.entities)

    def timeline(self, *entities: Entity) -> Timeline:
        return StoredTimeline(self.ledgers(*entities))

    def source(self, entity: Entity, role: str) -> Table:
        return Ledger(self._draft, entity).table(role)

    def _unified(self, role: str, schema: str) -> DataFrame:
        return read_combined(self.ledgers(), role)


def open_tables(spark: SparkSession, location: str) -> Tables:
    """Open the tables at ``location``, detecting a store, per-entity or unified layout."""
    fs = FileSystem(spark, location)
    if fs.exists(f"{location}/{MANIFESTS}"):
        return StoreTables(Store(spark, location))
    if fs.exists(f"{location}/{entity_table_name(ENTITIES[0], ARCHIVE)}.parquet"):
        return EntityTables(spark, location)
    return Tables(spark, location)
