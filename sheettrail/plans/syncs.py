"""End-to-end sync runs: read a pull, archive the main table, reload it and log the changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, lit

from sheettrail.entities import (
    ACCOUNTS,
    CENTERS,
    ENTITIES,
    FUNCTIONS,
    KEY,
    PROSPECTS,
    SERVICES,
    TECH,
    Entity,
)
from sheettrail.functions.columns import timestamp_ntz_lit
from sheettrail.jobs.late import add_late_pulls, split_late
from sheettrail.jobs.setup import adopt_tables, create_tables, declare_entity
from sheettrail.jobs.sync import (
    STEPS,
    SyncOptions,
    get_runs_or_raise,
    read_logged_rows,
    run_report,
    sync_entities,
    sync_pull,
)
from sheettrail.schemas import CHANGE_COLUMNS, log_columns
from sheettrail.sources.ledger import ARCHIVE, LOG, MAIN, Ledger
from sheettrail.sources.pulls import Pull
from sheettrail.sources.runs import COUNT_COLUMNS, Run
from sheettrail.sources.store import Store
from sheettrail.sources.tables import StoreTables, Tables, open_tables


def sync_entity(spark: SparkSession, location: str, entity: Entity) -> DataFrame:
    """Sync one entity from its earliest pending pull and return the new log rows with that entity's columns."""
    return sync_all_entities(spark, location, [entity]).select(*log_columns(entity))


def sync_accounts(spark: SparkSession, location: str) -> DataFrame:
    """Sync the accounts. A pull with a missing or duplicate uuid is rejected."""
    return sync_entity(spark, location, ACCOUNTS)


def sync_centers(spark: SparkSession, location: str) -> DataFrame:
    """Sync the centers. A pull with a missing or duplicate center code is rejected."""
    return sync_entity(spark, location, CENTERS)


def sync_functions(spark: SparkSession, location: str) -> DataFrame:
    """Sync the centers' business functions."""
    return sync_entity(spark, location, FUNCTIONS)


def sync_prospects(spark: SparkSession, location: str) -> DataFrame:
    """Sync the prospect contacts."""
    return sync_entity(spark, location, PROSPECTS)


def sync_services(spark: SparkSession, location: str) -> DataFrame:
    """Sync the services that centers deliver."""
    return sync_entity(spark, location, SERVICES)


def sync_tech(spark: SparkSession, location: str) -> DataFrame:
    """Sync the software in use."""
    return sync_entity(spark, location, TECH)


def sync_all_entities(
    spark: SparkSession, location: str, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Sync the given entities (all by default) from their earliest pulls and return a unified change log."""
    tables = open_tables(spark, location)
    return _sync_earliest(
        adopt_tables(Store.scratch(spark), tables, entities), tables, entities
    )


def sync_first_run(spark: SparkSession, location: str) -> DataFrame:
    """Load the earliest pulls into an empty store. Every row is logged as new and nothing is archived."""
    store = create_tables(Store.scratch(spark))
    return _sync_earliest(store, open_tables(spark, location), ENTITIES).select(
        "entity", KEY, *CHANGE_COLUMNS
    )


def sync_after_failed_load(
    spark: SparkSession, location: str, entity: Entity = CENTERS
) -> DataFrame:
    """Sync an entity whose main table was lost, using its latest snapshot as the previous state."""
    tables = open_tables(spark, location)
    store = adopt_tables(
        create_tables(Store.scratch(spark), [entity]), tables, [entity], [ARCHIVE, LOG]
    )
    return _sync_earliest(store, tables, [entity]).select(*log_columns(entity))


def sync_restart_after_stop(
    spark: SparkSession, location: str, entity: Entity = PROSPECTS
) -> DataFrame:
    """Interrupt a sync after each write, complete it, rerun it, and return the store's row and key counts.

    Each attempt reopens the store, so it resumes from persisted state only.
    """
    tables = open_tables(spark, location)
    root = adopt_tables(Store.scratch(spark), tables, [entity]).root
    for pull in tables.pulls(entity)[:1]:
        for stop_step in (*STEPS, None, None):
            sync_pull(Store(spark, root), entity, pull, stop_after=stop_step)
    ledger = Ledger(Store(spark, root).begin(), entity)
    timestamps = {
        MAIN: timestamp_ntz_lit(None),
        ARCHIVE: col("snapshot_at"),
        LOG: col("changed_at"),
    }
    main_df, archive_df, log_df = (
        ledger.read(role).select(
            lit(role).alias("table_name"), timestamp.alias("stamped_at"), KEY
        )
        for role, timestamp in timestamps.items()
    )
    return (
        main_df.union(archive_df)
        .union(log_df)
        .groupBy("table_name", "stamped_at")
        .agg(count("*").alias("row_count"), count_distinct(KEY).alias("key_count"))
    )


def sync_pull_backlog(spark: SparkSession, location: str) -> DataFrame:
    """Apply all pending pulls in chronological order and return the stored run report."""
    store, _ = _sync_backlog(spark, location, SyncOptions())
    return run_report(store).select(
        "pull_id", "worksheet", "pulled_at", "accepted", *COUNT_COLUMNS
    )


def sync_with_deletion_guard(
    spark: SparkSession, location: str, max_deleted_share: float = 0.25
) -> DataFrame:
    """Apply pending pulls that delete at most ``max_deleted_share`` of a table's uuids and return the run report."""
    store, _ = _sync_backlog(
        spark, location, SyncOptions(max_deleted_share=max_deleted_share)
    )
    return run_report(store).drop("accepted", "refusal")


def sync_blanks_as_nulls(spark: SparkSession, location: str) -> DataFrame:
    """Apply all pending pulls and return the log. Blank cells are stored as null, so blank uuids never match."""
    return read_logged_rows(
        spark, _sync_backlog(spark, location, SyncOptions(blank=None))[1]
    )


def sync_logging_returning_keys(spark: SparkSession, location: str) -> DataFrame:
    """Apply all pending pulls, logging reinserted uuids as new, and return all logged rows.

    The log then records exactly when each row existed. By default, reinsertions are not logged.
    """
    return read_logged_rows(
        spark, _sync_backlog(spark, location, SyncOptions(log_returning_keys=True))[1]
    )


def backfill_late_pulls(spark: SparkSession, location: str) -> DataFrame:
    """Apply on-time pulls, backfill the late-arriving ones, and return the change log corrections."""
    tables = open_tables(spark, location)
    on_time, late = (
        dict(zip(ENTITIES, pulls))
        for pulls in zip(*map(split_late, map(tables.pulls, ENTITIES)))
    )
    store = adopt_tables(Store.scratch(spark), tables, roles=[MAIN, ARCHIVE])
    get_runs_or_raise(sync_entities(store, on_time))
    return add_late_pulls(store, late)


def onboard_worksheet(
    spark: SparkSession, location: str, entity: Entity, pulls: Sequence[Pull]
) -> DataFrame:
    """Register a new entity in a store with the existing archive and log, sync its pulls, and return the full log."""
    store = adopt_tables(
        Store.scratch(spark), open_tables(spark, location), roles=[ARCHIVE, LOG]
    )
    declare_entity(store, entity)
    get_runs_or_raise(sync_entities(store, {entity: pulls}))
    return StoreTables(store).log


def _sync_backlog(
    spark: SparkSession, location: str, options: SyncOptions
) -> tuple[Store, list[Run]]:
    tables = open_tables(spark, location)
    store = adopt_tables(Store.scratch(spark), tables)
    return store, get_runs_or_raise(
        sync_entities(
            store, {entity: tables.pulls(entity) for entity in ENTITIES}, options
        )
    )


def _sync_earliest(
    store: Store, tables: Tables, entities: Sequence[Entity]
) -> DataFrame:
    outcomes = sync_entities(
        store, {entity: tables.pulls(entity)[:1] for entity in entities}
    )
    return read_logged_rows(store.spark, get_runs_or_raise(outcomes))
