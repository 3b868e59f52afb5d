"""Streaming jobs that process all available files in a table folder and then stop.

Each job keeps its tables and checkpoint in the store at ``store_root``. Rerunning with the same
root, even after an interruption, processes only new data. Without a root, the job starts from the
beginning in a scratch store.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from sheettrail import schemas
from sheettrail.entities import ACCOUNTS, TECH, Entity
from sheettrail.jobs.setup import adopt_tables, create_tables
from sheettrail.sources.ledger import ARCHIVE, LOG, MAIN, Ledger
from sheettrail.sources.store import Store
from sheettrail.sources.tables import (
    PULL_HEADERS,
    PULL_ROWS,
    UNIFIED_TABLE_NAMES,
    Tables,
)
from sheettrail.streaming import alerts, pulls, summaries
from sheettrail.streaming.runner import read_parquet_stream


def stream_sync_pulls(
    spark: SparkSession, folder: str, store_root: str = "", entity: Entity = TECH
) -> DataFrame:
    """Sync each of an entity's pulls as it arrives, and return the full change log."""
    tables = Tables(spark, folder)
    store = _store(spark, store_root)
    if store.is_new:
        adopt_tables(store, tables, [entity], [MAIN, ARCHIVE])
    pulls.stream_pull_sync(
        _read_pull_stream(tables), tables.path(PULL_ROWS), store, [entity]
    )
    return Ledger(store.begin(), entity).read(LOG).select(*schemas.log_columns(entity))


def stream_current_tables(
    spark: SparkSession, folder: str, store_root: str = ""
) -> DataFrame:
    """Refresh all main tables, skipping stale or invalid pulls, and return each pull's outcome."""
    tables = Tables(spark, folder)
    store = create_tables(_store(spark, store_root))
    pulls.stream_table_refresh(_read_pull_stream(tables), tables.path(PULL_ROWS), store)
    return pulls.pull_outcomes(store)


def stream_change_counts(
    spark: SparkSession, folder: str, store_root: str = ""
) -> DataFrame:
    """Maintain daily change counts per entity and kind. Late-arriving rows count toward their event date."""
    store = _store(spark, store_root)
    counts = summaries.daily_counts()
    counts.follow(_read_log_stream(spark, folder), store)
    return counts.read(store)


def stream_latest_cells(
    spark: SparkSession, folder: str, store_root: str = ""
) -> DataFrame:
    """Maintain the latest logged value of each cell. Late-arriving rows never overwrite a newer value."""
    store = _store(spark, store_root)
    cells = summaries.latest_cells()
    cells.follow(_read_log_stream(spark, folder), store)
    return cells.read(store)


def stream_edit_sessions(
    spark: SparkSession,
    folder: str,
    store_root: str = "",
    gap: timedelta = timedelta(days=10),
) -> DataFrame:
    """Sessionize each row's changes, ending a session when inactivity exceeds ``gap``."""
    store = _store(spark, store_root)
    sessions = summaries.edit_sessions(gap)
    sessions.follow(_read_log_stream(spark, folder), store)
    return sessions.read(store)


def stream_key_registry(
    spark: SparkSession, folder: str, store_root: str = ""
) -> DataFrame:
    """Maintain a registry of all uuids ever archived, so new rows can be detected without scanning the archive."""
    store = _store(spark, store_root)
    archive = read_parquet_stream(
        spark, Tables(spark, folder).path(UNIFIED_TABLE_NAMES[ARCHIVE]), schemas.ARCHIVE
    )
    summaries.key_registry().follow(archive, store)
    return summaries.registered_keys(store)


def stream_deletion_alerts(
    spark: SparkSession, folder: str, store_root: str = ""
) -> DataFrame:
    """Alert once for each deleted row that belongs to a current account."""
    store = _store(spark, store_root)
    alerts.follow_deletions(
        _read_log_stream(spark, folder), Tables(spark, folder).main(ACCOUNTS), store
    )
    return alerts.deletion_alerts(store)


def stream_rename_propagation(
    spark: SparkSession,
    folder: str,
    store_root: str = "",
    within: timedelta = timedelta(days=30),
) -> DataFrame:
    """Join each account rename to the rows in other worksheets that it propagated to."""
    store = _store(spark, store_root)
    alerts.stream_rename_matches(_read_log_stream(spark, folder), store, within)
    return alerts.followed_renames(store)


def _store(spark: SparkSession, root: str) -> Store:
    return Store(spark, root) if root else Store.scratch(spark)


def _read_log_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_stream(
        spark, Tables(spark, folder).path(UNIFIED_TABLE_NAMES[LOG]), schemas.LOG
    )


def _read_pull_stream(tables: Tables) -> DataFrame:
    return read_parquet_stream(tables.spark, tables.path(PULL_HEADERS), schemas.PULLS)
