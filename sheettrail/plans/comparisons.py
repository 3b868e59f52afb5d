"""Diffs between main tables and their snapshots, and data quality checks on the join keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sheettrail.entities import CENTERS, TECH, Entity
from sheettrail.jobs import repair
from sheettrail.jobs.setup import adopt_tables
from sheettrail.operators import archive, keys
from sheettrail.operators.snapshots import as_table
from sheettrail.plans import DEFAULT_NOW
from sheettrail.sources.store import Store
from sheettrail.sources.tables import open_tables


def detect_pending_changes(
    spark: SparkSession, location: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Log the changes between each main table and its latest snapshot that an interrupted run left unlogged."""
    return repair.log_pending_changes(
        adopt_tables(Store.scratch(spark), open_tables(spark, location)), now
    )


def new_rows_since_last_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """Return rows missing from the latest snapshot, including reappearing keys that the sync doesn't log."""
    tables = open_tables(spark, location)
    return keys.find_new_and_returning_rows(tables.mains(), tables.timeline())


def diff_snapshots(
    spark: SparkSession,
    location: str,
    old_at: datetime = datetime(2025, 6, 1),
    new_at: datetime = datetime(2025, 6, 20),
) -> DataFrame:
    """Return changed cells, new rows and deleted rows between the snapshots valid at ``old_at`` and ``new_at``."""
    return archive.diff_snapshots(
        open_tables(spark, location).timeline(), old_at, new_at
    )


def unlogged_added_fields(spark: SparkSession, location: str) -> DataFrame:
    """Return values in newly added columns, which the diff misses because it only compares the old row's fields."""
    tables = open_tables(spark, location)
    return keys.unlogged_added_fields(tables.mains(), tables.timeline().newest_rows())


def diff_rows_without_key(
    spark: SparkSession, location: str, entity: Entity = TECH
) -> DataFrame:
    """Diff a table against its latest snapshot on all columns, so duplicate uuids cause no spurious changes."""
    tables = open_tables(spark, location)
    main_df = tables.main(entity)
    latest_snapshot_df = tables.timeline(entity).newest_rows()
    return keys.diff_whole_rows(as_table(latest_snapshot_df, main_df.columns), main_df)


def diff_by_business_key(
    spark: SparkSession, location: str, entity: Entity = CENTERS
) -> DataFrame:
    """Diff a table against its latest snapshot on its primary key instead of uuid, ignoring ``last_update_date``."""
    tables = open_tables(spark, location)
    latest_snapshot_df = tables.timeline(entity).newest_rows()
    return keys.diff_by_column(
        latest_snapshot_df,
        tables.main(entity),
        entity.primary_key,
        ignore=["last_update_date"],
    )


def join_key_quality(spark: SparkSession, location: str) -> DataFrame:
    """Count null, blank and duplicate uuids per table, and the row pairs the next diff's join will produce."""
    tables = open_tables(spark, location)
    return keys.join_key_quality(tables.mains(), tables.timeline().newest_rows())


def phantom_changes(spark: SparkSession, location: str) -> DataFrame:
    """Find duplicate uuids with conflicting values, which log spurious changes on every run."""
    return keys.phantom_changes(open_tables(spark, location).mains())


def rekeyed_rows(spark: SparkSession, location: str) -> DataFrame:
    """Find rows where only the uuid changed, which the log records as a delete and an insert."""
    return keys.find_rekeyed_rows(open_tables(spark, location).log)
