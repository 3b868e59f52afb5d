"""Change log reports: cell histories, summaries and log integrity checks."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from sheettrail.entities import ACCOUNTS, Entity
from sheettrail.operators import activity, cells
from sheettrail.plans import DEFAULT_NOW
from sheettrail.sources.tables import open_tables


def cell_timeline(spark: SparkSession, location: str) -> DataFrame:
    """Return each cell's ordered change history, with the previous and next change timestamps."""
    return cells.cell_timeline(open_tables(spark, location).log)


def change_summary(spark: SparkSession, location: str) -> DataFrame:
    """Summarize logged changes by entity, change type and field, with subtotals and a grand total."""
    return activity.change_summary(open_tables(spark, location).log)


def top_changed_fields(spark: SparkSession, location: str, top: int = 5) -> DataFrame:
    """Return the most frequently changed fields per entity and month."""
    return activity.top_changed_fields(open_tables(spark, location).log, top)


def top_changed_keys(spark: SparkSession, location: str, top: int = 20) -> DataFrame:
    """Return the most edited rows per entity, each with its most edited field."""
    return activity.top_changed_keys(open_tables(spark, location).log, top)


def net_changes(
    spark: SparkSession,
    location: str,
    start: datetime = datetime(2025, 1, 1),
    end: datetime = datetime(2025, 4, 1),
) -> DataFrame:
    """Return one net change per cell over a time range, excluding cells whose initial and final values match."""
    return cells.net_changes(open_tables(spark, location).log, start, end)


def cell_values_as_of(
    spark: SparkSession, location: str, at: datetime = datetime(2024, 10, 1)
) -> DataFrame:
    """Return each edited cell's value as of a timestamp, which may predate all retained snapshots."""
    return cells.get_cell_values_as_of(open_tables(spark, location).log, at)


def key_lifecycles(spark: SparkSession, location: str) -> DataFrame:
    """Summarize each uuid's logged lifecycle: creation, edits, deletions and activity after a deletion."""
    return activity.key_lifecycles(open_tables(spark, location).log)


def reverted_changes(
    spark: SparkSession, location: str, within: timedelta = timedelta(days=14)
) -> DataFrame:
    """Find edits that were reverted within the given duration."""
    return cells.reverted_changes(open_tables(spark, location).log, within)


def classify_changes(spark: SparkSession, location: str) -> DataFrame:
    """Classify edits as content changes or as noise in whitespace, case, number format or blanks."""
    return cells.classify_changes(open_tables(spark, location).log)


def bulk_edits(
    spark: SparkSession, location: str, min_keys: int = 10, factor: float = 4.0
) -> DataFrame:
    """Find runs in which inserts, deletes or updates to a field affected far more keys than usual."""
    return activity.bulk_edits(open_tables(spark, location).log, min_keys, factor)


def co_changed_fields(spark: SparkSession, location: str) -> DataFrame:
    """Find fields that tend to be edited together."""
    return activity.co_changed_fields(open_tables(spark, location).log)


def log_chain_breaks(spark: SparkSession, location: str) -> DataFrame:
    """Find gaps in the log: changes whose old value differs from the new value of the cell's previous change."""
    return cells.find_chain_breaks(open_tables(spark, location).log)


def reconcile_log_with_main(
    spark: SparkSession, location: str, entity: Entity = ACCOUNTS
) -> DataFrame:
    """Find cells and uuids where the change log is inconsistent with the main table."""
    tables = open_tables(spark, location)
    return cells.reconcile_with_main(tables.log, tables.main(entity), entity)


def stale_rows(
    spark: SparkSession,
    location: str,
    since: datetime = datetime(2025, 1, 1),
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Find current rows with no logged changes since the given timestamp."""
    tables = open_tables(spark, location)
    return activity.stale_rows(tables.log, tables.mains(), since, now)


def audit_sample(
    spark: SparkSession, location: str, size: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a reproducible stratified sample of log rows, with an equal quota per entity and change type."""
    return activity.audit_sample(open_tables(spark, location).log, size, seed)
