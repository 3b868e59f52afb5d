"""Reports on the archive: snapshots, point-in-time states and validity intervals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from sheettrail.entities import CENTERS, PROSPECTS, Entity
from sheettrail.jobs import retention
from sheettrail.jobs.setup import adopt_tables
from sheettrail.operators import archive, versions
from sheettrail.sources.store import Store
from sheettrail.sources.tables import open_tables


def snapshot_catalog(spark: SparkSession, location: str) -> DataFrame:
    """List the archived snapshots with their row counts, flagging the latest for each entity."""
    return archive.snapshot_catalog(open_tables(spark, location).archive)


def snapshot_cells(spark: SparkSession, location: str) -> DataFrame:
    """Explode each entity's latest snapshot into one row per cell."""
    return archive.explode_snapshot_cells(
        open_tables(spark, location).timeline().newest_rows()
    )


def state_as_of(
    spark: SparkSession,
    location: str,
    entity: Entity = CENTERS,
    at: datetime = datetime(2025, 6, 10),
) -> DataFrame:
    """Return a table's rows as of the given timestamp."""
    tables = open_tables(spark, location)
    return archive.state_as_of(tables.timeline(entity), tables.main(entity), at)


def cell_validity(
    spark: SparkSession, location: str, entity: Entity = CENTERS
) -> DataFrame:
    """Return the validity intervals of each cell's values in a table."""
    tables = open_tables(spark, location)
    return versions.cell_validity(tables.timeline(entity), tables.main(entity), entity)


def row_versions(
    spark: SparkSession, location: str, entity: Entity = PROSPECTS
) -> DataFrame:
    """Build a table's SCD Type 2 history from its snapshots, merge in the current rows, and return the result."""
    store = adopt_tables(Store.scratch(spark), open_tables(spark, location), [entity])
    return retention.update_row_versions(store, entity)


def archive_schema_drift(spark: SparkSession, location: str) -> DataFrame:
    """Report when fields were added to or dropped from each entity's documents."""
    tables = open_tables(spark, location)
    return archive.detect_schema_drift(tables.timeline(), tables.mains())


def field_completeness_trend(spark: SparkSession, location: str) -> DataFrame:
    """Compute completeness per field and snapshot, counting blank, null and absent values separately."""
    return archive.compute_field_completeness(open_tables(spark, location).timeline())


def snapshot_churn(spark: SparkSession, location: str) -> DataFrame:
    """Count the keys added, removed, changed and unchanged between consecutive snapshots."""
    return archive.snapshot_churn(open_tables(spark, location).timeline())


def key_presence_spells(spark: SparkSession, location: str) -> DataFrame:
    """Return the contiguous intervals in which each uuid was present, to identify deleted keys that reappeared."""
    tables = open_tables(spark, location)
    return versions.key_presence_spells(tables.timeline(), tables.mains())
