"""Maintenance and repair of the main tables, the archive and the change log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, map_values, size

from sheettrail.entities import ACCOUNTS, ENTITIES, KEY, PROSPECTS, TECH, Entity
from sheettrail.frames import new_scratch_path
from sheettrail.functions.documents import document_cells
from sheettrail.jobs import exports, repair, retention
from sheettrail.jobs.setup import ROLES, adopt_tables, copy_tables
from sheettrail.operators.feed import get_message_headers
from sheettrail.operators.snapshots import as_table, filter_by_entity
from sheettrail.plans import DEFAULT_NOW
from sheettrail.sources.ledger import ARCHIVE, LOG, MAIN
from sheettrail.sources.store import Store
from sheettrail.sources.tables import open_tables


def archive_main_tables(
    spark: SparkSession, location: str, now: datetime = DEFAULT_NOW
) -> DataFrame:
    """Snapshot all main tables to the archive and return the new documents with their field and null counts."""
    archived_df = retention.archive_mains(
        _create_working_store(spark, location, ENTITIES, copied=[ARCHIVE]), now
    )
    counts = {
        "field_count": size("values"),
        "null_count": size(F.filter("values", isnull)),
    }
    return (
        archived_df.withColumn("values", map_values(document_cells()))
        .withColumns(counts)
        .drop("values")
    )


def recover_lost_changes(spark: SparkSession, location: str) -> DataFrame:
    """Backfill the log rows of runs that crashed after reloading, and return them with their run timestamps."""
    recovered = repair.backfill_log(
        _create_working_store(spark, location, ENTITIES, copied=[LOG])
    )
    return recovered.select(
        "entity",
        col("changed_at").alias("run_at"),
        KEY,
        "field_name",
        "old_value",
        "new_value",
    )


def restore_deleted_rows(
    spark: SparkSession, location: str, entity: Entity = PROSPECTS
) -> DataFrame:
    """Recover the last archived version of deleted rows, for which the log stores only a display value."""
    return repair.restore_deleted(
        _create_working_store(spark, location, [entity]), entity
    )


def rollback_main_table(
    spark: SparkSession,
    location: str,
    entity: Entity = TECH,
    to: datetime = datetime(2025, 6, 10),
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Roll a table back to an earlier state, archiving the current one, and return the affected uuids."""
    return repair.roll_back(
        _create_working_store(spark, location, [entity], copied=[MAIN]), entity, to, now
    )


def undo_logged_run(
    spark: SparkSession,
    location: str,
    entity: Entity = ACCOUNTS,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Revert the cell updates of the latest logged run, skipping cells that have changed since."""
    return repair.undo_run(
        _create_working_store(spark, location, [entity], copied=[MAIN]), entity, now
    )


def compact_archive(spark: SparkSession, location: str) -> DataFrame:
    """Compact the archive by storing a key's documents only when they change, and return the compacted entries."""
    return retention.compact_archive(
        Store.scratch(spark), open_tables(spark, location).archive
    )


def state_from_compact_archive(
    spark: SparkSession,
    location: str,
    entity: Entity = PROSPECTS,
    at: datetime = datetime(2025, 6, 20),
) -> DataFrame:
    """Compact an entity's archive and reconstruct its state as of ``at`` from the compacted data alone."""
    store = Store.scratch(spark)
    retention.compact_archive(
        store, filter_by_entity(open_tables(spark, location).archive, entity)
    )
    return as_table(
        retention.restore_snapshot(store, entity, at), entity.columns, "snapshot_at"
    )


def expire_snapshots(spark: SparkSession, location: str, keep: int = 3) -> DataFrame:
    """Delete all but the latest ``keep`` snapshots and return the uuids recorded as expired keys."""
    return retention.expire_snapshots(
        _create_working_store(spark, location, ENTITIES, copied=[ARCHIVE]), keep
    )


def purge_departed_prospects(
    spark: SparkSession, location: str, seen_before: datetime = datetime(2025, 6, 15)
) -> DataFrame:
    """Purge deleted prospects last seen before the cutoff from the archive and log; return purge counts per uuid."""
    store = _create_working_store(spark, location, [PROSPECTS], copied=[ARCHIVE, LOG])
    return retention.purge_departed(store, PROSPECTS, seen_before)


def compact_change_log(spark: SparkSession, location: str) -> DataFrame:
    """Rewrite the log partitioned by entity and month, collapsing exact duplicates, and read it back."""
    return retention.compact_log(Store.scratch(spark), open_tables(spark, location).log)


def export_change_feed(
    spark: SparkSession, location: str, compression: str = "gzip"
) -> DataFrame:
    """Export the log as insert, update and delete messages in JSON Lines, and read back the message headers."""
    feed_dir = exports.export_feed(
        Store.scratch(spark), open_tables(spark, location).log, compression
    )
    return get_message_headers(exports.read_feed(spark, feed_dir))


def export_entity_tables(spark: SparkSession, location: str) -> DataFrame:
    """Export each entity's main table, archive and log as separate tables and return their row counts."""
    return exports.export_entity_tables(
        open_tables(spark, location), new_scratch_path(spark, "export")
    )


def _create_working_store(
    spark: SparkSession,
    location: str,
    entities: Sequence[Entity],
    copied: Sequence[str] = (),
) -> Store:
    """Create a scratch store that copies the tables a job will modify and reads the others in place."""
    tables = open_tables(spark, location)
    store = copy_tables(Store.scratch(spark), tables, entities, copied)
    return adopt_tables(
        store, tables, entities, [role for role in ROLES if role not in copied]
    )
