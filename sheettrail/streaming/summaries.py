"""Incremental aggregates over the change log and archive. Rows may arrive out of order and arbitrarily late.

Late rows must never be dropped, so no watermark could evict entries from Spark's state store.
The stored table serves as the state instead, and each batch appends to it without reading it.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    lit,
    size,
    struct,
)

from sheettrail import schemas
from sheettrail.entities import KEY
from sheettrail.functions.changes import (
    CELL_JOIN_KEYS,
    ROW_JOIN_KEYS,
    CELL_KEY,
    ROW_KEY,
    day,
    has_uuid,
    is_deletion,
    is_edit,
    kind,
)
from sheettrail.functions.text import is_blank
from sheettrail.sources.store import Store
from sheettrail.streaming.runner import UpsertTable


def daily_counts() -> UpsertTable:
    """Define a table of change counts and blank-uuid counts per day, entity and change kind."""
    keys = ("day", "entity", "kind")

    def combine(counts_df: DataFrame) -> DataFrame:
        aggregations = {
            "change_count": F.sum,
            "blank_key_count": F.sum,
            "last_changed_at": F.max,
        }
        return counts_df.groupBy(*keys).agg(
            *(
                agg_func(column).alias(column)
                for column, agg_func in aggregations.items()
            )
        )

    def summarize(log_df: DataFrame) -> DataFrame:
        return log_df.groupBy(day().alias("day"), "entity", kind().alias("kind")).agg(
            count("*").alias("change_count"),
            count_if(is_blank(KEY)).alias("blank_key_count"),
            F.max("changed_at").alias("last_changed_at"),
        )

    return UpsertTable("daily_counts", keys, schemas.LOG, summarize, combine)


def latest_cells() -> UpsertTable:
    """Define a table of each cell's latest logged value and edit count. Ties within a run resolve to the greatest value."""

    def combine(cells_df: DataFrame) -> DataFrame:
        latest = F.max(struct("last_changed_at", "value")).alias("latest")
        combined_df = cells_df.groupBy(*CELL_JOIN_KEYS).agg(
            latest, F.sum("change_count").alias("change_count")
        )
        return combined_df.select(
            *CELL_KEY, "latest.value", "latest.last_changed_at", "change_count"
        )

    def summarize(log_df: DataFrame) -> DataFrame:
        edits_df = log_df.filter(has_uuid() & is_edit()).withColumn(
            "change_count", lit(1)
        )
        return combine(
            edits_df.withColumnsRenamed(
                {"new_value": "value", "changed_at": "last_changed_at"}
            )
        )

    return UpsertTable("latest_cells", CELL_JOIN_KEYS, schemas.LOG, summarize, combine)


def key_registry() -> UpsertTable:
    """Define a table of all archived uuids. Snapshot timestamps are stored because a snapshot may span several batches."""

    def combine(registry_df: DataFrame) -> DataFrame:
        snapshots = array_distinct(flatten(collect_list("snapshots")))
        return registry_df.groupBy(*ROW_JOIN_KEYS).agg(
            snapshots.alias("snapshots"), F.sum("row_count").alias("row_count")
        )

    def summarize(archive_df: DataFrame) -> DataFrame:
        grouped = archive_df.filter(has_uuid()).groupBy(*ROW_JOIN_KEYS)
        return grouped.agg(
            collect_set("snapshot_at").alias("snapshots"), count("*").alias("row_count")
        )

    return UpsertTable(
        "key_registry", ROW_JOIN_KEYS, schemas.ARCHIVE, summarize, combine
    )


def registered_keys(store: Store) -> DataFrame:
    """Return each registered uuid with its first and last archive timestamps, snapshot count and row count."""
    registry_df = key_registry().read(store)
    return registry_df.select(
        *ROW_KEY,
        array_min("snapshots").alias("first_archived_at"),
        array_max("snapshots").alias("last_archived_at"),
        size("snapshots").cast("bigint").alias("snapshot_count"),
        "row_count",
    )


def edit_sessions(gap: timedelta) -> UpsertTable:
    """Define a table of edit sessions per uuid, where inactivity longer than ``gap`` starts a new session.

    Rows are pre-aggregated by uuid and run, so each window partition has at most one row per run.
    Sessions are merged as intervals, so a late-arriving row can bridge two previously separate sessions.
    """

    def combine(sessions_df: DataFrame) -> DataFrame:
        window_spec = Window.partitionBy(*ROW_JOIN_KEYS).orderBy(
            "started_at", "ended_at"
        )
        previous_max_end = F.max("ended_at").over(
            window_spec.rowsBetween(Window.unboundedPreceding, -1)
        )
        aggregations = {
            "started_at": F.min,
            "ended_at": F.max,
            "change_count": F.sum,
            "deletion_count": F.sum,
        }
        return (
            sessions_df.withColumn(
                "follows_gap", col("started_at") - previous_max_end > lit(gap)
            )
            .withColumn("session_no", count_if("follows_gap").over(window_spec))
            .groupBy(*ROW_KEY, "session_no")
            .agg(
                *(
                    agg_func(column).alias(column)
                    for column, agg_func in aggregations.items()
                )
            )
            .drop("session_no")
        )

    def summarize(log_df: DataFrame) -> DataFrame:
        runs_df = (
            log_df.filter(has_uuid())
            .groupBy(*ROW_JOIN_KEYS, col("changed_at").alias("started_at"))
            .agg(
                count("*").alias("change_count"),
                count_if(is_deletion()).alias("deletion_count"),
            )
        )
        return combine(runs_df.withColumn("ended_at", col("started_at")))

    return UpsertTable(
        f"edit_sessions_{int(gap.total_seconds())}s",
        ROW_JOIN_KEYS,
        schemas.LOG,
        summarize,
        combine,
    )
