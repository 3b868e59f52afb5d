"""Build validity intervals (SCD Type 2 history) for keys, rows and cells.

An entity's states are its snapshots in time order, followed by its main table. An interval runs from
``valid_from`` (exclusive; null if the start is unknown) to ``valid_to`` (inclusive; null if current).
Rows are deduplicated to one per key and state before any window function runs, so a window
partition never has more rows than there are states.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
)

from sheettrail.entities import KEY, Entity
from sheettrail.functions.changes import ROW_JOIN_KEYS, ROW_KEY, has_uuid
from sheettrail.functions.columns import differ, timestamp_ntz_lit, null_string, quoted
from sheettrail.functions.documents import document_cells, parse_document
from sheettrail.operators.keys import main_keys
from sheettrail.operators.skew import transform_per_key
from sheettrail.operators.snapshots import Timeline, take_snapshot

_INTERVAL_COLUMNS = ("first_state", "last_state", "valid_from", "valid_to")


def key_presence_spells(
    timeline: Timeline, main_dfs: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Return the runs of consecutive states in which each uuid existed, and the size of the gaps between them."""
    occurrences_df = timeline.archive.select(*ROW_KEY, "snapshot_at").union(
        main_keys(main_dfs).select(*ROW_KEY, timestamp_ntz_lit(None))
    )
    presence_df = timeline.place(occurrences_df.filter(has_uuid()).distinct(), main_dfs)
    previous_end = lag("last_state").over(
        Window.partitionBy(*ROW_JOIN_KEYS).orderBy("first_state")
    )
    return _merge_intervals(_as_intervals(presence_df), ROW_JOIN_KEYS).select(
        *ROW_KEY,
        col("version").alias("spell"),
        col("snapshot_at").alias("first_at"),
        col("valid_to").alias("last_at"),
        (col("last_state") - col("first_state") + 1).alias("state_count"),
        (col("first_state") - previous_end - 1).alias("missed_states"),
    )


def cell_validity(timeline: Timeline, main_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the validity intervals of each cell value for one entity.

    A uuid is excluded from any state in which it is duplicated. Consecutive states with identical
    JSON are merged first, so an unchanged row is exploded once rather than once per snapshot.
    """

    def build_intervals(documents_df: DataFrame) -> DataFrame:
        unique_df = (
            documents_df.groupBy(*ROW_JOIN_KEYS, "snapshot_at")
            .agg(count("*").alias("holders"), F.max("data").alias("data"))
            .filter(col("holders") == 1)
        )
        cells_df = (
            _merge_intervals(
                _as_intervals(timeline.place(unique_df, [entity])), [KEY], "data"
            )
            .select(
                KEY,
                *_INTERVAL_COLUMNS,
                explode(document_cells()).alias("field_name", "value"),
            )
            .filter(col("field_name") != KEY)
        )
        merged_df = _merge_intervals(cells_df, [KEY, "field_name"], "value")
        return merged_df.select(
            KEY, "field_name", "version", "value", "valid_from", "valid_to"
        )

    return transform_per_key(
        timeline.archive.unionByName(take_snapshot(main_df, entity, None)).filter(
            has_uuid()
        ),
        [KEY],
        build_intervals,
    )


def row_versions(timeline: Timeline, columns: Sequence[str]) -> DataFrame:
    """Return one row per interval in which a uuid's archived content, parsed as ``columns``, was unchanged."""
    content = parse_document(column for column in columns if column != KEY)

    def build_intervals(df: DataFrame) -> DataFrame:
        content_df = _get_consistent_content(df, [*ROW_JOIN_KEYS, "snapshot_at"])
        return _merge_intervals(
            _as_intervals(timeline.place(content_df)), [KEY], "content"
        )

    parsed_df = timeline.archive.filter(has_uuid()).select(
        *ROW_JOIN_KEYS, "snapshot_at", content.alias("content")
    )
    return _as_version_table(transform_per_key(parsed_df, [KEY], build_intervals))


def merge_current_state(
    versions_df: DataFrame, main_df: DataFrame, since: datetime | None
) -> DataFrame:
    """Merge the main table, which holds the state after ``since``, into a version table.

    A version that extends to ``since`` stays open if the row is unchanged, and is closed otherwise.
    Any earlier merge of the same interval is reverted first, so the operation is idempotent.
    Columns added to the main table are null in all earlier versions.
    """
    start_ts = timestamp_ntz_lit(since)
    versions_df = versions_df.withColumns(
        {
            column: null_string()
            for column in main_df.columns
            if column not in versions_df.columns
        }
    )
    content = struct(
        *(quoted(column) for column in main_df.columns if column != KEY)
    ).alias("content")
    archived_df = versions_df.filter(
        isnotnull("valid_to") | differ("valid_from", start_ts)
    ).select(
        KEY,
        content,
        "version",
        "valid_from",
        coalesce("valid_to", start_ts).alias("valid_to"),
    )
    current_df = _get_consistent_content(
        main_df.filter(has_uuid()).select(KEY, content), [KEY]
    ).withColumn("valid_from", start_ts)

    # The current row sorts last, so it is the only row that can follow a version ending at start_ts.
    window = Window.partitionBy(KEY).orderBy(asc_nulls_last("valid_to"))
    previous_content = lag("content").over(window)
    next_content = lead("content").over(window)
    merged_df = (
        archived_df.unionByName(current_df, allowMissingColumns=True)
        .withColumns(
            {
                "continues": (lag("valid_to").over(window) == start_ts)
                & (previous_content == col("content")),
                "is_continued": (col("valid_to") == start_ts)
                & (next_content == col("content")),
                "version": coalesce("version", lag("version").over(window) + 1, lit(1)),
            }
        )
        .filter(differ("continues", lit(True)))
        .withColumn(
            "valid_to", when(col("is_continued"), None).otherwise(col("valid_to"))
        )
    )
    return _as_version_table(merged_df)


def get_versions_as_of(versions_df: DataFrame, snapshot_at: datetime) -> DataFrame:
    """Return the version table as if built only from snapshots up to and including ``snapshot_at``."""
    end_ts = timestamp_ntz_lit(snapshot_at)
    started_versions_df = versions_df.filter(
        isnull("valid_from") | (col("valid_from") < end_ts)
    )
    return started_versions_df.withColumns(
        {"valid_to": least("valid_to", end_ts), "is_current": lit(False)}
    )


def _get_consistent_content(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate to one ``content`` per key, dropping keys with conflicting rows."""
    return (
        df.groupBy(*keys)
        .agg(
            F.min("content").alias("content"),
            (F.min("content") == F.max("content")).alias("agreed"),
        )
        .filter("agreed")
        .drop("agreed")
    )


def _as_version_table(versions_df: DataFrame) -> DataFrame:
    is_current = isnull("valid_to").alias("is_current")
    return versions_df.select(
        KEY, "content.*", "version", "valid_from", "valid_to", is_current
    )


def _as_intervals(df: DataFrame) -> DataFrame:
    """Convert the output of ``Timeline.place`` to intervals spanning one state each."""
    source_cols = ("state_no", "state_no", "previous_at", "snapshot_at")
    return df.withColumns(dict(zip(_INTERVAL_COLUMNS, map(col, source_cols))))


def _merge_intervals(
    intervals_df: DataFrame, keys: Sequence[str], value_col: str | None = None
) -> DataFrame:
    """Merge each key's adjacent intervals with equal ``value_col``, and number the results as ``version``.

    Only the first and last interval of each run are kept, and the first is extended to the end
    of the last. All three window operations share one shuffle and one sort.
    """
    window = Window.partitionBy(*keys).orderBy("first_state")
    is_run_start = differ(lag("last_state").over(window) + 1, "first_state")
    is_run_end = differ(lead("first_state").over(window) - 1, "last_state")
    if value_col:
        is_run_start |= differ(lag(value_col).over(window), value_col)
        is_run_end |= differ(lead(value_col).over(window), value_col)
    end_exprs = {
        column: when(col("closes"), col(column)).otherwise(lead(column).over(window))
        for column in ("last_state", "valid_to")
    }
    return (
        intervals_df.withColumns({"opens": is_run_start, "closes": is_run_end})
        .filter(col("opens") | col("closes"))
        .withColumns(end_exprs)
        .filter("opens")
        .drop("opens", "closes")
        .withColumn("version", row_number().over(window))
    )
