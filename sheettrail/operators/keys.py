"""Key quality checks for uuids, and table comparisons that do not rely on them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    when,
    zip_with,
)

from sheettrail.entities import KEY, LABELS, Entity
from sheettrail.frames import create_metadata_df
from sheettrail.functions.changes import (
    CELL_JOIN_KEYS,
    ROW_JOIN_KEYS,
    CELL_KEY,
    ROW_KEY,
    has_non_blank_uuid,
    has_uuid,
    is_edit,
    is_new,
)
from sheettrail.functions.columns import differ, null_string, quoted, sum_if
from sheettrail.functions.documents import document_fields, parse_document
from sheettrail.functions.text import BLANK
from sheettrail.operators.diff import (
    compare_states,
    build_snapshot_state,
    table_columns,
    build_table_state,
    build_multi_table_state,
)
from sheettrail.operators.skew import salted_lookup, join_side_table
from sheettrail.operators.snapshots import Timeline, filter_by_entity, time_by_entity


def main_keys(main_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Return the entity and uuid of every main-table row."""
    key_dfs = (
        df.select(lit(entity.name).alias("entity"), KEY)
        for entity, df in main_tables.items()
    )
    return reduce(DataFrame.union, key_dfs)


def join_key_quality(
    main_tables: Mapping[Entity, DataFrame], baseline_df: DataFrame
) -> DataFrame:
    """Count null, blank and duplicate uuids per entity, and the row pairs produced by a join to ``baseline_df``."""
    # Placeholder rows count toward neither side, but keep entities with empty tables in the output.
    placeholders = [(entity.name, None, "neither") for entity in main_tables]
    tagged_key_dfs = (
        main_keys(main_tables).withColumn("side", lit("main")),
        filter_by_entity(baseline_df, *main_tables).select(*ROW_KEY, lit("snapshot")),
        create_metadata_df(
            baseline_df.sparkSession,
            placeholders,
            "entity string, uuid string, side string",
        ),
    )
    key_counts_df = (
        reduce(DataFrame.union, tagged_key_dfs)
        .groupBy(*ROW_JOIN_KEYS)
        .agg(
            *(
                count_if(col("side") == side).alias(side)
                for side in ("main", "snapshot")
            )
        )
    )
    main_count = col("main")
    pair_count = col("main") * col("snapshot")
    return key_counts_df.groupBy("entity").agg(
        F.sum(main_count).alias("row_count"),
        sum_if(~has_uuid(), main_count).alias("null_keys"),
        sum_if(col(KEY) == BLANK, main_count).alias("nan_keys"),
        count_if(has_uuid() & (main_count > 0)).alias("distinct_keys"),
        count_if(has_uuid() & (main_count > 1)).alias("repeated_keys"),
        F.max(when(has_uuid(), main_count).otherwise(0)).alias("max_rows_per_key"),
        count_if(has_uuid() & (pair_count > 0)).alias("matched_keys"),
        sum_if(has_uuid(), pair_count).alias("matched_pairs"),
    )


def phantom_changes(main_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Find cells that conflict between rows sharing a uuid, and count the spurious log rows each run writes.

    Of a uuid's n * n ordered row pairs, only those with equal values agree, so counts per value are sufficient.
    """
    state = build_multi_table_state(main_tables)
    duplicate_keys_df = (
        main_keys(main_tables)
        .filter(has_uuid())
        .groupBy(*ROW_JOIN_KEYS)
        .count()
        .filter(col("count") > 1)
    )
    # The squares can overflow a bigint even when their difference does not.
    value_count = col("count").cast("decimal(18)")
    phantom_rows = F.sum(value_count) * F.sum(value_count) - F.sum(
        value_count * value_count
    )
    return (
        join_side_table(state.rows, duplicate_keys_df, ROW_JOIN_KEYS, "left_semi")
        .select(*ROW_KEY, explode(state.cells("content")).alias("field_name", "value"))
        .groupBy(*CELL_JOIN_KEYS, "value")
        .count()
        .groupBy(*CELL_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            count("*").alias("distinct_values"),
            phantom_rows.cast("bigint").alias("phantom_rows"),
        )
        .filter(col("distinct_values") > 1)
    )


def find_new_and_returning_rows(
    main_tables: Mapping[Entity, DataFrame], timeline: Timeline
) -> DataFrame:
    """Return main-table rows whose uuid is missing from the latest snapshot, with its last archive time, if any."""
    entity_dfs = (
        df.select(
            lit(entity.name).alias("entity"),
            KEY,
            col(entity.display).alias("display_value"),
        )
        for entity, df in main_tables.items()
    )
    last_archived_df = timeline.archive.groupBy(*ROW_JOIN_KEYS).agg(
        F.max("snapshot_at").alias("last_archived_at")
    )
    is_returning = isnotnull("last_archived_at")
    return (
        salted_lookup(
            reduce(DataFrame.union, entity_dfs), last_archived_df, ROW_JOIN_KEYS
        )
        .filter(
            ~is_returning
            | (col("last_archived_at") < time_by_entity(timeline.newest()))
        )
        .select(
            *ROW_KEY,
            "display_value",
            is_returning.alias("is_returning"),
            "last_archived_at",
        )
    )


def unlogged_added_fields(
    main_tables: Mapping[Entity, DataFrame], baseline_df: DataFrame
) -> DataFrame:
    """Return values that the diff skips because their column is missing from all of the uuid's baseline documents."""
    # The null sentinel counts the uuid's documents: a field is unlogged if it is missing from all of them.
    missing_fields = array_append(
        array_except(table_columns(main_tables), document_fields()), null_string()
    )
    unlogged_df = (
        baseline_df.filter(has_uuid())
        .select(*ROW_KEY, explode(missing_fields).alias("field_name"))
        .groupBy(*CELL_JOIN_KEYS)
        .count()
        .withColumn(
            "documents", F.max("count").over(Window.partitionBy(*ROW_JOIN_KEYS))
        )
        .filter(isnotnull("field_name") & (col("count") == col("documents")))
        .groupBy(*ROW_JOIN_KEYS)
        .agg(collect_list("field_name").alias("fields"))
    )
    state = build_multi_table_state(main_tables)
    return (
        salted_lookup(state.rows, unlogged_df, ROW_JOIN_KEYS, "inner")
        .withColumn("cells", state.cells("content"))
        .withColumn("field_name", explode("fields"))
        .select(*CELL_KEY, col("cells")[col("field_name")].alias("new_value"))
        .filter(isnotnull("new_value"))
    )


def count_whole_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows of two tables with the same columns, with their ``old_count`` and ``new_count``."""
    combined_df = old_df.withColumn("_is_old", lit(True)).unionByName(
        new_df.withColumn("_is_old", lit(False))
    )
    return combined_df.groupBy(*map(quoted, new_df.columns)).agg(
        count_if("_is_old").alias("old_count"),
        count_if(~col("_is_old")).alias("new_count"),
    )


def diff_whole_rows(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between two tables. No join key is required."""
    return count_whole_rows(old_df, new_df).filter(col("old_count") != col("new_count"))


def diff_by_column(
    snapshot_df: DataFrame, main_df: DataFrame, key: str, ignore: Sequence[str] = ()
) -> DataFrame:
    """Diff a snapshot against a table using a join key other than uuid.

    Documents missing that key and the fields in ``ignore`` are excluded.
    """
    old_state = build_snapshot_state(
        snapshot_df.withColumn(key, parse_document([key])[key]), [key]
    )
    kind = col("kind")
    should_include = (
        when(kind == "changed", ~col("field_name").isin(*ignore))
        .when(kind == "deleted", isnotnull(key))
        .otherwise(True)
    )
    return compare_states(old_state, build_table_state(main_df, [key])).filter(
        should_include
    )


def compute_merge_actions(
    old_df: DataFrame, new_df: DataFrame, entity: Entity
) -> DataFrame:
    """Return the ``action`` per primary key that turns ``old_df`` into ``new_df``: insert, update, delete or keep.

    Each row includes a ``changed_fields`` count and its ``content``: the new row, or the old row for a delete.
    """
    key = entity.primary_key
    if key is None:
        raise ValueError(f"{entity.name} has no primary key to merge on")
    joined_df = old_df.select(key, struct("*").alias("old")).join(
        new_df.select(key, struct("*").alias("new")), key, "full"
    )
    action = (
        when(isnull("old"), "insert")
        .when(isnull("new"), "delete")
        .when(differ("old", "new"), "update")
        .otherwise("keep")
    )
    changed_flags = array_remove(
        zip_with(array("old.*"), array("new.*"), differ), False
    )
    return joined_df.select(
        key,
        action.alias("action"),
        when(action == "keep", 0)
        .when(action == "update", size(changed_flags))
        .alias("changed_fields"),
        coalesce("new", "old").alias("content"),
    )


def find_rekeyed_rows(log_df: DataFrame) -> DataFrame:
    """Match deletes to inserts in the same run by display value and labels, requiring exactly one uuid per side."""
    old_uuid = when(~is_new(), col(KEY))
    new_uuid = when(is_new(), col(KEY))
    is_one_to_one = (F.min(old_uuid) == F.max(old_uuid)) & (
        F.min(new_uuid) == F.max(new_uuid)
    )
    return (
        log_df.filter(~is_edit() & has_non_blank_uuid())
        .withColumn(
            "display_value",
            when(is_new(), col("new_value")).otherwise(col("old_value")),
        )
        .groupBy("display_value", "entity", "changed_at", *LABELS)
        .agg(
            F.min(old_uuid).alias("old_uuid"),
            F.min(new_uuid).alias("new_uuid"),
            is_one_to_one.alias("is_certain"),
        )
        .filter(col("is_certain") & (col("old_uuid") != col("new_uuid")))
        .select("entity", "changed_at", "old_uuid", "new_uuid", "display_value")
    )
