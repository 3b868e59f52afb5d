"""Cell-level history derived from the change log.

Duplicate uuids can produce any number of log rows for one cell and run. The log is therefore
reduced to one row per cell and run, using partial aggregation, before window functions are applied.
Each window partition then has at most one row per run, even for hot keys. Changes to the same cell
within a run are ordered by old and new value, nulls first.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    asc,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    dense_rank,
    desc,
    equal_null,
    inline,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    lower,
    map_contains_key,
    map_from_entries,
    regexp_replace,
    replace,
    struct,
    timestamp_diff,
    transform,
    try_divide,
    when,
    zip_with,
)

from sheettrail.entities import KEY, Entity
from sheettrail.functions.changes import (
    CELL_JOIN_KEYS,
    ROW_JOIN_KEYS,
    CELL_KEY,
    has_non_blank_uuid,
    has_uuid,
    is_edit,
    is_new,
)
from sheettrail.functions.columns import (
    differ,
    timestamp_ntz_lit,
    null_string,
    named_struct,
    seconds_between,
)
from sheettrail.functions.text import is_blank
from sheettrail.operators.diff import build_table_state
from sheettrail.operators.skew import transform_per_key, join_side_table
from sheettrail.operators.snapshots import filter_by_entity

_WHITESPACE_PATTERN = r"[ \t\n\r\xa0]"
_NUMBER_PATTERN = r"\A[0-9]{1,18}(\.[0-9]{1,18})?\z"


def cell_history_window() -> WindowSpec:
    """Return a window partitioned by cell and ordered by change time, oldest first."""
    return Window.partitionBy(*CELL_JOIN_KEYS).orderBy("changed_at")


def get_edits_with_valid_uuid(log: DataFrame) -> DataFrame:
    """Return the cell edits for rows with a non-blank uuid."""
    return log.filter(has_non_blank_uuid() & is_edit()).select(
        *CELL_KEY, "changed_at", "old_value", "new_value"
    )


def cell_timeline(log: DataFrame) -> DataFrame:
    """Return every logged edit, numbered by run within its cell, with the previous and next run timestamps."""

    def join_adjacent_runs(edits: DataFrame) -> DataFrame:
        run_keys = [*CELL_JOIN_KEYS, "changed_at"]
        return join_side_table(
            edits,
            _with_adjacent_runs(edits.select(*run_keys).distinct()),
            run_keys,
            "inner",
        )

    edits = log.filter(has_uuid() & is_edit()).select(
        *CELL_KEY, "old_value", "new_value", "changed_at"
    )
    return transform_per_key(
        edits, ROW_JOIN_KEYS, _with_adjacent_runs, if_crowded=join_adjacent_runs
    ).select(
        *CELL_KEY,
        "change_no",
        "old_value",
        "new_value",
        "changed_at",
        "previous_changed_at",
        "next_changed_at",
    )


def net_changes(log: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return each cell's first old value and last new value within ``[start, end)``, where they differ."""
    changed_at = col("changed_at")
    aggregations = {
        "old_value": F.min(_change_struct())["old_value"],
        "new_value": F.max(_change_struct())["new_value"],
        "change_count": count("*"),
        "first_changed_at": F.min(changed_at),
        "last_changed_at": F.max(changed_at),
    }
    return (
        get_edits_with_valid_uuid(
            log.filter(
                (changed_at >= timestamp_ntz_lit(start))
                & (changed_at < timestamp_ntz_lit(end))
            )
        )
        .distinct()
        .groupBy(*CELL_JOIN_KEYS)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .filter(differ("old_value", "new_value"))
        .select(*CELL_KEY, *aggregations)
    )


def get_cell_values_as_of(log: DataFrame, as_of: datetime) -> DataFrame:
    """Return each edited cell's value as of a timestamp.

    Uses the new value of the last change at or before ``as_of``, falling back to the old value of
    the first change. Rows first created after ``as_of`` are excluded.
    """
    last_before = F.max(
        when(col("changed_at") <= timestamp_ntz_lit(as_of), _change_struct())
    )
    cells = (
        get_edits_with_valid_uuid(log)
        .groupBy(*CELL_JOIN_KEYS)
        .agg(coalesce(last_before, F.min(_change_struct())).alias("change"))
    )
    created_later = (
        log.filter(has_non_blank_uuid() & is_new())
        .groupBy(*ROW_JOIN_KEYS)
        .agg(F.min("changed_at").alias("created_at"))
        .filter(col("created_at") > timestamp_ntz_lit(as_of))
    )
    change = col("change")
    is_before = change["changed_at"] <= timestamp_ntz_lit(as_of)
    return cells.join(created_later, list(ROW_JOIN_KEYS), "left_anti").select(
        *CELL_KEY,
        when(is_before, change["new_value"])
        .otherwise(change["old_value"])
        .alias("value"),
        when(is_before, "last_before").otherwise("first_after").alias("basis"),
        change["changed_at"].alias("basis_changed_at"),
    )


def reverted_changes(log: DataFrame, max_delay: timedelta) -> DataFrame:
    """Find edits that were reverted by the cell's next change within ``max_delay``."""
    window = cell_history_window()
    lead_columns = {
        "reverted_at": lead("changed_at").over(window),
        "next": lead("earliest").over(window),
    }
    is_reverted = equal_null("next.old_value", "latest.new_value") & equal_null(
        "next.new_value", "latest.old_value"
    )
    is_within_delay = col("reverted_at") - col("changed_at") <= lit(max_delay)
    value_columns = col("latest.old_value").alias("original_value"), col(
        "latest.new_value"
    ).alias("interim_value")
    runs = transform_per_key(
        get_edits_with_valid_uuid(log),
        ROW_JOIN_KEYS,
        lambda edits: _aggregate_cell_runs(edits).withColumns(lead_columns),
    )
    return runs.filter(is_reverted & is_within_delay).select(
        *CELL_KEY, "changed_at", "reverted_at", *value_columns
    )


def find_chain_breaks(log: DataFrame) -> DataFrame:
    """Find edits whose old value differs from the new value of the cell's previous edit.

    Cells with two different changes in one run indicate a duplicate uuid and are excluded.
    """
    window = cell_history_window()
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    chain_columns = {
        "previous_changed_at": lag("changed_at").over(window),
        "expected_value": lag("latest.new_value").over(window),
        "found_value": col("earliest.old_value"),
    }
    check_columns = {
        **chain_columns,
        "is_one_row": bool_and(col("earliest") == col("latest")).over(unbounded_window),
    }
    runs = transform_per_key(
        get_edits_with_valid_uuid(log),
        ROW_JOIN_KEYS,
        lambda edits: _aggregate_cell_runs(edits).withColumns(check_columns),
    )
    is_break = isnotnull("previous_changed_at") & differ(
        "expected_value", "found_value"
    )
    return runs.filter(col("is_one_row") & is_break).select(
        *CELL_KEY, "changed_at", *chain_columns
    )


def classify_changes(log: DataFrame) -> DataFrame:
    """Count edits per field, separating content changes from blank, spacing, case and number format changes."""

    def parse_number(column: str) -> Column:
        digits = replace(column, lit(","))
        return when(digits.rlike(_NUMBER_PATTERN), digits.cast("decimal(36, 18)"))

    change_class = (
        when(is_blank("old_value") & is_blank("new_value"), "blank_only")
        .when(is_blank("old_value"), "filled")
        .when(is_blank("new_value"), "cleared")
        .when(col("old_text") == col("new_text"), "spacing")
        .when(lower("old_text") == lower("new_text"), "letter_case")
        .when(parse_number("old_text") == parse_number("new_text"), "number_format")
        .otherwise("content")
    )
    field_total = F.sum("change_count").over(Window.partitionBy("entity", "field_name"))
    return (
        log.filter(is_edit())
        .withColumns(
            {
                f"{side}_text": regexp_replace(f"{side}_value", _WHITESPACE_PATTERN, "")
                for side in ("old", "new")
            }
        )
        .groupBy("entity", "field_name", change_class.alias("change_class"))
        .agg(count("*").alias("change_count"))
        .withColumn("share", col("change_count") / field_total)
    )


def compute_value_transitions(
    log: DataFrame, entity: Entity, field_name: str
) -> DataFrame:
    """Count one field's transitions between values, with the mean number of days spent at the old value.

    A duration is measured only if the cell's previous run ended with this change's old value.
    """
    edits = get_edits_with_valid_uuid(
        filter_by_entity(log, entity).filter(col("field_name") == field_name)
    )
    window = cell_history_window()
    matches_previous = equal_null(
        lag("latest.new_value").over(window), "earliest.old_value"
    )
    duration = seconds_between(lag("changed_at").over(window), "changed_at")
    durations = (
        _aggregate_cell_runs(edits)
        .select("earliest.*", when(matches_previous, duration).alias("stay"))
        .filter(isnotnull("stay"))
    )
    mean_seconds = try_divide(F.sum("stay").cast("double"), count("stay"))
    return (
        edits.distinct()
        .unionByName(durations, allowMissingColumns=True)
        .groupBy(
            col("old_value").alias("from_value"), col("new_value").alias("to_value")
        )
        .agg(
            count(KEY).alias("transitions"),
            count_distinct(KEY).alias("key_count"),
            count("stay").alias("timed_count"),
            (mean_seconds / timedelta(days=1).total_seconds()).alias("mean_days"),
        )
    )


def reconcile_with_main(log: DataFrame, main: DataFrame, entity: Entity) -> DataFrame:
    """Find cell-level and uuid-level mismatches between the log and a main table with unique uuids.

    ``problem`` is ``value_differs`` for a cell, and ``never_logged``, ``deleted_but_present`` or
    ``gone_unlogged`` for a uuid.
    """
    require_unique_uuids(entity)
    logged_at = col("latest.changed_at")
    deleted_at = F.max(when(col("field_name") == entity.deleted_marker, logged_at))
    logged = (
        filter_by_entity(log, entity)
        .filter(has_uuid())
        .groupBy(KEY, "field_name")
        .agg(F.max(struct("changed_at", "new_value")).alias("latest"))
        .groupBy(KEY)
        .agg(
            F.max(logged_at).alias("last_at"),
            equal_null(F.max(logged_at), deleted_at).alias("is_deleted"),
            collect_list(struct("field_name", "latest.*")).alias("edits"),
        )
    )
    cells = col("cells")
    is_deleted = col("is_deleted")

    def check_cell(edit: Column) -> Column:
        name = edit["field_name"]
        value = edit["new_value"]
        changed_at = edit["changed_at"]
        problem = when(
            map_contains_key(cells, name) & differ(value, cells[name]), "value_differs"
        )
        return named_struct(
            problem=problem,
            field_name=name,
            logged_value=value,
            current_value=cells[name],
            logged_at=changed_at,
        )

    key_problem = named_struct(
        problem=when(isnull("last_at"), "never_logged")
        .when(cells.isNotNull() & is_deleted, "deleted_but_present")
        .when(cells.isNull() & ~is_deleted, "gone_unlogged"),
        field_name=null_string(),
        logged_value=null_string(),
        current_value=null_string(),
        logged_at="last_at",
    )
    problems = array_append(
        coalesce(transform("edits", check_cell), array()), key_problem
    )
    return (
        _join_main_cells(logged, main, "full")
        .select(KEY, inline(problems))
        .filter(isnotnull("problem"))
    )


def compute_undo_outcomes(run_log: DataFrame, main: DataFrame) -> DataFrame:
    """Determine whether each cell edited in a run can be reverted, with its value before and after the undo.

    ``outcome`` is ``undone``, or the reason the undo is not possible: ``gone``, ``ambiguous`` or ``conflict``.
    """
    fields = [column for column in main.columns if column != KEY]
    edited_cells = _aggregate_cell_runs(
        run_log.filter(has_uuid() & col("field_name").isin(fields))
    )
    current_value = col("cells")[col("field_name")]
    outcome = (
        when(isnull("cells"), "gone")
        .when(differ("earliest", "latest"), "ambiguous")
        .when(differ(current_value, "latest.new_value"), "conflict")
        .otherwise("undone")
    )
    return _join_main_cells(edited_cells, main, "left").select(
        KEY,
        "field_name",
        outcome.alias("outcome"),
        current_value.alias("value_before"),
        when(outcome == "undone", col("latest.old_value"))
        .otherwise(current_value)
        .alias("value_after"),
    )


def apply_cell_edits(main: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the main table with each edit's ``new_value`` applied to the cell matching its uuid and ``field_name``."""
    entries = collect_list(struct("field_name", "new_value"))
    patches = edits.groupBy(KEY).agg(map_from_entries(entries).alias("patch"))
    patch = col("patch")

    def apply_patch(name: Column, value: Column) -> Column:
        return when(map_contains_key(patch, name), patch[name]).otherwise(value)

    content = col("content")
    return (
        build_table_state(main)
        .rows.join(patches, KEY, "left")
        .withColumn("content", zip_with(lit(main.columns), content, apply_patch))
        .select(
            *(
                content[position].alias(name)
                for position, name in enumerate(main.columns)
            )
        )
    )


def require_unique_uuids(entity: Entity) -> None:
    """Raise ``ValueError`` unless uuid is the entity's primary key, so that each log row maps to one table row."""
    if entity.primary_key != KEY:
        raise ValueError(
            f"The uuids of {entity.name} need not be unique, so its edits can't be traced to one row"
        )


def _change_struct() -> Column:
    return struct("changed_at", "old_value", "new_value")


def _aggregate_cell_runs(edits: DataFrame) -> DataFrame:
    """Aggregate edits to one row per cell and run, with the values of its ``earliest`` and ``latest`` change."""
    values = struct("old_value", "new_value")
    return edits.groupBy(*CELL_JOIN_KEYS, "changed_at").agg(
        F.min(values).alias("earliest"), F.max(values).alias("latest")
    )


def _with_adjacent_runs(edits: DataFrame) -> DataFrame:
    """Add each row's run number and adjacent run timestamps. Range frames give all rows in a run the same values."""
    epoch_micros = timestamp_diff(
        "microsecond", timestamp_ntz_lit(datetime(1970, 1, 1)), "changed_at"
    )
    asc_window, desc_window = (
        Window.partitionBy(*CELL_JOIN_KEYS).orderBy(order("ticks"))
        for order in (asc, desc)
    )
    return edits.withColumn("ticks", epoch_micros).select(
        *edits.columns,
        dense_rank().over(asc_window).alias("change_no"),
        last("changed_at")
        .over(asc_window.rangeBetween(Window.unboundedPreceding, -1))
        .alias("previous_changed_at"),
        last("changed_at")
        .over(desc_window.rangeBetween(Window.unboundedPreceding, -1))
        .alias("next_changed_at"),
    )


def _join_main_cells(df: DataFrame, main: DataFrame, how: str) -> DataFrame:
    """Join the main table's ``cells`` on uuid. ``cells`` is null for unmatched uuids."""
    state = build_table_state(main)
    return df.join(state.rows, KEY, how).withColumn("cells", state.cells("content"))
