"""Pre-load validation of pulls: headers, primary keys, deletions and data quality.

Batch checks take a headers table and a rows table. Header metadata is computed once per pull
and joined to the rows, so all pulls are validated in a single pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    exists,
    get,
    inline,
    isnull,
    length,
    lit,
    nullif,
    posexplode,
    size,
    transform,
    try_divide,
    when,
)

from sheettrail.entities import ENTITIES, KEY, Entity
from sheettrail.functions.changes import has_uuid
from sheettrail.functions.columns import case_when, null_string, named_struct, sum_if
from sheettrail.functions.text import BLANK, cell_at, cleaned_header, has_data
from sheettrail.operators.keys import main_keys
from sheettrail.operators.skew import broadcast_if_small, join_side_table
from sheettrail.sources.pulls import Pull


def get_rejection_reason(
    pull: Pull,
    entity: Entity,
    columns: Sequence[str],
    blank_value: str | None = BLANK,
    *,
    ignore_unknown: bool = False,
) -> str | None:
    """Return the reason a pull can't be loaded into a table with these columns, or None if it is valid."""
    return get_header_error(
        pull, columns, ignore_unknown=ignore_unknown
    ) or get_primary_key_error(pull, entity, blank_value)


def get_header_error(
    pull: Pull, columns: Sequence[str], *, ignore_unknown: bool = False
) -> str | None:
    """Return an error message if the pull's header is incompatible with the target columns, otherwise None."""
    if not ignore_unknown and (unknown_names := pull.unknown_names(columns)):
        return f"headers name no column: {unknown_names}"
    if duplicate_names := [name for name in pull.colliding_names if name in columns]:
        return f"several headers name the same column: {duplicate_names}"
    return None


def get_primary_key_error(
    pull: Pull, entity: Entity, blank_value: str | None = BLANK
) -> str | None:
    """Return an error message for the most frequent null or duplicate primary key, or None if there is none."""
    key = entity.primary_key
    if key is None:
        return None
    key_counts = pull.as_table([key], blank_value).groupBy(key).count()
    top_violation = (
        key_counts.filter(isnull(key) | (col("count") > 1))
        .orderBy(desc("count"), key)
        .head()
    )
    return (
        top_violation
        and f"the primary key {key} is {top_violation[key]!r} in {top_violation['count']} rows"
    )


def count_lost_keys(main_table: DataFrame, pulled_rows: DataFrame) -> tuple[int, int]:
    """Count the main table's distinct non-null uuids and how many of them are missing from the pull."""
    tagged_keys = main_table.select(KEY, lit(True).alias("is_main")).union(
        pulled_rows.select(KEY, lit(False))
    )
    presence_flags = F.max("is_main").alias("is_main"), F.min("is_main").alias(
        "is_lost"
    )
    key_presence = tagged_keys.filter(has_uuid()).groupBy(KEY).agg(*presence_flags)
    return tuple(key_presence.agg(count_if("is_main"), count_if("is_lost")).first())


def normalize_headers(headers: DataFrame) -> DataFrame:
    """Return one row per header entry, with its normalized column name and a duplicate-name flag."""
    name = get("names", "offset")
    return (
        _with_column_names(headers)
        .select("*", posexplode("header").alias("offset", "raw_header"))
        .select(
            "pull_id",
            (col("offset") + 1).alias("position"),
            "worksheet",
            "raw_header",
            name.alias("column_name"),
            _is_duplicate_header(name).alias("collides"),
        )
    )


def validate_pulls(
    headers: DataFrame, rows: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Return each pull's row counts, header issues, key violations and whether it passes validation.

    Key violations are null when the header is invalid, since the key column can't be reliably identified.
    """
    is_data = col("is_data")
    row_counts = (
        _with_key_value(rows, headers, _primary_key(entities))
        .groupBy("pull_id", "needs_key", "is_data", "key_value")
        .agg(count("*").alias("rows_with_key"))
        .groupBy("pull_id")
        .agg(
            sum_if(is_data, "rows_with_key").alias("data_rows"),
            sum_if(~is_data, "rows_with_key").alias("blank_rows"),
            sum_if(
                is_data & col("needs_key") & _violates_primary_key(), "rows_with_key"
            ).alias("key_violations"),
        )
    )
    expected_columns = case_when(
        "worksheet",
        {entity.name: lit(list(entity.columns)) for entity in entities},
        array(),
    )
    header_issue_counts = {
        "unknown_headers": size(
            F.filter("names", lambda name: ~array_contains(expected_columns, name))
        ),
        "colliding_headers": size(F.filter("names", _is_duplicate_header)),
        "missing_columns": size(array_except(expected_columns, "names")),
    }
    is_header_valid = col("unknown_headers") + col("colliding_headers") == 0
    return (
        _with_column_names(headers)
        .withColumns(header_issue_counts)
        .join(row_counts, "pull_id", "left")
        .fillna(0)
        .select(
            "pull_id",
            "worksheet",
            "data_rows",
            "blank_rows",
            *header_issue_counts,
            when(is_header_valid, col("key_violations")).alias("key_violations"),
            (is_header_valid & (col("key_violations") == 0)).alias("accepted"),
        )
    )


def primary_key_violations(
    headers: DataFrame, rows: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Return the rows whose primary key is null or duplicated within their pull, including their raw cells."""
    key_name = _primary_key(entities)
    group_columns = ["pull_id", "key_value"]
    keyed_rows = _with_key_value(
        rows, headers.filter(key_name.isNotNull()), key_name
    ).filter("is_data")
    invalid_keys = (
        keyed_rows.groupBy(*group_columns)
        .agg(count("*").alias("rows_with_key"))
        .filter(_violates_primary_key())
    )
    violations = join_side_table(
        keyed_rows, invalid_keys, group_columns, "inner", nulls_match=True
    )
    return violations.select(
        "pull_id", "row_no", "worksheet", "key_value", "rows_with_key", "cells"
    )


def check_mass_deletion(
    headers: DataFrame,
    rows: DataFrame,
    main_tables: Mapping[Entity, DataFrame],
    max_deleted_fraction: float,
) -> DataFrame:
    """Count the uuids each pull would delete from its main table, and flag pulls above ``max_deleted_fraction``."""
    current_keys = (
        main_keys(main_tables)
        .filter(has_uuid())
        .distinct()
        .withColumnRenamed("entity", "worksheet")
    )
    pulled_keys = (
        _with_key_value(rows, headers, lit(KEY))
        .filter("is_data")
        .select("pull_id", "worksheet", col("key_value").alias(KEY))
        .distinct()
    )
    match_counts = (
        pulled_keys.join(
            current_keys.withColumn("is_current", lit(True)), [KEY, "worksheet"], "left"
        )
        .groupBy("pull_id")
        .agg(
            count("is_current").alias("kept_keys"),
            (count(KEY) - count("is_current")).alias("added_keys"),
        )
    )
    main_key_counts = current_keys.groupBy("worksheet").agg(
        count("*").alias("main_keys")
    )
    deleted_count = col("main_keys") - col("kept_keys")
    deleted_fraction = coalesce(try_divide(deleted_count, "main_keys"), lit(0.0))
    return (
        headers.join(main_key_counts, "worksheet", "left")
        .join(match_counts, "pull_id", "left")
        .fillna(0)
        .select(
            "pull_id",
            "worksheet",
            "main_keys",
            deleted_count.alias("lost_keys"),
            "added_keys",
            deleted_fraction.alias("lost_share"),
            (deleted_fraction > max_deleted_fraction).alias("hold"),
        )
    )


def profile_columns(headers: DataFrame, rows: DataFrame) -> DataFrame:
    """Profile each column: blank, filled, error and padded cell counts, distinct count and maximum length."""
    header_widths = broadcast_if_small(
        headers.select("pull_id", size("header").alias("width"))
    )
    aligned_cells = concat(
        F.slice("cells", 1, "width"),
        array_repeat(lit(""), col("width") - size("cells")),
    )
    value = col("value")
    profiles = (
        rows.join(header_widths, "pull_id")
        .filter(has_data("width"))
        .select("pull_id", posexplode(aligned_cells).alias("offset", "value"))
        .groupBy("pull_id", "offset", nullif(value, lit("")).alias("value"))
        .count()
        .groupBy("pull_id", "offset")
        .agg(
            sum_if(value.isNull(), "count").alias("blank_cells"),
            sum_if(value.isNotNull(), "count").alias("filled_cells"),
            sum_if(value.startswith("#"), "count").alias("error_cells"),
            sum_if(value.startswith(" ") | value.endswith(" "), "count").alias(
                "padded_cells"
            ),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
        )
    )
    return (
        headers.select("pull_id", posexplode("header").alias("offset", "raw_header"))
        .join(profiles, ["pull_id", "offset"], "left")
        .fillna(0)
        .withColumn("offset", col("offset") + 1)
        .withColumnRenamed("offset", "position")
    )


def extract_added_column_cells(
    headers: DataFrame, rows: DataFrame, known_columns: Sequence[str]
) -> DataFrame:
    """Unpivot columns not in ``known_columns`` to one row per data cell. Pulls with duplicate headers are skipped."""
    added_columns = array_except("names", lit(["", *known_columns]))
    header_metadata = (
        _with_column_names(headers)
        .filter(
            (size(added_columns) > 0)
            & ~exists("names", lambda name: (name != "") & _is_duplicate_header(name))
        )
        .withColumn(
            "added",
            transform(
                added_columns,
                lambda name: named_struct(column_name=name, offset=_header_index(name)),
            ),
        )
    )
    return (
        _with_key_value(rows, header_metadata, lit(KEY), "added")
        .filter("is_data")
        .select(
            "pull_id", "row_no", "cells", col("key_value").alias(KEY), inline("added")
        )
        .select(
            "pull_id", "row_no", "column_name", KEY, cell_at("offset").alias("value")
        )
    )


def _with_column_names(headers: DataFrame) -> DataFrame:
    return headers.withColumn("names", transform("header", cleaned_header))


def _is_duplicate_header(name: Column) -> Column:
    return size("names") - size(array_remove("names", name)) > 1


def _header_index(name: Column) -> Column:
    """Return the zero-based index of the first header entry matching ``name``, or -1 if not found."""
    return array_position("names", name).cast("int") - 1


def _primary_key(entities: Sequence[Entity]) -> Column:
    primary_keys = {
        entity.name: entity.primary_key for entity in entities if entity.primary_key
    }
    return case_when("worksheet", primary_keys, null_string())


def _violates_primary_key() -> Column:
    return (col("rows_with_key") > 1) | isnull("key_value")


def _with_key_value(
    rows: DataFrame, headers: DataFrame, key_name: Column, *extra_columns: str
) -> DataFrame:
    """Add an ``is_data`` flag and the ``key_value`` from the ``key_name`` column (null if that column is missing)."""
    header_metadata = _with_column_names(headers).select(
        "pull_id",
        "worksheet",
        size("names").alias("width"),
        key_name.isNotNull().alias("needs_key"),
        _header_index(key_name).alias("key_position"),
        *extra_columns,
    )
    return rows.join(broadcast_if_small(header_metadata), "pull_id").withColumns(
        {
            "is_data": has_data("width"),
            "key_value": when(col("key_position") >= 0, cell_at("key_position")),
        }
    )
