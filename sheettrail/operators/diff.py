"""Diff two states of a table to find changed cells, new rows and deleted rows.

The same rules apply whether a state is built from a table or from archived documents:

* Values are compared as exact strings, using null-safe equality.
* Only the old row's fields are compared. A field missing from the new row is treated as null.
* Duplicate keys are compared many-to-many; null keys never match.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    when,
)

from sheettrail.entities import KEY, Entity
from sheettrail.frames import materialize
from sheettrail.functions.changes import ROW_JOIN_KEYS
from sheettrail.functions.columns import (
    all_of,
    case_when,
    differ,
    timestamp_ntz_lit,
    null_string,
    sum_if,
)
from sheettrail.functions.documents import document_cells
from sheettrail.functions.text import is_blank, is_filled
from sheettrail.operators import skew
from sheettrail.schemas import log_labels

# Keys that produce more old/new row pairs than this are hot keys and are excluded from the row-level join.
CROWDED_PAIRS = 1_024

DIFFERENCE = ("field_name", "old_value", "new_value")


@dataclass(frozen=True)
class State:
    """A table's rows as key columns plus ``content``, which ``cells`` converts to a field-to-string map.

    For two states with the same ``layout``, equal content implies equal cells.
    """

    rows: DataFrame
    keys: Sequence[str]
    cells: Callable[[str], Column]
    layout: Hashable

    def only(self, keys_df: DataFrame) -> State:
        """Keep the rows whose key is in ``keys_df``, using a null-safe semi join."""
        return replace(
            self,
            rows=skew.lookup(
                self.rows, keys_df, self.keys, "left_semi", nulls_match=True
            ),
        )

    def without(self, keys_df: DataFrame) -> State:
        """Drop the rows whose key is in ``keys_df``, using a null-safe anti join."""
        return replace(
            self,
            rows=skew.lookup(
                self.rows, keys_df, self.keys, "left_anti", nulls_match=True
            ),
        )


def build_table_state(table: DataFrame, keys: Sequence[str] = (KEY,)) -> State:
    """Build a state from a table. Values are packed into an array so that field names are not shuffled."""
    rows = table.select(*keys, array("*").alias("content"))
    return State(
        rows, keys, partial(map_from_arrays, lit(table.columns)), tuple(table.columns)
    )


def build_snapshot_state(archive: DataFrame, keys: Sequence[str] = (KEY,)) -> State:
    """Build a state from archive rows. Documents are parsed only when their cells are needed."""
    return State(
        archive.select(*keys, col("data").alias("content")),
        keys,
        document_cells,
        "documents",
    )


def build_multi_table_state(main_tables: Mapping[Entity, DataFrame]) -> State:
    """Union several entity tables into one state keyed by uuid and entity, so one join covers them all."""
    entity_dfs = (
        table.select(KEY, lit(entity.name).alias("entity"), array("*").alias("content"))
        for entity, table in main_tables.items()
    )
    layout = tuple(
        (entity.name, *table.columns) for entity, table in main_tables.items()
    )
    return State(
        reduce(DataFrame.union, entity_dfs),
        ROW_JOIN_KEYS,
        partial(map_from_arrays, table_columns(main_tables)),
        layout,
    )


def table_columns(main_tables: Mapping[Entity, DataFrame]) -> Column:
    """Return an array expression with the table's column names for each row's ``entity``."""
    return case_when(
        "entity",
        {entity.name: lit(table.columns) for entity, table in main_tables.items()},
        array(),
    )


def compare_states(
    old: State,
    new: State,
    *,
    carry: Sequence[str] = (),
    known_keys: DataFrame | None = None,
    unique: bool = False,
) -> DataFrame:
    """Return one row per changed cell, new row and deleted row.

    The result contains the keys, ``kind``, ``field_name``, ``old_value``, ``new_value`` and the
    ``carry`` fields, taken from the new row (or the old row for deletions). Rows whose key is in
    ``known_keys`` are not reported as new. Set ``unique`` only if keys are guaranteed to be unique;
    it skips the scan of the key columns that detects hot keys.

    Regular keys go through a single full outer join, so each side is shuffled once. Hot keys bypass
    that join and are compared by value counts, at a cost proportional to the output size.
    """
    distinct_known_keys = (
        None if known_keys is None else known_keys.select(*new.keys).distinct()
    )
    hot_keys = None if unique else _find_hot_keys(old, new)
    if hot_keys is None or hot_keys.isEmpty():
        return _compare_by_row(old, new, carry, distinct_known_keys)

    diff_dfs = [
        _compare_by_row(
            old.without(hot_keys), new.without(hot_keys), carry, distinct_known_keys
        )
    ]
    matched_keys = hot_keys.filter("is_shared")
    unmatched_keys = hot_keys.filter(~col("is_shared"))
    if not matched_keys.isEmpty():
        diff_dfs.append(
            _compare_by_value(old.only(matched_keys), new.only(matched_keys), carry)
        )
    if not unmatched_keys.isEmpty():
        inserted = new.only(unmatched_keys)
        if distinct_known_keys is not None:
            inserted = inserted.without(
                skew.side_table(
                    skew.lookup(
                        distinct_known_keys, unmatched_keys, new.keys, "left_semi"
                    )
                )
            )
        diff_dfs += [
            _diff_unmatched_rows(inserted, "new", carry),
            _diff_unmatched_rows(old.only(unmatched_keys), "deleted", carry),
        ]
    return reduce(DataFrame.unionByName, diff_dfs)


def count_differences(old: State, new: State) -> DataFrame:
    """Count the ``differences`` and ``cleared`` cells that ``compare_states`` reports, per key, ``kind`` and field.

    Hot keys are counted from their value frequencies, without generating row pairs.
    """
    hot_keys = _find_hot_keys(old, new)
    if hot_keys.isEmpty():
        return _aggregate_differences(_compare_by_row(old, new, (), None), new.keys)
    matched_keys = hot_keys.filter("is_shared")
    unmatched_keys = hot_keys.filter(~col("is_shared"))
    row_diffs = (
        _compare_by_row(old.without(hot_keys), new.without(hot_keys), (), None)
        .unionByName(_diff_unmatched_rows(new.only(unmatched_keys), "new", ()))
        .unionByName(_diff_unmatched_rows(old.only(unmatched_keys), "deleted", ()))
    )
    return _aggregate_differences(row_diffs, new.keys).unionByName(
        _count_differences_by_value(old.only(matched_keys), new.only(matched_keys))
    )


def explode_differences(
    pairs: DataFrame, keep: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Explode rows with a ``kind`` and ``old`` and ``new`` cell maps into the ``compare_states`` format.

    Codegen fuses the explode and the filter into one loop, so unchanged cells are never materialized as rows.
    """
    old = col("old")
    new = col("new")
    is_changed = col("kind") == "changed"
    carry_source = when(col("kind") == "deleted", old).otherwise(new)
    return (
        # A new or deleted row produces a single difference with a null field name and null values.
        pairs.select(
            "*", explode_outer(when(is_changed, old)).alias("field_name", "old_value")
        )
        .withColumn("new_value", new[col("field_name")])
        .filter(~is_changed | differ("old_value", "new_value"))
        .select(
            *keep, "kind", *_extract_carry_columns(carry_source, carry), *DIFFERENCE
        )
    )


def get_required_log_fields(entities: Sequence[Entity]) -> list[str]:
    """Return the ``carry`` fields that ``as_log_rows`` requires."""
    return list(
        dict.fromkeys(
            name for entity in entities for name in (*entity.labels, entity.display)
        )
    )


def as_log_rows(
    differences: DataFrame, entities: Sequence[Entity], changed_at: Column, *keep: str
) -> DataFrame:
    """Convert differences to the unified log schema, followed by the ``keep`` columns.

    New and deleted rows use the entity's marker as the field name and the row's display value as the value.
    If there is no ``entity`` column, all differences are assigned to the single entity given.
    """
    null_value = null_string()

    def by_entity(get_value: Callable[[Entity], Column | str]) -> Column:
        if "entity" not in differences.columns:
            return lit(get_value(entities[0]))
        return case_when(
            "entity",
            {entity.name: get_value(entity) for entity in entities},
            null_value,
        )

    def build_label_column(name: str) -> Column:
        value = col(name)
        return by_entity(
            lambda entity: value if name in entity.labels else null_value
        ).alias(name)

    is_new = col("kind") == "new"
    is_deleted = col("kind") == "deleted"
    display_value = by_entity(lambda entity: col(entity.display))
    field_name = (
        when(is_new, by_entity(lambda entity: entity.new_marker))
        .when(is_deleted, by_entity(lambda entity: entity.deleted_marker))
        .otherwise(col("field_name"))
    )
    return differences.select(
        by_entity(lambda entity: entity.name).alias("entity"),
        KEY,
        *map(build_label_column, log_labels(entities)),
        field_name.alias("field_name"),
        coalesce("old_value", when(is_deleted, display_value)).alias("old_value"),
        coalesce("new_value", when(is_new, display_value)).alias("new_value"),
        changed_at.alias("changed_at"),
        *keep,
    )


def detect_changes(
    old: State,
    new: State,
    entities: Sequence[Entity],
    changed_at: datetime,
    *,
    known_keys: DataFrame | None = None,
    unique: bool = False,
) -> DataFrame:
    """Return the change log rows between the old and new states of one or more entities.

    The output is usually much smaller than the input, so it is rebalanced to avoid writing small files.
    """
    differences = compare_states(
        old,
        new,
        carry=get_required_log_fields(entities),
        known_keys=known_keys,
        unique=unique,
    )
    return as_log_rows(differences, entities, timestamp_ntz_lit(changed_at)).hint(
        "rebalance"
    )


def _extract_carry_columns(cells: Column, carry: Sequence[str]) -> list[Column]:
    return [cells[name].alias(name) for name in carry]


def _find_hot_keys(old: State, new: State) -> DataFrame:
    """Return the hot keys, with an ``is_shared`` flag for those that match across both states."""
    keys = new.keys
    tagged_keys = old.rows.select(*keys, lit(True).alias("is_old")).union(
        new.rows.select(*keys, lit(False))
    )
    cross_product_size = count_if("is_old").cast("double") * count_if(~col("is_old"))
    pair_count = when(all_of(map(isnotnull, keys)), cross_product_size).otherwise(0)
    return skew.side_table(
        tagged_keys.groupBy(*keys)
        .agg(count("*").alias("row_count"), pair_count.alias("pairs"))
        .filter((col("pairs") > CROWDED_PAIRS) | (col("row_count") > skew.CROWDED_ROWS))
        .select(*keys, (col("pairs") > 0).alias("is_shared"))
    )


def _compare_by_row(
    old: State, new: State, carry: Sequence[str], known_keys: DataFrame | None
) -> DataFrame:
    """Diff rows with a full outer join. Known keys are joined first so all three inputs are co-partitioned."""
    old_rows = old.rows.withColumnRenamed("content", "old")
    new_rows = new.rows.withColumnRenamed("content", "new")
    if known_keys is None:
        pairs = old_rows.join(new_rows, list(new.keys), "full")
    else:
        new_rows = new_rows.join(
            known_keys.withColumn("is_known", lit(True)), list(new.keys), "left"
        )
        pairs = old_rows.join(new_rows, list(new.keys), "full").filter(
            isnotnull("old") | isnull("is_known")
        )
    if old.layout == new.layout:
        # Most rows are unchanged, so filter them out before parsing their cells.
        pairs = pairs.filter(differ("old", "new"))
    kind = (
        when(isnull("old"), "new").when(isnull("new"), "deleted").otherwise("changed")
    )
    parsed_pairs = pairs.select(
        *new.keys,
        kind.alias("kind"),
        old.cells("old").alias("old"),
        new.cells("new").alias("new"),
    )
    return explode_differences(parsed_pairs, new.keys, carry)


def _count_values(
    old: State, new: State, carry: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the old and new value counts for each key and field of the old state."""
    keys, cells = new.keys, col("cells")
    old_value_counts = materialize(
        old.rows.select(
            *keys, explode(old.cells("content")).alias("field_name", "old_value")
        )
        .groupBy(*keys, "field_name", "old_value")
        .agg(count("*").alias("old_rows"))
    )
    old_fields = skew.side_table(
        old_value_counts.groupBy(*keys).agg(collect_set("field_name").alias("fields"))
    )
    distinct_rows = new.rows.groupBy(*keys, "content").count()
    new_value_counts = materialize(
        skew.lookup(distinct_rows, old_fields, keys, "inner")
        .withColumn("cells", new.cells("content"))
        .withColumn("field_name", explode("fields"))
        .groupBy(
            *keys,
            *_extract_carry_columns(cells, carry),
            "field_name",
            cells[col("field_name")].alias("new_value"),
        )
        .agg(F.sum("count").alias("new_rows"))
    )
    return old_value_counts, new_value_counts


def _aggregate_differences(differences: DataFrame, keys: Sequence[str]) -> DataFrame:
    cleared_count = count_if(is_filled("old_value") & is_blank("new_value")).alias(
        "cleared"
    )
    return differences.groupBy(*keys, "kind", "field_name").agg(
        count("*").alias("differences"), cleared_count
    )


def _count_differences_by_value(old: State, new: State) -> DataFrame:
    """Count differences as the total number of old/new row pairs minus the pairs with equal values."""
    old_value_counts, new_value_counts = _count_values(old, new, ())
    cell_keys = [*new.keys, "field_name"]
    old_rows = col("old_rows")
    new_rows = col("new_rows")
    return (
        old_value_counts.select(
            *cell_keys,
            col("old_value").alias("value"),
            old_rows,
            lit(0).alias("new_rows"),
        )
        .union(new_value_counts.select(*cell_keys, "new_value", lit(0), new_rows))
        .groupBy(*cell_keys, "value")
        .agg(F.sum(old_rows).alias("old_rows"), F.sum(new_rows).alias("new_rows"))
        .groupBy(*cell_keys, lit("changed").alias("kind"))
        .agg(
            (F.sum(old_rows) * F.sum(new_rows) - F.sum(old_rows * new_rows)).alias(
                "differences"
            ),
            (
                sum_if(is_filled("value"), old_rows)
                * sum_if(is_blank("value"), new_rows)
            ).alias("cleared"),
        )
        .filter(col("differences") > 0)
    )


def _compare_by_value(old: State, new: State, carry: Sequence[str]) -> DataFrame:
    """Diff two states by joining their value counts per key and field, keeping the values that differ.

    Duplicates are aggregated before the join, and equal values are never expanded into row pairs.
    """
    keys, (old_value_counts, new_value_counts) = new.keys, _count_values(
        old, new, carry
    )
    pair_count = col("old_rows") * col("new_rows")
    changed_cells = (
        skew.salted_join(old_value_counts, new_value_counts, [*keys, "field_name"])
        .filter(differ("old_value", "new_value"))
        .select(
            *keys,
            lit("changed").alias("kind"),
            *carry,
            *DIFFERENCE,
            pair_count.alias("copies"),
        )
    )
    return skew.repeat_rows(changed_cells, "copies")


def _diff_unmatched_rows(state: State, kind: str, carry: Sequence[str]) -> DataFrame:
    """Build differences for rows already known to be unmatched, without a join."""
    return state.rows.withColumn("cells", state.cells("content")).select(
        *state.keys,
        lit(kind).alias("kind"),
        *_extract_carry_columns(col("cells"), carry),
        *(null_string().alias(column) for column in DIFFERENCE),
    )
