"""Keys, predicates and date expressions for the change log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, isnotnull, lit, startswith, trunc, when

from sheettrail.entities import KEY
from sheettrail.functions.columns import ColumnOrName
from sheettrail.functions.text import is_filled

ROW_KEY = ("entity", KEY)
CELL_KEY = (*ROW_KEY, "field_name")

# The same keys, reordered for aggregations, windows and joins. Spark sorts on a prefix of the first
# column and only compares full rows on a tie, so the highest-cardinality column goes first.
ROW_JOIN_KEYS = (KEY, "entity")
CELL_JOIN_KEYS = (*ROW_JOIN_KEYS, "field_name")


def is_new(field_name: ColumnOrName = "field_name") -> Column:
    """Return whether a log row records an insert."""
    return startswith(field_name, lit("NEW_"))


def is_deletion(field_name: ColumnOrName = "field_name") -> Column:
    """Return whether a log row records a delete."""
    return startswith(field_name, lit("DELETED_"))


def is_edit() -> Column:
    """Return whether a log row records a cell update."""
    return ~(is_new() | is_deletion())


def kind(field_name: ColumnOrName = "field_name") -> Column:
    """Return the change type: ``new``, ``deleted`` or ``changed``."""
    return (
        when(is_new(field_name), "new")
        .when(is_deletion(field_name), "deleted")
        .otherwise("changed")
    )


def has_uuid() -> Column:
    """Return whether the uuid is non-null. A blank uuid still matches as a join key."""
    return isnotnull(KEY)


def has_non_blank_uuid() -> Column:
    """Return whether the uuid is neither null nor blank. A blank uuid merges the histories of unrelated rows."""
    return is_filled(KEY)


def day() -> Column:
    """Return the date of a log row."""
    return col("changed_at").cast("date")


def month() -> Column:
    """Return the first day of a log row's month."""
    return trunc(day(), "month")
