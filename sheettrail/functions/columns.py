"""General-purpose column expression helpers."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, lit, struct, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Backtick-quote a column name so that Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def null_string() -> Column:
    """Return a null literal of type string."""
    return F.expr("CAST(NULL AS STRING)")


def timestamp_ntz_lit(value: datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``F.lit`` would interpret the value in the system time zone."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact seconds between two ``timestamp_ntz`` values, ignoring daylight saving time."""
    return (as_column(end) - as_column(start)).cast("decimal(20, 6)")


def named_struct(**fields: ColumnOrName) -> Column:
    """Build a struct with the given fields."""
    return struct(*(as_column(value).alias(name) for name, value in fields.items()))


def differ(one: ColumnOrName, other: ColumnOrName) -> Column:
    """Return whether two values differ, using null-safe comparison."""
    return ~equal_null(one, other)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows in a group that match ``condition``; 0 if none match."""
    return F.sum(when(condition, as_column(value)).otherwise(0))


def case_when(
    column: ColumnOrName, cases: Mapping[str, Column | str], default: Column
) -> Column:
    """Build a CASE expression that maps values of ``column`` to the columns or string literals in ``cases``."""
    column = as_column(column)
    expr = when(lit(False), None)
    for value, result in cases.items():
        expr = expr.when(column == value, result)
    return expr.otherwise(default)
