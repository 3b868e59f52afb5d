"""Header cleaning, blank cell handling and text normalization for comparisons."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    get,
    isnotnull,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    translate,
    trim,
)

from sheettrail.functions.columns import ColumnOrName, as_column

# Sentinel stored for a blank worksheet cell. Null is reserved for columns missing from the worksheet.
BLANK = "nan"
# Missing-value placeholders entered by editors or produced by broken formulas.
PLACEHOLDERS = (
    "",
    BLANK,
    "-",
    "N/A",
    "n/a",
    "NA",
    "#N/A",
    "#REF!",
    "None",
    "none",
    "Unknown",
    "unknown",
)

# Java regex for the characters that ``str.strip`` removes.
_WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]+"


def clean_header(header: str | None) -> str:
    """Normalize a header to a column name, e.g. `` Service ER&D`` to ``service_erd``."""
    return re.sub(r"\W", "", re.sub(r"[ \n]", "_", (header or "").strip().lower()))


def cleaned_header(header: Column) -> Column:
    """Normalize a column of headers using the same rules as ``clean_header``."""
    trimmed = regexp_replace(
        coalesce(header, lit("")), rf"\A{_WHITE_SPACE}|{_WHITE_SPACE}\z", ""
    )
    return regexp_replace(translate(lower(trimmed), " \n", "__"), r"[^\p{L}\p{N}_]", "")


def cell_at(index: ColumnOrName) -> Column:
    """Return the cell at a zero-based index, or ``BLANK`` if it is null, empty or past the end of the row."""
    return coalesce(nullif(get("cells", index), lit("")), lit(BLANK))


def has_data(width: ColumnOrName | int) -> Column:
    """Return whether any of a worksheet row's first ``width`` cells is non-empty."""
    return coalesce(array_max(F.slice("cells", 1, width)) > "", lit(False))


def is_filled(value: ColumnOrName) -> Column:
    """Return whether a stored value is neither null nor blank. Supports Parquet predicate pushdown."""
    return isnotnull(value) & (as_column(value) != BLANK)


def is_blank(value: ColumnOrName) -> Column:
    """Return whether a stored value is null or blank."""
    return ~is_filled(value)


def is_placeholder(value: ColumnOrName) -> Column:
    """Return whether the trimmed string is a missing-value placeholder."""
    return trim(value).isin(*PLACEHOLDERS)


def without_case_and_spaces(value: ColumnOrName) -> Column:
    """Lowercase the string and remove ASCII spaces."""
    return replace(lower(value), lit(" "))


def normalize_alphanumeric(value: ColumnOrName) -> Column:
    """Lowercase the string and keep only Unicode letters and numbers."""
    return regexp_replace(lower(value), r"[^\p{L}\p{N}]", "")
