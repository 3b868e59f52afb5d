"""Read and write worksheet exports in a landing directory as CSV, JSON Lines or Parquet files."""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    left,
    lit,
    raise_error,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from sheettrail.functions.documents import document_cells, document_fields
from sheettrail.functions.text import clean_header
from sheettrail.sources.pulls import Pull

FORMATS = ("csv", "json", "parquet")
# Spark's default CSV column limit, which is more than any spreadsheet has.
MOST_COLUMNS = 20_480

# Spreadsheet CSV: quotes are escaped by doubling, backslashes are literal and surrounding whitespace is preserved.
CSV_DIALECT = {
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Captures the first record of a CSV file and the unquoted line break that terminates it.
_FIRST_RECORD = re.compile(r'((?:[^"\r\n]++|"[^"]*+")*+)(\r\n|\n|\r)')
_HEADER_CHARACTERS = 2**20


def write_export(pull: Pull, folder: str, file_format: str = "csv") -> None:
    """Write a pull to a new directory with its raw header as column names. Every CSV file includes the header."""
    header = [name or "" for name in pull.header]
    df = pull.rows.selectExpr(
        *(f"get(cells, {position})" for position in range(len(header)))
    ).toDF(*header)
    if file_format == "csv":
        df.write.options(**CSV_DIALECT, header=True, quoteAll=True, lineSep="\n").csv(
            folder
        )
    else:
        df.write.format(file_format).option("ignoreNullFields", False).save(folder)


def read_export(
    spark: SparkSession,
    folder: str,
    worksheet: str,
    pulled_at: datetime,
    file_format: str = "csv",
    *,
    line_separator: str | None = None,
    blank_texts: Sequence[str] = (),
) -> Pull:
    """Read the files of one export as a pull, with all cells as strings.

    Multiline CSV files are not splittable, so a large export should consist of many files. The line
    separator is detected from the header unless ``line_separator`` is given, and line breaks inside
    cells are preserved. Values in ``blank_texts``, such as ``#N/A``, are treated as blank.
    The pull ID is ``pulled_at`` in epoch microseconds, so the same export is never applied twice.
    """
    if file_format == "csv":
        header, rows = _read_csv(spark, folder, line_separator)
    elif file_format == "json":
        header, rows = _read_json(spark, folder)
    elif file_format == "parquet":
        df = spark.read.option("mergeSchema", True).parquet(folder)
        header, rows = df.columns, _as_cells(df)
    else:
        raise ValueError(f"Unknown export format {file_format!r}; use one of {FORMATS}")
    if blank_texts:
        rows = rows.withColumn(
            "cells",
            transform("cells", lambda cell: when(~cell.isin(*blank_texts), cell)),
        )
    pull_id = (pulled_at - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    return Pull(pull_id, worksheet, pulled_at, tuple(header), rows)


def read_csv_header(spark: SparkSession, path: str) -> tuple[list[str], str]:
    """Return the CSV header fields (an empty list for empty files) and the detected line separator."""
    lines_df = spark.read.text(path, lineSep="\n").select(
        left("value", lit(_HEADER_CHARACTERS))
    )
    limit = 64
    while True:
        first_lines = lines_df.take(limit)
        if match := _FIRST_RECORD.match(
            "".join(f"{line}\n" for (line,) in first_lines)
        ):
            return next(csv.reader([match[1]]), []), match[2]
        if len(first_lines) < limit or limit > MOST_COLUMNS:
            return [], "\n"
        limit *= 8


def _read_csv(
    spark: SparkSession, folder: str, line_separator: str | None
) -> tuple[list, DataFrame]:
    # Set lineSep explicitly: Spark would normalize an auto-detected separator to a line feed inside cells too.
    options = {
        **CSV_DIALECT,
        "multiLine": True,
        "lineSep": line_separator or read_csv_header(spark, folder)[1],
    }
    header_row = spark.read.options(**options).csv(folder).head()
    if header_row is None:
        raise ValueError(f"No header line in {folder}")
    header = list(header_row)
    # Using the raw header as the schema makes Spark reject files with a different header.
    # Empty or duplicate column names can't form a valid schema, so those files are read by position.
    names = [clean_header(name) for name in header]
    by_position = "" in names or len(set(names)) < len(names)
    fields = map(str, range(len(header))) if by_position else header
    schema = StructType([StructField(field, StringType()) for field in fields])
    df = (
        spark.read.schema(schema)
        .options(**options, header=True, enforceSchema=by_position)
        .csv(folder)
    )
    return header, _as_cells(df)


def _read_json(spark: SparkSession, folder: str) -> tuple[list, DataFrame]:
    lines_df = spark.read.text(folder).filter(trim("value") != "")
    fields = coalesce(
        document_fields("value"), raise_error("A line is not a JSON object")
    )
    field_names_df = lines_df.select(explode(fields).alias("name")).distinct()
    header = sorted(row.name for row in field_names_df.take(MOST_COLUMNS + 1))
    if len(header) > MOST_COLUMNS:
        raise ValueError(f"The lines in {folder} name more than {MOST_COLUMNS} columns")
    field_map = col("members")
    cells = array([field_map[name] for name in header]).cast("array<string>")
    return header, lines_df.select(document_cells("value").alias("members")).select(
        cells.alias("cells")
    )


def _as_cells(df: DataFrame) -> DataFrame:
    positional_names = [f"_{position}" for position in range(len(df.columns))]
    string_df = df.toDF(*positional_names).selectExpr(
        *(f"CAST({name} AS STRING)" for name in positional_names)
    )
    return string_df.select(array("*").alias("cells"))
