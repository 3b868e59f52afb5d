"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import io
import json
import os
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from sheettrail import schemas
from sheettrail.entities import ENTITIES, Entity
from sheettrail.frames import create_metadata_df
from sheettrail.sources.ledger import Ledger
from sheettrail.sources.pulls import Pull
from sheettrail.sources.store import Store

TIMESTAMP_TYPE = pa.timestamp("us")
STRING_LIST_TYPE = pa.list_(pa.string())
ARROW_SCHEMAS = {
    "sheet_pulls": pa.schema(
        {
            "pull_id": pa.int64(),
            "worksheet": pa.string(),
            "pulled_at": TIMESTAMP_TYPE,
            "header": STRING_LIST_TYPE,
        }
    ),
    "sheet_rows": pa.schema(
        {"pull_id": pa.int64(), "row_no": pa.int64(), "cells": STRING_LIST_TYPE}
    ),
    "main_history": pa.schema(
        {
            "entity": pa.string(),
            "snapshot_at": TIMESTAMP_TYPE,
            "uuid": pa.string(),
            "data": pa.string(),
        }
    ),
    "change_log": pa.schema(
        {
            c: TIMESTAMP_TYPE if c == "changed_at" else pa.string()
            for c in schemas.LOG_COLUMNS
        }
    ),
    **{
        f"{entity.name}_main": pa.schema(dict.fromkeys(entity.columns, pa.string()))
        for entity in ENTITIES
    },
}


def sample_folder(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if not os.environ.get("TEST_DATA_DIR"):
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def day(day_number: float) -> datetime:
    """Return the timestamp for a day of June 2025; out-of-range values roll over into other months."""
    return datetime(2025, 5, 31) + timedelta(days=day_number)


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return create_metadata_df(spark, list(rows), schema)


def make_table_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame for a standard table from dictionaries; omitted columns are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), ARROW_SCHEMAS[table_name]),
        _spark_schema(table_name),
    )


def write_table(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), ARROW_SCHEMAS[table_name]), path)


def write_table_folder(folder: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write all standard tables to ``folder`` and return its path; omitted tables are written empty."""
    for table_name in ARROW_SCHEMAS:
        write_table(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, ())
        )
    return str(folder)


def edit(
    uuid: str | None,
    field: str,
    old: str | None,
    new: str | None,
    at: float,
    entity: str = "tech",
    **labels: str,
) -> dict:
    """Build a change log row."""
    values = {"field_name": field, "old_value": old, "new_value": new}
    return {"entity": entity, "uuid": uuid, **values, "changed_at": day(at), **labels}


def make_archive_row(
    at: float, cells: Mapping[str, str | None], entity: str = "tech"
) -> dict:
    """Build an archive row."""
    return {
        "entity": entity,
        "snapshot_at": day(at),
        "uuid": cells.get("uuid"),
        "data": json.dumps(cells),
    }


def make_pull(
    spark: SparkSession,
    entity: Entity,
    at: float,
    header: Sequence[str | None],
    rows: Iterable,
) -> Pull:
    """Build a pull with an ID derived from ``at``. Each row is a list of cells or a string with one cell per character."""
    source_df = make_df(
        spark,
        "cells array<string>",
        [(None if row is None else list(row),) for row in rows],
    )
    return Pull(int(at * 100), entity.name, day(at), tuple(header), source_df)


def read_stored_rows(store: Store, entity: Entity, role: str, *columns: str) -> Counter:
    """Reopen the store and return the committed rows of one of the entity's tables as a multiset."""
    return to_multiset(
        Ledger(Store(store.spark, store.root).begin(), entity).read(role), *columns
    )


def to_multiset(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Convert rows to a multiset of plain tuples, rounding doubles to ten significant digits."""
    if isinstance(rows, DataFrame):
        rows = (rows.select(*columns) if columns else rows).collect()
    return Counter(tuple(map(_plain, row)) for row in rows)


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``folder``."""
    connection = duckdb.connect()
    for table_name in ARROW_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS SELECT * FROM read_parquet('{folder}/{table_name}.parquet')"
        )
    return connection


def read_reference_sql(plan: Callable) -> str | None:
    """Return the plan's reference DuckDB query from its sibling ``_sql`` module, if there is one."""
    module = f"{plan.__module__}_sql"
    return find_spec(module) and getattr(
        import_module(module), plan.__name__.upper(), None
    )


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> int:
    """Assert that the columns and rows match a DuckDB query's result, and return the row count."""
    with connect_duckdb(folder) as connection:
        cursor = connection.execute(sql)
        columns = [column[0] for column in cursor.description]
        expected = cursor.fetchall()
    assert result_df.columns == columns
    actual_counts = to_multiset(result_df)
    expected_counts = to_multiset(expected)
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert (
        not extra and not missing
    ), f"{extra.total()} extra rows, such as {list(extra)[:2]}; {missing.total()} missing, such as {list(missing)[:2]}"
    return len(expected)


def _plain(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, str) and value.startswith('{"uuid"'):
        return tuple(sorted(json.loads(value).items()))
    return tuple(map(_plain, value)) if isinstance(value, (list, tuple)) else value


def _spark_schema(table_name: str) -> str:
    fixed_schemas = {
        "sheet_pulls": schemas.PULLS,
        "sheet_rows": schemas.PULL_ROWS,
        "main_history": schemas.ARCHIVE,
        "change_log": schemas.LOG,
    }
    return fixed_schemas.get(table_name) or schemas.text_schema(
        ARROW_SCHEMAS[table_name].names
    )
