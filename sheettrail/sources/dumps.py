"""CSV database dumps: one ``<name>.csv`` file or directory for each entity's main table, archive and log.

Dumps are UTF-8 with a header. Quotes are escaped by doubling and backslashes are literal. Null is an unquoted
empty field, and empty strings are quoted. Timestamps have no time zone and up to microsecond precision.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, raise_error, when
from pyspark.sql.types import StructType

from sheettrail import schemas
from sheettrail.entities import KEY, Entity
from sheettrail.functions.documents import document_fields
from sheettrail.session import run_concurrently
from sheettrail.sources.files import FileSystem
from sheettrail.sources.landing import CSV_DIALECT, read_csv_header
from sheettrail.sources.ledger import ARCHIVE, EXPIRED_KEYS, LOG, MAIN
from sheettrail.sources.store import Table
from sheettrail.sources.tables import Tables, entity_table_name

TIME_COLUMNS = {ARCHIVE: "snapshot_at", LOG: "changed_at"}

_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def dump_columns(entity: Entity, role: str) -> tuple[str, ...]:
    """Return the expected columns of an entity's main, archive or log dump."""
    return {
        MAIN: entity.columns,
        ARCHIVE: ("snapshot_at", KEY, "data"),
        LOG: schemas.log_columns(entity),
    }[role]


def write_dumps(tables: Tables, folder: str) -> None:
    """Dump all tables to a new directory. Large tables are split into multiple files, each with a header."""
    dfs = tables.by_entity()
    options = {
        **CSV_DIALECT,
        "header": True,
        "lineSep": "\n",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }
    run_concurrently(
        tables.spark,
        lambda name: dfs[name].write.options(**options).csv(f"{folder}/{name}.csv"),
        dfs,
    )


class DumpTables(Tables):
    """Tables backed by a directory of CSV dumps, with columns matched by header name.

    The constructor raises a ``ValueError`` listing every dump that is missing or has mismatched columns.
    A malformed record, timestamp or JSON document fails the job that reads it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        dump_keys = [
            (entity, role) for entity in self.entities for role in (MAIN, ARCHIVE, LOG)
        ]
        self._dumps = dict(
            zip(
                dump_keys,
                run_concurrently(spark, lambda key: self._open(*key), dump_keys),
            )
        )
        if errors := [
            result for result in self._dumps.values() if isinstance(result, str)
        ]:
            raise ValueError(
                f"The dumps in {folder} can't be read: {'; '.join(errors)}"
            )

    def main(self, entity: Entity) -> DataFrame:
        return self._dumps[entity, MAIN]

    def source(self, entity: Entity, role: str) -> Table:
        if role != EXPIRED_KEYS:
            raise ValueError("Dumps can't be read in place; import them into the store")
        return super().source(entity, role)

    def _unified(self, role: str, schema: str) -> DataFrame:
        dfs = (
            self._dumps[entity, role].withColumn("entity", lit(entity.name))
            for entity in self.entities
        )
        unified_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )
        return unified_df.select(StructType.fromDDL(schema).names)

    def _open(self, entity: Entity, role: str) -> DataFrame | str:
        """Return a dump as a DataFrame, or an error message if it is missing or has mismatched columns."""
        name = f"{entity_table_name(entity, role)}.csv"
        columns = dump_columns(entity, role)
        path = f"{self.folder}/{name}"
        if not FileSystem(self.spark, path).exists(path):
            return f"{name} is missing"
        header, line_separator = read_csv_header(self.spark, path)
        if sorted(header) != sorted(columns):
            return f"{name} has the columns {header} instead of {list(columns)}"
        df = _read_csv_strict(self.spark, path, header, line_separator).select(*columns)
        if time_col := TIME_COLUMNS.get(role):
            parsed = when(
                col(time_col).rlike(_TIMESTAMP_PATTERN),
                col(time_col).try_cast("timestamp_ntz"),
            )
            df = df.withColumn(
                time_col,
                _require_not_null(parsed, f"{name} has a {time_col} that is no time"),
            )
        if role == ARCHIVE:
            document = when(isnotnull(document_fields()), col("data"))
            df = df.withColumn(
                "data",
                _require_not_null(document, f"{name} has data that is no JSON object"),
            )
        return df


def _read_csv_strict(
    spark: SparkSession, path: str, header: Sequence[str], line_separator: str
) -> DataFrame:
    # Spark reads an unquoted empty field as ``nullValue``, then converts that value to null. Use a random
    # sentinel, because the default (an empty string) would turn quoted empty fields into nulls too.
    lossless = {"nullValue": uuid4().hex, "multiLine": True, "lineSep": line_separator}
    strict = {
        "header": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "unescapedQuoteHandling": "RAISE_ERROR",
    }
    return (
        spark.read.schema(schemas.text_schema(header))
        .options(**CSV_DIALECT, **lossless, **strict)
        .csv(path)
    )


def _require_not_null(value: Column, error_message: str) -> Column:
    return coalesce(value, raise_error(error_message))
