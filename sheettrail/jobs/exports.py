"""Exports for downstream systems: a change feed, per-entity tables and log delivery for streaming consumers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from sheettrail import schemas
from sheettrail.entities import Entity
from sheettrail.frames import create_metadata_df, write_with_metrics
from sheettrail.functions.columns import timestamp_ntz_lit
from sheettrail.functions.documents import UNLIMITED_STRING_OPTIONS
from sheettrail.operators.feed import MESSAGE_KEY, build_feed_lines
from sheettrail.operators.profiles import COLUMN_KEY, profile_cells, unpivot_table
from sheettrail.operators.skew import lookup, side_table
from sheettrail.session import run_concurrently
from sheettrail.sources.dumps import TIME_COLUMNS, dump_columns
from sheettrail.sources.files import FileSystem
from sheettrail.sources.ledger import ARCHIVE, LOG, MAIN
from sheettrail.sources.store import Store
from sheettrail.sources.tables import Tables

FEED = "change_feed"
FEED_SCHEMA = (
    "uuid string, changed_at timestamp_ntz, operation string, "
    "head struct<sequence_no int, fields array<string>, change_count bigint>, "
    "change struct<field_name string, old_value string, new_value string>, entity string, month date"
)
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_FAST_GZIP_OPTIONS = {"zlib.compress.level": "BEST_SPEED"}


def export_feed(store: Store, log_df: DataFrame, compression: str = "none") -> str:
    """Write the change feed as JSON Lines, partitioned by entity and month, and return the output path.

    The store's ``change_feed`` metadata entry points to the current export and is set only after the
    write completes. Re-exporting replaces it. Every line repeats its field names, so set
    ``compression`` to "gzip" for large feeds; ``read_feed`` reads either form.
    """
    output_dir = store.new_folder(FEED)
    # Within a file, each message header sorts before its change records.
    sort_columns = ["entity", "month", *MESSAGE_KEY, "change.field_name"]
    feed_df = (
        build_feed_lines(log_df)
        .hint("rebalance", "entity", "month")
        .sortWithinPartitions(sort_columns)
    )
    writer = feed_df.write.options(
        **_JSON_OPTIONS,
        **_FAST_GZIP_OPTIONS,
        ignoreNullFields=False,
        compression=compression,
    )
    writer.partitionBy("entity", "month").json(output_dir)
    with store.begin() as txn:
        previous_export = txn.note(FEED)
        txn.set_note(FEED, {"path": output_dir})
    if previous_export:
        store.discard([previous_export["path"]])
    return output_dir


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported change feed, failing on any line that does not match the schema."""
    return (
        spark.read.schema(FEED_SCHEMA)
        .options(**_JSON_OPTIONS, **UNLIMITED_STRING_OPTIONS, mode="FAILFAST")
        .json(path)
    )


def export_entity_tables(
    tables: Tables, output_dir: str, entities: Sequence[Entity] | None = None
) -> DataFrame:
    """Write each entity's main table, archive and log as separate Parquet tables and return their row counts.

    The layout mirrors a database with three tables per entity and can be read back with ``EntityTables``.
    """
    tables_by_name = tables.by_entity(entities)

    def export_table(name: str) -> tuple[str, int]:
        return (
            name,
            write_with_metrics(tables_by_name[name], f"{output_dir}/{name}.parquet")[
                "rows"
            ],
        )

    row_counts = run_concurrently(tables.spark, export_table, tables_by_name)
    return create_metadata_df(
        tables.spark, row_counts, "table_name string, row_count bigint"
    )


def describe_tables(tables: Tables) -> DataFrame:
    """Profile every string column in each entity's three tables, for reconciliation with an external system."""
    main_tables = tables.mains()
    unified_tables = {ARCHIVE: tables.archive, LOG: tables.log}
    cell_dfs = [
        unpivot_table(df, lit(entity.name), MAIN, df.columns, timestamp_ntz_lit(None))
        for entity, df in main_tables.items()
    ]
    columns = [
        (entity.name, MAIN, name)
        for entity, df in main_tables.items()
        for name in df.columns
    ]
    for role, time_column in TIME_COLUMNS.items():
        df = unified_tables[role]
        cell_dfs.append(
            unpivot_table(
                df,
                col("entity"),
                role,
                df.drop("entity", time_column).columns,
                col(time_column),
            )
        )
        columns += [
            (entity.name, role, name)
            for entity in main_tables
            for name in dump_columns(entity, role)
            if name != time_column
        ]
    expected_columns_df = create_metadata_df(
        tables.spark, columns, schemas.text_schema(COLUMN_KEY)
    )
    return profile_cells(reduce(DataFrame.union, cell_dfs), expected_columns_df)


def deliver_log(tables: Tables, output_dir: str) -> int:
    """Append the log rows of undelivered runs to ``output_dir`` and return the number of runs delivered.

    Streams cannot read a store's directories directly, as these also contain rows from unfinished and
    refused runs. Delivery is atomic and idempotent, so retrying, even after a crash, writes no duplicates.
    """
    spark = tables.spark
    run_keys = ["entity", "changed_at"]
    fs = FileSystem(spark, output_dir)
    fs.make_folder(output_dir)
    delivered_df = spark.read.schema(schemas.LOG).parquet(
        output_dir, recursiveFileLookup=True
    )
    pending_runs_df = side_table(
        tables.log.select(run_keys)
        .distinct()
        .join(delivered_df.select(run_keys).distinct(), run_keys, "left_anti")
    )
    if pending_runs_df.isEmpty():
        return 0
    run_count, min_changed_at = pending_runs_df.agg(
        count("*"), F.min("changed_at")
    ).first()
    pending_log_df = lookup(
        tables.log.filter(col("changed_at") >= timestamp_ntz_lit(min_changed_at)),
        pending_runs_df,
        run_keys,
        "left_semi",
    )
    # Stage the write in an underscore-prefixed directory, which Spark readers ignore.
    batch_id = uuid4().hex
    pending_log_df.write.parquet(f"{output_dir}/_{batch_id}")
    fs.move(f"{output_dir}/_{batch_id}", f"{output_dir}/{batch_id}")
    return run_count
