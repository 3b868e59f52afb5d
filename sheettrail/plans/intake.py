"""Validate pulls and load them without running the full sync."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sheettrail.entities import ACCOUNTS, ENTITIES, PROSPECTS, SERVICES, Entity
from sheettrail.frames import create_empty_df
from sheettrail.jobs import loads
from sheettrail.jobs.preview import preview_sync
from sheettrail.jobs.setup import adopt_tables, copy_tables, create_tables
from sheettrail.operators import intake
from sheettrail.plans import DEFAULT_NOW
from sheettrail.sources.landing import read_export
from sheettrail.sources.ledger import MAIN, Ledger
from sheettrail.sources.store import Store
from sheettrail.sources.tables import open_tables


def normalize_headers(spark: SparkSession, location: str) -> DataFrame:
    """Normalize each pull's headers into column names and flag name collisions."""
    return intake.normalize_headers(open_tables(spark, location).pull_headers)


def validate_pulls(spark: SparkSession, location: str) -> DataFrame:
    """Validate each pull against its table's schema and primary key, reporting the reasons for any failure."""
    tables = open_tables(spark, location)
    return intake.validate_pulls(tables.pull_headers, tables.pull_rows)


def primary_key_violations(spark: SparkSession, location: str) -> DataFrame:
    """Quarantine and return the worksheet rows that would violate a primary key."""
    tables = open_tables(spark, location)
    return loads.quarantine_key_violations(
        Store.scratch(spark), tables.pull_headers, tables.pull_rows
    ).drop("cells")


def mass_deletion_check(
    spark: SparkSession, location: str, max_lost_share: float = 0.25
) -> DataFrame:
    """Flag pulls that would delete a large share of a table, such as a partially pasted worksheet."""
    tables = open_tables(spark, location)
    return intake.check_mass_deletion(
        tables.pull_headers, tables.pull_rows, tables.mains(), max_lost_share
    )


def profile_pull_columns(spark: SparkSession, location: str) -> DataFrame:
    """Profile each worksheet column: blanks, formula errors, untrimmed values, distinct count and max length."""
    tables = open_tables(spark, location)
    return intake.profile_columns(tables.pull_headers, tables.pull_rows)


def preview_next_sync(spark: SparkSession, location: str) -> DataFrame:
    """Dry-run the sync of each worksheet's next pull, reporting changes by kind and field and any rejected pulls."""
    tables = open_tables(spark, location)
    next_pulls = {
        entity: pulls[0] for entity in ENTITIES if (pulls := tables.pulls(entity))
    }
    return preview_sync(adopt_tables(Store.scratch(spark), tables), next_pulls)


def refresh_main_table(
    spark: SparkSession, location: str, entity: Entity = PROSPECTS
) -> DataFrame:
    """Overwrite a main table with the latest pull, unless the pull is rejected, and return the table."""
    tables = open_tables(spark, location)
    store = copy_tables(Store.scratch(spark), tables, [entity], [MAIN])
    for pull in tables.pulls(entity)[-1:]:
        loads.refresh_main(store, entity, pull)
    return Ledger(store.begin(), entity).read(MAIN)


def load_main_from_export(
    spark: SparkSession, export: str, entity: Entity, file_format: str = "csv"
) -> DataFrame:
    """Load worksheet export files into a new main table and return it. It stays empty if the export is rejected."""
    store = create_tables(Store.scratch(spark), [entity])
    pull = read_export(spark, export, entity.name, DEFAULT_NOW, file_format)
    loads.refresh_main(store, entity, pull)
    return Ledger(store.begin(), entity).read(MAIN)


def load_added_columns(
    spark: SparkSession, location: str, entity: Entity = SERVICES
) -> DataFrame:
    """Load all pulls in time order with schema evolution, and return the cells of the added columns."""
    tables = open_tables(spark, location)
    store = copy_tables(Store.scratch(spark), tables, [entity], [MAIN])
    for pull in tables.pulls(entity):
        loads.refresh_main(store, entity, pull, add_columns=True)
    headers = tables.pull_headers.filter(col("worksheet") == entity.name)
    return intake.extract_added_column_cells(
        headers, tables.pull_rows, tables.main(entity).columns
    )


def merge_pull_into_main(
    spark: SparkSession, location: str, entity: Entity = ACCOUNTS
) -> DataFrame:
    """Merge the earliest pull into a main table and return the merge action for each key."""
    tables = open_tables(spark, location)
    store = copy_tables(Store.scratch(spark), tables, [entity], [MAIN])
    pulls = tables.pulls(entity)
    actions = loads.merge_into_main(store, entity, pulls[0]) if pulls else None
    schema = f"{entity.primary_key} string, action string, changed_fields int, {entity.display} string"
    return create_empty_df(spark, schema) if actions is None else actions
