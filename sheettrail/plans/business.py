"""Cross-worksheet reports on accounts, centers, prospects and software."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sheettrail.entities import ACCOUNTS, CENTERS, PROSPECTS, SERVICES
from sheettrail.operators import business, cells, identity, linkage, similarity
from sheettrail.operators.snapshots import filter_by_entity
from sheettrail.sources.tables import open_tables


def account_activity(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate changes across all entities by account and month."""
    tables = open_tables(spark, location)
    return business.account_activity(tables.log, tables.main(CENTERS))


def orphan_references(spark: SparkSession, location: str) -> DataFrame:
    """Find references to missing accounts and centers, which occur because worksheets are reloaded independently."""
    return business.find_orphan_references(open_tables(spark, location).mains())


def copied_field_mismatches(spark: SparkSession, location: str) -> DataFrame:
    """Find service rows whose denormalized center fields are out of sync with the centers table."""
    tables = open_tables(spark, location)
    return business.find_copied_field_mismatches(
        tables.main(SERVICES), tables.main(CENTERS)
    )


def changes_with_account_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Enrich logged changes with the account's industry and country as of the time of the change."""
    tables = open_tables(spark, location)
    return business.enrich_changes_with_account(
        tables.log, tables.timeline(ACCOUNTS), tables.main(ACCOUNTS)
    )


def center_status_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Summarize center status transitions and the time spent in the preceding status."""
    transitions_df = cells.compute_value_transitions(
        open_tables(spark, location).log, CENTERS, "center_status"
    )
    column_renames = {
        "from_value": "from_status",
        "to_value": "to_status",
        "key_count": "center_count",
    }
    return transitions_df.withColumnsRenamed(column_renames)


def headcount_changes(spark: SparkSession, location: str) -> DataFrame:
    """Compute the net change in center headcount per account and quarter."""
    return business.headcount_changes(open_tables(spark, location).log)


def prospect_job_moves(spark: SparkSession, location: str) -> DataFrame:
    """Find prospects who moved to another company, excluding company renames."""
    return business.find_prospect_job_moves(open_tables(spark, location).log)


def software_adoption_trend(spark: SparkSession, location: str) -> DataFrame:
    """Count installations added, removed and switched per product and month, with a running net total."""
    return business.compute_software_adoption(open_tables(spark, location).log)


def near_duplicate_accounts(
    spark: SparkSession, location: str, max_edits: int = 2, min_length: int = 8
) -> DataFrame:
    """Find duplicate accounts by exact or fuzzy match on legal name."""
    return similarity.near_duplicate_accounts(
        open_tables(spark, location).main(ACCOUNTS), max_edits, min_length
    )


def resolve_account_renames(spark: SparkSession, location: str) -> DataFrame:
    """Resolve each former account name to the latest name in its rename chain."""
    tables = open_tables(spark, location)
    return identity.resolve_renames(tables.log, tables.main(ACCOUNTS))


def center_identity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group the codes that identify the same center, even though both codes and uuids change over time."""
    tables = open_tables(spark, location)
    return identity.group_center_identities(tables.log, tables.main(CENTERS))


def match_reentered_prospects(spark: SparkSession, location: str) -> DataFrame:
    """Link deleted prospects to records created later for the same person."""
    tables = open_tables(spark, location)
    archive_df = filter_by_entity(tables.archive, PROSPECTS)
    log_df = filter_by_entity(tables.log, PROSPECTS)
    return linkage.find_reentered_prospects(archive_df, log_df, tables.main(PROSPECTS))
