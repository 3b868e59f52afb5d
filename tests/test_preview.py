"""Tests that the dry-run preview matches the changes logged by the sync."""

from collections import Counter

from pyspark.sql.functions import col, when

from sheettrail.entities import ACCOUNTS, FUNCTIONS, SERVICES, TECH
from sheettrail.functions.changes import is_edit, kind
from sheettrail.jobs.loads import refresh_main
from sheettrail.jobs.preview import preview_sync
from sheettrail.jobs.setup import adopt_tables
from sheettrail.jobs.sync import get_runs_or_raise, read_logged_rows, sync_entities
from tests.support import to_multiset, make_archive_row, make_pull


def test_preview_matches_log_including_empty_table_and_reports_rejections(
    spark, store, tables_of
):
    archive_rows = [
        make_archive_row(1, {"uuid": "r"}, name) for name in ("tech", "functions")
    ]
    archive_rows += [
        make_archive_row(2, {"uuid": uuid, "function_name": "x"}, "functions")
        for uuid in "ab"
    ]
    adopt_tables(
        store,
        tables_of(
            main_history=archive_rows,
            tech_main=[{"uuid": "a"}, {"uuid": "a"}, {"uuid": "b"}],
        ),
    )
    pulls = {
        TECH: make_pull(
            spark, TECH, 3, ["uuid", "software_vendor"], ["ay", "ry", "ny"]
        ),
        FUNCTIONS: make_pull(
            spark, FUNCTIONS, 3, ["uuid", "function_name"], ["a", "ry", "ny"]
        ),
        ACCOUNTS: make_pull(spark, ACCOUNTS, 3, ["uuid"], "aa"),
        SERVICES: make_pull(spark, SERVICES, 3, ["colour"], "r"),
    }
    preview_rows = preview_sync(store, pulls).collect()
    log_df = read_logged_rows(
        spark,
        get_runs_or_raise(
            sync_entities(store, {entity: [pull] for entity, pull in pulls.items()})
        ),
    )

    logged_counts = to_multiset(
        log_df.select("entity", kind(), when(is_edit(), col("field_name")))
    )
    returning_counts = to_multiset(
        [("tech", "returning", None), ("functions", "returning", None)]
    )
    assert (
        +Counter({row[:3]: row.change_count for row in preview_rows})
        == logged_counts + returning_counts
    )
    rejection_reasons = {
        row.entity: row.refused_for for row in preview_rows if row.kind == "refused"
    }
    assert rejection_reasons == {"accounts": "primary key", "services": "header"}
    assert [row.entity for row in preview_rows if row.cleared_count] == ["functions"]


def test_preview_counts_skewed_key_changes_without_materializing_them(spark, store):
    def make_blank_uuid_pull(day_number, names):
        return make_pull(
            spark,
            FUNCTIONS,
            day_number,
            FUNCTIONS.columns,
            [["", "c", name] for name in names],
        )

    names = list(map(str, range(60_000)))
    refresh_main(store, FUNCTIONS, make_blank_uuid_pull(1, names))
    preview_df = preview_sync(store, {FUNCTIONS: make_blank_uuid_pull(2, [*names, ""])})
    assert to_multiset(preview_df) == to_multiset(
        [("functions", "changed", "function_name", 60_000**2, 1, 60_000, None)]
    )
