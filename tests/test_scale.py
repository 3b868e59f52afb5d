"""Scalability tests: column pruning, predicate pushdown, no Cartesian products, and correctness under key skew."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sheettrail.operators import diff, skew
from sheettrail.plans.catalog import PLANS
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    get_final_plan,
    sample_folder,
    read_reference_sql,
    write_table_folder,
)

# Plans that handle hot keys separately, or broadcast a table after checking its size.
SIZE_DEPENDENT_PLANS = [
    "sync_tech",
    "detect_pending_changes",
    "diff_snapshots",
    "diff_by_business_key",
    "validate_pulls",
    "primary_key_violations",
    "phantom_changes",
    "preview_next_sync",
    "cell_timeline",
    "reverted_changes",
    "log_chain_breaks",
    "cell_validity",
    "row_versions",
    "recover_lost_changes",
    "snapshot_churn",
    "top_changed_keys",
    "new_rows_since_last_snapshot",
    "unlogged_added_fields",
    "restore_deleted_rows",
    "state_from_compact_archive",
    "account_activity",
    "changes_with_account_as_of",
    "stream_deletion_alerts",
]


def test_results_match_sql_with_hot_keys_and_broadcast_disabled(
    spark, settings, monkeypatch, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 1)
    monkeypatch.setattr(skew, "CROWDED_ROWS", 5)
    monkeypatch.setattr(diff, "CROWDED_PAIRS", 1)
    data_dir = write_table_folder(tmp_path, generate_edge_case_tables(seed=3))

    def check_plan(name):
        assert_matches_sql(
            PLANS[name](spark, data_dir), read_reference_sql(PLANS[name]), data_dir
        )

    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(check_plan, name) for name in SIZE_DEPENDENT_PLANS}
    assert {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    } == {}


@pytest.fixture
def plan_of(spark, settings):
    settings(
        {
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    return lambda name: get_final_plan(PLANS[name](spark, sample_folder("sf0.001")))


@pytest.mark.parametrize(
    "name, pushed",
    [
        ("state_as_of", "EqualTo(snapshot_at,"),
        ("diff_snapshots", "EqualTo(snapshot_at,"),
        ("net_changes", "GreaterThanOrEqual(changed_at,"),
        ("changes_with_account_as_of", "GreaterThan(changed_at,"),
        ("headcount_changes", "EqualTo(field_name,center_employees)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert pushed in plan_of(name)


@pytest.mark.parametrize(
    "name",
    [
        "snapshot_catalog",
        "key_presence_spells",
        "join_key_quality",
        "new_rows_since_last_snapshot",
    ],
)
def test_key_only_queries_prune_data_column(plan_of, name):
    assert "data:string" not in plan_of(name)


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("state_as_of", 0),
        ("cell_validity", 1),
        ("cell_timeline", 1),
        ("log_chain_breaks", 1),
        ("diff_snapshots", 2),
    ],
)
def test_each_input_is_shuffled_at_most_once(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange hashpartitioning") == shuffles


@pytest.mark.parametrize(
    "name",
    [
        "changes_with_account_as_of",
        "near_duplicate_accounts",
        "change_summary",
        "audit_sample",
    ],
)
def test_plan_avoids_cross_joins_single_partitions_and_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert not [
        operator
        for operator in (
            "CartesianProduct",
            "NestedLoopJoin",
            "SinglePartition",
            "Python",
        )
        if operator in plan
    ]
