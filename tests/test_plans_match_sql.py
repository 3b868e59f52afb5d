"""Tests that every plan expressible in SQL returns the same rows as its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sheettrail.plans.catalog import PLANS
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    sample_folder,
    read_reference_sql,
    write_table_folder,
)

# These plans are tested against error bounds or accuracy thresholds in other modules.
PLANS_WITHOUT_SQL = {
    "approx_change_gap_quantiles",
    "approx_changed_keys",
    "approx_changed_keys_in_period",
    "approx_frequent_values",
    "approx_snapshot_overlap",
    "audit_sample",
    "match_reentered_prospects",
    "predict_row_changes",
    "score_suspicious_changes",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def checks(request, spark, tmp_path_factory):
    """Submit the selected plan checks for one dataset. The jobs are small, so they run concurrently."""
    if request.param == "sample":
        data_dir = sample_folder("sf0.01")
    else:
        tables = generate_edge_case_tables(seed=1) if request.param == "awkward" else {}
        data_dir = write_table_folder(tmp_path_factory.mktemp(request.param), tables)

    def check_plan(name):
        result_df = PLANS[name](spark, data_dir)
        if name in PLANS_WITHOUT_SQL:
            return len(result_df.collect())
        return assert_matches_sql(result_df, read_reference_sql(PLANS[name]), data_dir)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_plan"
    ]
    plan_names = [
        params["name"]
        for params in selected_params
        if params["checks"] == request.param
    ]
    with ThreadPoolExecutor(6) as pool:
        yield request.param, {
            name: pool.submit(check_plan, name) for name in plan_names
        }


@pytest.mark.parametrize("name", PLANS)
def test_plan(checks, name):
    dataset, futures = checks
    row_count = futures[name].result()
    if dataset == "sample":
        assert row_count > 0, "a comparison without rows proves little"
