"""Approximate aggregations and model-based scores. The tests check their error bounds."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from sheettrail.jobs.setup import adopt_tables
from sheettrail.jobs.sketches import key_sketches
from sheettrail.operators import anomalies, estimates, prediction
from sheettrail.sources.ledger import LOG
from sheettrail.sources.store import Store
from sheettrail.sources.tables import StoreTables, open_tables


def approx_changed_keys(spark: SparkSession, location: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of changed keys from stored monthly sketches."""
    sketches = estimates.monthly_key_sketches(open_tables(spark, location).log)
    return estimates.estimate_changed_keys_by_month(
        _materialize_sketches(sketches, "monthly_key_sketches")
    )


def approx_changed_keys_in_period(
    spark: SparkSession,
    location: str,
    first_month: date = date(2025, 1, 1),
    last_month: date = date(2025, 3, 1),
) -> DataFrame:
    """Estimate the distinct count of changed keys per entity over a range of months by merging their sketches.

    Uses stored sketches where available. Log rows not covered by a sketch are read only for the requested months.
    """
    tables = open_tables(spark, location)
    if not isinstance(tables, StoreTables):
        tables = StoreTables(adopt_tables(Store.scratch(spark), tables, roles=[LOG]))
    sketches = key_sketches(tables.ledgers(), first_month, last_month)
    return estimates.estimate_changed_keys_between(sketches, first_month, last_month)


def approx_change_gap_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate per-field quantiles of the time between consecutive changes to a cell."""
    return estimates.estimate_change_gap_quantiles(open_tables(spark, location).log)


def approx_frequent_values(
    spark: SparkSession, location: str, min_share: float = 0.045
) -> DataFrame:
    """Estimate the values most frequently written to each field, to detect placeholders and accidental fill-downs.

    With the default ``min_share``, values with a share of at least 5% are always returned and those under 4% never are.
    """
    return estimates.estimate_frequent_values(
        open_tables(spark, location).log, min_share
    )


def approx_snapshot_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Estimate the pairwise similarity of each entity's snapshots from one stored sketch per snapshot."""
    sketches = estimates.snapshot_sketches(open_tables(spark, location).archive)
    return estimates.estimate_snapshot_overlap(
        _materialize_sketches(sketches, "snapshot_sketches")
    )


def predict_row_changes(
    spark: SparkSession,
    location: str,
    cutoff: datetime = datetime(2025, 3, 1),
    horizon: timedelta = timedelta(days=30),
) -> DataFrame:
    """Predict each row's probability of being edited within ``horizon``, to prioritize review."""
    return prediction.predict_edits(open_tables(spark, location).log, cutoff, horizon)


def score_suspicious_changes(spark: SparkSession, location: str) -> DataFrame:
    """Rank all anomalous edits for review, such as likely typos and shifted columns."""
    tables = open_tables(spark, location)
    return anomalies.rank_anomalies(anomalies.score_changes(tables.log, tables.archive))


def _materialize_sketches(sketches: DataFrame, name: str) -> DataFrame:
    with Store.scratch(sketches.sparkSession).begin() as txn:
        return txn.replace(name, sketches)
