"""Append-only alert tables derived from the change log, deduplicated regardless of arrival order.

Duplicates and matching rows can arrive arbitrarily far apart, so previously seen rows are persisted
in tables. Joins against those tables can salt skewed keys, which a state store join cannot.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, lit
from pyspark.sql.streaming import StreamingQuery

from sheettrail.entities import ACCOUNT, ACCOUNTS, KEY
from sheettrail.functions.changes import ROW_KEY, has_non_blank_uuid, is_deletion
from sheettrail.functions.columns import (
    timestamp_ntz_lit,
    named_struct,
    seconds_between,
)
from sheettrail.functions.text import is_filled
from sheettrail.operators.business import get_account_name_changes
from sheettrail.operators.skew import lookup, salted_lookup, salted_join
from sheettrail.sources.appending import append_batch
from sheettrail.sources.store import Draft, Store
from sheettrail.streaming.runner import run_stream

DELETION_ALERTS = "deletion_alerts"
NAME_CHANGES = "name_changes"
FOLLOWED_RENAMES = "followed_renames"

_ALERT_SCHEMA = (
    f"entity string, uuid string, changed_at timestamp_ntz, {ACCOUNT} string, deleted_value string, "
    "account_uuid string, account_coverage string"
)
_RENAME_MATCH_SCHEMA = (
    "account_uuid string, renamed_at timestamp_ntz, old_name string, new_name string, "
    "entity string, uuid string, followed_at timestamp_ntz"
)


def follow_deletions(
    log_df: DataFrame,
    accounts_df: DataFrame,
    store: Store,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append one alert per deleted row of a current account, enriched with the account's coverage tier."""
    account_lookup_df = (
        accounts_df.groupBy(ACCOUNT)
        .agg(
            F.min(
                named_struct(account_uuid=KEY, account_coverage="account_coverage")
            ).alias("owner")
        )
        .select(ACCOUNT, "owner.*")
    )
    deletions_df = log_df.filter(is_deletion() & is_filled(ACCOUNT)).select(
        *ROW_KEY, "changed_at", ACCOUNT, col("old_value").alias("deleted_value")
    )

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        alerts_df = salted_lookup(batch_df, account_lookup_df, [ACCOUNT], "inner")
        existing_df = _read_batch_time_range(batch_df, draft, DELETION_ALERTS)
        append_batch(
            draft,
            DELETION_ALERTS,
            _filter_new_rows(alerts_df, existing_df, batch_df.columns),
        )

    return run_stream(
        deletions_df, store, DELETION_ALERTS, process_batch, every=trigger_interval
    )


def deletion_alerts(store: Store) -> DataFrame:
    """Read all alerts written by ``follow_deletions``."""
    return store.read(DELETION_ALERTS, _ALERT_SCHEMA)


def stream_rename_matches(
    log_df: DataFrame,
    store: Store,
    max_delay: timedelta,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Match each account rename to rows in other worksheets that made the same change up to ``max_delay`` later.

    A match is written by the micro-batch in which the second of its two rows arrives.
    """
    name_changes_df = (
        get_account_name_changes(log_df)
        .filter(has_non_blank_uuid())
        .select(
            *ROW_KEY,
            "changed_at",
            col("old_value").alias("old_name"),
            col("new_value").alias("new_name"),
        )
    )

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        existing_df = _read_batch_time_range(batch_df, draft, NAME_CHANGES, max_delay)
        new_df = append_batch(
            draft,
            NAME_CHANGES,
            _filter_new_rows(batch_df, existing_df, batch_df.columns),
        )
        if existing_df is None:
            matches_df = _match_renames(new_df, new_df, max_delay)
        else:
            new_downstream_matches_df = _match_renames(
                existing_df.union(new_df), new_df, max_delay
            )
            matches_df = new_downstream_matches_df.union(
                _match_renames(new_df, existing_df, max_delay)
            )
        append_batch(draft, FOLLOWED_RENAMES, matches_df)

    return run_stream(
        name_changes_df, store, FOLLOWED_RENAMES, process_batch, every=trigger_interval
    )


def followed_renames(store: Store) -> DataFrame:
    """Read all matches written by ``stream_rename_matches``."""
    return store.read(FOLLOWED_RENAMES, _RENAME_MATCH_SCHEMA)


def _match_renames(
    renames_df: DataFrame, downstream_df: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Join account renames in ``renames_df`` to other entities' matching name changes in ``downstream_df``.

    Timestamps are grouped into buckets just wider than ``max_delay``, and each rename joins only to its own
    bucket and the next. This avoids a join explosion when a name changes back and forth over a long history.
    """
    epoch_seconds = seconds_between(
        timestamp_ntz_lit(datetime(1970, 1, 1)), "changed_at"
    )
    time_bucket = floor(epoch_seconds / (int(max_delay.total_seconds()) + 1)).cast(
        "bigint"
    )
    name_columns = ["old_name", "new_name"]
    is_account = col("entity") == ACCOUNTS.name
    left_df = renames_df.filter(is_account).select(
        col(KEY).alias("account_uuid"),
        col("changed_at").alias("renamed_at"),
        *name_columns,
        explode(array(time_bucket, time_bucket + 1)).alias("period"),
    )
    right_df = downstream_df.filter(~is_account).select(
        *name_columns,
        *ROW_KEY,
        col("changed_at").alias("followed_at"),
        time_bucket.alias("period"),
    )
    delay = col("followed_at") - col("renamed_at")
    return (
        salted_join(left_df, right_df, [*name_columns, "period"])
        .filter(delay.between(lit(timedelta(0)), lit(max_delay)))
        .select("account_uuid", "renamed_at", *name_columns, *ROW_KEY, "followed_at")
    )


def _read_batch_time_range(
    batch_df: DataFrame, draft: Draft, table_name: str, margin: timedelta = timedelta(0)
) -> DataFrame | None:
    """Read the rows within ``margin`` of the batch's time range, so the scan can skip the rest of the table.

    Return None if the table is empty.
    """
    if not draft.has_rows(table_name):
        return None
    start, end = batch_df.agg(
        F.min("changed_at") - margin, F.max("changed_at") + margin
    ).first()
    return draft.read(table_name).filter(
        col("changed_at").between(timestamp_ntz_lit(start), timestamp_ntz_lit(end))
    )


def _filter_new_rows(
    df: DataFrame, existing_df: DataFrame | None, join_keys: Sequence[str]
) -> DataFrame:
    return (
        df.distinct()
        if existing_df is None
        else lookup(
            df.distinct(), existing_df, join_keys, "left_anti", nulls_match=True
        )
    )
