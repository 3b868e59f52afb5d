"""Dry run of the sync: count the changes it would log without writing any tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from sheettrail.entities import KEY, Entity
from sheettrail.frames import create_metadata_df
from sheettrail.functions.changes import ROW_JOIN_KEYS
from sheettrail.operators.diff import (
    count_differences,
    build_snapshot_state,
    build_multi_table_state,
)
from sheettrail.operators.intake import get_header_error, get_primary_key_error
from sheettrail.session import run_concurrently
from sheettrail.sources.ledger import (
    MAIN,
    Ledger,
    StoredTimeline,
    read_archived_keys,
    open_ledgers,
)
from sheettrail.sources.pulls import Pull
from sheettrail.sources.store import Store

_SCHEMA = (
    "entity string, kind string, field_name string, change_count bigint, key_count bigint, cleared_count bigint, "
    "refused_for string"
)


def preview_sync(store: Store, pulls: Mapping[Entity, Pull]) -> DataFrame:
    """Count the log rows that syncing the pulls would write, and the affected uuids, by entity, ``kind`` and field.

    Two extra kinds are reported: ``returning``, for rows the sync skips because their uuid reappears
    from an older snapshot, and ``refused``, for pulls with an invalid header or primary key.
    ``cleared_count`` counts cells that lose their value, a symptom of a partially pasted column.
    """

    def run_prechecks(ledger: Ledger) -> tuple[str | None, bool]:
        main_df = ledger.read(MAIN)
        pull = pulls[ledger.entity]
        if get_header_error(pull, main_df.columns):
            return "header", False
        return (
            "primary key" if get_primary_key_error(pull, ledger.entity) else None
        ), main_df.isEmpty()

    ledgers = open_ledgers(store.begin(), pulls)
    check_results = dict(
        zip(ledgers, run_concurrently(store.spark, run_prechecks, ledgers))
    )
    rejections = [
        (ledger.entity.name, "refused", None, 0, 0, 0, reason)
        for ledger, (reason, _) in check_results.items()
        if reason
    ]
    result_dfs = [create_metadata_df(store.spark, rejections, _SCHEMA)]
    for is_empty in (False, True):
        if ledger_group := [
            ledger for ledger in ledgers if check_results[ledger] == (None, is_empty)
        ]:
            result_dfs.append(
                _count_pending_changes(
                    ledger_group, pulls, from_snapshot=is_empty
                ).withColumn("refused_for", lit(None))
            )
    return reduce(DataFrame.union, result_dfs)


def _count_pending_changes(
    ledgers: Sequence[Ledger], pulls: Mapping[Entity, Pull], *, from_snapshot: bool
) -> DataFrame:
    main_dfs = {ledger.entity: ledger.read(MAIN) for ledger in ledgers}
    old_state = (
        build_snapshot_state(StoredTimeline(ledgers).newest_rows(), ROW_JOIN_KEYS)
        if from_snapshot
        else build_multi_table_state(main_dfs)
    )
    new_state = build_multi_table_state(
        {
            entity: pulls[entity].as_table(main_df.columns)
            for entity, main_df in main_dfs.items()
        }
    )
    known_keys_df = (
        read_archived_keys(ledgers)
        .distinct()
        .withColumns({"kind": lit("new"), "is_known": lit(True)})
    )
    kind = when(col("is_known"), "returning").otherwise(col("kind"))
    return (
        count_differences(old_state, new_state)
        .join(known_keys_df, [*ROW_JOIN_KEYS, "kind"], "left")
        .groupBy("entity", kind.alias("kind"), "field_name")
        .agg(F.sum("differences"), count(KEY), F.sum("cleared"))
    )
