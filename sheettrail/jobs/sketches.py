"""Persisted monthly HyperLogLog sketches for estimating distinct edited uuids over any month range without a log scan."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, hll_union_agg

from sheettrail.entities import ENTITIES, Entity
from sheettrail.functions.columns import timestamp_ntz_lit
from sheettrail.operators.estimates import monthly_key_sketches
from sheettrail.session import run_concurrently
from sheettrail.sources.appending import append_batch
from sheettrail.sources.ledger import LOG, Ledger, open_ledgers, read_combined
from sheettrail.sources.store import Store, Table

KEY_SKETCHES = "key_sketches"

_SCHEMA = "entity string, month date, change_count bigint, sketch binary"


def update_key_sketches(store: Store, entities: Sequence[Entity] = ENTITIES) -> None:
    """Update the sketches with log rows added since the last call. A rewritten log triggers a full rebuild."""

    def update_entity_sketches(ledger: Ledger) -> None:
        if not _can_update_incrementally(ledger):
            ledger.draft.set_table(ledger.name(KEY_SKETCHES), Table(_SCHEMA))
        if new_parts := _get_unsketched_parts(ledger):
            sketches = monthly_key_sketches(ledger.read(LOG, new_parts))
            append_batch(
                ledger.draft, ledger.name(KEY_SKETCHES), sketches, _merge_sketches
            )
            ledger.mark_covered(LOG, KEY_SKETCHES)

    with store.begin() as draft:
        run_concurrently(
            store.spark, update_entity_sketches, open_ledgers(draft, entities)
        )


def key_sketches(
    ledgers: Sequence[Ledger], first_month: date, last_month: date
) -> DataFrame:
    """Return the valid stored sketches plus new sketches of unprocessed log rows in the given month range."""
    stored_parts = [
        part
        for ledger in filter(_can_update_incrementally, ledgers)
        for part in ledger.table(KEY_SKETCHES).parts
    ]
    start = datetime(first_month.year, first_month.month, 1)
    end = datetime(
        last_month.year + last_month.month // 12, last_month.month % 12 + 1, 1
    )
    in_range = (col("changed_at") >= timestamp_ntz_lit(start)) & (
        col("changed_at") < timestamp_ntz_lit(end)
    )
    new_sketches_df = monthly_key_sketches(
        read_combined(ledgers, LOG, _get_unsketched_parts).filter(in_range)
    )
    return (
        Table(_SCHEMA)
        .plus(*stored_parts)
        .read(new_sketches_df.sparkSession)
        .union(new_sketches_df)
    )


def _get_unsketched_parts(ledger: Ledger) -> tuple:
    return ledger.uncovered_parts(LOG, KEY_SKETCHES)


def _can_update_incrementally(ledger: Ledger) -> bool:
    """Return whether the stored sketches cover a prefix of the current log."""
    return _get_unsketched_parts(ledger) != ledger.table(LOG).parts


def _merge_sketches(sketches: DataFrame) -> DataFrame:
    agg_exprs = F.sum("change_count").alias("change_count"), hll_union_agg(
        "sketch"
    ).alias("sketch")
    return sketches.groupBy("entity", "month").agg(*agg_exprs)
