"""Recovery jobs for crashes, bad loads and accidental edits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from sheettrail import schemas
from sheettrail.entities import ENTITIES, KEY, Entity
from sheettrail.frames import create_empty_df
from sheettrail.functions.changes import ROW_JOIN_KEYS, is_new
from sheettrail.functions.columns import timestamp_ntz_lit
from sheettrail.operators.archive import (
    get_last_archived_deleted_rows,
    find_missing_log_rows,
    compute_rollback_effects,
)
from sheettrail.operators.cells import (
    require_unique_uuids,
    apply_cell_edits,
    compute_undo_outcomes,
)
from sheettrail.operators.diff import (
    as_log_rows,
    detect_changes,
    get_required_log_fields,
    build_snapshot_state,
    build_multi_table_state,
)
from sheettrail.operators.snapshots import as_table
from sheettrail.sources.ledger import (
    ARCHIVE,
    EXPIRED_KEYS,
    LOG,
    MAIN,
    Ledger,
    StoredTimeline,
    append_by_entity,
    read_archived_keys,
    open_ledgers,
    read_combined,
)
from sheettrail.sources.store import Store

RESTORED = "restored"
LAST_ROLLBACK = "last_rollback"
LAST_UNDO = "last_undo"


def log_pending_changes(
    store: Store, changed_at: datetime, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Log and return the differences between the main tables and their latest snapshots.

    This completes external loader runs that stopped between reloading and logging, and logs changes
    made by a rollback. Main tables already logged by this job or the sync are skipped.
    """
    with store.begin() as draft:
        ledgers = [
            ledger for ledger in open_ledgers(draft, entities) if not ledger.is_logged()
        ]
        if not ledgers:
            return create_empty_df(store.spark, schemas.LOG)
        for ledger in ledgers:
            ledger.mark_logged()
        changes_df = detect_changes(
            build_snapshot_state(StoredTimeline(ledgers).newest_rows(), ROW_JOIN_KEYS),
            build_multi_table_state(
                {ledger.entity: ledger.read(MAIN) for ledger in ledgers}
            ),
            entities,
            changed_at,
            known_keys=read_archived_keys(ledgers),
        )
        return append_by_entity(ledgers, LOG, changes_df)


def backfill_log(store: Store, entities: Sequence[Entity] = ENTITIES) -> DataFrame:
    """Append and return the log rows that crashed runs failed to write. A rerun appends nothing."""
    with store.begin() as draft:
        ledgers = open_ledgers(draft, entities)
        missing_df = find_missing_log_rows(
            StoredTimeline(ledgers), read_combined(ledgers, LOG), entities
        )
        # A key that reappears after its snapshots have expired must not be logged as new.
        expired_keys_df = read_combined(ledgers, EXPIRED_KEYS).withColumn(
            "is_new", lit(True)
        )
        backfill_df = missing_df.withColumn("is_new", is_new()).join(
            expired_keys_df, [*ROW_JOIN_KEYS, "is_new"], "left_anti"
        )
        return append_by_entity(ledgers, LOG, backfill_df.select(missing_df.columns))


def restore_deleted(store: Store, entity: Entity) -> DataFrame:
    """Write the last archived version of deleted rows to ``<entity>/restored`` for recovery."""
    with store.begin() as draft:
        ledger = Ledger(draft, entity)
        return ledger.replace(
            RESTORED,
            get_last_archived_deleted_rows(ledger.read(ARCHIVE), ledger.read(MAIN)),
        )


def roll_back(store: Store, entity: Entity, to: datetime, now: datetime) -> DataFrame:
    """Archive the main table at ``now``, restore its state as of ``to`` and return the affected uuids.

    This is a no-op if no snapshot is recent enough to cover ``to``, or if the same call was already made.
    """
    with store.begin() as draft:
        ledger = Ledger(draft, entity)
        current_df = ledger.read(MAIN)
        timeline = StoredTimeline([ledger])
        if not (snapshot_times := timeline.live_at(to)):
            return compute_rollback_effects(current_df, current_df).limit(0)
        target_df = as_table(timeline.rows_at(snapshot_times), current_df.columns)
        effects_df = ledger.replace(
            LAST_ROLLBACK, compute_rollback_effects(current_df, target_df)
        )
        has_changes = ledger.has_rows(LAST_ROLLBACK)
        if has_changes or not ledger.has_snapshot(now):
            ledger.archive_main(now)
        if has_changes:
            ledger.replace(MAIN, target_df)
        return effects_df


def undo_run(
    store: Store, entity: Entity, now: datetime, run_at: datetime | None = None
) -> DataFrame:
    """Revert the cell edits of one run (the latest by default) and return each cell's outcome.

    Cells modified since that run are skipped. The table is archived first, and each reverted cell
    is logged at ``now``. Rows are matched on uuid, which must be the entity's primary key.
    Idempotent for the same ``now``.
    """
    require_unique_uuids(entity)
    with store.begin() as draft:
        ledger = Ledger(draft, entity)
        main_df = ledger.read(MAIN)
        log_df = ledger.read(LOG)
        is_rerun = ledger.has_snapshot(now)
        candidate_log_df = (
            log_df.filter(col("changed_at") != timestamp_ntz_lit(now))
            if is_rerun
            else log_df
        )
        run_at = run_at or candidate_log_df.agg(F.max("changed_at")).first()[0]
        outcomes_df = ledger.replace(
            LAST_UNDO,
            compute_undo_outcomes(
                log_df.filter(col("changed_at") == timestamp_ntz_lit(run_at)), main_df
            ),
        )
        edits_df = (
            outcomes_df.filter(col("outcome") == "undone")
            .withColumnsRenamed(
                {"value_before": "old_value", "value_after": "new_value"}
            )
            .withColumn("kind", lit("changed"))
        )
        has_edits = not edits_df.isEmpty()
        if has_edits or (run_at and not is_rerun):
            ledger.archive_main(now)
        if has_edits:
            updated_df = ledger.replace(MAIN, apply_cell_edits(main_df, edits_df))
            labelled_df = edits_df.join(
                updated_df.select(KEY, *get_required_log_fields([entity])), KEY
            )
            ledger.add(
                LOG,
                ledger.write_log(
                    as_log_rows(labelled_df, [entity], timestamp_ntz_lit(now))
                ),
            )
            ledger.mark_logged()
        return outcomes_df
