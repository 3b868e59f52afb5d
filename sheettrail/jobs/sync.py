"""Sync job: validate a pull, archive the main table, reload it and write the change log."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnull, lit

from sheettrail import schemas
from sheettrail.entities import ENTITIES, KEY, Entity
from sheettrail.functions.changes import is_edit
from sheettrail.functions.text import BLANK
from sheettrail.operators.diff import (
    detect_changes,
    build_snapshot_state,
    build_table_state,
)
from sheettrail.operators.intake import count_lost_keys, get_rejection_reason
from sheettrail.session import run_concurrently
from sheettrail.sources.ledger import (
    ARCHIVE,
    LOG,
    MAIN,
    Ledger,
    StoredTimeline,
    read_archived_keys,
    index_adopted_archive,
    open_ledgers,
)
from sheettrail.sources.pulls import Pull
from sheettrail.sources.runs import (
    APPLIED,
    COUNT_COLUMNS,
    HELD,
    REFUSED,
    Run,
    find_runs,
    get_latest_run,
    read_runs,
    record_runs,
)
from sheettrail.sources.store import (
    ConcurrentModificationError,
    Draft,
    Part,
    Store,
    Table,
)

logger = logging.getLogger(__name__)

STEPS = (ARCHIVE, MAIN, LOG)
UNKNOWN_COLUMNS = ("refuse", "ignore", "add")

# Maximum number of snapshots a sync scans for uuids; older ones are covered by the key index.
UNINDEXED_SNAPSHOTS = 4


@dataclass(frozen=True)
class SyncOptions:
    """Configuration for a sync.

    ``blank`` is the value stored for blank cells; if None, a change from a stored ``nan`` to null is
    not logged, as both mean blank. With ``log_returning_keys`` a row is new whenever its uuid is missing
    from the previous state; otherwise only if that uuid was never archived. A pull missing more than
    ``max_deleted_share`` of the main table's distinct uuids is held. ``unknown_columns`` sets how an
    unrecognized header is handled: ``refuse`` the pull, ``ignore`` the column or ``add`` it to the schema.
    """

    blank: str | None = BLANK
    log_returning_keys: bool = False
    max_deleted_share: float | None = None
    unknown_columns: str = "refuse"

    def __post_init__(self) -> None:
        if self.unknown_columns not in UNKNOWN_COLUMNS:
            raise ValueError(f"unknown_columns must be one of {UNKNOWN_COLUMNS}")


@dataclass
class SyncOutcome:
    """One entity's runs, and the error that stopped them, if any."""

    entity: Entity
    runs: list[Run] = field(default_factory=list)
    error: Exception | None = None


def sync_pull(
    store: Store,
    entity: Entity,
    pull: Pull,
    options: SyncOptions = SyncOptions(),
    *,
    stop_after: str | None = None,
) -> Run | None:
    """Apply a pull exactly once, using its timestamp for the snapshot and the change log rows.

    The snapshot, the new main table and the log rows are staged and then published atomically.
    Each completed write is checkpointed in the store, so a run can resume after a failure or
    after stopping at the step named in ``stop_after`` (which returns None).

    Resubmitting an applied pull just returns its run record. A refused or held pull changes no
    table, and can be retried until a later pull is applied.
    """
    ledger = Ledger(store.begin(), entity)
    run = Run(pull.pull_id, entity.name, pull.pulled_at)
    latest_run = get_latest_run(ledger)
    if latest_run and latest_run.pulled_at >= pull.pulled_at:
        prior_runs = (
            [latest_run]
            if latest_run.pull_id == pull.pull_id
            else find_runs(ledger, col("pull_id") == pull.pull_id)
        )
        return (
            prior_runs[0]
            if prior_runs
            else _record_unapplied_pull(
                ledger, run, f"the pull of {latest_run.pulled_at} is already applied"
            )
        )

    attempt = _SyncAttempt(ledger, pull, options)
    if reason := attempt.refusal():
        return _record_unapplied_pull(ledger, run, reason)
    if options.max_deleted_share is not None:
        main_keys, lost_keys = count_lost_keys(
            ledger.read(MAIN), pull.as_table([KEY], options.blank)
        )
        run = replace(run, main_keys=main_keys, lost_keys=lost_keys)
        if lost_keys and lost_keys / main_keys > options.max_deleted_share:
            return _record_unapplied_pull(
                ledger, run, f"it would delete {lost_keys} of {main_keys} uuids", HELD
            )
    attempt.write(STEPS[: STEPS.index(stop_after or LOG) + 1])
    return None if stop_after else attempt.publish(run)


def sync_entities(
    store: Store,
    pulls: Mapping[Entity, Sequence[Pull]],
    options: SyncOptions = SyncOptions(),
) -> list[SyncOutcome]:
    """Sync all entities concurrently, applying each entity's pulls in chronological order.

    A refused pull doesn't stop the sync. An error stops only its own entity, leaving its later pulls pending.
    If an entity has several pulls, any adopted archive is indexed first to avoid scanning it in every run.
    """

    def sync_entity(entity: Entity) -> SyncOutcome:
        outcome = SyncOutcome(entity)
        try:
            for pull in sorted(pulls[entity], key=lambda p: p.pulled_at):
                outcome.runs.append(sync_pull(store, entity, pull, options))
        except Exception as error:
            logger.exception("The sync of %s failed", entity.name)
            outcome.error = error
        return outcome

    if not options.log_returning_keys and any(
        len(entity_pulls) > 1 for entity_pulls in pulls.values()
    ):
        _index_adopted_archives(store, [entity for entity in pulls if pulls[entity]])
    return run_concurrently(store.spark, sync_entity, pulls)


def get_runs_or_raise(outcomes: Sequence[SyncOutcome]) -> list[Run]:
    """Return the runs from all outcomes, or raise an ``ExceptionGroup`` if any entity failed."""
    if failed := [outcome for outcome in outcomes if outcome.error]:
        names = ", ".join(outcome.entity.name for outcome in failed)
        raise ExceptionGroup(
            f"The sync failed for {names}", [outcome.error for outcome in failed]
        )
    return [run for outcome in outcomes for run in outcome.runs]


def read_logged_rows(
    spark: SparkSession, runs: Iterable[Run], entities: Iterable[Entity] = ENTITIES
) -> DataFrame:
    """Read the change log rows written by ``runs``, with the label columns of ``entities``."""
    return (
        Table(schemas.log_schema(entities))
        .plus(*(Part(run.log_path) for run in runs if run.log_path))
        .read(spark)
    )


def run_report(store: Store, entities: Iterable[Entity] = ENTITIES) -> DataFrame:
    """Return one row per processed pull, with its outcome, rejection reason and counts."""
    accepted = (col("outcome") == APPLIED).alias("accepted")
    lost_share = (col("lost_keys") / greatest("main_keys", lit(1))).alias("lost_share")
    status_columns = (
        accepted,
        "outcome",
        "refusal",
        "main_keys",
        "lost_keys",
        lost_share,
    )
    runs = read_runs(open_ledgers(store.begin(), entities))
    return runs.select(
        "pull_id", "worksheet", "pulled_at", *status_columns, *COUNT_COLUMNS
    )


def compute_changes(
    ledger: Ledger,
    incoming_df: DataFrame,
    at: datetime,
    options: SyncOptions,
    *,
    from_main: bool,
) -> DataFrame:
    """Compute the change log rows for replacing the ledger's main table with ``incoming_df``.

    The main table's columns are compared directly, which avoids parsing the snapshot just taken.
    If the table is empty (``from_main`` is false), the latest snapshot is the baseline instead, unless
    ``log_returning_keys`` is set and the log already records the table being emptied.
    """
    entity = ledger.entity
    if from_main or (options.log_returning_keys and ledger.is_logged()):
        old_state = build_table_state(ledger.read(MAIN))
        has_unique_keys = entity.primary_key == KEY
    else:
        old_state = build_snapshot_state(StoredTimeline([ledger]).newest_rows())
        has_unique_keys = False
    known_keys = None if options.log_returning_keys else read_archived_keys([ledger])
    changes = detect_changes(
        old_state,
        build_table_state(incoming_df),
        [entity],
        at,
        known_keys=known_keys,
        unique=has_unique_keys,
    )
    is_blank_to_null = (
        is_edit() & col("old_value").eqNullSafe(BLANK) & isnull("new_value")
    )
    return changes.filter(~is_blank_to_null) if options.blank is None else changes


def is_index_stale(ledger: Ledger) -> bool:
    """Return whether more snapshots are missing from the key index than a run should scan."""
    return len(ledger.unindexed_parts()) > UNINDEXED_SNAPSHOTS


def with_write_counts(run: Run, snapshot: Part, main: Part, log: Part) -> Run:
    """Return a copy of ``run`` with the counts collected during its three writes."""
    new_rows = log.counts["new_rows"]
    deleted_rows = log.counts["deleted_rows"]
    return replace(
        run,
        archived_rows=snapshot.rows,
        loaded_rows=main.rows,
        changed_cells=log.rows - new_rows - deleted_rows,
        new_rows=new_rows,
        deleted_rows=deleted_rows,
        log_path=log.path if log.rows else None,
    )


class _SyncAttempt:
    """The staged writes of one run, invisible to readers until they are published together.

    Checkpoints from an earlier attempt are reused if the pull, the options and the tables are unchanged.
    """

    def __init__(self, ledger: Ledger, pull: Pull, options: SyncOptions):
        self._ledger = ledger
        self._pull = pull
        self._options = options
        self._store = ledger.draft.store
        self._entity = ledger.entity
        self._old_main = ledger.read(MAIN)
        columns = self._old_main.columns
        self._columns = (
            pull.widened(columns) if options.unknown_columns == "add" else columns
        )
        settings = [options.blank, options.log_returning_keys, options.unknown_columns]
        self._identity = [pull.pull_id, settings, _get_run_dependencies(ledger)]
        checkpoints = {step: ledger.draft.note(self._note(step)) for step in STEPS}
        self._parts = {
            step: Part(**c["part"])
            for step, c in checkpoints.items()
            if c and c["identity"] == self._identity
        }

    def refusal(self) -> str | None:
        """Return the pull's rejection reason, if any. Validation is skipped when resuming from a checkpoint."""
        if self._parts:
            return None
        ignore_unknown = self._options.unknown_columns != "refuse"
        return get_rejection_reason(
            self._pull,
            self._entity,
            self._columns,
            self._options.blank,
            ignore_unknown=ignore_unknown,
        )

    def write(self, steps: Sequence[str]) -> None:
        """Run the pending steps concurrently, except for the log, which depends on the other two."""
        pending_steps = [step for step in steps if step not in self._parts]
        run_concurrently(
            self._store.spark,
            self._write,
            [step for step in pending_steps if step != LOG],
        )
        if LOG in pending_steps:
            self._write(LOG)

    def publish(self, run: Run) -> Run:
        """Commit all three writes and the run record, or raise if their source tables have changed."""
        ledger = Ledger(self._store.begin(), self._entity)
        if _get_run_dependencies(ledger) != _get_run_dependencies(self._ledger):
            raise ConcurrentModificationError(ledger.name(MAIN))
        ledger.add(ARCHIVE, self._parts[ARCHIVE])
        ledger.draft.set_table(ledger.name(MAIN), self._new_main())
        ledger.add(LOG, self._parts[LOG])
        ledger.mark_logged()
        self._forget(ledger.draft)
        completed_run = with_write_counts(run, *(self._parts[step] for step in STEPS))
        record_runs(ledger, [completed_run])
        ledger.draft.publish()
        return completed_run

    def _write(self, step: str) -> None:
        if step == ARCHIVE:
            part = self._ledger.write_snapshot(self._pull.pulled_at)
        elif step == MAIN:
            incoming_df = self._pull.as_table(self._columns, self._options.blank)
            part = self._store.write(self._ledger.name(MAIN), incoming_df)
        else:
            part = self._ledger.write_log(self._changes())
        self._parts[step] = part
        with self._store.begin() as draft:
            draft.set_note(
                self._note(step), {"identity": self._identity, "part": asdict(part)}
            )

    def _new_main(self) -> Table:
        return Table(schemas.text_schema(self._columns)).plus(self._parts[MAIN])

    def _changes(self) -> DataFrame:
        """Compute the run's change log rows, refreshing the key index first if it is stale."""
        with self._store.begin() as draft:
            ledger = Ledger(draft, self._entity)
            if not self._options.log_returning_keys and is_index_stale(ledger):
                ledger.index_keys()
        incoming_df = self._new_main().read(self._store.spark)
        from_main = bool(self._parts[ARCHIVE].rows)
        return compute_changes(
            ledger,
            incoming_df,
            self._pull.pulled_at,
            self._options,
            from_main=from_main,
        )

    def _forget(self, draft: Draft) -> None:
        for step in STEPS:
            draft.set_note(self._note(step), None)

    def _note(self, step: str) -> str:
        return self._ledger.name(f"unfinished/{step}")


def _index_adopted_archives(store: Store, entities: Sequence[Entity]) -> None:
    """Index the entities' adopted archive. The index is only an optimization, so failures are logged, not raised."""
    try:
        with store.begin() as draft:
            index_adopted_archive(open_ledgers(draft, entities))
    except Exception:
        logger.exception(
            "The adopted archive could not be indexed, so each run reads it"
        )


def _get_run_dependencies(ledger: Ledger) -> list[str]:
    """Return the paths a run depends on: all main table parts and the latest archive part."""
    return [
        part.path
        for part in (*ledger.table(MAIN).parts, *ledger.table(ARCHIVE).parts[-1:])
    ]


def _record_unapplied_pull(
    ledger: Ledger, run: Run, reason: str, outcome: str = REFUSED
) -> Run:
    """Publish the run record of a refused or held pull, unless it duplicates the pull's last record."""
    run = replace(run, outcome=outcome, refusal=reason)
    if find_runs(ledger, col("pull_id") == run.pull_id) != [run]:
        record_runs(ledger, [run])
        ledger.draft.publish()
    return run
