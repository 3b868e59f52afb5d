"""Backfill late-arriving pulls into the stored history."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sheettrail.entities import KEY, Entity
from sheettrail.functions.columns import timestamp_ntz_lit
from sheettrail.jobs.retention import rewind_derived_tables
from sheettrail.jobs.sync import (
    SyncOptions,
    compute_changes,
    with_write_counts,
    is_index_stale,
    read_logged_rows,
)
from sheettrail.operators.diff import DIFFERENCE
from sheettrail.operators.intake import get_rejection_reason
from sheettrail.operators.keys import diff_whole_rows
from sheettrail.operators.snapshots import as_table
from sheettrail.session import run_concurrently
from sheettrail.sources.ledger import (
    ARCHIVE,
    LOG,
    MAIN,
    Ledger,
    StoredTimeline,
    open_ledgers,
)
from sheettrail.sources.pulls import Pull
from sheettrail.sources.runs import REFUSED, Run, find_runs, record_runs
from sheettrail.sources.store import Part, Store

CORRECTIONS = "late_pull_corrections"


def split_late(pulls: Iterable[Pull]) -> tuple[list[Pull], list[Pull]]:
    """Split one worksheet's pulls into on-time and late. A pull is late if it arrived after a newer one."""
    on_time, late = [], []
    for pull in sorted(pulls, key=lambda p: p.pull_id):
        (
            late if on_time and on_time[-1].pulled_at > pull.pulled_at else on_time
        ).append(pull)
    return on_time, late


def add_late_pulls(
    store: Store,
    pulls: Mapping[Entity, Sequence[Pull]],
    options: SyncOptions = SyncOptions(),
) -> DataFrame:
    """Correct the main tables, archive and log as if all pulls had been synced in chronological order.

    Runs from a worksheet's earliest late pull onward are replayed from the archive, so their original
    pulls are not needed. Earlier rows are untouched. ``options`` must match the original runs' settings
    for storing blanks and logging returning keys. Guards are not applied and no columns are added.

    A pull is rejected if it is invalid, or if the history after it was expired, purged or modified by
    another job. Already applied pulls are skipped. All changes are committed atomically along with
    the corrections: each log row whose count changed, with ``rows_before`` and ``rows_after``.
    The corrections are appended to ``late_pull_corrections`` and returned.
    """
    with store.begin() as draft:
        ledgers = open_ledgers(draft, [entity for entity in pulls if pulls[entity]])
        backfills = run_concurrently(
            store.spark,
            lambda ledger: _backfill_entity(ledger, pulls[ledger.entity], options),
            ledgers,
        )
        rewind_derived_tables(
            draft,
            {
                ledger: runs[0].pulled_at
                for ledger, (_, runs) in zip(ledgers, backfills)
                if runs
            },
        )
        before_df, after_df = (
            read_logged_rows(
                store.spark, (run for runs in backfills for run in runs[side])
            ).select("entity", "changed_at", KEY, *DIFFERENCE)
            for side in (0, 1)
        )
        corrections_df = diff_whole_rows(before_df, after_df).toDF(
            *after_df.columns, "rows_before", "rows_after"
        )
        return draft.append(CORRECTIONS, corrections_df)


def _backfill_entity(
    ledger: Ledger, pulls: Sequence[Pull], options: SyncOptions
) -> tuple[list[Run], list[Run]]:
    """Backfill one entity in its draft and return the rolled-back runs and their replacements."""
    recorded_runs = find_runs(
        ledger,
        col("pulled_at") >= timestamp_ntz_lit(min(pull.pulled_at for pull in pulls)),
    )
    applied_runs = [run for run in recorded_runs if run.accepted]
    columns = ledger.read(MAIN).columns
    content_by_run, rejected_runs = {}, []
    for pull in (
        pull
        for pull in pulls
        if all(pull.pull_id != run.pull_id for run in applied_runs)
    ):
        run = Run(pull.pull_id, ledger.entity.name, pull.pulled_at)
        ignore_unknown = options.unknown_columns == "ignore"
        reason = get_rejection_reason(
            pull, ledger.entity, columns, options.blank, ignore_unknown=ignore_unknown
        )
        if reason := reason or _find_replay_blocker(
            ledger, pull.pulled_at, applied_runs
        ):
            rejected_runs.append(replace(run, outcome=REFUSED, refusal=reason))
        else:
            content_by_run[run] = pull.as_table(columns, options.blank)

    later_runs, replayed_runs = [], []
    if content_by_run:
        start = min(run.pulled_at for run in content_by_run)
        later_runs = [run for run in applied_runs if run.pulled_at > start]
        content_by_run |= _roll_back_runs(ledger, later_runs)
        replayed_runs = [
            _apply_run(ledger, run, content_by_run[run], options)
            for run in sorted(content_by_run, key=lambda run: run.pulled_at)
        ]
    if runs_to_record := [
        *replayed_runs,
        *(run for run in rejected_runs if run not in recorded_runs),
    ]:
        record_runs(ledger, runs_to_record)
    return later_runs, replayed_runs


def _find_replay_blocker(
    ledger: Ledger, start: datetime, applied_runs: Sequence[Run]
) -> str | None:
    """Return why history can't be replayed from ``start``, or None if the applied runs fully account for it."""
    later_runs = [run for run in applied_runs if run.pulled_at >= start]
    if later_runs and later_runs[0].pulled_at == start:
        return "another pull of the same time is applied"
    snapshot_times = [at for _, at, _ in StoredTimeline([ledger]).snapshots(start)]
    has_snapshots = snapshot_times == [
        run.pulled_at for run in later_runs if run.archived_rows
    ]
    has_log = {run.log_path for run in later_runs} <= {
        None,
        *(part.path for part in ledger.table(LOG).parts),
    }
    if not (has_snapshots and has_log and (ledger.is_logged() or not later_runs)):
        return "the history after it was expired, purged or not made by the sync"
    return None


def _roll_back_runs(ledger: Ledger, runs: Sequence[Run]) -> dict[Run, DataFrame | Part]:
    """Roll back the latest runs and return the content each one loaded.

    The last run reuses the main table's current part where possible to avoid a rewrite.
    """
    if not runs:
        return {}
    main_df = ledger.read(MAIN)
    parts = ledger.table(MAIN).parts
    latest_content = parts[0] if len(parts) == 1 and parts[0].rows else main_df
    baseline_df, *loaded_dfs = (
        as_table(ledger.snapshot(run.pulled_at), main_df.columns) for run in runs
    )
    snapshot_times = {run.pulled_at.isoformat() for run in runs}
    log_paths = {run.log_path for run in runs}
    ledger.set_parts(
        ARCHIVE,
        (
            part
            for part in ledger.table(ARCHIVE).parts
            if part.snapshot_at not in snapshot_times
        ),
    )
    ledger.set_parts(
        LOG, (part for part in ledger.table(LOG).parts if part.path not in log_paths)
    )
    ledger.set_parts(MAIN, [ledger.draft.store.write(ledger.name(MAIN), baseline_df)])
    return dict(zip(runs, [*loaded_dfs, latest_content]))


def _apply_run(
    ledger: Ledger, run: Run, content: DataFrame | Part, options: SyncOptions
) -> Run:
    """Apply one run in the draft: archive the main table, load the content and log the changes."""
    store = ledger.draft.store
    # Rolling back an indexed snapshot invalidates the key index. Without it, every run would scan the full archive.
    if not options.log_returning_keys and (
        is_index_stale(ledger) or ledger.index_lacks_adopted_part()
    ):
        ledger.index_keys()
    snapshot_part = ledger.write_snapshot(run.pulled_at)
    main_part = (
        content
        if isinstance(content, Part)
        else store.write(ledger.name(MAIN), content)
    )
    loaded_df = ledger.read(MAIN, [main_part])
    log_part = ledger.write_log(
        compute_changes(
            ledger,
            loaded_df,
            run.pulled_at,
            options,
            from_main=bool(snapshot_part.rows),
        )
    )
    superseded_paths = [part.path for part in ledger.table(MAIN).parts]
    ledger.add(ARCHIVE, snapshot_part)
    ledger.set_parts(MAIN, [main_part])
    ledger.add(LOG, log_part)
    ledger.mark_logged()
    # Intermediate main tables between replayed runs are never committed, so they can be discarded.
    committed_paths = {
        part.path for part in Ledger(store.begin(), ledger.entity).table(MAIN).parts
    }
    store.discard(path for path in superseded_paths if path not in committed_paths)
    return with_write_counts(run, snapshot_part, main_part, log_part)
