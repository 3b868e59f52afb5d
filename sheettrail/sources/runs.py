"""Run reports for each pull, stored in one table per entity. The manifest holds only the latest applied run."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, astuple, dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, struct

from sheettrail.frames import create_metadata_df
from sheettrail.sources.appending import append_batch
from sheettrail.sources.ledger import Ledger
from sheettrail.sources.store import Table

logger = logging.getLogger(__name__)

RUN_REPORTS = "run_reports"
APPLIED = "applied"
HELD = "held"
REFUSED = "refused"
COUNT_COLUMNS = (
    "archived_rows",
    "loaded_rows",
    "changed_cells",
    "new_rows",
    "deleted_rows",
)

_SCHEMA = (
    "pull_id bigint, worksheet string, pulled_at timestamp_ntz, outcome string, refusal string, main_keys bigint, "
    f"lost_keys bigint, {', '.join(f'{name} bigint' for name in COUNT_COLUMNS)}, log_path string, report_no bigint"
)


@dataclass(frozen=True)
class Run:
    """The outcome and metrics of syncing one pull.

    ``main_keys`` and ``lost_keys`` are counted only with a deletion guard. ``log_path`` points to any logged rows.
    """

    pull_id: int
    worksheet: str
    pulled_at: datetime
    outcome: str = APPLIED
    refusal: str | None = None
    main_keys: int | None = None
    lost_keys: int | None = None
    archived_rows: int = 0
    loaded_rows: int = 0
    changed_cells: int = 0
    new_rows: int = 0
    deleted_rows: int = 0
    log_path: str | None = None

    @property
    def accepted(self) -> bool:
        return self.outcome == APPLIED

    def __str__(self) -> str:
        metrics_summary = (
            f"archived {self.archived_rows} rows, loaded {self.loaded_rows}, and logged "
            f"{self.changed_cells} changed cells, {self.new_rows} new and {self.deleted_rows} deleted rows"
        )
        message = (
            metrics_summary if self.accepted else f"{self.outcome}, as {self.refusal}"
        )
        return f"{self.worksheet} at {self.pulled_at}: {message}"


def record_runs(ledger: Ledger, runs: Sequence[Run]) -> None:
    """Stage run reports in the ledger's draft. Each supersedes any earlier report for the same pull."""
    report_no = _get_progress(ledger)["reports"] + 1
    legacy_runs = [
        run
        for run in _read_legacy_runs(ledger)
        if all(run.pull_id != new_run.pull_id for new_run in runs)
    ]
    reports_df = create_metadata_df(
        ledger.draft.spark,
        [(*astuple(run), report_no) for run in (*legacy_runs, *runs)],
        _SCHEMA,
    )
    append_batch(ledger.draft, ledger.name(RUN_REPORTS), reports_df.coalesce(1))
    latest_run = _latest_accepted_run([get_latest_run(ledger), *runs])
    serialized_run = latest_run and asdict(latest_run) | {
        "pulled_at": latest_run.pulled_at.isoformat()
    }
    ledger.draft.set_note(
        ledger.name("runs"), {"reports": report_no, "newest": serialized_run}
    )
    for run in runs:
        logger.log(logging.INFO if run.accepted else logging.WARNING, "%s", run)


def get_latest_run(ledger: Ledger) -> Run | None:
    """Return the latest run applied to the main table, reading only the manifest."""
    serialized_run = _get_progress(ledger)["newest"]
    return (
        _deserialize_run(serialized_run)
        if serialized_run
        else _latest_accepted_run(_read_legacy_runs(ledger))
    )


def find_runs(ledger: Ledger, condition: Column) -> list[Run]:
    """Return the entity's current run reports that match ``condition``, oldest first."""
    if not ledger.draft.note(ledger.name("runs")):
        return []
    return sorted(
        (Run(*row) for row in read_runs([ledger]).filter(condition).collect()),
        key=lambda run: run.pulled_at,
    )


def read_runs(ledgers: Sequence[Ledger]) -> DataFrame:
    """Return the latest report per pull for the given entities, with columns matching the fields of ``Run``."""
    spark = ledgers[0].draft.spark
    parts = (
        part
        for ledger in ledgers
        if ledger.has_rows(RUN_REPORTS)
        for part in ledger.table(RUN_REPORTS).parts
    )
    reports_df = Table(_SCHEMA).plus(*parts).read(spark)
    if legacy_rows := [
        (*astuple(run), 0) for ledger in ledgers for run in _read_legacy_runs(ledger)
    ]:
        reports_df = reports_df.union(create_metadata_df(spark, legacy_rows, _SCHEMA))
    key_columns = ["pull_id", "worksheet"]
    latest_report = max_by(
        struct(*reports_df.drop(*key_columns, "report_no").columns), "report_no"
    ).alias("latest")
    return (
        reports_df.groupBy(*key_columns)
        .agg(latest_report)
        .select(*key_columns, "latest.*")
    )


def _get_progress(ledger: Ledger) -> dict:
    metadata = ledger.draft.note(ledger.name("runs"))
    return metadata if isinstance(metadata, dict) else {"reports": 0, "newest": None}


def _read_legacy_runs(ledger: Ledger) -> list[Run]:
    """Read run reports from a version 0.1 store, which kept them all in the manifest."""
    metadata = ledger.draft.note(ledger.name("runs"))
    return list(map(_deserialize_run, metadata)) if isinstance(metadata, list) else []


def _deserialize_run(noted: dict) -> Run:
    outcome = REFUSED if noted["refusal"] else APPLIED
    return Run(
        **noted
        | {"outcome": outcome, "pulled_at": datetime.fromisoformat(noted["pulled_at"])}
    )


def _latest_accepted_run(runs: Sequence[Run | None]) -> Run | None:
    return max(
        (run for run in reversed(runs) if run and run.accepted),
        key=lambda run: run.pulled_at,
        default=None,
    )
