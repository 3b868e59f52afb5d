"""Streaming ingestion of worksheet pulls.

The stream source is the pull headers. A header must be written after the pull's rows, because it
acts as the completion marker. The rows are then loaded from ``rows_path`` with a batch read.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.streaming import StreamingQuery

from sheettrail import schemas
from sheettrail.entities import ENTITIES, Entity
from sheettrail.frames import create_metadata_df
from sheettrail.jobs.sync import SyncOptions, get_runs_or_raise, sync_entities
from sheettrail.operators.intake import get_rejection_reason
from sheettrail.session import run_concurrently
from sheettrail.sources.appending import append_batch
from sheettrail.sources.ledger import MAIN, Ledger
from sheettrail.sources.pulls import Pull, read_pulls
from sheettrail.sources.store import Draft, Store
from sheettrail.streaming.runner import run_stream

PULL_OUTCOMES = "pull_outcomes"

_OUTCOME_SCHEMA = "pull_id bigint, worksheet string, pulled_at timestamp_ntz, outcome string, loaded_rows bigint"


def stream_pull_sync(
    headers_df: DataFrame,
    rows_path: str,
    store: Store,
    entities: Sequence[Entity] = ENTITIES,
    options: SyncOptions = SyncOptions(),
    every: str | None = None,
) -> StreamingQuery:
    """Run the sync job on each incoming pull for the given entities.

    The sync commits one pull at a time and skips pulls it has already processed, so an interrupted
    micro-batch resumes where it left off.
    """

    def process_batch(batch_df: DataFrame, _: Draft) -> None:
        get_runs_or_raise(
            sync_entities(
                store,
                _collect_pulls_by_entity(batch_df, rows_path, store, entities),
                options,
            )
        )

    stream_name = "-".join(["sync", *(entity.name for entity in entities)])
    return run_stream(headers_df, store, stream_name, process_batch, every=every)


def stream_table_refresh(
    headers_df: DataFrame,
    rows_path: str,
    store: Store,
    entities: Sequence[Entity] = ENTITIES,
    every: str | None = None,
) -> StreamingQuery:
    """Overwrite the main tables with incoming pulls and record each pull's outcome.

    Nothing is written to the archive or change log. The outcome is ``refused`` for an invalid pull,
    ``stale`` for one older than the currently loaded data, and ``applied`` otherwise.
    """

    def process_batch(batch_df: DataFrame, draft: Draft) -> None:
        pulls = _collect_pulls_by_entity(batch_df, rows_path, store, entities)
        results = run_concurrently(
            store.spark,
            lambda entity: _load_latest_pull(Ledger(draft, entity), pulls[entity]),
            pulls,
        )
        outcomes = [
            outcome for entity_outcomes in results for outcome in entity_outcomes
        ]
        append_batch(
            draft,
            PULL_OUTCOMES,
            create_metadata_df(store.spark, outcomes, _OUTCOME_SCHEMA).hint(
                "rebalance"
            ),
        )

    return run_stream(headers_df, store, PULL_OUTCOMES, process_batch, every=every)


def pull_outcomes(store: Store) -> DataFrame:
    """Return the outcomes recorded by ``stream_table_refresh``, flagging each worksheet's current pull."""
    applied_at = when(col("outcome") == "applied", col("pulled_at"))
    is_current = coalesce(
        applied_at == F.max(applied_at).over(Window.partitionBy("worksheet")),
        lit(False),
    )
    return store.read(PULL_OUTCOMES, _OUTCOME_SCHEMA).withColumn(
        "is_current", is_current
    )


def _collect_pulls_by_entity(
    headers_df: DataFrame, rows_path: str, store: Store, entities: Sequence[Entity]
) -> dict[Entity, list[Pull]]:
    # Re-list the row files on every micro-batch to pick up those that arrived with its headers.
    pulls = read_pulls(
        headers_df, store.spark.read.schema(schemas.PULL_ROWS).parquet(rows_path)
    )
    return {
        entity: [pull for pull in pulls if pull.worksheet == entity.name]
        for entity in entities
    }


def _load_latest_pull(ledger: Ledger, pulls: Sequence[Pull]) -> list[tuple]:
    """Evaluate a worksheet's pulls in arrival order, write only the last applied one, and return all outcomes."""
    pulled_at_key = ledger.name("pulled_at")
    columns = ledger.read(MAIN).columns
    outcomes, latest_pull = [], None
    for pull in sorted(pulls, key=lambda p: p.pull_id):
        current_pulled_at = ledger.draft.note(pulled_at_key)
        if get_rejection_reason(pull, ledger.entity, columns):
            outcome, row_count = "refused", 0
        elif (
            current_pulled_at
            and datetime.fromisoformat(current_pulled_at) > pull.pulled_at
        ):
            outcome, row_count = "stale", 0
        else:
            outcome = "applied"
            row_count = pull.data_rows.count()
            latest_pull = pull
            ledger.draft.set_note(pulled_at_key, pull.pulled_at.isoformat())
        outcomes.append(
            (pull.pull_id, pull.worksheet, pull.pulled_at, outcome, row_count)
        )
    if latest_pull:
        ledger.replace(MAIN, latest_pull.as_table(columns))
    return outcomes
