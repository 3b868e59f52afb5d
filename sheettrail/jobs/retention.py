"""Archive and log maintenance: snapshots, row versions, compaction, expiration and purging."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from sheettrail import schemas
from sheettrail.entities import ENTITIES, KEY, Entity
from sheettrail.functions.changes import ROW_JOIN_KEYS, ROW_KEY, month
from sheettrail.functions.columns import all_of, any_of, timestamp_ntz_lit
from sheettrail.jobs.repair import RESTORED
from sheettrail.operators.archive import (
    find_departed_keys,
    classify_key_movements,
    find_keys_archived_only_before,
)
from sheettrail.operators.folding import deduplicate_with_counts
from sheettrail.operators.skew import salted_lookup
from sheettrail.operators.snapshots import (
    SNAPSHOT_KEY,
    Timeline,
    as_table,
    filter_by_entity,
    time_by_entity,
)
from sheettrail.operators.versions import (
    merge_current_state,
    row_versions,
    get_versions_as_of,
)
from sheettrail.session import run_concurrently
from sheettrail.sources.appending import append_batch
from sheettrail.sources.ledger import (
    ARCHIVE,
    EXPIRED_KEYS,
    LOG,
    MAIN,
    Ledger,
    StoredTimeline,
    append_by_entity,
    append_snapshots,
    open_ledgers,
)
from sheettrail.sources.store import Draft, Store, Table

VERSIONS, LAST_PURGE = "versions", "last_purge"
COMPACT_LOG = "compact_log"
COMPACT_ENTRIES = "compact_archive/entries"
COMPACT_DOCUMENTS = "compact_archive/documents"
COMPACT_TIMES = "compact_archive/times"
COMPACT_ARCHIVE = (COMPACT_ENTRIES, COMPACT_DOCUMENTS, COMPACT_TIMES)


def archive_mains(
    store: Store, snapshot_at: datetime, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Append a snapshot of each main table to its archive and return the appended rows."""
    with store.begin() as draft:
        parts = run_concurrently(
            store.spark,
            lambda entity: Ledger(draft, entity).archive_main(snapshot_at),
            entities,
        )
    return Table(schemas.ARCHIVE).plus(*parts).read(store.spark)


def update_row_versions(store: Store, entity: Entity) -> DataFrame:
    """Update the SCD Type 2 table ``<entity>/versions``: one row per period in which a uuid's content was unchanged.

    The first call builds the table from all snapshots. Later calls merge only new snapshots and
    extend the schema with any new columns, so versions are retained after their snapshots expire.
    The main table is merged last.
    """
    with store.begin() as draft:
        return _update_versions(Ledger(draft, entity))


def compact_archive(store: Store, archive_df: DataFrame) -> DataFrame:
    """Store an archive as deltas between snapshots and return all entries.

    Each entry records a ``put`` or ``remove`` for a uuid. The documents for each put and the snapshot
    times are stored alongside the entries; ``restore_snapshot`` rebuilds a snapshot from them.
    Compaction is incremental: only snapshots after an entity's last compacted one are added. That
    baseline is rebuilt from the compact archive, so compacted snapshots can be expired from the source archive.
    """
    with store.begin() as draft:
        watermarks = (
            Timeline(draft.read(COMPACT_TIMES)).newest()
            if draft.has_rows(COMPACT_TIMES)
            else {}
        )
        entity, snapshot_at = map(col, SNAPSHOT_KEY)
        is_uncompacted = all_of(
            (entity != name) | (snapshot_at > timestamp_ntz_lit(at))
            for name, at in watermarks.items()
        )
        uncompacted_df = archive_df.filter(is_uncompacted)
        timeline = Timeline(
            uncompacted_df.unionByName(_restore_snapshots(draft, watermarks))
            if watermarks
            else uncompacted_df
        )
        movement = col("movement")
        action = when(movement == "removed", "remove").otherwise("put")
        changes_df = (
            classify_key_movements(timeline)
            .filter(is_uncompacted & (movement != "unchanged"))
            .select(
                *ROW_KEY,
                "snapshot_at",
                action.alias("action"),
                col("documents").alias("document_count"),
            )
        )
        join_keys = [*ROW_JOIN_KEYS, "snapshot_at"]
        entries_df = append_batch(draft, COMPACT_ENTRIES, changes_df).select(join_keys)
        tables = {
            COMPACT_DOCUMENTS: salted_lookup(
                uncompacted_df, entries_df, join_keys, "left_semi", nulls_match=True
            ),
            COMPACT_TIMES: timeline.states()
            .filter(is_uncompacted)
            .select(*SNAPSHOT_KEY)
            .hint("rebalance"),
        }
        run_concurrently(
            store.spark, lambda name: append_batch(draft, name, tables[name]), tables
        )
        return draft.read(COMPACT_ENTRIES)


def restore_snapshot(store: Store, entity: Entity, as_of: datetime) -> DataFrame:
    """Rebuild the snapshot in effect at ``as_of`` from the compact archive. Return no rows if none is recent enough."""
    draft = store.begin()
    return _restore_snapshots(
        draft,
        Timeline(filter_by_entity(draft.read(COMPACT_TIMES), entity)).live_at(as_of),
    )


def rewind_derived_tables(draft: Draft, start_times: Mapping[Ledger, datetime]) -> None:
    """Rewind derived tables after each ledger's archive was corrected from its start time onward.

    Affected snapshots are dropped from the compact archive so the next compaction reprocesses them.
    Version tables are rolled back and updated immediately.
    """
    cutoffs = {ledger.entity.name: start for ledger, start in start_times.items()}
    is_unaffected = coalesce(col("snapshot_at") < time_by_entity(cutoffs), lit(True))
    for name in filter(draft.has_rows, COMPACT_ARCHIVE if start_times else ()):
        draft.replace(name, draft.read(name).filter(is_unaffected))
    for ledger, start in start_times.items():
        watermark = _get_version_watermark(ledger)
        if watermark and watermark > start:
            new_watermark = (
                StoredTimeline([ledger]).newest(start).get(ledger.entity.name)
            )
            if new_watermark:
                ledger.replace(
                    VERSIONS, get_versions_as_of(ledger.read(VERSIONS), new_watermark)
                )
            draft.set_note(
                ledger.name(VERSIONS),
                new_watermark and {"until": new_watermark.isoformat()},
            )
            _update_versions(ledger)


def compact_log(store: Store, log_df: DataFrame) -> DataFrame:
    """Deduplicate a log, write it partitioned by entity and month, and return the written rows.

    ``copies`` holds each row's occurrence count. Each task deduplicates and writes an evenly sized
    range of the log, so a month has one file per range it overlaps.
    """
    partition_cols = ["entity", "month"]
    deduplicated_df = deduplicate_with_counts(
        log_df.select(*schemas.LOG_COLUMNS, month().alias("month")),
        [*partition_cols, "changed_at"],
    )
    with store.begin() as draft:
        return draft.replace(COMPACT_LOG, deduplicated_df, partition_cols).select(
            deduplicated_df.columns
        )


def expire_snapshots(
    store: Store, keep: int, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Expire all but each entity's latest ``keep`` snapshots and return the uuids found only in the expired ones.

    These uuids are appended to the expired keys in the same commit as the pruned archive,
    so the sync never treats a returning uuid as new.
    """
    if keep < 1:
        raise ValueError("The newest snapshot must be kept")
    with store.begin() as draft:
        ledgers = open_ledgers(draft, entities)
        timeline = StoredTimeline(ledgers)
        cutoffs = timeline.oldest_of_newest(keep)
        expired_keys_df = append_by_entity(
            ledgers,
            EXPIRED_KEYS,
            find_keys_archived_only_before(timeline.archive, cutoffs),
        )
        affected_ledgers = [
            ledger for ledger in ledgers if ledger.entity.name in cutoffs
        ]
        obsolete_paths = run_concurrently(
            store.spark,
            lambda ledger: _prune_archive_before(ledger, cutoffs[ledger.entity.name]),
            affected_ledgers,
        )
    store.discard(path for paths in obsolete_paths for path in paths)
    return expired_keys_df


def purge_departed(store: Store, entity: Entity, seen_before: datetime) -> DataFrame:
    """Purge deleted uuids last seen before ``seen_before`` and return them with their row counts.

    The archive, log, version table, restored rows and compact archive are rewritten without them.
    The compact log, exports and streamed tables must be rebuilt separately.
    """
    with store.begin() as draft:
        ledger = Ledger(draft, entity)
        deleted_keys_df = find_departed_keys(
            ledger.read(ARCHIVE), ledger.read(LOG), ledger.read(MAIN), seen_before
        )
        deleted_keys_df = ledger.replace(LAST_PURGE, deleted_keys_df)
        if not ledger.has_rows(LAST_PURGE):
            return deleted_keys_df

        def purge_table(role: str) -> None:
            retained_df = salted_lookup(
                ledger.read(role), deleted_keys_df.select(KEY), [KEY], "left_anti"
            )
            if role == ARCHIVE:
                ledger.set_parts(ARCHIVE, ())
                append_snapshots([ledger], retained_df)
            else:
                ledger.replace(role, retained_df)

        roles = [
            role for role in (ARCHIVE, LOG, VERSIONS, RESTORED) if ledger.has_rows(role)
        ]
        obsolete_paths = [
            part.path for role in roles for part in ledger.table(role).parts
        ]
        run_concurrently(store.spark, purge_table, roles)
        for name in filter(draft.has_rows, (COMPACT_ENTRIES, COMPACT_DOCUMENTS)):
            obsolete_paths += [part.path for part in draft.table(name).parts]
            purge_keys_df = deleted_keys_df.select(
                KEY, lit(entity.name).alias("entity")
            )
            draft.replace(
                name,
                salted_lookup(
                    draft.read(name), purge_keys_df, ROW_JOIN_KEYS, "left_anti"
                ),
            )
    store.discard(obsolete_paths)
    return deleted_keys_df


def _get_version_watermark(ledger: Ledger) -> datetime | None:
    """Return the timestamp of the latest snapshot merged into the version table, if any."""
    watermark = (ledger.draft.note(ledger.name(VERSIONS)) or {}).get("until")
    return watermark and datetime.fromisoformat(watermark)


def _update_versions(ledger: Ledger) -> DataFrame:
    main_df = ledger.read(MAIN)
    timeline = StoredTimeline([ledger])
    if watermark := _get_version_watermark(ledger):
        for snapshot_at in [
            at for _, at, _ in timeline.snapshots(watermark) if at > watermark
        ]:
            snapshot_df = as_table(
                ledger.snapshot(snapshot_at), main_df.drop(KEY).columns, KEY
            )
            ledger.replace(
                VERSIONS,
                merge_current_state(ledger.read(VERSIONS), snapshot_df, watermark),
            )
            watermark = snapshot_at
    else:
        ledger.replace(VERSIONS, row_versions(timeline, main_df.columns))
        watermark = timeline.newest().get(ledger.entity.name)
    ledger.draft.set_note(
        ledger.name(VERSIONS), {"until": watermark and watermark.isoformat()}
    )
    return ledger.replace(
        VERSIONS, merge_current_state(ledger.read(VERSIONS), main_df, watermark)
    )


def _restore_snapshots(
    draft: Draft, snapshot_times: Mapping[str, datetime]
) -> DataFrame:
    """Rebuild each entity's compacted snapshot from every uuid's latest entry as of the given time."""
    snapshot_at = time_by_entity(snapshot_times)
    as_of_filter = any_of(
        (col("entity") == name) & (col("snapshot_at") <= timestamp_ntz_lit(at))
        for name, at in snapshot_times.items()
    )
    entries_df, documents_df = (
        draft.read(name).filter(as_of_filter)
        for name in (COMPACT_ENTRIES, COMPACT_DOCUMENTS)
    )
    latest_entries_df = entries_df.groupBy(*ROW_JOIN_KEYS).agg(
        F.max("snapshot_at").alias("snapshot_at")
    )
    snapshot_df = salted_lookup(
        documents_df,
        latest_entries_df,
        [*ROW_JOIN_KEYS, "snapshot_at"],
        "left_semi",
        nulls_match=True,
    )
    return snapshot_df.withColumn("snapshot_at", snapshot_at)


def _prune_archive_before(ledger: Ledger, cutoff: datetime) -> list[str]:
    """Drop snapshots before ``cutoff`` from the archive and return the paths it no longer references.

    Only adopted parts need rewriting, because they mix expired and retained snapshots.
    """
    parts = ledger.table(ARCHIVE).parts
    retained_parts = [
        part
        for part in parts
        if part.snapshot_at and datetime.fromisoformat(part.snapshot_at) >= cutoff
    ]
    ledger.set_parts(ARCHIVE, retained_parts)
    if adopted_parts := [part for part in parts if not part.snapshot_at]:
        append_snapshots(
            [ledger],
            ledger.read(ARCHIVE, adopted_parts).filter(
                col("snapshot_at") >= timestamp_ntz_lit(cutoff)
            ),
        )
    return [part.path for part in parts if part not in retained_parts]
