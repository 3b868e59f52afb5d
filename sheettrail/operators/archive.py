"""Queries over the snapshot archive: contents, change history and data recovery."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    conv,
    count,
    count_distinct,
    count_if,
    equal_null,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    map_from_entries,
    row_number,
    size,
    struct,
    substring,
    when,
    zeroifnull,
)

from sheettrail.entities import KEY, Entity
from sheettrail.functions.changes import (
    ROW_JOIN_KEYS,
    ROW_KEY,
    has_non_blank_uuid,
    has_uuid,
)
from sheettrail.functions.columns import all_of, differ, timestamp_ntz_lit, named_struct
from sheettrail.functions.documents import (
    document_cells,
    document_digest,
    document_fields,
)
from sheettrail.functions.text import BLANK
from sheettrail.operators import diff
from sheettrail.operators.keys import count_whole_rows
from sheettrail.operators.skew import transform_per_key, salted_lookup
from sheettrail.operators.snapshots import (
    SNAPSHOT_KEY,
    Timeline,
    as_table,
    filter_by_entity,
    time_by_entity,
)

CHANGE_TYPES = ("added", "removed", "changed", "unchanged")


def snapshot_catalog(archive: DataFrame) -> DataFrame:
    """List every snapshot with its size, its row count delta, and whether it is the entity's latest."""
    sizes = archive.groupBy(*SNAPSHOT_KEY).agg(
        count("*").alias("row_count"), count_distinct(KEY).alias("key_count")
    )
    window = Window.partitionBy("entity").orderBy("snapshot_at")
    return sizes.select(
        *SNAPSHOT_KEY,
        row_number().over(window).alias("snapshot_no"),
        "row_count",
        "key_count",
        lag("snapshot_at").over(window).alias("previous_at"),
        (col("row_count") - lag("row_count").over(window)).alias("row_delta"),
        lead("snapshot_at").over(window).isNull().alias("is_latest"),
    )


def explode_snapshot_cells(archive: DataFrame) -> DataFrame:
    """Explode documents into one row per field, regardless of their schema."""
    return archive.select(
        *SNAPSHOT_KEY, KEY, explode(document_cells()).alias("field_name", "value")
    )


def state_as_of(timeline: Timeline, main: DataFrame, as_of: datetime) -> DataFrame:
    """Return one entity's table as of a timestamp, using the main table's current columns."""
    snapshot_times = timeline.live_at(as_of)
    return (
        as_table(timeline.rows_at(snapshot_times), main.columns)
        if snapshot_times
        else main
    )


def diff_snapshots(timeline: Timeline, old_at: datetime, new_at: datetime) -> DataFrame:
    """Return changed cells, new rows and deleted rows between the snapshots in effect at two timestamps."""
    old_times = timeline.live_at(old_at)
    new_times = timeline.live_at(new_at)
    entity_names = [
        name
        for name, snapshot_at in old_times.items()
        if new_times.get(name, snapshot_at) != snapshot_at
    ]
    old_state, new_state = (
        diff.build_snapshot_state(
            timeline.rows_at({name: times[name] for name in entity_names}),
            ROW_JOIN_KEYS,
        )
        for times in (old_times, new_times)
    )
    return diff.compare_states(old_state, new_state).select(
        *ROW_KEY, "kind", *diff.DIFFERENCE
    )


def detect_schema_drift(
    timeline: Timeline, main_tables: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Find fields added or dropped between consecutive states, treating the main table as the final state."""
    schemas = timeline.archive.groupBy(
        *SNAPSHOT_KEY, document_fields().alias("fields")
    ).count()
    for entity, table in main_tables.items():
        schemas = schemas.union(
            table.select(
                lit(entity.name),
                timestamp_ntz_lit(None),
                lit(table.columns),
                count("*"),
            )
        )
    # Each state is part of two transitions. A field on both sides of one gets both labels and is filtered out.
    transitions = array(
        named_struct(from_at="previous_at", to_at="snapshot_at", change=lit("added")),
        named_struct(from_at="snapshot_at", to_at="next_at", change=lit("dropped")),
    )
    return (
        timeline.place(schemas, main_tables)
        .select("entity", "fields", "count", inline(transitions))
        .filter(isnotnull("from_at"))
        .withColumn("field_name", explode("fields"))
        .groupBy("entity", "from_at", "field_name", "to_at")
        .agg(
            collect_set("change").alias("change"),
            F.sum("count").alias("document_count"),
        )
        .filter(size("change") == 1)
        .withColumn("change", get("change", 0))
    )


def compute_field_completeness(timeline: Timeline) -> DataFrame:
    """Count the documents in which each field is absent, null, blank or filled, per snapshot."""
    value = col("value")
    conditions = {
        "null_count": value.isNull(),
        "nan_count": value == BLANK,
        "filled_count": value != BLANK,
    }
    field_counts = (
        explode_snapshot_cells(timeline.archive)
        .groupBy(*SNAPSHOT_KEY, "field_name")
        .agg(
            named_struct(
                **{name: count_if(condition) for name, condition in conditions.items()}
            ).alias("counts")
        )
        .groupBy("entity", "field_name")
        .agg(
            map_from_entries(collect_list(struct("snapshot_at", "counts"))).alias(
                "by_snapshot"
            )
        )
    )

    def get_count(name: str, time_column: str = "snapshot_at") -> Column:
        return zeroifnull(col("by_snapshot")[col(time_column)][name])

    filled_count = get_count("filled_count")
    return field_counts.join(timeline.states(), "entity").select(
        *SNAPSHOT_KEY,
        "field_name",
        (col("state_rows") - sum(map(get_count, conditions))).alias("absent_count"),
        *(get_count(name).alias(name) for name in conditions),
        (filled_count / col("state_rows")).alias("filled_share"),
        when(
            isnotnull("previous_at"),
            filled_count - get_count("filled_count", "previous_at"),
        ).alias("filled_delta"),
    )


def classify_key_movements(timeline: Timeline) -> DataFrame:
    """Return each uuid's ``documents`` count per snapshot and its change type (``movement``) since the previous one.

    A uuid's documents are compared as a multiset, using their count and the sum of 120 bits of their
    digests. Sums allow partial aggregation, so no documents are shuffled and no keys are collected.
    """
    digest_sums = (
        F.sum(conv(substring("digest", start, 15), 16, 10).cast("decimal(28)"))
        for start in (1, 16)
    )
    fingerprints = (
        timeline.archive.withColumn("digest", document_digest())
        .groupBy(*ROW_JOIN_KEYS, "snapshot_at")
        .agg(
            count("*").alias("documents"),
            struct(count("*"), *digest_sums).alias("content"),
        )
    )
    window = Window.partitionBy(*ROW_JOIN_KEYS).orderBy("state_no")
    state_no = col("state_no")
    change_type = (
        when(differ(lag(state_no).over(window), state_no - 1), "added")
        .when(lag("content").over(window) == col("content"), "unchanged")
        .otherwise("changed")
    )
    is_removed_next = isnotnull("next_at") & differ(
        lead(state_no).over(window), state_no + 1
    )
    current_row = struct("snapshot_at", "previous_at", "movement", "documents")
    removal_row = named_struct(
        snapshot_at="next_at",
        previous_at="snapshot_at",
        movement=lit("removed"),
        documents=lit(0),
    )
    return (
        timeline.place(fingerprints)
        .withColumns({"movement": change_type, "leaves": is_removed_next})
        .select(
            *ROW_KEY,
            inline(
                when(col("leaves"), array(current_row, removal_row)).otherwise(
                    array(current_row)
                )
            ),
        )
    )


def snapshot_churn(timeline: Timeline) -> DataFrame:
    """Count keys added, removed, changed and unchanged since the previous snapshot, and flag redundant snapshots."""
    change_type = col("movement")
    return (
        classify_key_movements(timeline)
        .filter(isnotnull("previous_at"))
        .groupBy(*SNAPSHOT_KEY, "previous_at")
        .agg(
            *(
                count_if(change_type == name).alias(f"{name}_keys")
                for name in CHANGE_TYPES
            ),
            bool_and(change_type == "unchanged").alias("is_redundant"),
        )
    )


def get_last_archived_deleted_rows(archive: DataFrame, main: DataFrame) -> DataFrame:
    """Return the last archived rows for uuids that are no longer in one entity's main table."""
    keyed_archive = archive.filter(has_non_blank_uuid())
    deleted_keys = (
        keyed_archive.select(KEY, "snapshot_at")
        .union(main.select(KEY, timestamp_ntz_lit(None)))
        .groupBy(KEY)
        .agg(
            F.max("snapshot_at").alias("snapshot_at"),
            bool_or(isnull("snapshot_at")).alias("is_current"),
        )
        .filter(~col("is_current"))
    )
    documents = salted_lookup(
        keyed_archive, deleted_keys, [KEY, "snapshot_at"], "left_semi"
    )
    return as_table(
        documents, main.columns, col("snapshot_at").alias("last_archived_at")
    ).distinct()


def find_keys_archived_only_before(
    archive: DataFrame, cutoffs: Mapping[str, datetime]
) -> DataFrame:
    """Find uuids archived only before their entity's cutoff, with their first and last snapshot times and row count."""
    return (
        archive.filter(has_uuid())
        .groupBy(*ROW_KEY)
        .agg(
            F.min("snapshot_at").alias("first_archived_at"),
            F.max("snapshot_at").alias("last_archived_at"),
            count("*").alias("expired_rows"),
        )
        .filter(col("last_archived_at") < time_by_entity(cutoffs))
    )


def find_departed_keys(
    archive: DataFrame, log: DataFrame, main: DataFrame, seen_before: datetime
) -> DataFrame:
    """Find one entity's deleted uuids last seen before ``seen_before``, with their archive and log row counts."""
    return (
        archive.select(KEY, "snapshot_at")
        .unionByName(log.select(KEY, "changed_at"), allowMissingColumns=True)
        .unionByName(
            main.select(KEY, lit(True).alias("is_current")), allowMissingColumns=True
        )
        .filter(has_non_blank_uuid())
        .groupBy(KEY)
        .agg(
            F.max(coalesce("snapshot_at", "changed_at")).alias("last_seen_at"),
            count("snapshot_at").alias("archive_rows"),
            count("changed_at").alias("log_rows"),
            count("is_current").alias("main_rows"),
        )
        .filter(
            (col("main_rows") == 0)
            & (col("last_seen_at") < timestamp_ntz_lit(seen_before))
        )
        .drop("main_rows")
    )


def compute_rollback_effects(current: DataFrame, target: DataFrame) -> DataFrame:
    """Return the uuids that would be restored, removed or reverted by replacing ``current`` with ``target``."""
    action = when(col("rows_before") == 0, "restored").when(
        col("rows_after") == 0, "removed"
    )
    return (
        count_whole_rows(current, target)
        .groupBy(KEY)
        .agg(
            F.sum("old_count").alias("rows_before"),
            F.sum("new_count").alias("rows_after"),
            bool_or(differ("old_count", "new_count")).alias("differs"),
        )
        .filter("differs")
        .select(
            KEY,
            action.otherwise("reverted").alias("action"),
            "rows_before",
            "rows_after",
        )
    )


def find_missing_log_rows(
    timeline: Timeline, log: DataFrame, entities: Sequence[Entity]
) -> DataFrame:
    """Find rows implied by consecutive snapshots but missing from the log, timestamped with their run's start.

    Only uuids that identify a single row on both sides are compared. All runs are checked in one
    pass by ordering each uuid's documents by snapshot time.
    """
    documents = filter_by_entity(timeline.archive, *entities).filter(
        has_non_blank_uuid()
    )
    transitions = transform_per_key(
        documents, ROW_JOIN_KEYS, partial(_get_snapshot_transitions, timeline=timeline)
    )
    differences = diff.explode_differences(
        transitions,
        [*ROW_KEY, "run_at", "until"],
        diff.get_required_log_fields(entities),
    )
    expected = diff.as_log_rows(differences, entities, col("run_at"), "until")

    first_snapshot_at = timeline.states().agg(F.min("snapshot_at")).first()[0]
    join_keys = [*ROW_JOIN_KEYS, *diff.DIFFERENCE]
    logged = (
        log.filter(
            has_non_blank_uuid()
            & (col("changed_at") >= timestamp_ntz_lit(first_snapshot_at))
        )
        .select(*join_keys, "changed_at")
        .distinct()
    )
    keys_match = all_of(
        equal_null(f"expected.{column}", f"logged.{column}") for column in join_keys
    )
    logged_at = col("logged.changed_at")
    in_run = (logged_at >= col("expected.changed_at")) & (logged_at < col("until"))
    return (
        expected.alias("expected")
        .join(logged.alias("logged"), keys_match & in_run, "left_anti")
        .drop("until")
    )


def _get_snapshot_transitions(documents: DataFrame, timeline: Timeline) -> DataFrame:
    """Return each uuid's first insert, updates and deletes, with the run's ``old`` and ``new`` cells."""
    single_document = when(count("*") == 1, F.max("data"))
    states = timeline.place(
        documents.groupBy(*ROW_JOIN_KEYS, "snapshot_at").agg(
            single_document.alias("data")
        )
    )
    window = Window.partitionBy(*ROW_JOIN_KEYS).orderBy("snapshot_at")
    flagged_states = states.withColumns(
        {
            "appears": isnotnull("previous_at")
            & lag("snapshot_at").over(window).isNull(),
            "stays": equal_null(lead("snapshot_at").over(window), "next_at"),
            "next_data": lead("data").over(window),
        }
    )

    def build_transition(
        condition: Column,
        kind: str,
        start_column: str,
        end_column: str,
        data_column: str,
    ) -> Column:
        return when(
            condition,
            named_struct(
                kind=lit(kind), run_at=start_column, until=end_column, new=data_column
            ),
        )

    in_next_snapshot = col("stays")
    transitions = array(
        build_transition(col("appears"), "new", "previous_at", "snapshot_at", "data"),
        build_transition(
            ~in_next_snapshot, "deleted", "snapshot_at", "next_at", "data"
        ),
        build_transition(
            in_next_snapshot & (col("data") != col("next_data")),
            "changed",
            "snapshot_at",
            "next_at",
            "next_data",
        ),
    )
    return (
        flagged_states.filter(isnotnull("data"))
        .select(*ROW_KEY, "data", inline(transitions))
        .filter(isnotnull("kind"))
        .withColumns({"old": document_cells("data"), "new": document_cells("new")})
    )
