"""Domain-specific reports on accounts and their centers, people and software."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    lit,
    regexp_extract,
    struct,
    translate,
    trunc,
    when,
    zeroifnull,
)

from sheettrail.entities import (
    ACCOUNT,
    ACCOUNTS,
    CENTER_CODE,
    CENTERS,
    FUNCTIONS,
    KEY,
    FOREIGN_KEYS,
    PROSPECTS,
    TECH,
    Entity,
)
from sheettrail.functions.changes import (
    ROW_KEY,
    day,
    has_non_blank_uuid,
    has_uuid,
    is_deletion,
    is_edit,
    is_new,
    month,
)
from sheettrail.functions.columns import (
    case_when,
    differ,
    timestamp_ntz_lit,
    null_string,
    named_struct,
)
from sheettrail.functions.text import is_blank, is_filled, without_case_and_spaces
from sheettrail.operators.skew import lookup, salted_lookup
from sheettrail.operators.snapshots import Timeline, as_table, filter_by_entity

COPIED_CENTER_FIELDS = (
    ACCOUNT,
    "center_name",
    "center_type",
    "center_focus",
    "center_city",
)
ACCOUNT_DETAILS = ("account_hq_industry", "account_hq_country")

_HEADCOUNT_PATTERN = r"\A([0-9]{1,9})(\.0)?\z"


def get_account_name_changes(log: DataFrame) -> DataFrame:
    """Return log rows, for any entity, in which one non-blank account name was replaced by another."""
    return log.filter(
        (col("field_name") == ACCOUNT) & is_filled("old_value") & is_filled("new_value")
    )


def account_activity(log: DataFrame, centers: DataFrame) -> DataFrame:
    """Count changes across all entities per account and month. Function rows are joined to accounts by center code."""
    columns = (*ROW_KEY, "field_name", "changed_at")
    direct_changes = log.filter(col("entity") != FUNCTIONS.name).select(
        *columns, ACCOUNT
    )
    function_changes = filter_by_entity(log, FUNCTIONS).select(*columns, CENTER_CODE)
    changes_via_center = salted_lookup(
        function_changes, centers.select(CENTER_CODE, ACCOUNT), [CENTER_CODE]
    ).drop(CENTER_CODE)
    conditions = {
        "changed_cells": is_edit(),
        "new_rows": is_new(),
        "deleted_rows": is_deletion(),
    }
    return (
        direct_changes.union(changes_via_center)
        .groupBy(ACCOUNT, month().alias("month"), *ROW_KEY)
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
        .groupBy(ACCOUNT, "month")
        .agg(
            *(F.sum(name).alias(name) for name in conditions),
            count_distinct("entity").cast("int").alias("entity_count"),
            count(KEY).alias("key_count"),
        )
    )


def find_orphan_references(main_tables: Mapping[Entity, DataFrame]) -> DataFrame:
    """Find orphaned account names and center codes, flagging those that match when case and spaces are ignored."""

    def select_key_values(entity: Entity, column: str) -> DataFrame:
        return (
            main_tables[entity]
            .select(lit(entity.name), lit(column), column)
            .toDF("entity", "field_name", "value")
        )

    child_values = reduce(
        DataFrame.union,
        (
            select_key_values(child, fk.column)
            for fk in FOREIGN_KEYS
            for child in fk.holders
        ),
    )
    parent_values = reduce(
        DataFrame.union,
        (select_key_values(fk.target, fk.column) for fk in FOREIGN_KEYS),
    )
    parent_keys = (
        parent_values.filter(isnotnull("value"))
        .select("value", "field_name")
        .distinct()
    )
    normalized_value = without_case_and_spaces("value").alias("loose")
    orphans = (
        child_values.filter(is_filled("value"))
        .groupBy("value", "field_name", "entity")
        .agg(count("*").alias("row_count"))
        .join(parent_keys, ["value", "field_name"], "left_anti")
    )
    normalized_keys = parent_keys.select(
        normalized_value, "field_name", lit(True).alias("is_near")
    ).distinct()
    return lookup(
        orphans.select("*", normalized_value), normalized_keys, ["loose", "field_name"]
    ).select(
        "entity",
        "field_name",
        "value",
        "row_count",
        isnotnull("is_near").alias("near_match"),
    )


def find_copied_field_mismatches(services: DataFrame, centers: DataFrame) -> DataFrame:
    """Find denormalized center fields in service rows that differ from the center's own values."""
    center_values = centers.select(
        CENTER_CODE, struct(*COPIED_CENTER_FIELDS).alias("center")
    )
    service_values = services.filter(is_filled(CENTER_CODE)).select(
        KEY, CENTER_CODE, *COPIED_CENTER_FIELDS
    )
    value_pairs = [
        named_struct(
            field_name=lit(name), service_value=name, center_value=f"center.{name}"
        )
        for name in COPIED_CENTER_FIELDS
    ]
    return (
        salted_lookup(service_values, center_values, [CENTER_CODE], "inner")
        .select(KEY, CENTER_CODE, inline(array(value_pairs)))
        .filter(differ("service_value", "center_value"))
        .withColumn("is_blank", is_blank("service_value"))
    )


def enrich_changes_with_account(
    log: DataFrame, timeline: Timeline, accounts: DataFrame
) -> DataFrame:
    """Enrich log rows of dependent worksheets with their account's industry and country at the time of the change.

    Only rows after the oldest accounts snapshot are included. The state in effect for each row is
    resolved from snapshot timestamps alone, which turns the as-of join into an equi-join on state
    and account name. If several accounts share a name, the one with the smallest uuid is used.
    """
    snapshots = filter_by_entity(timeline.archive, ACCOUNTS)
    details = struct(col(KEY).alias("account_uuid"), *ACCOUNT_DETAILS)
    account_states = (
        as_table(snapshots, (ACCOUNT, *ACCOUNT_DETAILS), KEY, "snapshot_at")
        .union(accounts.select(ACCOUNT, *ACCOUNT_DETAILS, KEY, timestamp_ntz_lit(None)))
        .groupBy(ACCOUNT, "snapshot_at")
        .agg(F.min(when(has_uuid() & is_filled(ACCOUNT), details)).alias("account"))
    )
    first_snapshot_at = timeline.oldest().get(ACCOUNTS.name)
    child_entities = [
        child for fk in FOREIGN_KEYS if fk.target == ACCOUNTS for child in fk.holders
    ]
    columns = (*ROW_KEY, "field_name", "changed_at", ACCOUNT)
    changes = (
        filter_by_entity(log, *child_entities)
        .filter(col("changed_at") > timestamp_ntz_lit(first_snapshot_at))
        .select(*columns)
    )
    changes_with_snapshot = timeline.with_live_snapshot(changes, ACCOUNTS, "changed_at")
    return salted_lookup(
        changes_with_snapshot,
        account_states,
        [ACCOUNT, "snapshot_at"],
        nulls_match=True,
    ).select(*columns, "account.*")


def headcount_changes(log: DataFrame) -> DataFrame:
    """Compute the net center headcount change per account and quarter, parsing hand-typed numbers such as ``1,200``."""

    def parse_headcount(column: str) -> Column:
        return regexp_extract(
            translate(column, ", ", ""), _HEADCOUNT_PATTERN, 1
        ).try_cast("bigint")

    growth = col("growth")
    return (
        filter_by_entity(log, CENTERS)
        .filter((col("field_name") == "center_employees") & has_non_blank_uuid())
        .select(ACCOUNT, KEY, "changed_at", "old_value", "new_value")
        .distinct()
        .withColumn(
            "growth", parse_headcount("new_value") - parse_headcount("old_value")
        )
        .groupBy(ACCOUNT, trunc(day(), "quarter").alias("quarter"))
        .agg(
            count("*").alias("change_count"),
            count_if(growth.isNull()).alias("unreadable"),
            count_if(growth > 0).alias("increases"),
            count_if(growth < 0).alias("decreases"),
            zeroifnull(F.sum(growth)).alias("net_change"),
        )
    )


def find_prospect_job_moves(log: DataFrame) -> DataFrame:
    """Find prospects whose account changed, excluding account renames and case or spacing changes."""
    changes = get_account_name_changes(log).withColumnsRenamed(
        {"old_value": "from_account", "new_value": "to_account"}
    )
    account_columns = ["from_account", "to_account"]
    candidates = filter_by_entity(changes, PROSPECTS).filter(
        has_non_blank_uuid() & differ(*map(without_case_and_spaces, account_columns))
    )
    renames = filter_by_entity(changes, ACCOUNTS).select(*account_columns).distinct()
    moves = (
        salted_lookup(candidates, renames, account_columns, "left_anti")
        .groupBy(KEY, "changed_at", *account_columns)
        .agg(F.max("prospect_full_name").alias("prospect_full_name"))
    )
    titles = (
        filter_by_entity(log, PROSPECTS)
        .filter((col("field_name") == "prospect_title") & has_non_blank_uuid())
        .groupBy(KEY, "changed_at")
        .agg(F.max("new_value").alias("new_title"))
    )
    return lookup(moves, titles, [KEY, "changed_at"])


def compute_software_adoption(log: DataFrame) -> DataFrame:
    """Count installations added, removed and switched per product and month, with a running net total."""
    gain_events = {TECH.new_marker: "added", TECH.display: "switched_in"}
    loss_events = {TECH.deleted_marker: "removed", TECH.display: "switched_out"}
    event_structs = array(
        named_struct(
            software="new_value",
            event=case_when("field_name", gain_events, null_string()),
        ),
        named_struct(
            software="old_value",
            event=case_when("field_name", loss_events, null_string()),
        ),
    )
    event_types = ("added", "removed", "switched_in", "switched_out")
    net_change = sum(map(col, gain_events.values())) - sum(
        map(col, loss_events.values())
    )
    return (
        filter_by_entity(log, TECH)
        .filter(
            has_non_blank_uuid() & col("field_name").isin(*gain_events, *loss_events)
        )
        .select(KEY, "changed_at", "field_name", "old_value", "new_value")
        .distinct()
        .select(month().alias("month"), inline(event_structs))
        .filter(isnotnull("event") & is_filled("software"))
        .groupBy("software", "month")
        .agg(*(count_if(col("event") == event).alias(event) for event in event_types))
        .withColumn(
            "running_net",
            F.sum(net_change).over(Window.partitionBy("software").orderBy("month")),
        )
    )
