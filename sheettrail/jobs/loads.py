"""Load a pull into a main table by full refresh or merge. Neither mode records history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from sheettrail import schemas
from sheettrail.entities import Entity
from sheettrail.operators.intake import primary_key_violations, get_rejection_reason
from sheettrail.operators.keys import compute_merge_actions
from sheettrail.sources.ledger import MAIN, Ledger
from sheettrail.sources.pulls import Pull
from sheettrail.sources.store import Part, Store, Table

logger = logging.getLogger(__name__)

QUARANTINE = "quarantine"
LAST_MERGE = "last_merge"


def refresh_main(
    store: Store, entity: Entity, pull: Pull, *, add_columns: bool = False
) -> bool:
    """Overwrite the main table with a pull, without archiving or logging. Return False if the pull is rejected.

    With ``add_columns``, unknown headers become new columns and empty headers are ignored.
    Columns are never dropped: any that are missing from the pull are loaded as null.
    """
    with store.begin() as draft:
        ledger = Ledger(draft, entity)
        columns = ledger.read(MAIN).columns
        if add_columns:
            columns = pull.widened(columns)
        if _check_refused(
            pull,
            get_rejection_reason(pull, entity, columns, ignore_unknown=add_columns),
        ):
            return False
        ledger.replace(MAIN, pull.as_table(columns))
    return True


def merge_into_main(store: Store, entity: Entity, pull: Pull) -> DataFrame | None:
    """Merge a pull into the main table by primary key, applying inserts, updates and deletes.

    Returns each key's ``action``, ``changed_fields`` count and display value, or None if the pull
    is rejected. If nothing changed, the table's files are left untouched.

    The join result is written once and backs both the new main table (excluding deletes) and
    ``last_merge`` (all rows). The merge metadata columns are named so they can't collide with worksheet columns.
    """
    with store.begin() as draft:
        ledger = Ledger(draft, entity)
        main_df = ledger.read(MAIN)
        if _check_refused(pull, get_rejection_reason(pull, entity, main_df.columns)):
            return None
        action = col("merge-action")
        actions_df = compute_merge_actions(
            main_df, pull.as_table(main_df.columns), entity
        ).selectExpr(
            "content.*",
            "action AS `merge-action`",
            "changed_fields AS `merge-fields`",
            "action = 'delete' AS `is-gone`",
        )
        count_exprs = (
            count_if(action == name).alias(name) for name in ("keep", "delete")
        )
        written_part = store.write(
            ledger.name(MAIN), actions_df, *count_exprs, partition_by=["is-gone"]
        )
        deleted_part = Part(
            f"{written_part.path}/is-gone=true", {"rows": written_part.counts["delete"]}
        )
        merged_part = Part(
            f"{written_part.path}/is-gone=false",
            {"rows": written_part.rows - deleted_part.rows},
        )
        if written_part.counts["keep"] < written_part.rows:
            ledger.set_parts(MAIN, [merged_part])
        report_table = Table(
            f"{schemas.text_schema(main_df.columns)}, `merge-action` string, `merge-fields` int"
        )
        draft.set_table(
            ledger.name(LAST_MERGE), report_table.plus(merged_part, deleted_part)
        )
    result_cols = action.alias("action"), col("merge-fields").alias("changed_fields")
    return ledger.read(LAST_MERGE).select(
        entity.primary_key, *result_cols, entity.display
    )


def quarantine_key_violations(
    store: Store, headers_df: DataFrame, rows_df: DataFrame
) -> DataFrame:
    """Quarantine rows that violate a primary key, with their raw cells, for the worksheet's editors to fix."""
    with store.begin() as draft:
        return draft.replace(QUARANTINE, primary_key_violations(headers_df, rows_df))


def _check_refused(pull: Pull, reason: str | None) -> bool:
    if reason:
        logger.warning(
            "%s at %s: refused, as %s", pull.worksheet, pull.pulled_at, reason
        )
    return reason is not None
