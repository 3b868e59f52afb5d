"""DuckDB SQL equivalents of ``plans.syncs``."""

from sheettrail.entities import (
    ACCOUNTS,
    CENTERS,
    FUNCTIONS,
    PROSPECTS,
    SERVICES,
    TECH,
    Entity,
)
from sheettrail.plans.common_sql import (
    DOCUMENTS_CTE,
    ENTITIES_CTE,
    LOG_ROW,
    MAINS_CTE,
    LATEST_SNAPSHOTS_CTE,
    PULLS,
    PULLS_WITH_NULL_BLANKS,
    differences,
)
from sheettrail.schemas import log_columns


def runs(
    keep_main: str = "true",
    keep_archive: str = "true",
    *,
    returning_keys: bool = False,
    pulls: str = PULLS,
    chosen: str = "true",
) -> str:
    """Build CTEs that apply the accepted pulls matching ``chosen`` in chronological order, ending in ``run_log``.

    Each run is diffed against the latest non-empty prior state: an earlier pull (run 1 and up),
    the main table (run 0), or the latest snapshot (run -1). With ``returning_keys``, it is diffed
    against the previous pull even if that pull is empty.
    """
    baseline_filter = (
        "this_run = 1 OR run_no = this_run - 1" if returning_keys else "true"
    )
    return f"""
WITH {ENTITIES_CTE}, {MAINS_CTE}, {DOCUMENTS_CTE}, {LATEST_SNAPSHOTS_CTE}, {pulls},
runs AS (
    SELECT pull_id, worksheet AS entity, pulled_at, is_earliest,
           row_number() OVER (PARTITION BY worksheet ORDER BY pulled_at) AS run_no
    FROM verdicts v WHERE accepted AND {chosen}),
contents AS (
    SELECT entity, -1 AS run_no, uuid, cells FROM newest WHERE {keep_archive}
    UNION ALL SELECT entity, 0, uuid, cells FROM mains WHERE {keep_main}
    UNION ALL SELECT entity, run_no, uuid, cells FROM loaded JOIN runs USING (pull_id, entity)),
earlier AS (
    SELECT r.pull_id, c.*, r.run_no AS this_run
    FROM runs r JOIN contents c ON c.entity = r.entity AND c.run_no < r.run_no),
old_rows AS (SELECT * FROM earlier WHERE {baseline_filter} QUALIFY run_no = max(run_no) OVER (PARTITION BY pull_id)),
known AS (
    SELECT pull_id, entity, uuid FROM earlier
    UNION SELECT pull_id, entity, uuid FROM runs JOIN main_history USING (entity) WHERE {keep_archive}),
{differences('old_rows', 'loaded', 'pull_id, entity, uuid', 'old_rows' if returning_keys else 'known')},
run_log AS (
    SELECT {LOG_ROW}, pulled_at AS changed_at, pull_id, kind, is_earliest
    FROM differences d JOIN entities USING (entity) JOIN runs USING (pull_id, entity))"""


def _build_earliest_run_sql(entity: Entity, keep_main: str = "true") -> str:
    columns = ", ".join(log_columns(entity))
    return f"{runs(keep_main)} SELECT {columns} FROM run_log WHERE is_earliest AND entity = '{entity.name}'"


SYNC_ACCOUNTS = _build_earliest_run_sql(ACCOUNTS)
SYNC_CENTERS = _build_earliest_run_sql(CENTERS)
SYNC_FUNCTIONS = _build_earliest_run_sql(FUNCTIONS)
SYNC_PROSPECTS = _build_earliest_run_sql(PROSPECTS)
SYNC_SERVICES = _build_earliest_run_sql(SERVICES)
SYNC_TECH = _build_earliest_run_sql(TECH)
SYNC_AFTER_FAILED_LOAD = _build_earliest_run_sql(CENTERS, keep_main="false")

SYNC_ALL_ENTITIES = f"{runs()} SELECT * EXCLUDE (pull_id, kind, is_earliest) FROM run_log WHERE is_earliest"

SYNC_FIRST_RUN = f"""{runs('false', 'false')}
SELECT entity, uuid, field_name, old_value, new_value, changed_at FROM run_log WHERE is_earliest"""

SYNC_RESTART_AFTER_STOP = f"""{runs()},
run AS (SELECT * FROM runs WHERE entity = 'prospects' AND is_earliest),
stored(table_name, stamped_at, uuid) AS (
    SELECT 'main', NULL::TIMESTAMP, uuid FROM loaded SEMI JOIN run USING (pull_id)
    UNION ALL SELECT 'main', NULL, uuid FROM prospects_main WHERE NOT EXISTS (FROM run)
    UNION ALL SELECT 'archive', snapshot_at, uuid FROM main_history WHERE entity = 'prospects'
    UNION ALL SELECT 'archive', pulled_at, uuid FROM mains JOIN run USING (entity)
    UNION ALL SELECT 'log', changed_at, uuid FROM change_log WHERE entity = 'prospects'
    UNION ALL SELECT 'log', changed_at, uuid FROM run_log SEMI JOIN run USING (pull_id))
SELECT table_name, stamped_at, count(*) AS row_count, count(DISTINCT uuid) AS key_count FROM stored GROUP BY ALL"""

SYNC_LOGGING_RETURNING_KEYS = f"{runs(returning_keys=True)} SELECT * EXCLUDE (pull_id, kind, is_earliest) FROM run_log"

SYNC_BLANKS_AS_NULLS = f"""{runs(pulls=PULLS_WITH_NULL_BLANKS)}
SELECT * EXCLUDE (pull_id, kind, is_earliest) FROM run_log
WHERE NOT (kind = 'changed' AND old_value IS NOT DISTINCT FROM 'nan' AND new_value IS NULL)"""

_RUN_COUNTS = """
       (SELECT count(*) FROM earlier e WHERE e.pull_id = v.pull_id AND run_no = this_run - 1) AS archived_rows,
       IF(v.pull_id IN (SELECT pull_id FROM runs), data_rows, 0) AS loaded_rows,
       (SELECT count(*) FROM run_log l WHERE l.pull_id = v.pull_id AND kind = 'changed') AS changed_cells,
       (SELECT count(*) FROM run_log l WHERE l.pull_id = v.pull_id AND kind = 'new') AS new_rows,
       (SELECT count(*) FROM run_log l WHERE l.pull_id = v.pull_id AND kind = 'deleted') AS deleted_rows"""

SYNC_PULL_BACKLOG = f"{runs()} SELECT v.pull_id, worksheet, pulled_at, accepted, {_RUN_COUNTS} FROM verdicts v"

# Recurse over each worksheet's valid pulls, carrying forward the uuids of the last pull that passed the guard.
_DELETION_GUARD_CTES = """
offered AS (
    SELECT pull_id, worksheet, row_number() OVER (PARTITION BY worksheet ORDER BY pulled_at) AS step,
           (SELECT list_distinct(coalesce(list(uuid), [])) FROM loaded l WHERE l.pull_id = v.pull_id) AS uuids
    FROM verdicts v WHERE accepted),
guard AS (
    WITH RECURSIVE walk(worksheet, step, pull_id, main_keys, lost_keys, uuids) AS (
        SELECT entity, 0::BIGINT, NULL::BIGINT, NULL::BIGINT, NULL::BIGINT,
               (SELECT list_distinct(coalesce(list(uuid), [])) FROM mains m WHERE m.entity = e.entity)
        FROM entities e
        UNION ALL
        SELECT o.worksheet, o.step, o.pull_id, len(w.uuids) AS had, had - len(list_intersect(w.uuids, o.uuids)) AS lost,
               IF(4 * lost > had, w.uuids, o.uuids)
        FROM walk w JOIN offered o ON o.worksheet = w.worksheet AND o.step = w.step + 1)
    SELECT pull_id, main_keys, lost_keys, 4 * lost_keys > main_keys AS is_held FROM walk WHERE step > 0)"""

_GUARDED_RUNS = runs(
    pulls=f"{PULLS}, {_DELETION_GUARD_CTES}",
    chosen="pull_id IN (SELECT pull_id FROM guard WHERE NOT is_held)",
)
SYNC_WITH_DELETION_GUARD = f"""{_GUARDED_RUNS}
SELECT v.pull_id, worksheet, pulled_at, IF(accepted, IF(is_held, 'held', 'applied'), 'refused') AS outcome,
       main_keys, lost_keys, lost_keys / greatest(main_keys, 1) AS lost_share, {_RUN_COUNTS}
FROM verdicts v LEFT JOIN guard g ON g.pull_id = v.pull_id"""

_IS_ON_TIME = """NOT EXISTS (
    FROM sheet_pulls p WHERE p.worksheet = v.worksheet AND p.pull_id < v.pull_id AND p.pulled_at > v.pulled_at)"""

BACKFILL_LATE_PULLS = f"""
SELECT entity, changed_at, uuid, field_name, old_value, new_value,
       count(*) FILTER (NOT is_corrected) AS rows_before, count(*) FILTER (is_corrected) AS rows_after
FROM (({runs(chosen=_IS_ON_TIME)} SELECT *, false AS is_corrected FROM run_log)
      UNION ALL ({runs()} SELECT *, true FROM run_log))
GROUP BY ALL HAVING rows_before <> rows_after"""
