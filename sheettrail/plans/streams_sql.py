"""DuckDB SQL queries that reproduce the final results of ``plans.streams``."""

from sheettrail.entities import TECH
from sheettrail.plans.common_sql import ENTITIES_CTE, IS_EDIT, KIND, PULLS
from sheettrail.plans.syncs_sql import runs
from sheettrail.schemas import log_columns

STREAM_SYNC_PULLS = (
    f"{runs()} SELECT {', '.join(log_columns(TECH))} FROM run_log WHERE entity = 'tech'"
)

STREAM_CURRENT_TABLES = f"""
WITH {ENTITIES_CTE}, {PULLS},
outcomes AS (
    SELECT *, CASE WHEN NOT accepted THEN 'refused'
                   WHEN pulled_at < max(pulled_at) FILTER (accepted) OVER (PARTITION BY worksheet ORDER BY pull_id)
                   THEN 'stale'
                   ELSE 'applied' END AS outcome
    FROM verdicts)
SELECT pull_id, worksheet, pulled_at, outcome, IF(outcome = 'applied', data_rows, 0) AS loaded_rows,
       outcome = 'applied' AND pull_id = max(pull_id) OVER (PARTITION BY worksheet, outcome) AS is_current
FROM outcomes"""

STREAM_CHANGE_COUNTS = f"""
SELECT changed_at::DATE AS day, entity, {KIND} AS kind, count(*) AS change_count,
       count(*) FILTER (coalesce(uuid, 'nan') = 'nan') AS blank_key_count, max(changed_at) AS last_changed_at
FROM change_log GROUP BY ALL"""

STREAM_LATEST_CELLS = f"""
SELECT entity, uuid, field_name, first(new_value ORDER BY changed_at DESC, new_value DESC NULLS LAST) AS value,
       max(changed_at) AS last_changed_at, count(*) AS change_count
FROM change_log WHERE uuid IS NOT NULL AND {IS_EDIT} GROUP BY ALL"""

STREAM_EDIT_SESSIONS = f"""
WITH gaps AS (
    SELECT *, changed_at > lag(changed_at) OVER (PARTITION BY entity,
           uuid ORDER BY changed_at) + INTERVAL 240 HOURS AS follows_gap
    FROM change_log WHERE uuid IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (PARTITION BY entity, uuid ORDER BY changed_at) AS session_no
    FROM gaps)
SELECT entity, uuid, min(changed_at) AS started_at, max(changed_at) AS ended_at, count(*) AS change_count,
       count(*) FILTER ({KIND} = 'deleted') AS deletion_count
FROM numbered GROUP BY entity, uuid, session_no"""

STREAM_KEY_REGISTRY = """
SELECT entity, uuid, min(snapshot_at) AS first_archived_at, max(snapshot_at) AS last_archived_at,
       count(DISTINCT snapshot_at) AS snapshot_count, count(*) AS row_count
FROM main_history WHERE uuid IS NOT NULL GROUP BY ALL"""

STREAM_DELETION_ALERTS = f"""
WITH owners AS (
    SELECT account_global_legal_name, uuid AS account_uuid, account_coverage FROM accounts_main
    QUALIFY uuid = min(uuid) OVER (PARTITION BY account_global_legal_name))
SELECT DISTINCT entity, uuid, changed_at, account_global_legal_name, old_value AS deleted_value, account_uuid,
       account_coverage
FROM change_log JOIN owners USING (account_global_legal_name)
WHERE {KIND} = 'deleted' AND account_global_legal_name <> 'nan'"""

STREAM_RENAME_PROPAGATION = """
WITH names AS (
    SELECT * FROM change_log WHERE field_name = 'account_global_legal_name' AND uuid <> 'nan' AND old_value <> 'nan'
    AND new_value <> 'nan')
SELECT DISTINCT r.uuid AS account_uuid, r.changed_at AS renamed_at, old_value AS old_name, new_value AS new_name,
       f.entity, f.uuid, f.changed_at AS followed_at
FROM names r JOIN names f USING (old_value, new_value)
WHERE r.entity = 'accounts' AND f.entity <> 'accounts'
  AND f.changed_at BETWEEN r.changed_at AND r.changed_at + INTERVAL 720 HOURS"""
