"""DuckDB SQL equivalents of ``plans.upkeep``."""

from sheettrail.entities import ENTITIES, PROSPECTS, TECH
from sheettrail.plans.common_sql import (
    ARCHIVE_CTES,
    KIND,
    LOG_ROW,
    MONTH,
    MOVEMENTS_CTES,
    cells_to_columns,
    differences,
)

ARCHIVE_MAIN_TABLES = " UNION ALL ".join(f"""
SELECT '{entity.name}' AS entity, TIMESTAMP '2025-07-01' AS snapshot_at, uuid, to_json(t)::VARCHAR AS data,
       {len(entity.columns)} AS field_count,
       {' + '.join(f'({column} IS NULL)::INT' for column in entity.columns)} AS null_count
FROM {entity.name}_main t""" for entity in ENTITIES)

RECOVER_LOST_CHANGES = f"""
WITH {ARCHIVE_CTES},
steps AS (SELECT entity, state_no, snapshot_at AS run_at, next_at AS until FROM states WHERE next_at IS NOT NULL),
archived AS (SELECT * FROM state_rows WHERE snapshot_at IS NOT NULL AND uuid <> 'nan'),
repeated AS (
    SELECT entity, unnest([state_no - 1, state_no]) AS state_no, uuid
    FROM (SELECT entity, state_no, uuid FROM archived GROUP BY ALL HAVING count(*) > 1)),
old_rows AS (SELECT entity, state_no, uuid, cells FROM archived),
new_rows AS (SELECT entity, state_no - 1 AS state_no, uuid, cells FROM archived),
known AS (
    SELECT s.entity, s.state_no, a.uuid
    FROM steps s JOIN archived a ON a.entity = s.entity AND a.state_no <= s.state_no),
{differences('old_rows', 'new_rows', 'entity, state_no, uuid', 'known')},
expected AS (
    SELECT {LOG_ROW}, run_at, until
    FROM differences d ANTI JOIN repeated USING (entity, state_no, uuid) JOIN steps USING (entity, state_no)
    JOIN entities USING (entity))
SELECT entity, run_at, uuid, field_name, old_value, new_value FROM expected e
WHERE NOT EXISTS (
    FROM change_log l
    WHERE l.entity = e.entity AND l.uuid = e.uuid AND l.field_name = e.field_name
      AND l.old_value IS NOT DISTINCT FROM e.old_value
      AND l.new_value IS NOT DISTINCT FROM e.new_value AND l.changed_at >= e.run_at AND l.changed_at < e.until)"""

RESTORE_DELETED_ROWS = f"""
WITH {ARCHIVE_CTES},
last_seen AS (
    SELECT cells, snapshot_at FROM documents ANTI JOIN prospects_main USING (uuid)
    WHERE entity = 'prospects' AND uuid <> 'nan'
    QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY uuid))
SELECT DISTINCT {cells_to_columns(PROSPECTS)}, snapshot_at AS last_archived_at FROM last_seen"""

ROLLBACK_MAIN_TABLE = f"""
WITH {ARCHIVE_CTES},
target AS (
    SELECT {cells_to_columns(TECH)} FROM state_rows
    WHERE entity = 'tech' AND snapshot_at >= '2025-06-10' AND coalesce(previous_at < '2025-06-10', true)),
affected AS (
    SELECT uuid FROM (FROM target EXCEPT ALL FROM tech_main) UNION SELECT uuid
    FROM (FROM tech_main EXCEPT ALL FROM target)),
sizes AS (
    SELECT uuid, (SELECT count(*) FROM tech_main m WHERE m.uuid IS NOT DISTINCT FROM a.uuid) AS rows_before,
           (SELECT count(*) FROM target t WHERE t.uuid IS NOT DISTINCT FROM a.uuid) AS rows_after
    FROM affected a WHERE EXISTS (FROM target))
SELECT uuid, CASE WHEN rows_before = 0 THEN 'restored' WHEN rows_after = 0 THEN 'removed' ELSE 'reverted' END AS action,
       rows_before, rows_after
FROM sizes"""

UNDO_LOGGED_RUN = f"""
WITH {ARCHIVE_CTES},
run AS (SELECT * FROM change_log WHERE entity = 'accounts' QUALIFY changed_at = max(changed_at) OVER ()),
edits AS (
    SELECT entity, uuid, field_name, count(DISTINCT [old_value, new_value]) AS variants, min(old_value) AS old_value,
           min(new_value) AS new_value
    FROM run JOIN entities USING (entity)
    WHERE uuid IS NOT NULL AND field_name <> 'uuid' AND list_contains(columns, field_name)
    GROUP BY ALL)
SELECT uuid, field_name,
       CASE WHEN cells IS NULL THEN 'gone' WHEN variants > 1 THEN 'ambiguous'
            WHEN cells[field_name] IS DISTINCT FROM new_value THEN 'conflict' ELSE 'undone' END AS outcome,
       cells[field_name] AS value_before, IF(outcome = 'undone', old_value, cells[field_name]) AS value_after
FROM edits LEFT JOIN mains USING (entity, uuid)"""

COMPACT_ARCHIVE = f"""
WITH {ARCHIVE_CTES}, {MOVEMENTS_CTES}
SELECT entity, uuid, snapshot_at, IF(movement = 'removed', 'remove', 'put') AS action, documents AS document_count
FROM movements WHERE movement <> 'unchanged'"""

STATE_FROM_COMPACT_ARCHIVE = f"""
WITH {ARCHIVE_CTES}
SELECT {cells_to_columns(PROSPECTS)}, snapshot_at FROM state_rows
WHERE entity = 'prospects' AND snapshot_at >= '2025-06-20' AND coalesce(previous_at < '2025-06-20', true)"""

EXPIRE_SNAPSHOTS = """
SELECT entity, uuid, min(snapshot_at) AS first_archived_at, max(snapshot_at) AS last_archived_at,
       count(*) AS expired_rows
FROM (SELECT *, dense_rank() OVER (PARTITION BY entity ORDER BY snapshot_at DESC) AS age FROM main_history)
WHERE uuid IS NOT NULL GROUP BY ALL HAVING min(age) > 3"""

PURGE_DEPARTED_PROSPECTS = """
SELECT uuid, max(seen_at) AS last_seen_at, count(*) FILTER (in_archive) AS archive_rows,
       count(*) FILTER (NOT in_archive) AS log_rows
FROM (SELECT entity, uuid, snapshot_at AS seen_at, true AS in_archive FROM main_history
      UNION ALL SELECT entity, uuid, changed_at, false FROM change_log) ANTI JOIN prospects_main USING (uuid)
WHERE entity = 'prospects' AND uuid <> 'nan' GROUP BY ALL HAVING last_seen_at < '2025-06-15'"""

COMPACT_CHANGE_LOG = (
    f"SELECT *, {MONTH} AS month, count(*) AS copies FROM change_log GROUP BY ALL"
)

EXPORT_CHANGE_FEED = f"""
WITH messages AS (
    SELECT entity, uuid, changed_at, list_position(['new', 'changed', 'deleted'], {KIND}) AS step,
           list_sort(list(DISTINCT field_name)) AS names,
           count(DISTINCT [field_name, old_value, new_value]) AS change_count
    FROM change_log GROUP BY ALL)
SELECT entity, uuid, (row_number() OVER (PARTITION BY entity, uuid ORDER BY changed_at, step))::INT AS sequence_no,
       changed_at,
       ['insert', 'update', 'delete'][step] AS operation, IF(step = 2, names, []) AS fields, change_count
FROM messages"""

EXPORT_ENTITY_TABLES = " UNION ALL ".join(f"""
SELECT '{entity.name}_main' AS table_name, count(*) AS row_count FROM {entity.name}_main
UNION ALL SELECT '{entity.name}_main_history', count(*) FROM main_history WHERE entity = '{entity.name}'
UNION ALL SELECT '{entity.name.removesuffix('s')}_main_change_log', count(*) FILTER (entity = '{entity.name}')
FROM change_log""" for entity in ENTITIES)
