"""DuckDB SQL equivalents of ``plans.comparisons``."""

from sheettrail.entities import LABELS, TECH
from sheettrail.plans.common_sql import (
    ARCHIVE_CTES,
    IS_EDIT,
    KIND,
    LOG_ROW,
    cells_to_columns,
    differences,
)

DETECT_PENDING_CHANGES = f"""
WITH {ARCHIVE_CTES}, {differences('newest', 'mains', 'entity, uuid', 'main_history')}
SELECT {LOG_ROW}, TIMESTAMP '2025-07-01' AS changed_at FROM differences d JOIN entities USING (entity)"""

NEW_ROWS_SINCE_LAST_SNAPSHOT = f"""
WITH {ARCHIVE_CTES}, seen AS (SELECT entity, uuid, max(snapshot_at) AS last_archived_at FROM main_history GROUP BY ALL)
SELECT entity, uuid, cells[display] AS display_value, last_archived_at IS NOT NULL AS is_returning, last_archived_at
FROM mains ANTI JOIN newest USING (entity, uuid) JOIN entities USING (entity) LEFT JOIN seen USING (entity, uuid)"""

DIFF_SNAPSHOTS = f"""
WITH {ARCHIVE_CTES},
chosen AS (
    SELECT entity, min(snapshot_at) FILTER (snapshot_at >= '2025-06-01') AS old_at,
           min(snapshot_at) FILTER (snapshot_at >= '2025-06-20') AS new_at
    FROM main_history GROUP BY ALL HAVING old_at <> new_at),
old_rows AS (SELECT * FROM documents JOIN chosen USING (entity) WHERE snapshot_at = old_at),
new_rows AS (SELECT * FROM documents JOIN chosen USING (entity) WHERE snapshot_at = new_at),
{differences('old_rows', 'new_rows', 'entity, uuid', 'old_rows')}
SELECT * EXCLUDE (cells) FROM differences"""

UNLOGGED_ADDED_FIELDS = f"""
WITH {ARCHIVE_CTES},
current_cells AS (
    SELECT entity, uuid, unnest(map_keys(cells)) AS field_name, unnest(map_values(cells)) AS new_value FROM mains),
archived_fields AS (SELECT entity, uuid, unnest(map_keys(cells)) AS field_name FROM newest)
SELECT * FROM current_cells SEMI JOIN newest USING (entity, uuid)
ANTI JOIN archived_fields USING (entity, uuid, field_name)
WHERE new_value IS NOT NULL"""

DIFF_ROWS_WITHOUT_KEY = f"""
WITH {ARCHIVE_CTES}
SELECT {', '.join(TECH.columns)}, count(*) FILTER (is_old) AS old_count, count(*) FILTER (NOT is_old) AS new_count
FROM (SELECT {cells_to_columns(TECH)}, true AS is_old FROM newest WHERE entity = 'tech' UNION ALL SELECT *, false
      FROM tech_main)
GROUP BY ALL HAVING old_count <> new_count"""

DIFF_BY_BUSINESS_KEY = f"""
WITH {ARCHIVE_CTES},
old_rows AS (
    SELECT cells['cn_unique_key'] AS cn_unique_key, cells FROM newest
    WHERE entity = 'centers' AND cn_unique_key IS NOT NULL),
new_rows AS (SELECT cells['cn_unique_key'] AS cn_unique_key, cells FROM mains WHERE entity = 'centers'),
{differences('old_rows', 'new_rows', 'cn_unique_key', 'old_rows')}
SELECT * EXCLUDE (cells) FROM differences WHERE field_name IS DISTINCT FROM 'last_update_date'"""

JOIN_KEY_QUALITY = f"""
WITH {ARCHIVE_CTES},
holders AS (SELECT entity, uuid, count(*) AS n FROM mains WHERE uuid IS NOT NULL GROUP BY ALL),
pairs AS (SELECT entity, uuid FROM mains JOIN newest USING (entity, uuid))
SELECT entity,
       (SELECT count(*) FROM mains m WHERE m.entity = e.entity) AS row_count,
       (SELECT count(*) FROM mains m WHERE m.entity = e.entity AND uuid IS NULL) AS null_keys,
       (SELECT count(*) FROM mains m WHERE m.entity = e.entity AND uuid = 'nan') AS nan_keys,
       (SELECT count(*) FROM holders h WHERE h.entity = e.entity) AS distinct_keys,
       (SELECT count(*) FROM holders h WHERE h.entity = e.entity AND n > 1) AS repeated_keys,
       (SELECT coalesce(max(n), 0) FROM holders h WHERE h.entity = e.entity) AS max_rows_per_key,
       (SELECT count(DISTINCT uuid) FROM pairs p WHERE p.entity = e.entity) AS matched_keys,
       (SELECT count(*) FROM pairs p WHERE p.entity = e.entity) AS matched_pairs
FROM entities e"""

PHANTOM_CHANGES = f"""
WITH {ARCHIVE_CTES}, {differences('mains', 'mains', 'entity, uuid', 'mains')},
sizes AS (SELECT entity, uuid, count(*) AS row_count FROM mains GROUP BY ALL)
SELECT entity, uuid, field_name, row_count, count(DISTINCT [old_value]) AS distinct_values, count(*) AS phantom_rows
FROM differences JOIN sizes USING (entity, uuid) WHERE kind = 'changed' GROUP BY ALL"""

REKEYED_ROWS = f"""
WITH markers AS (
    SELECT *, {KIND} AS kind, IF(kind = 'new', new_value, old_value) AS display_value
    FROM change_log WHERE uuid <> 'nan' AND NOT {IS_EDIT})
SELECT entity, changed_at, min(uuid) FILTER (kind = 'deleted') AS old_uuid,
       min(uuid) FILTER (kind = 'new') AS new_uuid, display_value
FROM markers GROUP BY entity, changed_at, display_value, {', '.join(LABELS)}
HAVING count(DISTINCT uuid) FILTER (kind = 'deleted') = 1 AND count(DISTINCT uuid) FILTER (kind = 'new') = 1
  AND old_uuid <> new_uuid"""
