"""DuckDB SQL equivalents of ``plans.intake``."""

from sheettrail.entities import PROSPECTS
from sheettrail.plans.common_sql import ENTITIES_CTE, MAINS_CTE, PULLS, cells_to_columns
from sheettrail.plans.syncs_sql import runs

_WITH_PULLS = f"WITH {ENTITIES_CTE}, {MAINS_CTE}, {PULLS}"

NORMALIZE_HEADERS = f"""{_WITH_PULLS}
SELECT pull_id, position::INT AS position, worksheet, raw_header, name AS column_name,
       count(*) OVER (PARTITION BY pull_id, name) > 1 AS collides
FROM headers"""

VALIDATE_PULLS = f"""{_WITH_PULLS}
SELECT pull_id, worksheet, data_rows, all_rows - data_rows AS blank_rows, unknown_headers::INT AS unknown_headers,
       colliding_headers::INT AS colliding_headers, missing_columns::INT AS missing_columns,
       IF(unknown_headers + colliding_headers = 0, violating_rows, NULL) AS key_violations, accepted
FROM verdicts"""

PRIMARY_KEY_VIOLATIONS = f"{_WITH_PULLS} SELECT pull_id, row_no, worksheet, key_value, rows_with_key FROM violations"

MASS_DELETION_CHECK = f"""{_WITH_PULLS},
held AS (SELECT DISTINCT pull_id, uuid FROM sheet_pulls JOIN mains ON entity = worksheet WHERE uuid IS NOT NULL),
pulled AS (SELECT DISTINCT pull_id, value AS uuid FROM named_cells WHERE name = 'uuid'),
counts AS (
    SELECT pull_id, count(h.uuid) AS main_keys, count(h.uuid) FILTER (p.uuid IS NULL) AS lost_keys,
           count(p.uuid) FILTER (h.uuid IS NULL) AS added_keys
    FROM held h FULL JOIN pulled p USING (pull_id, uuid) GROUP BY ALL)
SELECT pull_id, worksheet, coalesce(c.main_keys, 0) AS main_keys, coalesce(c.lost_keys, 0) AS lost_keys,
       coalesce(c.added_keys, 0) AS added_keys, coalesce(c.lost_keys / nullif(c.main_keys, 0), 0) AS lost_share,
       lost_share > 0.25 AS hold
FROM sheet_pulls LEFT JOIN counts c USING (pull_id)"""

PROFILE_PULL_COLUMNS = f"""{_WITH_PULLS}
SELECT pull_id, position::INT AS position, h.raw_header, count(row_no) - count(value) AS blank_cells,
       count(value) AS filled_cells, count(*) FILTER (value LIKE '#%') AS error_cells,
       count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS padded_cells, count(DISTINCT value) AS distinct_values,
       coalesce(max(length(value)), 0)::INT AS max_length
FROM headers h LEFT JOIN pull_cells USING (pull_id, position) GROUP BY ALL"""

PREVIEW_NEXT_SYNC = f"""{runs()},
foreseen AS (
    SELECT entity, uuid, kind, IF(kind = 'changed', field_name, NULL) AS field_name,
           kind = 'changed' AND old_value <> 'nan' AND coalesce(new_value, 'nan') = 'nan' AS is_cleared
    FROM run_log WHERE is_earliest
    UNION ALL
    SELECT entity, uuid, 'returning', NULL, false
    FROM loaded ANTI JOIN old_rows USING (pull_id, entity, uuid) SEMI JOIN known USING (pull_id, entity, uuid)
    WHERE is_earliest)
SELECT entity, kind, field_name, count(*) AS change_count, count(DISTINCT uuid) AS key_count,
       count(*) FILTER (is_cleared) AS cleared_count, NULL AS refused_for
FROM foreseen GROUP BY 1, 2, 3
UNION ALL
SELECT worksheet, 'refused', NULL, 0, 0, 0, IF(unknown_headers + colliding_headers > 0, 'header', 'primary key')
FROM verdicts WHERE is_earliest AND NOT accepted"""

REFRESH_MAIN_TABLE = f"""{_WITH_PULLS}
SELECT {cells_to_columns(PROSPECTS)} FROM loaded WHERE entity = 'prospects' AND is_newest
UNION ALL SELECT * FROM prospects_main
WHERE NOT EXISTS (FROM verdicts WHERE worksheet = 'prospects' AND is_newest AND accepted)"""

LOAD_ADDED_COLUMNS = f"""{_WITH_PULLS},
colliding AS (SELECT pull_id FROM headers WHERE name <> '' GROUP BY pull_id, name HAVING count(*) > 1)
SELECT c.pull_id, c.row_no, c.name AS column_name, k.value AS uuid, coalesce(c.value, 'nan') AS value
FROM pull_cells c JOIN entities e ON e.entity = c.worksheet
LEFT JOIN named_cells k ON k.pull_id = c.pull_id AND k.row_no = c.row_no AND k.name = 'uuid'
WHERE c.worksheet = 'services' AND c.name <> '' AND NOT list_contains(e.columns, c.name)
  AND c.pull_id NOT IN (FROM colliding)"""

MERGE_PULL_INTO_MAIN = f"""{_WITH_PULLS},
compared AS (
    SELECT uuid, o.cells AS old_cells, n.cells AS new_cells,
           len(list_filter(map_keys(o.cells), lambda f: o.cells[f] IS DISTINCT FROM n.cells[f])) AS differing
    FROM (FROM mains WHERE entity = 'accounts') o
    FULL JOIN (FROM loaded WHERE entity = 'accounts' AND is_earliest) n USING (uuid))
SELECT uuid,
       CASE WHEN old_cells IS NULL THEN 'insert' WHEN new_cells IS NULL THEN 'delete'
            WHEN differing > 0 THEN 'update' ELSE 'keep' END AS action,
       IF(action IN ('update', 'keep'), differing, NULL)::INT AS changed_fields,
       coalesce(new_cells, old_cells)['account_global_legal_name'] AS account_global_legal_name
FROM compared WHERE EXISTS (FROM verdicts WHERE worksheet = 'accounts' AND is_earliest AND accepted)"""
