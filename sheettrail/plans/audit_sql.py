"""DuckDB reference queries for ``plans.audit``."""

from sheettrail.plans.common_sql import (
    CHANGES_CTE,
    ENTITIES_CTE,
    IS_EDIT,
    KIND,
    MAINS_CTE,
    MONTH,
)

CELL_TIMELINE = f"""
SELECT entity, uuid, field_name, (dense_rank() OVER w)::INT AS change_no, old_value, new_value, changed_at,
       max(changed_at) OVER (w GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_changed_at,
       min(changed_at) OVER (w GROUPS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_changed_at
FROM change_log WHERE uuid IS NOT NULL AND {IS_EDIT}
WINDOW w AS (PARTITION BY entity, uuid, field_name ORDER BY changed_at)"""

CHANGE_SUMMARY = f"""
SELECT (3 - grouping(entity) - grouping(kind) - grouping(field_name))::INT AS level, entity, kind, field_name,
       count(*) AS change_count, count(DISTINCT key) AS key_count, count(DISTINCT run) AS run_count,
       min(changed_at) AS first_changed_at, max(changed_at) AS last_changed_at
FROM (SELECT *, {KIND} AS kind, entity || '/' || uuid AS key, entity || '/' || changed_at AS run FROM change_log)
GROUP BY ROLLUP (entity, kind, field_name)"""

TOP_CHANGED_FIELDS = f"""
SELECT entity, month, (row_number() OVER (PARTITION BY entity, month ORDER BY change_count DESC,
       field_name))::INT AS rank,
       field_name, change_count, key_count, change_count / sum(change_count) OVER (PARTITION BY entity, month) AS share
FROM (SELECT entity, {MONTH} AS month, field_name, count(*) AS change_count, count(DISTINCT uuid) AS key_count
      FROM change_log WHERE {IS_EDIT} GROUP BY ALL)
QUALIFY rank <= 5"""

TOP_CHANGED_KEYS = f"""
WITH edits AS (
    SELECT *, count(*) OVER (PARTITION BY entity, uuid, field_name) AS in_field FROM change_log
    WHERE uuid IS NOT NULL AND {IS_EDIT})
SELECT entity, (row_number() OVER (PARTITION BY entity ORDER BY count(*) DESC, uuid))::INT AS rank, uuid,
       count(*) AS change_count,
       count(DISTINCT changed_at) AS run_count, count(DISTINCT field_name) AS field_count,
       first(field_name ORDER BY in_field DESC, field_name) AS top_field, max(changed_at) AS last_changed_at
FROM edits GROUP BY entity, uuid QUALIFY rank <= 20"""

NET_CHANGES = f"""
WITH {CHANGES_CTE}
SELECT * FROM (
    SELECT entity, uuid, field_name, arg_min_null(old_value, n) AS old_value, arg_max_null(new_value, n) AS new_value,
           count(*) AS change_count, min(changed_at) AS first_changed_at, max(changed_at) AS last_changed_at
    FROM changes WHERE changed_at >= '2025-01-01' AND changed_at < '2025-04-01' GROUP BY ALL)
WHERE old_value IS DISTINCT FROM new_value"""

CELL_VALUES_AS_OF = f"""
WITH {CHANGES_CTE},
created_later AS (
    SELECT entity, uuid FROM change_log WHERE {KIND} = 'new' GROUP BY ALL HAVING min(changed_at) > '2024-10-01'),
timed AS (SELECT *, changed_at <= '2024-10-01' AS is_before FROM changes ANTI JOIN created_later USING (entity, uuid))
SELECT entity, uuid, field_name, IF(is_before, new_value, old_value) AS value,
       IF(is_before, 'last_before', 'first_after') AS basis, changed_at AS basis_changed_at
FROM timed QUALIFY row_number() OVER (PARTITION BY entity, uuid, field_name ORDER BY IF(is_before, -n, n)) = 1"""

KEY_LIFECYCLES = f"""
SELECT entity, uuid, min(changed_at) FILTER (kind = 'new') AS created_at,
       max(changed_at) FILTER (kind = 'deleted') AS last_deleted_at,
       count(DISTINCT changed_at) FILTER (kind = 'deleted') AS deletion_runs,
       count(*) FILTER (kind = 'changed') AS changed_cells,
       max(changed_at) AS last_logged_at,
       coalesce(max(changed_at) FILTER (kind <> 'deleted') > min(changed_at) FILTER (kind = 'deleted'),
       false) AS came_back
FROM (SELECT *, {KIND} AS kind FROM change_log) WHERE uuid IS NOT NULL GROUP BY entity, uuid"""

REVERTED_CHANGES = f"""
WITH {CHANGES_CTE}
SELECT entity, uuid, field_name, a.changed_at, b.changed_at AS reverted_at, a.old_value AS original_value,
       a.new_value AS interim_value
FROM changes a JOIN (SELECT * REPLACE (n - 1 AS n) FROM changes) b USING (entity, uuid, field_name, n)
WHERE b.changed_at > a.changed_at AND b.changed_at <= a.changed_at + INTERVAL 336 HOURS
  AND b.old_value IS NOT DISTINCT FROM a.new_value AND b.new_value IS NOT DISTINCT FROM a.old_value"""

CLASSIFY_CHANGES = rf"""
WITH texts AS (
    SELECT *, coalesce(old_value, 'nan') = 'nan' AS was_blank, coalesce(new_value, 'nan') = 'nan' AS is_blank,
           regexp_replace(old_value, '[ \t\n\r\xa0]', '', 'g') AS a,
           regexp_replace(new_value, '[ \t\n\r\xa0]', '', 'g') AS b,
           replace(a, ',', '') AS x, replace(b, ',', '') AS y
    FROM change_log WHERE {IS_EDIT}),
counts AS (
    SELECT entity, field_name,
           CASE WHEN was_blank AND is_blank THEN 'blank_only' WHEN was_blank THEN 'filled' WHEN is_blank THEN 'cleared'
                WHEN a = b THEN 'spacing' WHEN lower(a) = lower(b) THEN 'letter_case'
                WHEN regexp_full_match(x, '[0-9]{{1,18}}(\.[0-9]{{1,18}})?')
                     AND regexp_full_match(y, '[0-9]{{1,18}}(\.[0-9]{{1,18}})?')
                     AND try_cast(x AS DECIMAL(36, 18)) = try_cast(y AS DECIMAL(36, 18)) THEN 'number_format'
                ELSE 'content' END AS change_class,
           count(*) AS change_count
    FROM texts GROUP BY ALL)
SELECT *, change_count / sum(change_count) OVER (PARTITION BY entity, field_name) AS share FROM counts"""

BULK_EDITS = """
SELECT entity, changed_at, field_name, key_count,
       median(key_count) OVER (PARTITION BY entity, field_name) AS usual_count, cleared_keys
FROM (SELECT entity, changed_at, field_name, count(DISTINCT uuid) AS key_count,
             count(DISTINCT uuid) FILTER (coalesce(new_value, 'nan') = 'nan') AS cleared_keys
      FROM change_log GROUP BY ALL)
QUALIFY key_count >= 10 AND key_count >= 4 * usual_count"""

CO_CHANGED_FIELDS = f"""
WITH touched AS (
    SELECT *, count(*) OVER (PARTITION BY entity, field_name) AS edits
    FROM (SELECT DISTINCT entity, uuid, changed_at, field_name FROM change_log WHERE uuid <> 'nan' AND {IS_EDIT})),
totals AS (SELECT entity, count(DISTINCT (uuid, changed_at)) AS total FROM touched GROUP BY ALL)
SELECT entity, a.field_name AS field_a, b.field_name AS field_b, count(*) AS together, a.edits AS edits_a,
       b.edits AS edits_b,
       count(*) * total / (a.edits * b.edits) AS lift
FROM touched a JOIN touched b USING (entity, uuid, changed_at) JOIN totals USING (entity)
WHERE a.field_name < b.field_name GROUP BY entity, a.field_name, b.field_name, a.edits, b.edits, total"""

LOG_CHAIN_BREAKS = f"""
WITH {CHANGES_CTE}, repeated AS (SELECT entity, uuid, field_name, changed_at FROM changes GROUP BY ALL HAVING count(*) > 1)
SELECT entity, uuid, field_name, b.changed_at, a.changed_at AS previous_changed_at, a.new_value AS expected_value,
       b.old_value AS found_value
FROM changes a JOIN (SELECT * REPLACE (n - 1 AS n) FROM changes) b USING (entity, uuid, field_name, n)
ANTI JOIN repeated USING (entity, uuid, field_name)
WHERE a.new_value IS DISTINCT FROM b.old_value"""

RECONCILE_LOG_WITH_MAIN = f"""
WITH {MAINS_CTE},
logged AS (SELECT * FROM change_log WHERE entity = 'accounts' AND uuid IS NOT NULL),
latest AS (
    SELECT * FROM logged QUALIFY row_number() OVER (PARTITION BY uuid, field_name ORDER BY changed_at DESC,
           new_value DESC NULLS LAST) = 1),
keys AS (
    SELECT uuid, changed_at, bool_or(field_name = 'DELETED_ACCOUNT') AS is_deleted
    FROM (SELECT * FROM logged QUALIFY changed_at = max(changed_at) OVER (PARTITION BY uuid)) GROUP BY ALL)
SELECT uuid, 'value_differs' AS problem, field_name, new_value AS logged_value, cells[field_name] AS current_value,
       changed_at AS logged_at
FROM latest JOIN mains USING (entity, uuid)
WHERE map_contains(cells, field_name) AND new_value IS DISTINCT FROM cells[field_name]
UNION ALL SELECT uuid, 'never_logged', NULL, NULL, NULL, NULL FROM accounts_main ANTI JOIN keys USING (uuid)
UNION ALL SELECT uuid, 'deleted_but_present', NULL, NULL, NULL, changed_at
FROM keys SEMI JOIN accounts_main USING (uuid) WHERE is_deleted
UNION ALL SELECT uuid, 'gone_unlogged', NULL, NULL, NULL, changed_at FROM keys ANTI JOIN accounts_main USING (uuid)
WHERE NOT is_deleted"""

STALE_ROWS = f"""
WITH {ENTITIES_CTE}, {MAINS_CTE},
logged AS (SELECT entity, uuid, max(changed_at) AS last_logged_at FROM change_log GROUP BY ALL)
SELECT entity, uuid, last_logged_at, (DATE '2025-07-01' - last_logged_at::DATE)::INT AS idle_days, count(*) AS row_count
FROM mains LEFT JOIN logged USING (entity, uuid)
WHERE uuid <> 'nan' AND coalesce(last_logged_at < '2025-01-01', true) GROUP BY ALL"""
