"""DuckDB SQL equivalents of ``plans.history``."""

from sheettrail.entities import CENTERS, PROSPECTS
from sheettrail.plans.common_sql import ARCHIVE_CTES, MOVEMENTS_CTES, cells_to_columns

SNAPSHOT_CATALOG = """
SELECT entity, snapshot_at, (row_number() OVER w)::INT AS snapshot_no, row_count, key_count,
       lag(snapshot_at) OVER w AS previous_at,
       row_count - lag(row_count) OVER w AS row_delta,
       snapshot_at = max(snapshot_at) OVER (PARTITION BY entity) AS is_latest
FROM (SELECT entity, snapshot_at, count(*) AS row_count, count(DISTINCT uuid) AS key_count
      FROM main_history GROUP BY ALL)
WINDOW w AS (PARTITION BY entity ORDER BY snapshot_at)"""

SNAPSHOT_CELLS = f"""
WITH {ARCHIVE_CTES}
SELECT entity, snapshot_at, uuid, unnest(map_keys(cells)) AS field_name, unnest(map_values(cells)) AS value
FROM newest"""

STATE_AS_OF = f"""
WITH {ARCHIVE_CTES}
SELECT {cells_to_columns(CENTERS)} FROM state_rows
WHERE entity = 'centers' AND coalesce(snapshot_at >= '2025-06-10', true)
  AND coalesce(previous_at < '2025-06-10', true)"""

CELL_VALIDITY = f"""
WITH {ARCHIVE_CTES},
single AS (
    SELECT * FROM state_rows WHERE entity = 'centers' AND uuid IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY state_no, uuid) = 1),
held AS (
    SELECT * EXCLUDE (cells), unnest(map_keys(cells)) AS field_name, unnest(map_values(cells)) AS value FROM single),
islands AS (
    SELECT *, state_no - row_number() OVER (PARTITION BY uuid, field_name, value ORDER BY state_no) AS island
    FROM held WHERE field_name <> 'uuid')
SELECT uuid, field_name, (row_number() OVER (PARTITION BY uuid, field_name ORDER BY min(state_no)))::INT AS version,
       value,
       arg_min_null(previous_at, state_no) AS valid_from, arg_max_null(snapshot_at, state_no) AS valid_to
FROM islands GROUP BY uuid, field_name, value, island"""

_FIELDS = ", ".join(PROSPECTS.columns[1:])

ROW_VERSIONS = f"""
WITH {ARCHIVE_CTES},
contents AS (
    SELECT DISTINCT state_no, previous_at, snapshot_at, uuid, {cells_to_columns(PROSPECTS).partition(', ')[2]}
    FROM state_rows WHERE entity = 'prospects' AND uuid IS NOT NULL),
agreed AS (SELECT * FROM contents QUALIFY count(*) OVER (PARTITION BY state_no, uuid) = 1),
islands AS (
    SELECT *, state_no - row_number() OVER (PARTITION BY uuid, {_FIELDS} ORDER BY state_no) AS island FROM agreed)
SELECT uuid, {_FIELDS}, (row_number() OVER (PARTITION BY uuid ORDER BY min(state_no)))::INT AS version,
       arg_min_null(previous_at, state_no) AS valid_from, arg_max_null(snapshot_at, state_no) AS valid_to,
       bool_or(snapshot_at IS NULL) AS is_current
FROM islands GROUP BY uuid, {_FIELDS}, island"""

ARCHIVE_SCHEMA_DRIFT = f"""
WITH {ARCHIVE_CTES},
fields AS (
    SELECT entity, state_no, field_name, count(*) AS documents
    FROM (SELECT *, unnest(map_keys(cells)) AS field_name FROM state_rows WHERE snapshot_at IS NOT NULL) GROUP BY ALL
    UNION ALL
    SELECT entity, state_no, unnest(columns), (SELECT count(*) FROM mains m WHERE m.entity = s.entity)
    FROM states s JOIN entities USING (entity) WHERE snapshot_at IS NULL),
later AS (SELECT entity, state_no - 1 AS state_no, field_name, documents FROM fields)
SELECT entity, snapshot_at AS from_at, field_name, next_at AS to_at,
       IF(o.documents IS NULL, 'added', 'dropped') AS change,
       coalesce(o.documents, n.documents) AS document_count
FROM fields o FULL JOIN later n USING (entity, state_no, field_name) JOIN states USING (entity, state_no)
WHERE snapshot_at IS NOT NULL AND (o.documents IS NULL OR n.documents IS NULL)"""

FIELD_COMPLETENESS_TREND = f"""
WITH {ARCHIVE_CTES},
fields AS (SELECT DISTINCT entity, unnest(map_keys(cells)) AS field_name FROM documents),
counts AS (
    SELECT entity, snapshot_at, field_name, count(*) FILTER (NOT map_contains(cells, field_name)) AS absent_count,
           count(*) FILTER (map_contains(cells, field_name) AND cells[field_name] IS NULL) AS null_count,
           count(*) FILTER (cells[field_name] = 'nan') AS nan_count,
           count(*) FILTER (cells[field_name] <> 'nan') AS filled_count
    FROM documents JOIN fields USING (entity) GROUP BY ALL)
SELECT *, filled_count / (absent_count + null_count + nan_count + filled_count) AS filled_share,
       filled_count - lag(filled_count) OVER (PARTITION BY entity, field_name ORDER BY snapshot_at) AS filled_delta
FROM counts"""

SNAPSHOT_CHURN = f"""
WITH {ARCHIVE_CTES}, {MOVEMENTS_CTES}
SELECT entity, snapshot_at, previous_at, count(*) FILTER (movement = 'added') AS added_keys,
       count(*) FILTER (movement = 'removed') AS removed_keys, count(*) FILTER (movement = 'changed') AS changed_keys,
       count(*) FILTER (movement = 'unchanged') AS unchanged_keys,
       added_keys + removed_keys + changed_keys = 0 AS is_redundant
FROM movements WHERE previous_at IS NOT NULL GROUP BY entity, snapshot_at, previous_at"""

KEY_PRESENCE_SPELLS = f"""
WITH {ARCHIVE_CTES},
present AS (SELECT DISTINCT entity, uuid, state_no, snapshot_at FROM state_rows WHERE uuid IS NOT NULL),
islands AS (SELECT *, state_no - row_number() OVER (PARTITION BY entity, uuid ORDER BY state_no) AS island FROM present)
SELECT entity, uuid, (row_number() OVER w)::INT AS spell, arg_min_null(snapshot_at, state_no) AS first_at,
       arg_max_null(snapshot_at, state_no) AS last_at, count(*)::INT AS state_count,
       (island - lag(island) OVER w)::INT AS missed_states
FROM islands GROUP BY entity, uuid, island WINDOW w AS (PARTITION BY entity, uuid ORDER BY island)"""
