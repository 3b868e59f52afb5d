"""DuckDB CTEs and expressions shared by the plans' SQL queries.

The queries favor readability over performance: they join rows pairwise and unnest every cell. They
expect one view per table and use the plans' default parameters.
"""

from sheettrail.entities import ENTITIES, LABELS

KIND = "IF(starts_with(field_name, 'NEW_'), 'new', IF(starts_with(field_name, 'DELETED_'), 'deleted', 'changed'))"
IS_EDIT = f"{KIND} = 'changed'"
MONTH = "date_trunc('month', changed_at)::DATE"

_JSON_TO_MAP = """from_json({}, '"map(varchar, varchar)"')"""

_ENTITY_ROWS = ", ".join(
    f"({e.name!r}, {list(e.columns)}, {list(e.labels)}, {e.display!r}, {e.new_marker!r}, {e.deleted_marker!r}, "
    f"{repr(e.primary_key) if e.primary_key else 'NULL'})"
    for e in ENTITIES
)
ENTITIES_CTE = f"""
entities(entity, columns, labels, display, new_marker, deleted_marker, primary_key) AS (VALUES {_ENTITY_ROWS})"""

_MAIN_ROWS = " UNION ALL ".join(
    f"SELECT '{e.name}' AS entity, uuid, {_JSON_TO_MAP.format('to_json(t)')} AS cells FROM {e.name}_main t"
    for e in ENTITIES
)
MAINS_CTE = f"mains AS ({_MAIN_ROWS})"

DOCUMENTS_CTE = f"documents AS (SELECT entity, snapshot_at, uuid, {_JSON_TO_MAP.format('data')} AS cells FROM main_history)"

LATEST_SNAPSHOTS_CTE = "newest AS (SELECT * FROM documents QUALIFY snapshot_at = max(snapshot_at) OVER (PARTITION BY entity))"

# Number each entity's states from 1: snapshots in time order, then the main table (null snapshot_at).
STATES_CTE = """
states AS (
    SELECT *, row_number() OVER w AS state_no, lag(snapshot_at) OVER w AS previous_at,
           lead(snapshot_at) OVER w AS next_at
    FROM (SELECT entity, snapshot_at FROM main_history UNION SELECT entity, NULL FROM entities)
    WINDOW w AS (PARTITION BY entity ORDER BY snapshot_at NULLS LAST))"""

STATE_ROWS_CTE = """
state_rows AS (
    SELECT s.*, r.uuid, r.cells
    FROM (SELECT * FROM documents UNION ALL SELECT entity, NULL, uuid, cells FROM mains) r
    JOIN states s ON s.entity = r.entity AND s.snapshot_at IS NOT DISTINCT FROM r.snapshot_at)"""

ARCHIVE_CTES = ", ".join(
    (
        ENTITIES_CTE,
        MAINS_CTE,
        DOCUMENTS_CTE,
        LATEST_SNAPSHOTS_CTE,
        STATES_CTE,
        STATE_ROWS_CTE,
    )
)

# Classify each uuid in each snapshot by comparing its sorted documents with the previous snapshot's.
MOVEMENTS_CTES = """
contents AS (
    SELECT entity, state_no, uuid, list_sort(list(to_json(list_sort(map_entries(cells)))::VARCHAR)) AS content
    FROM state_rows WHERE snapshot_at IS NOT NULL GROUP BY ALL),
movements AS (
    SELECT s.entity, s.snapshot_at, s.previous_at, m.uuid, m.movement, m.documents
    FROM (
        SELECT coalesce(n.entity, o.entity) AS entity, coalesce(n.state_no, o.state_no + 1) AS state_no,
               coalesce(n.uuid, o.uuid) AS uuid, coalesce(len(n.content), 0) AS documents,
               CASE WHEN o.content IS NULL THEN 'added' WHEN n.content IS NULL THEN 'removed'
                    WHEN o.content = n.content THEN 'unchanged' ELSE 'changed' END AS movement
        FROM contents n FULL JOIN contents o
          ON n.entity = o.entity AND n.state_no = o.state_no + 1 AND n.uuid IS NOT DISTINCT FROM o.uuid) m
    JOIN states s USING (entity, state_no) WHERE s.snapshot_at IS NOT NULL)"""

_PULLS_TEMPLATE = r"""
headers AS (
    SELECT pull_id, worksheet, position, raw_header,
           regexp_replace(translate(lower(regexp_replace(coalesce(raw_header, ''),
               '^[\pZ\t-\r\x1c-\x1f\x85]+|[\pZ\t-\r\x1c-\x1f\x85]+$', '', 'g')), ' ' || chr(10), '__'),
               '[^\pL\pN_]', '', 'g') AS name
    FROM (SELECT *, unnest(header) AS raw_header, generate_subscripts(header, 1) AS position FROM sheet_pulls)),
pull_cells AS (
    SELECT h.*, r.row_no, nullif(r.cells[h.position], '') AS value FROM sheet_rows r JOIN headers h USING (pull_id)
    QUALIFY count(value) OVER (PARTITION BY pull_id, row_no) > 0),
data_rows AS (SELECT DISTINCT pull_id, worksheet, row_no FROM pull_cells),
named_cells AS (
    SELECT pull_id, row_no, name, coalesce(arg_min_null(value, position), {blank}) AS value
    FROM pull_cells GROUP BY ALL),
key_holders AS (
    SELECT r.*, c.value AS key_value, count(*) OVER (PARTITION BY r.pull_id, c.value) AS rows_with_key
    FROM data_rows r JOIN entities e ON e.entity = r.worksheet AND e.primary_key IS NOT NULL
    LEFT JOIN named_cells c ON c.pull_id = r.pull_id AND c.row_no = r.row_no AND c.name = e.primary_key),
violations AS (SELECT * FROM key_holders WHERE key_value IS NULL OR rows_with_key > 1),
checks AS (
    SELECT p.pull_id, p.worksheet, p.pulled_at,
           (SELECT count(*) FROM data_rows d WHERE d.pull_id = p.pull_id) AS data_rows,
           (SELECT count(*) FROM sheet_rows r WHERE r.pull_id = p.pull_id) AS all_rows,
           (SELECT count(*) FROM headers h
                 WHERE h.pull_id = p.pull_id AND NOT list_contains(e.columns, h.name)) AS unknown_headers,
           (SELECT count(DISTINCT h.position) FROM headers h JOIN headers g USING (pull_id, name)
            WHERE h.pull_id = p.pull_id AND h.position <> g.position) AS colliding_headers,
           len(e.columns) - (SELECT count(DISTINCT name) FROM headers h
                             WHERE h.pull_id = p.pull_id AND list_contains(e.columns, h.name)) AS missing_columns,
           (SELECT count(*) FROM violations v WHERE v.pull_id = p.pull_id) AS violating_rows
    FROM sheet_pulls p JOIN entities e ON e.entity = p.worksheet),
verdicts AS (
    SELECT *, unknown_headers + colliding_headers + violating_rows = 0 AS accepted,
           row_number() OVER (PARTITION BY worksheet ORDER BY pulled_at) = 1 AS is_earliest,
           row_number() OVER (PARTITION BY worksheet ORDER BY pulled_at DESC) = 1 AS is_newest
    FROM checks),
loaded AS (
    SELECT *, cells['uuid'] AS uuid FROM (
        SELECT v.pull_id, v.worksheet AS entity, v.pulled_at, v.is_earliest, v.is_newest, c.row_no,
               map(list(c.name ORDER BY c.name), list(c.value ORDER BY c.name)) AS given,
               map_concat(map(any_value(e.columns), list_transform(any_value(e.columns), lambda c: NULL::VARCHAR)),
               given) AS cells
        FROM verdicts v JOIN named_cells c USING (pull_id) JOIN entities e ON e.entity = v.worksheet
        WHERE v.accepted GROUP BY 1, 2, 3, 4, 5, 6))"""
PULLS = _PULLS_TEMPLATE.format(blank="'nan'")
PULLS_WITH_NULL_BLANKS = _PULLS_TEMPLATE.format(blank="NULL")

# Deduplicate each cell's changes and number them in time order, excluding null and 'nan' uuids.
CHANGES_CTE = f"""
changes AS (
    SELECT *, row_number() OVER (PARTITION BY entity, uuid, field_name
                                 ORDER BY changed_at, old_value NULLS FIRST, new_value NULLS FIRST) AS n
    FROM (SELECT DISTINCT entity, uuid, field_name, changed_at, old_value, new_value
          FROM change_log WHERE uuid <> 'nan' AND {IS_EDIT}))"""


def cells_to_columns(entity) -> str:
    """Build a select list that expands the ``cells`` map into the entity's columns."""
    return ", ".join(f"cells['{column}'] AS {column}" for column in entity.columns)


def differences(
    old_table: str, new_table: str, keys: str, known_keys_table: str
) -> str:
    """Build the ``differences`` CTE, which diffs the ``cells`` of two tables joined on ``keys``.

    Keys present in ``known_keys_table`` are not reported as new.
    """
    return f"""
differences AS (
    SELECT * FROM (
        SELECT {keys}, 'changed' AS kind, field_name, old_cells[field_name] AS old_value,
               cells[field_name] AS new_value, cells
        FROM (SELECT {keys}, o.cells AS old_cells, n.cells, unnest(map_keys(o.cells)) AS field_name
              FROM {old_table} o JOIN {new_table} n USING ({keys})))
    WHERE old_value IS DISTINCT FROM new_value
    UNION ALL SELECT {keys}, 'new', NULL, NULL, NULL, cells FROM {new_table} ANTI JOIN {known_keys_table} k USING ({keys})
    UNION ALL SELECT {keys}, 'deleted', NULL, NULL, NULL, cells FROM {old_table} ANTI JOIN {new_table} n USING ({keys}))"""


_LABELS = ", ".join(
    f"IF(list_contains(labels, '{label}'), cells['{label}'], NULL) AS {label}"
    for label in LABELS
)

# All change log columns except changed_at, selected from ``differences`` joined with ``entities``.
LOG_ROW = f"""
    entity, uuid, {_LABELS},
    CASE kind WHEN 'new' THEN new_marker WHEN 'deleted' THEN deleted_marker ELSE d.field_name END AS field_name,
    IF(kind = 'deleted', cells[display], d.old_value) AS old_value,
    IF(kind = 'new', cells[display], d.new_value) AS new_value"""
