"""DuckDB reference queries for ``plans.business``."""

from sheettrail.plans.common_sql import (
    ARCHIVE_CTES,
    CHANGES_CTE,
    KIND,
    MAINS_CTE,
    MONTH,
)

ACCOUNT_ACTIVITY = f"""
WITH owned AS (
    SELECT IF(entity = 'functions', c.account_global_legal_name, l.account_global_legal_name) AS account,
           {MONTH} AS month,
           entity, l.uuid, {KIND} AS kind
    FROM change_log l LEFT JOIN centers_main c USING (cn_unique_key))
SELECT account AS account_global_legal_name, month, count(*) FILTER (kind = 'changed') AS changed_cells,
       count(*) FILTER (kind = 'new') AS new_rows, count(*) FILTER (kind = 'deleted') AS deleted_rows,
       count(DISTINCT entity)::INT AS entity_count, count(DISTINCT entity || '/' || uuid) AS key_count
FROM owned GROUP BY ALL"""

ORPHAN_REFERENCES = f"""
WITH {MAINS_CTE},
links(field_name, target, holders) AS (VALUES
    ('account_global_legal_name', 'accounts', ['centers', 'prospects', 'services', 'tech']),
    ('cn_unique_key', 'centers', ['functions', 'services', 'tech'])),
used AS (SELECT entity, field_name, cells[field_name] AS value FROM mains JOIN links ON list_contains(holders, entity)),
offered AS (SELECT field_name, cells[field_name] AS value FROM mains JOIN links ON target = entity)
SELECT *, EXISTS (FROM offered t WHERE t.field_name = o.field_name
                  AND replace(lower(t.value), ' ', '') = replace(lower(o.value), ' ', '')) AS near_match
FROM (SELECT *, count(*) AS row_count FROM used ANTI JOIN offered USING (field_name, value)
      WHERE value <> 'nan' GROUP BY ALL) o"""

COPIED_FIELD_MISMATCHES = f"""
WITH {MAINS_CTE},
compared AS (
    SELECT s.uuid, s.cells['cn_unique_key'] AS cn_unique_key, s.cells AS service, c.cells AS center,
           unnest(['account_global_legal_name', 'center_name', 'center_type', 'center_focus',
           'center_city']) AS field_name
    FROM mains s JOIN mains c ON s.cells['cn_unique_key'] = c.cells['cn_unique_key']
    WHERE s.entity = 'services' AND c.entity = 'centers')
SELECT uuid, cn_unique_key, field_name, service[field_name] AS service_value, center[field_name] AS center_value,
       coalesce(service_value, 'nan') = 'nan' AS is_blank
FROM compared WHERE cn_unique_key <> 'nan' AND service_value IS DISTINCT FROM center_value"""

CHANGES_WITH_ACCOUNT_AS_OF = f"""
WITH {ARCHIVE_CTES},
accounts AS (
    SELECT state_no, cells['account_global_legal_name'] AS name, uuid AS account_uuid,
           cells['account_hq_industry'] AS account_hq_industry, cells['account_hq_country'] AS account_hq_country
    FROM state_rows WHERE entity = 'accounts' AND uuid IS NOT NULL AND name <> 'nan'
    QUALIFY row_number() OVER (
        PARTITION BY state_no, name ORDER BY uuid, account_hq_industry NULLS FIRST, account_hq_country NULLS FIRST) = 1)
SELECT l.entity, l.uuid, field_name, changed_at, account_global_legal_name, account_uuid, account_hq_industry,
       account_hq_country
FROM change_log l
JOIN states s ON s.entity = 'accounts' AND changed_at > previous_at AND changed_at <= coalesce(snapshot_at, 'infinity')
LEFT JOIN accounts a ON a.state_no = s.state_no AND a.name = account_global_legal_name
WHERE l.entity IN ('centers', 'prospects', 'services', 'tech')"""

CENTER_STATUS_TRANSITIONS = f"""
WITH {CHANGES_CTE},
stays AS (
    SELECT *, IF(lag(changed_at) OVER w < changed_at AND lag(new_value) OVER w IS NOT DISTINCT FROM old_value,
                 (epoch_us(changed_at) - epoch_us(lag(changed_at) OVER w)) / 86400e6, NULL) AS days
    FROM changes WHERE entity = 'centers' AND field_name = 'center_status' WINDOW w AS (PARTITION BY uuid ORDER BY n))
SELECT old_value AS from_status, new_value AS to_status, count(*) AS transitions, count(DISTINCT uuid) AS center_count,
       count(days) AS timed_count, avg(days) AS mean_days
FROM stays GROUP BY ALL"""

_PARSE_HEADCOUNT = r"try_cast(regexp_extract(replace(replace({}, ',', ''), ' ', ''), '^([0-9]{{1,9}})(\.0)?$', 1) AS BIGINT)"

HEADCOUNT_CHANGES = f"""
WITH steps AS (
    SELECT *, {_PARSE_HEADCOUNT.format('new_value')} - {_PARSE_HEADCOUNT.format('old_value')} AS growth
    FROM (SELECT DISTINCT account_global_legal_name, uuid, changed_at, old_value, new_value FROM change_log
          WHERE entity = 'centers' AND field_name = 'center_employees' AND uuid <> 'nan'))
SELECT account_global_legal_name, date_trunc('quarter', changed_at)::DATE AS quarter, count(*) AS change_count,
       count(*) - count(growth) AS unreadable, count(*) FILTER (growth > 0) AS increases,
       count(*) FILTER (growth < 0) AS decreases,
       coalesce(sum(growth), 0)::BIGINT AS net_change
FROM steps GROUP BY ALL"""

PROSPECT_JOB_MOVES = """
WITH names AS (SELECT * FROM change_log WHERE field_name = 'account_global_legal_name'),
moves AS (
    SELECT uuid, changed_at, old_value AS from_account, new_value AS to_account,
           max(prospect_full_name) AS prospect_full_name
    FROM names ANTI JOIN (FROM names WHERE entity = 'accounts') r USING (old_value, new_value)
    WHERE entity = 'prospects' AND uuid <> 'nan' AND old_value <> 'nan' AND new_value <> 'nan'
      AND replace(lower(old_value), ' ', '') <> replace(lower(new_value), ' ', '')
    GROUP BY ALL)
SELECT *, (SELECT max(new_value) FROM change_log l
           WHERE entity = 'prospects' AND field_name = 'prospect_title' AND l.uuid = m.uuid
             AND l.changed_at = m.changed_at) AS new_title
FROM moves m"""

SOFTWARE_ADOPTION_TREND = f"""
WITH steps AS (
    SELECT DISTINCT uuid, changed_at, field_name, old_value, new_value FROM change_log
    WHERE entity = 'tech' AND uuid <> 'nan'),
events(software, changed_at, event) AS (
    SELECT new_value, changed_at, 'added' FROM steps WHERE field_name = 'NEW_TECH_ROW'
    UNION ALL SELECT old_value, changed_at, 'removed' FROM steps WHERE field_name = 'DELETED_TECH_ROW'
    UNION ALL SELECT new_value, changed_at, 'in' FROM steps WHERE field_name = 'software_in_use'
    UNION ALL SELECT old_value, changed_at, 'out' FROM steps WHERE field_name = 'software_in_use'),
counts AS (
    SELECT software, {MONTH} AS month, count(*) FILTER (event = 'added') AS added,
           count(*) FILTER (event = 'removed') AS removed,
           count(*) FILTER (event = 'in') AS switched_in, count(*) FILTER (event = 'out') AS switched_out
    FROM events WHERE software <> 'nan' GROUP BY ALL)
SELECT *, (sum(added + switched_in - removed - switched_out) OVER w)::BIGINT AS running_net
FROM counts WINDOW w AS (PARTITION BY software ORDER BY month)"""

# DuckDB computes Levenshtein distance on bytes, so first map each character in a pair to a single byte.
NEAR_DUPLICATE_ACCOUNTS = r"""
WITH names AS (
    SELECT uuid, account_global_legal_name AS name,
           string_split(regexp_replace(lower(name), '[^\pL\pN]', '', 'g'), '') AS letters
    FROM accounts_main WHERE len(letters) >= 8),
pairs AS (
    SELECT a.uuid AS uuid_a, b.uuid AS uuid_b, a.name AS name_a, b.name AS name_b, a.letters AS x, b.letters AS y,
           list_distinct(a.letters || b.letters) AS alphabet
    FROM names a JOIN names b ON a.uuid < b.uuid AND abs(len(a.letters) - len(b.letters)) <= 2)
SELECT uuid_a, uuid_b, name_a, name_b,
       levenshtein(array_to_string(list_transform(x, lambda c: chr(list_position(alphabet, c))), ''),
                   array_to_string(list_transform(y, lambda c: chr(list_position(alphabet, c))), ''))::INT AS distance
FROM pairs WHERE distance <= 2"""

RESOLVE_ACCOUNT_RENAMES = """
WITH RECURSIVE exits AS (
    SELECT old_value, new_value, changed_at FROM change_log
    WHERE entity = 'accounts' AND field_name = 'account_global_legal_name' AND old_value <> new_value
      AND old_value <> 'nan' AND new_value <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY old_value ORDER BY changed_at DESC, new_value) = 1),
chains(former_name, final_name, hops, last_renamed_at) AS (
    SELECT old_value, new_value, 1, changed_at FROM exits
    UNION ALL
    SELECT former_name, new_value, hops + 1, changed_at
    FROM chains JOIN exits ON old_value = final_name AND changed_at > last_renamed_at)
SELECT *, EXISTS (FROM accounts_main WHERE account_global_legal_name = final_name) AS is_current
FROM chains QUALIFY hops = max(hops) OVER (PARTITION BY former_name)"""

CENTER_IDENTITY_GROUPS = """
WITH RECURSIVE links AS (
    SELECT * FROM (
        SELECT uuid, cn_unique_key AS code FROM centers_main
        UNION SELECT uuid, cn_unique_key FROM change_log WHERE entity = 'centers'
        UNION SELECT uuid, old_value FROM change_log WHERE entity = 'centers' AND field_name = 'cn_unique_key')
    WHERE uuid <> 'nan' AND code <> 'nan'),
reach(start, code) AS (
    SELECT code, code FROM links
    UNION SELECT start, b.code FROM reach JOIN links a USING (code) JOIN links b USING (uuid))
SELECT start AS cn_unique_key, min(code) AS group_key, count(DISTINCT code) AS code_count,
       count(DISTINCT uuid) AS uuid_count,
       start IN (SELECT cn_unique_key FROM centers_main) AS is_current
FROM reach JOIN links USING (code) GROUP BY start"""
