"""DuckDB SQL reference implementations of the ``roster`` queries."""

from rosterloom.queries.sql_terms import (
    EMAIL_ADDRESSES,
    IS_CRAWLABLE,
    GRADES,
    MERGED_ROSTER,
    RESULTS,
    normalize_name_sql,
    is_pending_sql,
    strip_sql,
    utc_day_sql,
)
from rosterloom.schemas import FIELDS

_SITE_KEY = f"rtrim({strip_sql('website')}, '/')"
_PEOPLE = f"""(
    SELECT *, {normalize_name_sql("professor")} AS name, {normalize_name_sql("universidade")} AS university
    FROM roster
)"""

FIRST_ROW_PER_WEBSITE = """
SELECT *, count(*) OVER (PARTITION BY website) AS copies
FROM roster QUALIFY row_id = min(row_id) OVER (PARTITION BY website)
"""

LAST_ROW_PER_SITE_KEY = f"""
SELECT *, count(*) OVER (PARTITION BY site_key) AS copies
FROM (SELECT *, {_SITE_KEY} AS site_key FROM roster)
QUALIFY row_id = max(row_id) OVER (PARTITION BY site_key)
"""

NAMESAKES = f"""
SELECT a.row_id, max(b.row_id) AS kept_row_id, count(*) AS copies,
       count(DISTINCT b.website) AS websites
FROM {_PEOPLE} a JOIN {_PEOPLE} b
  ON a.row_id = b.row_id OR (a.name = b.name AND a.university = b.university)
GROUP BY a.row_id
"""

MERGED_DUPLICATES = f"""
SELECT min(row_id) AS row_id, count(*) AS copies,
       first(professor ORDER BY row_id) FILTER ({strip_sql("professor")} <> '') AS professor,
       first(universidade ORDER BY row_id)
           FILTER ({strip_sql("universidade")} <> '') AS universidade,
       first(area ORDER BY row_id) FILTER ({strip_sql("area")} <> '') AS area,
       first(website ORDER BY row_id) AS website,
       first(email ORDER BY row_id) FILTER ({strip_sql("email")} <> '') AS email,
       first(fit ORDER BY graded DESC, row_id) AS fit,
       first(justificativa ORDER BY graded DESC, row_id) AS justificativa
FROM (SELECT *, coalesce(fit IN {GRADES}, false) AS graded FROM roster)
GROUP BY if({IS_CRAWLABLE}, {_SITE_KEY}, CAST(row_id AS VARCHAR))
"""

SIMILAR_NAMES = f"""
WITH names AS (SELECT university, name, count(*) AS n FROM {_PEOPLE} GROUP BY ALL),
pairs AS (
    SELECT a.university, a.name AS name_a, b.name AS name_b, a.n AS rows_a, b.n AS rows_b,
           list_distinct(string_split(a.name || b.name, '')) AS alphabet
    FROM names a JOIN names b
      ON a.university = b.university AND a.name < b.name
     AND abs(length(a.name) - length(b.name)) <= 2
),
-- levenshtein counts bytes, so each pair is first spelled with one byte per code point.
measured AS (
    SELECT *, CAST(levenshtein(
        array_to_string(
            [chr(list_position(alphabet, c)) FOR c IN string_split(name_a, '')], ''),
        array_to_string(
            [chr(list_position(alphabet, c)) FOR c IN string_split(name_b, '')], '')
    ) AS INTEGER) AS distance
    FROM pairs
)
SELECT university, name_a, name_b, distance, rows_a, rows_b FROM measured WHERE distance <= 2
"""

DUPLICATE_CLUSTERS = f"""
WITH RECURSIVE shared AS (
    SELECT row_id, 'site ' || {_SITE_KEY} AS item FROM roster WHERE {IS_CRAWLABLE}
    UNION ALL SELECT row_id, 'address ' || lower(unnest({EMAIL_ADDRESSES})) FROM roster
),
links AS (SELECT DISTINCT a.row_id AS one, b.row_id AS other FROM shared a JOIN shared b USING (item)),
reach AS (
    SELECT row_id, row_id AS member FROM roster
    UNION SELECT row_id, other FROM reach JOIN links ON member = one
)
SELECT row_id, min(member) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY row_id
"""

QUALITY_PROFILE = " UNION ALL ".join(f"""
    SELECT '{field}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
           count(*) FILTER ({strip_sql("v")} = '') AS blank_count,
           count(*) FILTER ({strip_sql("v")} NOT IN ('', v)) AS padded_count,
           count(*) FILTER (contains(v, chr(10)) OR contains(v, chr(13))) AS multi_line_count,
           count(DISTINCT v) AS distinct_count, max(length(v)) AS max_chars
    FROM (SELECT {field} AS v FROM roster)
    """ for field in FIELDS)

WORKLIST = f"""
SELECT *, if(crawlable, row_number() OVER (PARTITION BY crawlable ORDER BY row_id), NULL)
              AS queue_position
FROM (SELECT row_id, website, fit, {IS_CRAWLABLE} AS crawlable FROM roster WHERE {is_pending_sql()})
"""

BACKLOG_SUMMARY = f"""
SELECT count(*) AS total_rows, count(*) FILTER (waiting) AS pending_rows,
       count(*) FILTER (waiting AND {IS_CRAWLABLE}) AS crawlable_rows,
       count(DISTINCT website) FILTER (waiting AND {IS_CRAWLABLE}) AS crawlable_sites,
       10 * crawlable_rows AS pause_seconds, pending_rows = 0 AS all_done
FROM (SELECT website, {is_pending_sql()} AS waiting FROM roster)
"""

RESET_ROWS = """
SELECT * REPLACE (CAST(NULL AS VARCHAR) AS fit, CAST(NULL AS VARCHAR) AS justificativa),
       roster.fit AS backup_fit, roster.justificativa AS backup_justificativa
FROM roster
"""

CLEARED_HAND_LABELS = f"""
WITH marked AS (
    SELECT *, coalesce(lower({strip_sql("fit")}) IN (
        'high', 'very high', 'veryhigh', 'low', 'very low', 'verylow', 'medium', 'fit medium'
    ), false) AS cleared
    FROM roster
)
SELECT row_id, cleared, if(cleared, NULL, fit) AS fit,
       if(bool_or(cleared) OVER () AND (cleared OR fit IS NULL), NULL, justificativa)
           AS justificativa
FROM marked
"""

MERGED_RESULTS = f"SELECT * EXCLUDE (saved_at) FROM {MERGED_ROSTER}"

LABEL_PERIODS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY saved_at, result_id) AS n,
           row_number() OVER (PARTITION BY row_id, fit ORDER BY saved_at, result_id) AS n_of_label
    FROM {RESULTS}
),
periods AS (
    SELECT row_id, fit, min(n) AS n, min(saved_at) AS valid_from, count(*) AS result_count
    FROM numbered GROUP BY row_id, fit, numbered.n - n_of_label
)
SELECT row_id, CAST(row_number() OVER w AS INTEGER) AS period_no, fit, valid_from,
       lead(valid_from) OVER w AS valid_to, result_count
FROM periods WINDOW w AS (PARTITION BY row_id ORDER BY n)
"""

STUCK_ROWS = f"""
WITH streaks AS (
    SELECT * FROM {RESULTS}
    QUALIFY bool_and({is_pending_sql()}) OVER (PARTITION BY row_id ORDER BY saved_at DESC, result_id DESC)
)
SELECT row_id, website, count(*) AS failures, min(saved_at) AS failing_since,
       last(streaks.justificativa ORDER BY saved_at, result_id) AS last_message
FROM streaks JOIN roster USING (row_id) GROUP BY row_id, website HAVING count(*) >= 3
"""

DAILY_BACKLOG = f"""
WITH results AS (
    SELECT *, {utc_day_sql("saved_at")} AS saved_day
    FROM {RESULTS} WHERE row_id IN (SELECT row_id FROM roster)
),
days AS (SELECT saved_day, count(*) AS result_count FROM results GROUP BY saved_day),
labels AS (
    SELECT row_id, fit, DATE '-infinity' AS saved_day FROM roster
    UNION ALL BY NAME SELECT * FROM results
),
states AS (
    SELECT d.saved_day, d.result_count, row_id,
           last({is_pending_sql()} ORDER BY l.saved_day, saved_at, result_id) AS at_end,
           last({is_pending_sql()} ORDER BY l.saved_day, saved_at, result_id)
               FILTER (l.saved_day < d.saved_day) AS at_start
    FROM days d JOIN labels l ON l.saved_day <= d.saved_day GROUP BY ALL
)
SELECT saved_day, result_count, count(*) FILTER (at_end) AS pending_rows,
       count(*) FILTER (at_start AND NOT at_end) AS closed_rows,
       count(*) FILTER (at_end AND NOT at_start) AS reopened_rows
FROM states GROUP BY ALL
"""
