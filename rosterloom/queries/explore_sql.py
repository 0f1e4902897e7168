"""DuckDB SQL reference implementations of the ``explore`` queries."""

from rosterloom.queries.sql_terms import (
    EMAIL_ADDRESSES,
    HIGH_GRADES,
    is_pending_sql,
    strip_sql,
)

_SELECTED_ROWS = """(
    SELECT s.selection_id, s.professor AS chosen, r.*
    FROM filter_selections s JOIN roster r
      ON (s.fits IS NULL OR len([f FOR f IN s.fits IF f IS NOT DISTINCT FROM r.fit]) > 0)
     AND (coalesce(len(s.areas), 0) = 0 OR len([a FOR a IN s.areas IF contains(r.area, a)]) > 0)
     AND (coalesce(len(s.universities), 0) = 0 OR list_contains(s.universities, r.universidade))
)"""
_TAGS = f"""(
    SELECT DISTINCT row_id, {strip_sql("piece")} AS tag
    FROM (SELECT row_id, unnest(string_split(area, ',')) AS piece FROM roster)
)"""

LISTING = f"""
SELECT selection_id, row_id, professor, universidade, fit, area, website, justificativa
FROM {_SELECTED_ROWS}
"""

SELECTION_METRICS = f"""
SELECT selection_id, count(row_id) AS total_rows,
       count(*) FILTER (fit IN {HIGH_GRADES}) AS high_fit_rows,
       100 * count(*) FILTER (NOT {is_pending_sql()}) / nullif(count(row_id), 0) AS completed_pct
FROM filter_selections LEFT JOIN {_SELECTED_ROWS} USING (selection_id) GROUP BY selection_id
"""

CHOSEN_PROFESSOR = f"""
SELECT selection_id, row_id, professor, fit, area, website, justificativa
FROM {_SELECTED_ROWS} WHERE professor = chosen AND chosen <> ''
QUALIFY row_id = min(row_id) OVER (PARTITION BY selection_id)
"""

NAME_OPTIONS = f"""
SELECT selection_id,
       row_number() OVER (PARTITION BY selection_id ORDER BY min(row_id)) AS option_no,
       professor, min(row_id) AS first_row_id, count(*) AS row_count
FROM {_SELECTED_ROWS} GROUP BY selection_id, professor
"""

LABEL_OPTIONS = """
SELECT row_number() OVER (
           ORDER BY list_position(
               ['Fit Muito Alto', 'Fit Alto', 'Fit Baixo', 'Fit Muito Baixo', 'Erro', 'N/A'], fit
           ) NULLS LAST, min(row_id)
       ) AS option_no,
       fit, count(*) AS row_count
FROM roster GROUP BY fit
"""

AREA_OPTIONS = f"""
SELECT tag, row_number() OVER (ORDER BY tag) AS option_no, count(*) AS row_count
FROM {_TAGS} GROUP BY tag
"""

UNIVERSITY_OPTIONS = f"""
SELECT university, row_number() OVER (ORDER BY university) AS option_no, count(*) AS row_count,
       count(*) FILTER (university <> universidade) AS unreachable_rows
FROM (SELECT universidade, {strip_sql("universidade")} AS university FROM roster)
WHERE universidade IS NOT NULL GROUP BY university
"""

FIT_CUBE = f"""
WITH tagged AS (
    SELECT roster.row_id, fit, coalesce({strip_sql("universidade")}, '') AS u, coalesce(tag, '') AS t
    FROM roster LEFT JOIN {_TAGS} tags ON roster.row_id = tags.row_id AND tag <> ''
)
SELECT ['both', 'university', 'tag', 'total'][grouping(u, t) + 1] AS grain,
       coalesce(u, '*') AS university, coalesce(t, '*') AS tag,
       count(DISTINCT row_id) AS total_rows,
       count(DISTINCT row_id) FILTER (fit IN {HIGH_GRADES}) AS high_fit_rows,
       count(DISTINCT row_id) FILTER ({is_pending_sql()}) AS pending_rows
FROM tagged GROUP BY CUBE (u, t) HAVING count(*) > 0
"""

CONTACTS = f"""
SELECT address, count(*) OVER (PARTITION BY address) AS row_count,
       row_id, professor, universidade, fit
FROM (SELECT DISTINCT *, lower(unnest({EMAIL_ADDRESSES})) AS address FROM roster)
WHERE fit IN {HIGH_GRADES}
QUALIFY row_number() OVER (PARTITION BY address ORDER BY fit = 'Fit Alto', row_id) = 1
"""
