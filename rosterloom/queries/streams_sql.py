"""DuckDB SQL equivalents of the ``streams`` queries after all input has been processed."""

from rosterloom.queries.sql_terms import (
    IS_ANSWERED,
    CALLS,
    IS_FETCH_FAILED,
    FETCHES,
    HIGH_GRADES,
    MERGED_ROSTER,
    IS_QUOTA_ERROR,
    is_pending_sql,
    strip_sql,
)

CURRENT_RESULTS = (
    f"SELECT row_id, fit, justificativa, result_id, saved_at FROM {MERGED_ROSTER}"
)

CURRENT_FIT_COUNTS = f"""
SELECT coalesce({strip_sql("universidade")}, '') AS university, count(*) AS total_rows,
       count(*) FILTER (fit IN {HIGH_GRADES}) AS high_fit_rows,
       count(*) FILTER ({is_pending_sql()}) AS pending_rows
FROM {MERGED_ROSTER} GROUP BY 1
"""

CURRENT_PAGES = f"""
SELECT url, fetch_id, fetched_at, ok, if(ok, html, NULL) AS html,
       max(fetched_at) FILTER (ok) OVER (PARTITION BY url) AS last_ok_at
FROM (SELECT *, NOT {IS_FETCH_FAILED} AS ok FROM page_fetches)
QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

HOURLY_CALLS = f"""
SELECT model_name, time_bucket(INTERVAL 1 HOUR, called_at) AS hour_start, count(*) AS call_count,
       count(*) FILTER ({IS_QUOTA_ERROR}) AS quota_errors,
       count(error_text) FILTER (NOT {IS_QUOTA_ERROR}) AS other_errors,
       CAST(coalesce(sum(prompt_tokens), 0) + coalesce(sum(output_tokens), 0) AS BIGINT) AS tokens
FROM {CALLS} GROUP BY 1, 2
"""

ANSWER_TRACES = f"""
SELECT call_id, fetch_id, website, (epoch_us(called_at) - epoch_us(fetched_at)) // 1000 AS delay_ms
FROM (SELECT * FROM {CALLS} WHERE {IS_ANSWERED})
JOIN (SELECT * FROM {FETCHES} WHERE NOT {IS_FETCH_FAILED})
  ON url = split_part(website, '#', 1)
 AND epoch_us(called_at) - epoch_us(fetched_at) BETWEEN 0 AND 3600000000
"""
