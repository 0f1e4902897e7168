"""DuckDB SQL equivalents of the ``web`` queries that do not require HTML parsing."""

from rosterloom.queries.sql_terms import IS_CRAWLABLE, IS_FETCH_FAILED, FETCHES

HOST_HEALTH = f"""
SELECT coalesce(host, '') AS host, count(*) AS fetch_count, count(DISTINCT url) AS url_count,
       count(error_text) AS network_errors,
       count(*) FILTER (error_text IS NULL AND http_status BETWEEN 400 AND 599) AS http_errors,
       count(*) FILTER (error_text IS NULL AND http_status IN (403, 429)) AS refused,
       count(*) FILTER ({IS_FETCH_FAILED}) / count(*) AS failure_rate,
       avg(elapsed_ms) AS mean_elapsed_ms
FROM {FETCHES} GROUP BY 1
"""

REDIRECT_ENDS = f"""
WITH RECURSIVE hop AS (
    SELECT from_url, last(to_url ORDER BY seen_at, hop_id) AS to_url FROM redirects GROUP BY 1
),
walk AS (
    SELECT DISTINCT website, split_part(website, '#', 1) AS url, 0 AS steps
    FROM roster WHERE {IS_CRAWLABLE}
    UNION ALL
    SELECT website, to_url, steps + 1
    FROM walk JOIN hop ON url = from_url WHERE to_url IS NOT NULL AND steps <= 30
),
ends AS (
    SELECT website, if(max(steps) <= 30, max(steps), NULL) AS hops,
           if(max(steps) <= 30, arg_max(url, steps), NULL) AS final_url
    FROM walk GROUP BY website
)
SELECT website,
       CASE WHEN hops = 0 THEN 'direct' WHEN hops > 0 THEN 'redirected' ELSE 'unresolved' END
           AS outcome,
       hops, final_url,
       nullif(count(final_url) OVER (PARTITION BY final_url), 0) AS sites_at_target
FROM ends
"""
