"""DuckDB SQL reference implementations of the ``scoring`` queries."""

from rosterloom.queries.sql_terms import (
    IS_ANSWERED,
    CALLS,
    IS_QUOTA_ERROR,
    RESPONSE_GRADE,
    utc_day_sql,
)

ANSWER_GRADES = f"""
SELECT call_id, website, {RESPONSE_GRADE} AS fit,
       NOT regexp_matches(lower(response), 'fit (muito )?(alto|baixo)') AS defaulted
FROM {CALLS} WHERE {IS_ANSWERED}
"""

ERROR_CLASSES = f"""
SELECT model_name,
       coalesce(
           [m FOR m IN ['429', 'quota', 'resource exhausted'] IF contains(lower(error_text), m)][1],
           'none'
       ) AS marker,
       {IS_QUOTA_ERROR} AS is_quota, count(*) AS call_count, count(DISTINCT website) AS site_count,
       max(called_at) AS last_seen_at,
       last(error_text ORDER BY called_at, call_id) AS last_message
FROM {CALLS} WHERE error_text IS NOT NULL GROUP BY ALL
"""

DAILY_USAGE = f"""
SELECT model_name, {utc_day_sql("called_at")} AS call_day, fallback_rank, count(*) AS call_count,
       count(*) FILTER ({IS_QUOTA_ERROR}) AS quota_errors,
       count(error_text) FILTER (NOT {IS_QUOTA_ERROR}) AS other_errors,
       count(*) FILTER (error_text IS NULL AND response IS NULL) AS unreadable,
       count(*) FILTER ({IS_ANSWERED}) AS answers,
       CAST(sum(coalesce(prompt_tokens, 0)) AS BIGINT) AS prompt_tokens,
       CAST(sum(coalesce(output_tokens, 0)) AS BIGINT) AS output_tokens,
       avg(latency_ms) FILTER ({IS_ANSWERED}) AS mean_latency_ms
FROM {CALLS} LEFT JOIN scoring_models USING (model_name) GROUP BY ALL
"""

MODEL_AGREEMENT = f"""
WITH grades AS (
    SELECT website, model_name,
           list_position(
               ['Fit Muito Baixo', 'Fit Baixo', 'Fit Alto', 'Fit Muito Alto'],
               last({RESPONSE_GRADE} ORDER BY called_at, call_id)
           ) - 1 AS points
    FROM model_calls WHERE {IS_ANSWERED} GROUP BY website, model_name
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS shared_sites,
       count(*) FILTER (a.points = b.points) AS same_grade, avg(a.points - b.points) AS mean_gap
FROM grades a JOIN grades b ON a.website = b.website AND a.model_name < b.model_name GROUP BY ALL
"""

RUN_AUDIT = f"""
WITH paced AS (
    SELECT *, website <> lag(website) OVER w
              AND epoch_us(called_at) - 10000000
                  < lag(epoch_us(called_at) + 1000::BIGINT * coalesce(latency_ms, 0)) OVER w
              AS hurried
    FROM {CALLS} WINDOW w AS (PARTITION BY run_id ORDER BY called_at, call_id)
)
SELECT run_id, min(called_at) AS first_call_at, max(called_at) AS last_call_at,
       count(*) AS call_count, count(DISTINCT website) AS site_count,
       count(DISTINCT website) FILTER ({IS_ANSWERED}) AS answered_sites,
       count(*) FILTER (hurried) AS hurried_calls,
       last({IS_QUOTA_ERROR} ORDER BY called_at, call_id) AS ended_on_quota
FROM paced GROUP BY run_id
"""
