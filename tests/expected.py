"""Map each query with an exact result to the reference implementation that computes its expected rows."""

import math

import duckdb

from rosterloom.queries import (
    explore,
    explore_sql,
    roster,
    roster_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    web,
    web_sql,
)
from rosterloom.queries.catalog import QUERIES
from rosterloom.schemas import TABLE_SCHEMAS
from tests.brute_force import files as slow_files
from tests.brute_force import repairs as slow_repairs
from tests.brute_force import scoring as slow_scoring
from tests.brute_force import web as slow_web

REFERENCE_SQL = {
    roster.dedup_keep_first: roster_sql.FIRST_ROW_PER_WEBSITE,
    roster.dedup_keep_last: roster_sql.LAST_ROW_PER_SITE_KEY,
    roster.dedup_name_university: roster_sql.NAMESAKES,
    roster.merge_duplicate_rows: roster_sql.MERGED_DUPLICATES,
    roster.similar_names: roster_sql.SIMILAR_NAMES,
    roster.duplicate_clusters: roster_sql.DUPLICATE_CLUSTERS,
    roster.roster_quality_profile: roster_sql.QUALITY_PROFILE,
    roster.pending_worklist: roster_sql.WORKLIST,
    roster.backlog_summary: roster_sql.BACKLOG_SUMMARY,
    roster.reset_master: roster_sql.RESET_ROWS,
    roster.clear_stale_master_labels: roster_sql.CLEARED_HAND_LABELS,
    roster.merge_saved_results: roster_sql.MERGED_RESULTS,
    roster.label_history: roster_sql.LABEL_PERIODS,
    roster.stuck_rows: roster_sql.STUCK_ROWS,
    roster.backlog_by_day: roster_sql.DAILY_BACKLOG,
    explore.explore_listing: explore_sql.LISTING,
    explore.explore_metrics: explore_sql.SELECTION_METRICS,
    explore.explore_detail: explore_sql.CHOSEN_PROFESSOR,
    explore.name_options: explore_sql.NAME_OPTIONS,
    explore.label_facet: explore_sql.LABEL_OPTIONS,
    explore.area_facet: explore_sql.AREA_OPTIONS,
    explore.university_facet: explore_sql.UNIVERSITY_OPTIONS,
    explore.fit_by_university_and_area: explore_sql.FIT_CUBE,
    explore.outreach_contacts: explore_sql.CONTACTS,
    web.host_health: web_sql.HOST_HEALTH,
    web.resolve_redirects: web_sql.REDIRECT_ENDS,
    scoring.parse_labels: scoring_sql.ANSWER_GRADES,
    scoring.classify_errors: scoring_sql.ERROR_CLASSES,
    scoring.model_usage: scoring_sql.DAILY_USAGE,
    scoring.model_agreement: scoring_sql.MODEL_AGREEMENT,
    scoring.scoring_run_audit: scoring_sql.RUN_AUDIT,
    streams.stream_merge_results: streams_sql.CURRENT_RESULTS,
    streams.stream_fit_metrics: streams_sql.CURRENT_FIT_COUNTS,
    streams.stream_page_store: streams_sql.CURRENT_PAGES,
    streams.stream_quota_monitor: streams_sql.HOURLY_CALLS,
    streams.stream_fetch_to_answer: streams_sql.ANSWER_TRACES,
}
BRUTE_FORCE = {
    query: getattr(module, name)
    for name, query in QUERIES.items()
    for module in (slow_files, slow_repairs, slow_scoring, slow_web)
    if hasattr(module, name)
}


def compute_expected_rows(query, data_dir):
    if query in REFERENCE_SQL:
        return as_tuples(run_sql(REFERENCE_SQL[query], data_dir))
    return list(BRUTE_FORCE[query](data_dir))


def run_sql(sql, data_dir):
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def as_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""

    def sort_key(row):
        return [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]

    def values_match(left, right):
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
            if both_floats
            else left == right
        )

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)
