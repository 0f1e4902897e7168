"""Reports on answers, errors, models and runs, derived from the model call log.

The log may contain duplicate calls. Each report projects the columns it needs before deduplicating,
to avoid shuffling full responses.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterloom.functions.labels import (
    resolve_grade,
    label_rank,
    extract_mentioned_grade,
)
from rosterloom.functions.logs import (
    MICROS_PER_SECOND,
    is_successful_call,
    is_other_error,
    is_quota_error,
    find_quota_marker,
    utc_day,
)
from rosterloom.functions.reports import (
    PART_NUMBERS,
    extract_part_text,
    extract_section_score,
    split_report,
)
from rosterloom.operators.backlog import PAUSE_SECONDS
from rosterloom.primitives.ordering import running_last, with_running_aggregates

CALL_ORDER = ("called_at", "call_id")


def extract_answer_grades(calls: DataFrame) -> DataFrame:
    """Extract each answer's grade and flag answers that mention none and received the default."""
    fit = resolve_grade("response")
    is_defaulted = extract_mentioned_grade("response").isNull()
    return (
        calls.filter(is_successful_call())
        .select("call_id", "website", fit.alias("fit"), is_defaulted.alias("defaulted"))
        .distinct()
    )


def parse_answer_sections(calls: DataFrame) -> DataFrame:
    """Parse each answer into its score and four text sections."""
    answers = calls.filter(is_successful_call()).withColumn(
        "sections", split_report("response")
    )
    text_columns = (
        extract_part_text("sections", part).alias(part)
        for part in PART_NUMBERS
        if part != "score"
    )
    return answers.select(
        "call_id", extract_section_score("sections").alias("score"), *text_columns
    ).distinct()


def summarize_error_classes(calls: DataFrame) -> DataFrame:
    """Aggregate failed calls by model and quota marker, with the latest error message in each group."""
    failures = calls.filter(F.col("error_text").isNotNull())
    distinct_failures = failures.select(
        *CALL_ORDER, "model_name", "website", "error_text"
    ).distinct()
    marker = F.coalesce(find_quota_marker(), F.lit("none")).alias("marker")
    return distinct_failures.groupBy(
        "model_name", marker, is_quota_error().alias("is_quota")
    ).agg(
        F.count("*").alias("call_count"),
        F.count_distinct("website").alias("site_count"),
        F.max("called_at").alias("last_seen_at"),
        F.max_by("error_text", F.struct(*CALL_ORDER)).alias("last_message"),
    )


def aggregate_daily_usage(calls: DataFrame, models: DataFrame) -> DataFrame:
    """Aggregate call outcomes, token usage and mean answer latency per model and UTC day."""
    outcomes = {
        "quota_errors": is_quota_error(),
        "other_errors": is_other_error(),
        "unreadable": F.col("error_text").isNull() & F.col("response").isNull(),
        "answers": is_successful_call(),
    }
    token_columns = ("prompt_tokens", "output_tokens")
    daily_usage = (
        calls.withColumns({**outcomes, "call_day": utc_day("called_at")})
        .select(
            "call_id", "model_name", "call_day", "latency_ms", *token_columns, *outcomes
        )
        .distinct()
        .groupBy("model_name", "call_day")
        .agg(
            F.count("*").alias("call_count"),
            *(F.count_if(name).alias(name) for name in outcomes),
            *(F.sum(F.zeroifnull(name)).alias(name) for name in token_columns),
            F.avg(F.when(F.col("answers"), F.col("latency_ms"))).alias(
                "mean_latency_ms"
            ),
        )
    )
    return daily_usage.join(models, "model_name", "left").select(
        "model_name", "call_day", "fallback_rank", *daily_usage.columns[2:]
    )


def compute_model_agreement(calls: DataFrame) -> DataFrame:
    """Compute pairwise agreement between models, using their latest grades on sites both graded.

    Sites are pre-aggregated by their combination of (model, grade) entries. Model pairs are then
    generated from these combinations, each of which has at most one entry per model.
    """
    latest_rank = F.max_by(
        label_rank(resolve_grade("response")), F.struct(*CALL_ORDER)
    ).alias("rank")
    grade_combinations = (
        calls.filter(is_successful_call())
        .groupBy("website", "model_name")
        .agg(latest_rank)
        .groupBy("website")
        .agg(
            F.sort_array(F.collect_list(F.struct("model_name", "rank"))).alias("grades")
        )
        .filter(F.size("grades") > 1)
        .groupBy("grades")
        .agg(F.count("*").alias("sites"))
    )
    remaining_grades = F.slice("grades", F.col("index") + 2, F.size("grades"))
    site_count = F.col("sites")
    rank_diff = F.col("b.rank") - F.col("a.rank")
    return (
        grade_combinations.select("*", F.posexplode("grades").alias("index", "a"))
        .withColumn("b", F.explode(remaining_grades))
        .groupBy(
            F.col("a.model_name").alias("model_a"),
            F.col("b.model_name").alias("model_b"),
        )
        .agg(
            F.sum(site_count).alias("shared_sites"),
            F.sum(F.when(rank_diff == 0, site_count).otherwise(0)).alias("same_grade"),
            (F.sum(rank_diff * site_count) / F.sum(site_count)).alias("mean_gap"),
        )
    )


def audit_runs(calls: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Summarize each run: time range, calls, sites, pause violations and whether it ended on a quota error."""
    start_micros = F.unix_micros("called_at")
    distinct_calls = calls.select(
        "run_id",
        *CALL_ORDER,
        "website",
        (start_micros + F.zeroifnull("latency_ms").cast("bigint") * 1000).alias("end"),
        is_successful_call().alias("answered"),
        is_quota_error().alias("quota"),
    ).distinct()
    previous_call = running_last(F.struct("website", "end"))
    website = F.col("website")
    pause_micros = start_micros - F.col("before.end")
    is_pause_violation = (website != F.col("before.website")) & (
        pause_micros < pause_seconds * MICROS_PER_SECOND
    )
    site_stats = (
        with_running_aggregates(
            distinct_calls, ["run_id"], CALL_ORDER, before=previous_call
        )
        .groupBy("run_id", website)
        .agg(
            F.min("called_at").alias("first"),
            F.max(F.struct(*CALL_ORDER, "quota")).alias("last"),
            F.count("*").alias("calls"),
            F.bool_or("answered").alias("answered"),
            F.count_if(is_pause_violation).alias("hurried"),
        )
    )
    return site_stats.groupBy("run_id").agg(
        F.min("first").alias("first_call_at"),
        F.max("last.called_at").alias("last_call_at"),
        F.sum("calls").alias("call_count"),
        F.count("*").alias("site_count"),
        F.count_if("answered").alias("answered_sites"),
        F.sum("hurried").alias("hurried_calls"),
        F.max("last")["quota"].alias("ended_on_quota"),
    )
