"""Merge saved results into the master and query their history.

The log may contain duplicate and late-arriving rows, so only ``saved_at`` and ``result_id`` define order.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterloom.functions.labels import is_pending
from rosterloom.functions.logs import utc_day
from rosterloom.primitives.keyed import last_per_key, lookup_join, union_all
from rosterloom.primitives.ordering import (
    running_last,
    with_running_aggregates,
    running_sum,
)
from rosterloom.schemas import RESULT_FIELDS

RESULT_ORDER = ("saved_at", "result_id")
STUCK_FAILURE_THRESHOLD = 3


def get_updated_rows(master: DataFrame, results: DataFrame) -> DataFrame:
    """Return the master rows that have a newer result, with the latest result applied."""
    columns = (*RESULT_ORDER, *RESULT_FIELDS)
    latest = results.groupBy("row_id").agg(F.max(F.struct(*columns)).alias("_new"))
    is_newer = F.struct("_new.saved_at", "_new.result_id") > F.struct(*RESULT_ORDER)
    return (
        master.join(latest, "row_id")
        .filter(F.col("saved_at").isNull() | is_newer)
        .withColumns({name: F.col("_new")[name] for name in columns})
        .drop("_new")
    )


def build_label_history(results: DataFrame) -> DataFrame:
    """Collapse each row's consecutive results with the same label into validity periods (SCD Type 2)."""
    entries = results.select(
        "row_id", *RESULT_ORDER, "fit", F.lit(False).alias("is_end")
    )
    # A sentinel after each row's last result closes its final period without a special case.
    sentinels = results.select("row_id", F.lit(True).alias("is_end"))
    order_by = ["is_end", *RESULT_ORDER]
    with_previous = with_running_aggregates(
        union_all([entries, sentinels]).distinct(),
        ["row_id"],
        order_by,
        position=running_sum(F.lit(1)),
        previous=running_last(F.struct("fit")),
    )
    boundaries = with_previous.filter(
        F.col("is_end") | ~F.col("previous").eqNullSafe(F.struct("fit"))
    )
    periods = with_running_aggregates(
        boundaries.drop("previous"),
        ["row_id"],
        order_by,
        period_no=running_sum(F.lit(1)),
        start=running_last(F.struct("fit", "saved_at", "position")),
    )
    return periods.filter(F.col("period_no") > 0).select(
        "row_id",
        F.col("period_no").cast("int"),
        "start.fit",
        F.col("start.saved_at").alias("valid_from"),
        F.col("saved_at").alias("valid_to"),
        (F.col("position") - F.col("start.position")).alias("result_count"),
    )


def find_stuck_rows(
    master: DataFrame, results: DataFrame, min_failures: int = STUCK_FAILURE_THRESHOLD
) -> DataFrame:
    """Return the master rows with at least ``min_failures`` failures since their last success."""
    sort_key = F.struct(*RESULT_ORDER)
    last_successes = (
        results.filter(~is_pending())
        .groupBy("row_id")
        .agg(F.max(sort_key).alias("success"))
    )
    failures = results.filter(is_pending()).select(
        "row_id", *RESULT_ORDER, "justificativa"
    )
    failure_streaks = (
        lookup_join(failures.distinct(), last_successes, "row_id")
        .filter(F.col("success").isNull() | (sort_key > F.col("success")))
        .groupBy("row_id")
        .agg(
            F.count("*").alias("failures"),
            F.min("saved_at").alias("failing_since"),
            F.max_by("justificativa", sort_key).alias("last_message"),
        )
        .filter(F.col("failures") >= min_failures)
    )
    return master.select("row_id", "website").join(failure_streaks, "row_id")


def compute_daily_backlog(master: DataFrame, results: DataFrame) -> DataFrame:
    """For each day with results, count the rows closed, reopened and still pending at end of day."""
    pending = is_pending().alias("pending")
    end_of_day_states = last_per_key(
        results.select("row_id", *RESULT_ORDER, pending)
        .distinct()
        .withColumn("saved_day", utc_day("saved_at")),
        ["row_id", "saved_day"],
        RESULT_ORDER,
        F.count("*").alias("result_count"),
    )
    # The master's own labels provide the initial state, with a null day so that they sort first.
    initial_states = master.select("row_id", pending)
    states = union_all(
        [initial_states, end_of_day_states.join(initial_states, "row_id", "left_semi")]
    )
    # Both windows have at most one row per calendar day in each partition.
    was_pending = F.lag("pending", 1, False).over(
        Window.partitionBy("row_id").orderBy("saved_day")
    )
    daily_counts = (
        states.withColumn("was_pending", was_pending)
        .groupBy("saved_day")
        .agg(
            F.sum("result_count").alias("result_count"),
            F.count_if(F.col("was_pending") & ~F.col("pending")).alias("closed_rows"),
            F.count_if(~F.col("was_pending") & F.col("pending")).alias("reopened_rows"),
        )
    )
    backlog_size = F.sum(F.col("reopened_rows") - F.col("closed_rows")).over(
        Window.orderBy("saved_day")
    )
    return daily_counts.select(
        "saved_day",
        "result_count",
        backlog_size.alias("pending_rows"),
        "closed_rows",
        "reopened_rows",
    ).filter(F.col("saved_day").isNotNull())
