"""Apply each site's verdict to the pending rows with that website."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterloom.functions.labels import label_rank
from rosterloom.functions.urls import is_crawlable
from rosterloom.operators.backlog import PAUSE_SECONDS
from rosterloom.primitives.keyed import lookup_join
from rosterloom.primitives.ordering import with_running_aggregates, running_sum

# Statuses after which a rate-limited run pauses, and all statuses that produce a label and a report.
RATE_LIMITED_STATUSES = ("ok", "error", "all_failed", "too_short")
RESULT_STATUSES = (*RATE_LIMITED_STATUSES, "fetch_failed")


def has_result() -> Column:
    return F.col("status").isin(*RESULT_STATUSES)


def apply_verdicts(
    pending: DataFrame, verdicts: DataFrame, stop_row: int | None = None
) -> DataFrame:
    """Return the pending master rows with their ``status`` and their new result, if any.

    A crawlable row without a verdict is ``deferred``. Rows from ``stop_row`` onward are not updated.
    """
    status = F.coalesce(
        "_verdict.status", F.when(is_crawlable(), "deferred"), F.lit("invalid_url")
    )
    if stop_row is not None:
        row_id = F.col("row_id")
        stop_status = F.when(row_id == stop_row, "quota_stop").when(
            row_id > stop_row, "not_reached"
        )
        status = stop_status.otherwise(status)
    # Guard against clock skew: the new result must be later than the one it replaces.
    saved_at = F.greatest(
        F.current_timestamp(), F.expr("saved_at + INTERVAL 1 MICROSECOND")
    )
    updates = {
        "fit": F.col("_verdict.fit"),
        "justificativa": F.col("_verdict.justificativa"),
        "saved_at": saved_at,
        "result_id": F.lit(None),
    }
    verdict_lookup = verdicts.select(
        "website", F.struct("status", "fit", "justificativa").alias("_verdict")
    )
    return (
        lookup_join(pending, verdict_lookup, "website")
        .withColumn("status", status)
        .withColumns(
            {
                c: F.when(has_result(), value).otherwise(F.col(c))
                for c, value in updates.items()
            }
        )
        .drop("_verdict")
    )


def with_waiting_time(
    outcomes: DataFrame, pause_seconds: int = PAUSE_SECONDS
) -> DataFrame:
    """Add ``waited_s``, the cumulative time a serial run pauses before it reaches each row."""
    pause_count = running_sum(F.col("status").isin(*RATE_LIMITED_STATUSES))
    wait_seconds = F.when(
        F.col("status") != "not_reached", F.col("pauses") * pause_seconds
    )
    with_pauses = with_running_aggregates(outcomes, [], ["row_id"], pauses=pause_count)
    return with_pauses.withColumn("waited_s", wait_seconds).drop("pauses")


def classify_grade_change(old_fit: Column, new_fit: Column) -> Column:
    """Classify a label change as up, down, same, gained, lost or ungraded."""
    old_rank = label_rank(old_fit)
    new_rank = label_rank(new_fit)
    return (
        F.when(new_rank < old_rank, "up")
        .when(new_rank > old_rank, "down")
        .when(new_rank == old_rank, "same")
        .when(new_rank.isNotNull(), "gained")
        .when(old_rank.isNotNull(), "lost")
        .otherwise("ungraded")
    )
