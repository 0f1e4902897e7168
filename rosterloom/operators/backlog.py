"""Backlog of rows pending analysis, and data quality profiling of the master table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterloom.functions.labels import is_pending
from rosterloom.functions.text import strip
from rosterloom.functions.urls import is_crawlable
from rosterloom.primitives.keyed import union_all
from rosterloom.primitives.ordering import with_row_numbers
from rosterloom.schemas import FIELDS

# Delay after each analysed row, which keeps a run within a low rate limit.
PAUSE_SECONDS = 10


def build_worklist(master: DataFrame) -> DataFrame:
    """Return the pending rows, with a queue position for those that are crawlable."""
    pending = master.filter(is_pending()).select(
        "row_id", "website", "fit", is_crawlable().alias("crawlable")
    )
    numbered = with_row_numbers(
        pending.withColumn("skipped", ~F.col("crawlable")),
        ["skipped", "row_id"],
        "place",
    )
    return numbered.select(
        *pending.columns,
        F.when(F.col("crawlable"), F.col("place")).alias("queue_position"),
    )


def summarize_backlog(
    master: DataFrame, pause_seconds: int = PAUSE_SECONDS
) -> DataFrame:
    """Return a single-row summary of the next run's workload."""
    is_queued = is_pending() & is_crawlable()
    counts = master.agg(
        F.count("*").alias("total_rows"),
        F.count_if(is_pending()).alias("pending_rows"),
        F.count_if(is_queued).alias("crawlable_rows"),
        F.count_distinct(F.when(is_queued, F.col("website"))).alias("crawlable_sites"),
    )
    return counts.withColumns(
        {
            "pause_seconds": F.col("crawlable_rows") * pause_seconds,
            "all_done": F.col("pending_rows") == 0,
        }
    )


def profile_data_quality(master: DataFrame) -> DataFrame:
    """Count the null, blank, whitespace-padded, multi-line and distinct values in each field."""
    fields = [name for name in FIELDS if name in master.columns]
    grouped_values = master.unpivot([], fields, "column_name", "value").groupBy(
        "column_name", "value"
    )
    all_fields = master.sparkSession.range(1).select(
        F.explode(F.lit(fields)).alias("column_name")
    )
    value, trimmed = F.col("value"), strip("value")
    conditions = {
        "row_count": F.lit(True),
        "null_count": value.isNull(),
        "blank_count": trimmed == "",
        "padded_count": (trimmed != "") & (trimmed != value),
        "multi_line_count": value.contains("\n") | value.contains("\r"),
    }
    counts = (
        F.zeroifnull(F.sum(F.when(condition, F.col("count")))).alias(name)
        for name, condition in conditions.items()
    )
    return (
        union_all([grouped_values.count(), all_fields])
        .groupBy("column_name")
        .agg(
            *counts,
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).cast("bigint").alias("max_chars"),
        )
    )
