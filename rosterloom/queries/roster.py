"""Master table maintenance queries: deduplication, data quality, backlog, resets and saved results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterloom.functions.labels import is_manual_label
from rosterloom.operators import backlog, duplicates, misspellings, results
from rosterloom.plans import maintenance
from rosterloom.queries.workspace import Workspace
from rosterloom.schemas import FIELDS, RESULT_FIELDS
from rosterloom.sources.dataset import Dataset


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by exact website, keeping the earliest row as ingestion does."""
    return duplicates.keep_first(Dataset(spark, data_dir).table("roster"))


def dedup_keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by normalized website, keeping the latest row as migration does.

    Normalization strips surrounding whitespace and trailing slashes.
    """
    return duplicates.keep_last(Dataset(spark, data_dir).table("roster"))


def dedup_name_university(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each row's duplicates by name and institution, to match people whose websites differ."""
    return duplicates.summarize_name_duplicates(
        Dataset(spark, data_dir).table("roster")
    )


def merge_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge duplicates into one record per site, preserving populated fields and any grade already paid for."""
    return duplicates.merge_duplicates(Dataset(spark, data_dir).table("roster"))


def similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of names at the same institution with an edit distance of one or two."""
    return misspellings.find_similar_names(Dataset(spark, data_dir).table("roster"))


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of rows that share a website or email address."""
    return duplicates.find_duplicate_clusters(Dataset(spark, data_dir).table("roster"))


def roster_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each master table field for missing and malformed values."""
    return backlog.profile_data_quality(Dataset(spark, data_dir).table("roster"))


def pending_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that still need analysis, in processing order."""
    return backlog.build_worklist(Dataset(spark, data_dir).table("roster"))


def backlog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the backlog size and the expected wait time from rate limiting."""
    return backlog.summarize_backlog(Dataset(spark, data_dir).table("roster"))


def reset_master(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Back up the master table, clear all results, and return each row with its backed-up result."""
    workspace = Workspace(spark, data_dir, work_dir)
    master = workspace.master()
    backup_df = maintenance.reset(master, workspace.path("backup"))
    old_results_df = backup_df.select(
        "row_id", *(F.col(name).alias(f"backup_{name}") for name in RESULT_FIELDS)
    )
    return master.read().select("row_id", *FIELDS).join(old_results_df, "row_id")


def clear_stale_master_labels(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reset rows to pending if they count as finished only because of a manual label."""
    master = Workspace(spark, data_dir, work_dir).master()
    cleared_flags_df = master.read().select(
        "row_id", is_manual_label("fit").alias("cleared")
    )
    maintenance.reset_hand_labelled_rows(master)
    return cleared_flags_df.join(
        master.read().select("row_id", *RESULT_FIELDS), "row_id"
    )


def reset_stale_reports(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reset only the graded rows whose home page has changed, and report their previous grades."""
    workspace = Workspace(spark, data_dir, work_dir)
    master = workspace.master()
    log_dfs = map(workspace.data.table, ("page_fetches", "model_calls"))
    stale_df = maintenance.reset_stale_rows(
        master, *log_dfs, workspace.folder
    ).selectExpr("row_id", "fit AS lost_fit")
    return (
        master.read().select("row_id", *RESULT_FIELDS).join(stale_df, "row_id", "left")
    )


def merge_saved_results(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge each row's latest saved label and report into the master table."""
    workspace = Workspace(spark, data_dir, work_dir)
    master = workspace.master()
    maintenance.merge_results(master, workspace.data.table("saved_results"))
    return master.read().select("row_id", *FIELDS, "result_id")


def label_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each row's label history with validity intervals (SCD Type 2)."""
    return results.build_label_history(Dataset(spark, data_dir).table("saved_results"))


def stuck_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that keep failing on consecutive retries."""
    data = Dataset(spark, data_dir)
    return results.find_stuck_rows(data.table("roster"), data.table("saved_results"))


def backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day backlog for each day with saved results."""
    data = Dataset(spark, data_dir)
    return results.compute_daily_backlog(
        data.table("roster"), data.table("saved_results")
    )
