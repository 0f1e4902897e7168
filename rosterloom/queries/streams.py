"""Streaming jobs that run until all available data in a dataset has been processed.

When rerun with the same ``work_dir``, a query resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterloom.plans.enrichment import Enrichment
from rosterloom.queries.workspace import Workspace
from rosterloom.schemas import FIELDS, RESULT_FIELDS
from rosterloom.sources.keyed_table import BucketedTable
from rosterloom.streaming import log_monitors, master_updates
from rosterloom.streaming.options import StreamOptions


def stream_ingest_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest new CSV files into the master table as they arrive and return the added rows."""
    workspace = Workspace(spark, data_dir, work_dir)
    master = workspace.master()
    files = workspace.data.stream("batch_files")
    master_updates.ingest_files(
        files, master, _stream_options(workspace)
    ).awaitTermination()
    added_rows = master.read().filter(F.col("arrived_at").isNotNull())
    return added_rows.select("file_name", "record_no", *FIELDS)


def stream_enrich_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Crawl and score roster rows as they arrive and return the stored results."""
    workspace = Workspace(spark, data_dir, work_dir)
    results = workspace.keyed_table("results", "row_id")
    roster = workspace.data.stream("roster")
    pipeline = Enrichment(workspace.crawl(), workspace.scorer())
    master_updates.enrich_rows(
        roster, pipeline, results, _stream_options(workspace)
    ).awaitTermination()
    return results.read().select("row_id", "website", "status", *RESULT_FIELDS)


def stream_merge_results(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert saved results into the master table, tolerating late and duplicate deliveries."""
    workspace = Workspace(spark, data_dir, work_dir)
    master = workspace.master()
    results = workspace.data.stream("saved_results")
    master_updates.upsert_results(
        results, master, _stream_options(workspace)
    ).awaitTermination()
    return master.read().select("row_id", *RESULT_FIELDS, "result_id", "saved_at")


def stream_fit_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the dashboard's fit counts per university as new results supersede earlier ones."""
    workspace = Workspace(spark, data_dir, work_dir)
    fit_counts = workspace.keyed_table("fit_counts", "university")
    results = workspace.data.stream("saved_results")
    master = workspace.master()
    master_updates.publish_fit_counts(
        results, master, fit_counts, _stream_options(workspace)
    ).awaitTermination()
    return fit_counts.read()


def stream_page_store(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the latest page for each URL from the fetch stream."""
    workspace = Workspace(spark, data_dir, work_dir)
    page_store = BucketedTable(spark, workspace.path("pages"), ["url"])
    fetches = workspace.data.stream("page_fetches")
    log_monitors.maintain_page_store(
        fetches, page_store, _stream_options(workspace)
    ).awaitTermination()
    return page_store.read().select(
        "url", "fetch_id", "fetched_at", "ok", "html", "last_ok_at"
    )


def stream_quota_monitor(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain hourly counts of calls, errors and tokens per model."""
    workspace = Workspace(spark, data_dir, work_dir)
    hourly_calls = workspace.keyed_table("hourly_calls", "model_name", "hour_start")
    calls = workspace.data.stream("model_calls")
    log_monitors.monitor_quota(
        calls, hourly_calls, _stream_options(workspace)
    ).awaitTermination()
    return hourly_calls.read()


def stream_fetch_to_answer(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Join each model response to the fetches of its page in the preceding hour."""
    workspace = Workspace(spark, data_dir, work_dir)
    fetches = workspace.data.stream("page_fetches")
    calls = workspace.data.stream("model_calls")
    traces_path = workspace.path("traces")
    log_monitors.trace_answers(
        fetches, calls, traces_path, _stream_options(workspace)
    ).awaitTermination()
    return spark.read.schema(log_monitors.TRACE_SCHEMA).parquet(traces_path)


def _stream_options(workspace: Workspace) -> StreamOptions:
    return StreamOptions(workspace.path("checkpoint"))
