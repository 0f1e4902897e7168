"""Enrichment runs over the dataset's stored crawl and recorded model calls."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterloom.functions.text import null_to_false
from rosterloom.operators.backlog import build_worklist
from rosterloom.operators.crawl import get_crawlable_sites
from rosterloom.operators.outcomes import classify_grade_change, with_waiting_time
from rosterloom.operators.pages import get_latest_fetch_outcomes, lookup_outcome
from rosterloom.plans import maintenance
from rosterloom.plans.crawling import LiveCrawl
from rosterloom.plans.enrichment import Enrichment
from rosterloom.queries.files import row_origin
from rosterloom.queries.workspace import Workspace
from rosterloom.schemas import RESULT_FIELDS
from rosterloom.sources.append_log import AppendLog
from rosterloom.sources.keyed_table import Master
from rosterloom.sources.web import RecordedFetcher


def enrich_master(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run the main pipeline: ingest new files, then crawl and score every pending row."""
    workspace = Workspace(spark, data_dir, work_dir)
    master = workspace.master()
    pipeline = Enrichment(
        workspace.crawl(), workspace.scorer(), workspace.main_profile()
    )
    processed_df = pipeline.ingest_and_run(
        master, workspace.unpack_batches("new"), workspace.folder
    )
    return _with_run_status(master, processed_df).select(
        *row_origin(), "website", "status", *RESULT_FIELDS
    )


def enrich_until_quota(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Process the backlog in row order until the first quota error, tracking rate-limit wait time."""
    workspace = Workspace(spark, data_dir, work_dir)
    processed_df = Enrichment(workspace.crawl(), workspace.scorer()).run(
        workspace.master(), stop_at_quota=True
    )
    return with_waiting_time(processed_df.select("row_id", "status", *RESULT_FIELDS))


def crawl_until_quota(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fetch and log pages until the run stops on a quota error, and return the requested URLs."""
    workspace = Workspace(spark, data_dir, work_dir)
    fetches_df = workspace.data.table("page_fetches")
    master = workspace.master()
    fetch_log = AppendLog(spark, workspace.path("fetches"), "page_fetches")
    crawl = LiveCrawl(
        fetch_log, RecordedFetcher(fetches_df), workspace.data.table("blocked_domains")
    ).for_one_run()
    queue_df = build_worklist(master.read())
    position = F.col("queue_position")
    processed_df = Enrichment(crawl, workspace.scorer()).run(master, stop_at_quota=True)
    stop_pos = (
        queue_df.join(processed_df.filter("status = 'quota_stop'"), "row_id")
        .agg(F.min(position))
        .first()[0]
    )

    sites_df = get_crawlable_sites(queue_df, F.min(position).alias("queue_position"))
    url_positions_df = crawl.stored().first_needs(sites_df, "queue_position")
    requested_df = (
        fetch_log.since(crawl.run_start)
        .select("url")
        .join(url_positions_df, "url", "left")
    )
    is_prefetched = null_to_false(position > F.lit(stop_pos)).alias("ahead")
    return requested_df.join(
        get_latest_fetch_outcomes(fetches_df), "url", "left"
    ).select(
        "url",
        position,
        "fetch_id",
        lookup_outcome("ok").alias("outcome"),
        is_prefetched,
    )


def resume_enrichment(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Recover the results of interrupted runs, then process only unfinished or failed rows."""
    workspace = Workspace(spark, data_dir, work_dir)
    master = workspace.master()
    pipeline = Enrichment(workspace.crawl(), workspace.scorer())
    processed_df = pipeline.resume(master, workspace.data.table("saved_results"))
    return _with_run_status(master, processed_df).select(
        "row_id", "status", *RESULT_FIELDS
    )


def reset_and_rescore(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Reset the master table, rescore every row, and compare the old and new grades."""
    workspace = Workspace(spark, data_dir, work_dir)
    master = workspace.master()
    pipeline = Enrichment(workspace.crawl(), workspace.scorer())
    backup_df = maintenance.reset(master, workspace.path("backup"))
    rescored_df = pipeline.run(master).select(
        "row_id", "status", F.col("fit").alias("new_fit")
    )
    comparison_df = backup_df.select("row_id", F.col("fit").alias("old_fit")).join(
        rescored_df, "row_id"
    )
    return comparison_df.withColumn(
        "movement", classify_grade_change(F.col("old_fit"), F.col("new_fit"))
    )


def _with_run_status(master: Master, processed_df: DataFrame) -> DataFrame:
    """Return the master rows with their run status; skipped rows are ``finished`` or ``recovered``."""
    skipped_status = F.when(F.col("result_id").isNull(), "finished").otherwise(
        "recovered"
    )
    joined_df = master.read().join(
        processed_df.select("row_id", "status"), "row_id", "left"
    )
    return joined_df.withColumn("status", F.coalesce("status", skipped_status))
