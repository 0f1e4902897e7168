"""Queries that repair or extend the master table using existing log data."""

from pyspark.sql import DataFrame, SparkSession

from rosterloom.plans import repairing
from rosterloom.queries.workspace import Workspace
from rosterloom.schemas import RESULT_FIELDS


def recover_paid_answers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Backfill grades for pending rows from logged model responses, to avoid paying for repeat calls."""
    workspace = Workspace(spark, data_dir, work_dir)
    result_df = repairing.recover_answers(
        workspace.master(), *map(workspace.data.table, ("model_calls", "saved_results"))
    )
    return result_df.select("row_id", "status", "call_id", *RESULT_FIELDS)


def repair_websites(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replace mistyped website URLs with a variant that was fetched successfully in the stored crawl."""
    workspace = Workspace(spark, data_dir, work_dir)
    result_df = repairing.repair_websites(
        workspace.master(), workspace.data.table("page_fetches"), workspace.folder
    )
    return result_df.select("row_id", "old_website", "status", "website", "unblocked")


def fill_roster_gaps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fill missing institutions from rows with the same web host, and missing emails from home pages."""
    workspace = Workspace(spark, data_dir, work_dir)
    result_df = repairing.fill_missing_values(
        workspace.master(), workspace.data.table("page_fetches"), workspace.folder
    )
    return result_df.select(
        "row_id", "universidade", "email", "university_filled", "email_filled"
    )


def discover_professors(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Propose a new batch of personal pages that are linked by name but missing from the master table."""
    workspace = Workspace(spark, data_dir, work_dir)
    input_dfs = map(workspace.data.table, ("roster", "page_fetches", "redirects"))
    return repairing.propose_professors(*input_dfs, workspace.path("proposals"))
