"""Jobs that repair the master from the logs. The master is written only if a row changes."""

import logging
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterloom.functions.labels import is_pending
from rosterloom.operators import repairs
from rosterloom.operators.csv_text import render_file
from rosterloom.primitives.outputs import write_output
from rosterloom.primitives.scratch import materialize_with_aggregate
from rosterloom.sources.batch_folder import write_files
from rosterloom.sources.keyed_table import Master

log = logging.getLogger(__name__)

_PROPOSALS_PER_FILE = 10_000


def recover_answers(
    master: Master,
    calls_df: DataFrame,
    results_df: DataFrame,
    reset_at: datetime | None = None,
) -> DataFrame:
    """Backfill pending rows from answers already in the call log. Returns all rows with their status."""
    master_df = master.read()
    is_recovered = F.col("status") == "recovered"
    annotated_df, (recovered_count, pending_count) = materialize_with_aggregate(
        repairs.backfill_logged_answers(master_df, calls_df, results_df, reset_at),
        F.struct(F.count_if(is_recovered), F.count_if(is_pending())),
    )
    if recovered_count:
        master.upsert(annotated_df.filter(is_recovered).select(master_df.columns))
    log.info("Recovered %d rows; %d are still pending", recovered_count, pending_count)
    return annotated_df


def repair_websites(
    master: Master, fetches_df: DataFrame, reports_dir: str
) -> DataFrame:
    """Correct mistyped website URLs and report the changes. Returns all rows with their status."""
    master_df = master.read()
    is_repaired = F.col("status") == "repaired"
    annotated_df, count = materialize_with_aggregate(
        repairs.with_repaired_websites(master_df, fetches_df), F.count_if(is_repaired)
    )
    repaired_df = annotated_df.filter(is_repaired)
    write_output(
        repaired_df.select("row_id", "old_website", "website"),
        reports_dir,
        "repaired_websites",
    )
    if count:
        master.upsert(repaired_df.select(master_df.columns))
    log.info("Repaired %d websites", count)
    return annotated_df


def fill_missing_values(
    master: Master, fetches_df: DataFrame, reports_dir: str
) -> DataFrame:
    """Fill missing institutions and emails and report the filled values. Returns all rows with fill flags."""
    master_df = master.read()
    is_filled = F.col("university_filled") | F.col("email_filled")
    annotated_df, count = materialize_with_aggregate(
        repairs.fill_missing_fields(master_df, fetches_df), F.count_if(is_filled)
    )
    filled_df = annotated_df.filter(is_filled)
    value_exprs = (
        "IF(university_filled, universidade, NULL) universidade",
        "IF(email_filled, email, NULL) email",
    )
    write_output(
        filled_df.selectExpr("row_id", *value_exprs), reports_dir, "filled_values"
    )
    if count:
        master.upsert(filled_df.select(master_df.columns))
    log.info("Filled gaps in %d rows", count)
    return annotated_df


def propose_professors(
    master_df: DataFrame, fetches_df: DataFrame, redirects_df: DataFrame, batch_dir: str
) -> DataFrame:
    """Write professors missing from the master to new batch files in ``batch_dir``, and return them."""
    proposals_df, count = materialize_with_aggregate(
        repairs.find_unlisted_professors(master_df, fetches_df, redirects_df),
        F.count("*"),
    )
    bucket = F.pmod(F.hash("website"), F.lit(count // _PROPOSALS_PER_FILE + 1))
    file_name = F.format_string(f"novos_{uuid4().hex[:8]}_%d.csv", bucket).alias(
        "file_name"
    )
    records = F.sort_array(F.collect_list(F.array("professor", "website"))).alias(
        "records"
    )
    csv_text = render_file(F.lit(["Professor", "Website"]), F.col("records"))
    write_files(
        proposals_df.groupBy(file_name).agg(records).withColumn("csv_text", csv_text),
        batch_dir,
    )
    log.info("Proposed %d professors in %s", count, batch_dir)
    return proposals_df
