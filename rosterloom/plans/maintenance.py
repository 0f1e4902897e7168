"""Jobs that update the labels and reports in the master without calling the scorer."""

import logging

from pyspark.sql import DataFrame

from rosterloom.functions.labels import is_manual_label
from rosterloom.operators.cleaning import clear_hand_labels, clear_results
from rosterloom.operators.fetch_log import find_stale_reports
from rosterloom.operators.results import get_updated_rows
from rosterloom.primitives.outputs import replace_table, write_output
from rosterloom.sources.keyed_table import Master

log = logging.getLogger(__name__)


def reset(master: Master, backup_path: str) -> DataFrame:
    """Back up the master, overwriting any previous backup, then reset every row to pending.

    The previous backup is kept until the new one is fully written. The new master is derived from
    the stored backup, so a reset cannot happen without one. Returns the backup; no backup is
    written for an empty master.
    """
    master_df = master.read()
    backup_df = (
        master_df if master_df.isEmpty() else replace_table(master_df, backup_path)
    )
    master.replace(clear_results(backup_df))
    log.info("Reset %d rows; the backup is at %s", backup_df.count(), backup_path)
    return backup_df


def reset_hand_labelled_rows(master: Master) -> int:
    """Reset manually labelled rows to pending and return their count. Skips the write if there are none."""
    master_df = master.read()
    cleared_count = master_df.filter(is_manual_label("fit")).count()
    if cleared_count:
        master.upsert(clear_hand_labels(master_df))
    log.info("Cleared %d hand-entered labels", cleared_count)
    return cleared_count


def reset_stale_rows(
    master: Master, fetches_df: DataFrame, calls_df: DataFrame, reports_dir: str
) -> DataFrame:
    """Reset scored rows to pending if their home page changed after it was scored.

    Their labels and reports are backed up to ``reports_dir`` first. Returns the backup.
    """
    master_df = master.read()
    stale_df = master_df.join(
        find_stale_reports(master_df, fetches_df, calls_df), "row_id", "left_semi"
    )
    backup_df = write_output(stale_df, reports_dir, "reopened_rows")
    if stale_count := backup_df.count():
        master.upsert(clear_results(backup_df))
    log.info("Reopened %d rows with outdated reports", stale_count)
    return backup_df


def merge_results(master: Master, results_df: DataFrame) -> None:
    """Upsert each row's latest result, unless the row has since been reset or has a newer result."""
    master.upsert(get_updated_rows(master.read(), results_df))
