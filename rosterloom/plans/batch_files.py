"""Jobs that clean, migrate, ingest and rebuild from a directory of CSV batch files.

Each job writes its per-file reports to ``reports_dir``.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterloom.operators import cleaning, consolidation
from rosterloom.operators.batches import (
    audit_files,
    extract_new_records,
    filter_readable_files,
)
from rosterloom.operators.consolidation import FILE_ORDER
from rosterloom.operators.csv_text import parse_files
from rosterloom.primitives.keyed import union_all
from rosterloom.primitives.ordering import with_row_numbers
from rosterloom.primitives.outputs import write_output
from rosterloom.primitives.scratch import materialize, materialize_with_aggregate
from rosterloom.sources.batch_folder import read_folder, write_files
from rosterloom.sources.keyed_table import Master
from rosterloom.sources.master_csv import write_master_csv

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ParsedBatches:
    """A snapshot of a directory's parsed files, with file and record counts."""

    files: DataFrame
    files_found: int
    files_readable: int
    records: int


def read_batches(
    spark: SparkSession, batch_dir: str, reports_dir: str, kind: str | None = None
) -> ParsedBatches:
    """Parse the batch files, optionally filtered by ``kind``, and report the unreadable ones."""
    return _materialize_batches(
        parse_files(read_folder(spark, batch_dir, kind)), batch_dir, reports_dir
    )


def audit(files_df: DataFrame, reports_dir: str) -> DataFrame:
    """Validate raw files and write a report of those that a job would skip."""
    audited_df = materialize(audit_files(parse_files(files_df)))
    _report_unreadable(audited_df, reports_dir)
    return audited_df


def clean_folder(
    spark: SparkSession, batch_dir: str, reports_dir: str, keep_records: bool = False
) -> DataFrame:
    """Remove manual labels from the legacy files, rewriting only the files that change.

    Returns the cleaned files with their counts. Unless ``keep_records`` is set, ``records`` is
    null for unchanged files, which avoids materializing it.
    """
    files_df = cleaning.clean_files(
        parse_files(read_folder(spark, batch_dir, "legacy"))
    )
    if not keep_records:
        files_df = files_df.withColumn(
            "records", F.when(F.col("labels_removed") > 0, F.col("records"))
        )
    cleaned_df = filter_readable_files(
        _materialize_batches(files_df, batch_dir, reports_dir).files
    )
    removed_count = cleaned_df.agg(F.sum("labels_removed")).first()[0]
    if removed_count:
        write_files(cleaning.render_changed_files(cleaned_df), batch_dir)
    write_output(cleaning.summarize_cleaning(cleaned_df), reports_dir, "labels_removed")
    log.info("Cleared %d hand-entered labels", removed_count or 0)
    return cleaned_df


def migrate_folder(
    spark: SparkSession,
    batch_dir: str,
    master_csv_path: str,
    reports_dir: str,
    master: Master | None = None,
) -> DataFrame:
    """Overwrite the master CSV, and ``master`` if given, with the last legacy record per site.

    Neither is modified if no file is readable. Returns the deduplicated records.
    """
    legacy = read_batches(spark, batch_dir, reports_dir, "legacy")
    deduped_df, count = materialize_with_aggregate(
        consolidation.deduplicate_legacy_records(legacy.files), F.count("*")
    )
    if not legacy.files_readable:
        log.warning("No readable legacy file; the master is unchanged")
        return deduped_df
    write_master_csv(deduped_df.orderBy(*FILE_ORDER), master_csv_path)
    if master is not None:
        master.replace(with_row_numbers(deduped_df, FILE_ORDER, "row_id"))
    write_output(
        consolidation.migration_counts(legacy.files, deduped_df),
        reports_dir,
        "migration_counts",
    )
    log.info(
        "Read %d rows, removed %d duplicates, kept %d",
        legacy.records,
        legacy.records - count,
        count,
    )
    return deduped_df


def ingest_folder(master: Master, batch_dir: str, reports_dir: str) -> int:
    """Insert records from new batch files whose website is not in the master, and return the count."""
    master_df = master.read()
    new_batches = read_batches(master.spark, batch_dir, reports_dir, "new")
    new_records_df = consolidation.find_new_records(
        extract_new_records(new_batches.files), master_df
    )
    new_records_df, added_count = materialize_with_aggregate(
        new_records_df, F.count("*")
    )
    if added_count:
        master.upsert(consolidation.assign_row_ids(new_records_df, master_df))
    log.info("Added %d rows to the master", added_count)
    return added_count


def rebuild_from_folder(master: Master, batch_dir: str, reports_dir: str) -> None:
    """Clean, migrate and ingest the batch files, then overwrite the master in a single write."""
    cleaned_df = clean_folder(master.spark, batch_dir, reports_dir, keep_records=True)
    migrated_df = materialize(consolidation.deduplicate_legacy_records(cleaned_df))
    new_batches = read_batches(master.spark, batch_dir, reports_dir, "new")
    new_records_df = consolidation.find_new_records(
        extract_new_records(new_batches.files), migrated_df
    )
    step_dfs = (
        df.withColumn("step", F.lit(step))
        for step, df in enumerate((migrated_df, new_records_df))
    )
    master.replace(
        with_row_numbers(union_all(step_dfs), ["step", *FILE_ORDER], "row_id").drop(
            "step"
        )
    )


def _materialize_batches(
    parsed_df: DataFrame, batch_dir: str, reports_dir: str
) -> ParsedBatches:
    is_ok = F.col("status") == "ok"
    record_count = F.zeroifnull(F.sum(F.when(is_ok, F.array_size("records"))))
    files_df, counts = materialize_with_aggregate(
        parsed_df, F.struct(F.count("*"), F.count_if(is_ok), record_count)
    )
    batches = ParsedBatches(files_df, *counts)
    log.info("Found %d files to read in %s", batches.files_found, batch_dir)
    if skipped_count := batches.files_found - batches.files_readable:
        log.warning("Skipping %d unreadable files", skipped_count)
        _report_unreadable(files_df, reports_dir)
    return batches


def _report_unreadable(files_df: DataFrame, reports_dir: str) -> None:
    unreadable_df = files_df.filter(F.col("status") != "ok")
    write_output(
        unreadable_df.select("file_name", F.col("status").alias("reason")),
        reports_dir,
        "unreadable_files",
    )
