"""Queries that read, audit, clean, migrate and ingest the CSV batch files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterloom.functions.labels import is_pending
from rosterloom.operators import batches, cleaning, consolidation
from rosterloom.operators.csv_text import parse_files
from rosterloom.plans import batch_files
from rosterloom.primitives.scratch import materialize
from rosterloom.queries.workspace import Workspace
from rosterloom.schemas import FIELDS
from rosterloom.sources.batch_folder import read_folder
from rosterloom.sources.dataset import Dataset
from rosterloom.sources.keyed_table import Master
from rosterloom.sources.master_csv import read_master_csv, write_master_csv


def read_batch_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return one row per cell of every readable batch file, with the header from its source file."""
    workspace = Workspace(spark, data_dir, work_dir)
    return batches.explode_cells(
        batch_files.read_batches(
            spark, workspace.unpack_batches(), workspace.folder
        ).files
    )


def batch_file_audit(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Report each file's kind and shape, or the reason the jobs would skip it."""
    workspace = Workspace(spark, data_dir, work_dir)
    return batch_files.audit(workspace.data.table("batch_files"), workspace.folder)


def header_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each header variant, the field it maps to and how much data its columns contain."""
    return batches.summarize_header_drift(
        _parse_batch_files(spark, data_dir, "legacy", "new")
    )


def migrate_legacy_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build a master CSV from the legacy files, keeping the last record per site."""
    workspace = Workspace(spark, data_dir, work_dir)
    migrated_df = batch_files.migrate_folder(
        spark,
        workspace.unpack_batches("legacy"),
        workspace.path("master_csv"),
        workspace.folder,
    )
    return migrated_df.select("file_name", "record_no", *FIELDS)


def migration_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records a migration would read, keep and drop, per file and in total."""
    files_df = materialize(_parse_batch_files(spark, data_dir, "legacy"))
    return consolidation.migration_counts(
        files_df, consolidation.deduplicate_legacy_records(files_df, ["website"])
    )


def clean_legacy_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Clear manual labels from the legacy files, then read back the stored labels and reports."""
    workspace = Workspace(spark, data_dir, work_dir)
    batch_dir = workspace.unpack_batches("legacy")
    cleaned_df = batch_files.clean_folder(spark, batch_dir, workspace.folder)
    rewrite_flags_df = cleaned_df.select(
        "file_name", (F.col("labels_removed") > 0).alias("rewritten")
    )
    stored_df = cleaning.extract_labels_and_reports(
        parse_files(read_folder(spark, batch_dir, "legacy"))
    )
    return stored_df.join(rewrite_flags_df, "file_name")


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the labels and reports that cleaning would clear in each legacy file."""
    files_df = batches.filter_readable_files(
        _parse_batch_files(spark, data_dir, "legacy")
    )
    return cleaning.summarize_cleaning(cleaning.clean_files(files_df))


def ingest_new_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Insert unseen websites from the new files into the master table and return all rows with their lineage."""
    workspace = Workspace(spark, data_dir, work_dir)
    master = workspace.master()
    batch_files.ingest_folder(master, workspace.unpack_batches("new"), workspace.folder)
    return master.read().select(
        *row_origin(), *FIELDS, batches.format_extras().alias("extras")
    )


def ingest_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingest action for each incoming record, and how existing ones differ from the master table."""
    records_df = batches.extract_new_records(_parse_batch_files(spark, data_dir, "new"))
    return consolidation.classify_ingest_records(
        records_df, Dataset(spark, data_dir).table("roster")
    )


def rebuild_master(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the master table from the batch files alone: clean, migrate, then ingest."""
    workspace = Workspace(spark, data_dir, work_dir)
    master = Master(spark, workspace.path("master"))
    batch_files.rebuild_from_folder(
        master, workspace.unpack_batches("legacy", "new"), workspace.folder
    )
    return master.read().select(
        "file_name", "record_no", *FIELDS, is_pending().alias("pending")
    )


def master_csv_round_trip(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export the master table as CSV and read it back."""
    workspace = Workspace(spark, data_dir, work_dir)
    write_master_csv(workspace.data.master(), workspace.path("master_csv"))
    return read_master_csv(spark, workspace.path("master_csv"))


def row_origin() -> list[Column]:
    """Return the lineage columns ``source`` and ``source_row``.

    These hold the file name and record number, falling back to ``"roster"`` and the row ID.
    """
    return [
        F.coalesce("file_name", F.lit("roster")).alias("source"),
        F.coalesce("record_no", "row_id").alias("source_row"),
    ]


def _parse_batch_files(spark: SparkSession, data_dir: str, *kinds: str) -> DataFrame:
    return parse_files(
        Dataset(spark, data_dir)
        .table("batch_files")
        .filter(batches.classify_file().isin(*kinds))
    )
