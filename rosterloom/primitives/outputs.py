"""Helpers for writing result tables and per-run reports."""

import logging
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from rosterloom.errors import RosterError
from rosterloom.primitives.filesystem import HadoopPath

log = logging.getLogger(__name__)

_SPARK_FILE_PREFIXES = ("part-", "_SUCCESS", "_temporary", "_started", "_committed")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_output_path(output_dir: str, name: str) -> str:
    """Log and return a unique timestamped path under ``output_dir/name``, alongside earlier runs."""
    path = f"{output_dir}/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    log.info("Writing %s to %s", name.replace("_", " "), path)
    return path


def write_output(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write this run's table or report to a ``new_output_path`` and read it back."""
    return write_table(df, new_output_path(output_dir, name))


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df``, which must not be empty, and read it back.

    Uses dynamic overwrite of a single partition, so Spark replaces the old data only after the new
    data is fully written.
    """
    writer = df.withColumn("table_generation", F.lit("latest")).write.partitionBy(
        "table_generation"
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(
        f"{path}/table_generation=latest"
    )


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer. Raises ``RosterError`` if ``path`` holds anything but Spark output."""
    for name in HadoopPath(df.sparkSession, path).names():
        if not name.startswith(_SPARK_FILE_PREFIXES):
            raise RosterError(
                f"Will not replace {path}: {name} is not output of an earlier run."
            )
    return df.write.mode("overwrite")
