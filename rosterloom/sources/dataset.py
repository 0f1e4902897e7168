"""Readers for a dataset: a directory that stores each table as a ``<name>.parquet`` file or directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from rosterloom.errors import MissingMasterError
from rosterloom.primitives.filesystem import HadoopPath
from rosterloom.schemas import TABLE_SCHEMAS

BYTES_PER_BATCH = 256 << 30


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the tables in ``folder``."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(self._path(name))

    def master(self) -> DataFrame:
        """Read the roster with its stored schema, which may have more or fewer columns than declared."""
        path = self._path("roster")
        if not HadoopPath(self.spark, path).exists():
            raise MissingMasterError(path)
        return self.spark.read.parquet(path)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream that processes each file once."""
        reader = file_stream_reader(self.spark, TABLE_SCHEMAS[name], files_per_batch)
        # The file stream source rejects a path to a single file but accepts a glob that matches one.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    """Return a file stream reader that bounds micro-batch size and does not skip late files."""
    # By default, Spark ignores files that are more than a week older than the newest file.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
