"""Append-only logs written by live fetching and live scoring."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterloom.primitives.filesystem import HadoopPath
from rosterloom.schemas import TABLE_SCHEMAS


@dataclass(frozen=True)
class AppendLog:
    """A directory of Parquet files with the schema of ``table``, whose first column is the id.

    An interrupted run may leave entries in a subdirectory, including duplicates.
    """

    spark: SparkSession
    path: str
    table: str

    def read(self) -> DataFrame:
        HadoopPath(self.spark, self.path).make_folder()
        return self.spark.read.schema(TABLE_SCHEMAS[self.table]).parquet(
            self.path, recursiveFileLookup=True
        )

    def last_id(self) -> int:
        entries = self.read()
        return entries.agg(F.max(entries.columns[0])).first()[0] or 0

    def since(self, last_id: int) -> DataFrame:
        """Return the entries with an id greater than ``last_id``."""
        entries = self.read()
        return entries.filter(F.col(entries.columns[0]) > last_id)

    def append(self, entries: DataFrame) -> DataFrame:
        """Append entries with new, increasing ids and return the stored rows.

        Reading them back truncates the lineage, so later actions do not repeat the original requests.
        """
        last_id = self.last_id()
        id_column, *columns = self.read().columns
        new_id = (F.monotonically_increasing_id() + last_id + 1).alias(id_column)
        entries.select(new_id, *columns).write.mode("append").parquet(self.path)
        return self.since(last_id)

    def append_journalled(
        self, produce_entries: Callable[[str, int], DataFrame]
    ) -> DataFrame:
        """Append entries through a write-ahead journal so costly results survive task or job failure.

        ``produce_entries`` receives a new journal subdirectory and the next available id. Its tasks
        write each entry there immediately, making it visible in the log, and also return it. The
        small journal files are deleted once the returned entries have been written in bulk.
        """
        last_id = self.last_id()
        journal_dir = HadoopPath(self.spark, f"{self.path}/journal-{uuid4().hex}")
        journal_dir.make_folder()
        produce_entries(journal_dir.qualified(), last_id + 1).write.mode(
            "append"
        ).parquet(self.path)
        journal_dir.remove()
        return self.since(last_id)
