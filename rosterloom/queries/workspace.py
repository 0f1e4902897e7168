"""The workspace in which a query runs a job."""

from functools import cached_property

from pyspark.sql import SparkSession

from rosterloom.operators.batches import classify_file
from rosterloom.operators.crawl import StoredCrawl
from rosterloom.operators.scoring import Profile, RecordedScorer
from rosterloom.primitives.scratch import scratch_path
from rosterloom.sources.batch_folder import write_files
from rosterloom.sources.dataset import Dataset
from rosterloom.sources.keyed_table import KeyedTable, Master


class Workspace:
    """An input dataset and a working directory for job output."""

    def __init__(self, spark: SparkSession, data_dir: str, work_dir: str | None = None):
        self.spark = spark
        self.data = Dataset(spark, data_dir)
        self._work_dir = work_dir

    @cached_property
    def folder(self) -> str:
        return self._work_dir or scratch_path(self.spark, "work")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def master(self) -> Master:
        """Return a master table seeded with the dataset's roster."""
        return Master(self.spark, self.path("master"), seed=self.data.master())

    def keyed_table(self, name: str, *keys: str) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), keys)

    def unpack_batches(self, *kinds: str) -> str:
        """Extract archived batch files of the given kinds (default: all) and return their directory."""
        files = self.data.table("batch_files")
        write_files(
            files.filter(classify_file().isin(*kinds)) if kinds else files,
            self.path("batches"),
        )
        return self.path("batches")

    def crawl(self) -> StoredCrawl:
        """Return a crawl backed by the dataset's fetch log that skips its blocked domains."""
        return StoredCrawl(
            self.data.table("page_fetches"), self.data.table("blocked_domains")
        )

    def scorer(self) -> RecordedScorer:
        """Return a scorer that replays the dataset's model calls."""
        return RecordedScorer(
            self.data.table("model_calls"), self.data.table("scoring_models")
        )

    def profiles(self) -> list[Profile]:
        """Return the candidate profiles in ascending id order."""
        return [
            Profile(*row)
            for row in sorted(self.data.table("candidate_profiles").collect())
        ]

    def main_profile(self) -> Profile:
        """Return the profile with the lowest id, which the master table's labels refer to."""
        return next(iter(self.profiles()), Profile())
