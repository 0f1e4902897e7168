"""Versioned Parquet tables that support upserts by key, including the master table."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterloom.errors import MissingMasterError, RosterError
from rosterloom.primitives.filesystem import HadoopPath
from rosterloom.primitives.keyed import last_per_key, union_all
from rosterloom.schemas import MANAGED_COLUMNS

# Version types: a full snapshot, compacted changes since the last snapshot, or one upsert's changes.
_SNAPSHOT = "snapshot"
_FOLDED = "folded"
_CHANGES = "changes"
_VERSION_PATTERN = re.compile(rf"(\d+)-({_SNAPSHOT}|{_FOLDED}|{_CHANGES})")
# Minimum ratio of changed rows to snapshot rows at which compaction rewrites the snapshot.
_COMPACTION_RATIO = 0.25
_NUM_BUCKETS = 1 << 14


class KeyedTable:
    """A merge-on-read table stored as numbered versions: a full snapshot followed by change sets.

    Versions are immutable and are committed by writing a marker file. An interrupted write therefore
    leaves the previous state readable, and a job can read the table while writing the next version.
    An upsert writes only the changed rows. Once ``max_change_sets`` have accumulated, they are
    compacted into one change set, or into a new snapshot if they are large relative to the table.
    Concurrent writers are not supported.

    ``seed`` provides the table's contents until the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        seed: DataFrame | None = None,
        max_change_sets: int = 16,
    ):
        self.spark = spark
        self.path = path
        self._keys = list(keys)
        self._seed = seed
        self._max_change_sets = max_change_sets
        self._written: set[str] = set()

    def exists(self) -> bool:
        return self._seed is not None or bool(self.versions())

    def require(self) -> None:
        """Raise ``RosterError`` if the table does not exist."""
        if not self.exists():
            raise self._missing()

    def versions(self) -> list[str]:
        """Return the committed versions that make up the current state, starting with a snapshot."""
        active_versions = []
        accepted_kinds = (_SNAPSHOT, _FOLDED, _CHANGES)
        for version in reversed(self._all_versions()):
            if version.endswith(accepted_kinds) and self._marker(version).exists():
                active_versions.insert(0, version)
                if version.endswith(_SNAPSHOT):
                    break
                if version.endswith(_FOLDED):
                    accepted_kinds = _SNAPSHOT
        return active_versions

    def read(self) -> DataFrame:
        """Read the current table state. Later writes are not visible in the result."""
        if not (version_dfs := self._parts()):
            self.require()
            return self._seed
        snapshot, *change_sets = version_dfs
        return (
            self._overlay(snapshot, self._latest(change_sets))
            if change_sets
            else snapshot
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``."""
        self._supersede(df, _SNAPSHOT)

    def upsert(self, updates: DataFrame) -> None:
        """Insert ``updates``, replacing stored rows with matching keys. Input keys must be unique."""
        if not (versions := self.versions()):
            self._rewrite(updates)
        elif len(versions) <= self._max_change_sets:
            self._publish(updates, _CHANGES)
        else:
            snapshot, *change_sets = self._parts()
            if union_all(change_sets).count() < _COMPACTION_RATIO * snapshot.count():
                self._supersede(self._latest([*change_sets, updates]), _FOLDED)
            else:
                self._rewrite(updates)

    def _rewrite(self, updates: DataFrame) -> None:
        """Upsert ``updates`` and write the result as a new snapshot."""
        self.replace(self._overlay(self.read(), updates) if self.exists() else updates)

    def _missing(self) -> RosterError:
        return RosterError(f"No table at {self.path}.")

    def _parts(self) -> list[DataFrame]:
        return [
            self.spark.read.parquet(f"{self.path}/{version}")
            for version in self.versions()
        ]

    def _latest(self, change_sets: list[DataFrame]) -> DataFrame:
        if len(change_sets) == 1:
            return change_sets[0]
        versioned_dfs = (
            df.withColumn("_version", F.lit(i)) for i, df in enumerate(change_sets)
        )
        return last_per_key(union_all(versioned_dfs), self._keys, ["_version"]).drop(
            "_version"
        )

    def _overlay(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        return union_all(
            [base.join(updates.select(self._keys), self._keys, "left_anti"), updates]
        )

    def _all_versions(self) -> list[str]:
        return list(
            filter(
                _VERSION_PATTERN.fullmatch, HadoopPath(self.spark, self.path).names()
            )
        )

    def _marker(self, version: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{version}/_FINISHED")

    def _supersede(self, df: DataFrame, kind: str) -> None:
        # Retain the state being replaced, since readers may still be using it. Delete older versions
        # written by this instance, which would otherwise accumulate in a long-running stream.
        obsolete_versions = self._written.difference(self.versions())
        self._publish(df, kind)
        for version in obsolete_versions:
            HadoopPath(self.spark, f"{self.path}/{version}").remove()
        self._written -= obsolete_versions

    def _publish(self, df: DataFrame, kind: str) -> None:
        last_number = max(
            (int(_VERSION_PATTERN.match(name)[1]) for name in self._all_versions()),
            default=0,
        )
        version = f"{last_number + 1:010d}-{kind}"
        self._laid_out(df).write.parquet(f"{self.path}/{version}")
        self._marker(version).touch()
        self._written.add(version)

    def _laid_out(self, df: DataFrame) -> DataFrame:
        return df


class BucketedTable(KeyedTable):
    """A keyed table sorted by ``bucket``, a hash of the key, so that small lookups can skip most data."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path, ["bucket", *keys])
        self._bucket = F.pmod(F.hash(*keys), F.lit(_NUM_BUCKETS))

    def read_buckets_of(self, df: DataFrame) -> DataFrame:
        """Read the buckets that the keys in ``df`` hash to. Parquet predicate pushdown skips the rest."""
        buckets = df.agg(
            F.array_join(F.collect_set(self._bucket.cast("string")), ", ")
        ).first()[0]
        return self.read().filter(f"bucket IN ({buckets or 'NULL'})")

    def upsert(self, updates: DataFrame) -> None:
        super().upsert(updates.withColumn("bucket", self._bucket))

    def _laid_out(self, df: DataFrame) -> DataFrame:
        bucketed = df.withColumn("bucket", self._bucket)
        return bucketed.repartition("bucket").sortWithinPartitions("bucket")


class Master(KeyedTable):
    """The roster table maintained by the jobs, keyed by ``row_id``.

    In addition to the seven standard fields, each row stores its last label update (``saved_at`` and
    ``result_id``), its provenance (``file_name``, ``record_no`` and ``arrived_at``) and any values
    from non-standard columns (``extras``).
    """

    def __init__(self, spark: SparkSession, path: str, seed: DataFrame | None = None):
        super().__init__(spark, path, ["row_id"], seed)

    def read(self) -> DataFrame:
        return with_managed_columns(super().read())

    def _missing(self) -> RosterError:
        return MissingMasterError(self.path)


def with_managed_columns(df: DataFrame) -> DataFrame:
    """Add any missing label, report and metadata columns to ``df`` as typed nulls."""
    missing_columns = (name for name in MANAGED_COLUMNS if name not in df.columns)
    return df.selectExpr(
        "*",
        *(
            f"CAST(NULL AS {MANAGED_COLUMNS[name]}) AS {name}"
            for name in missing_columns
        ),
    )
