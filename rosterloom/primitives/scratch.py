"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from rosterloom.errors import RosterError
from rosterloom.primitives.filesystem import HadoopPath
from rosterloom.primitives.outputs import write_table

_run_folders: dict[str, str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, prefix: str = "table") -> str:
    """Return a unique temporary path that every executor can access.

    It is deleted when the enclosing ``scratch_scope`` exits, or otherwise when the application does.
    """
    return f"{_scope_folder.get() or _get_run_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created inside the block."""
    scope_dir = scratch_path(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        HadoopPath(spark, scope_dir).remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the Parquet copy
    supports column pruning and gives the optimizer accurate size statistics.
    """
    return write_table(df, scratch_path(df.sparkSession))


def materialize_with_aggregate(
    df: DataFrame, aggregate: Column
) -> tuple[DataFrame, Any]:
    """Materialize ``df`` and return it with the value of ``aggregate`` over the stored rows."""
    materialized_df = materialize(df)
    return materialized_df, materialized_df.agg(aggregate).first()[0]


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate scratch tables it created."""
    path = scratch_path(spark)
    with scratch_scope(spark):
        return write_table(build_df(), path)


class AppendableScratchTable:
    """An append-only scratch table for loops. Reading it takes one scan regardless of the number of appends."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._path = scratch_path(spark)
        self._parts = 0
        self._schema = None

    def add(self, df: DataFrame) -> DataFrame:
        """Append rows with the same schema and read back the appended rows."""
        appended_df = write_table(df, f"{self._path}/{self._parts}")
        self._parts += 1
        self._schema = appended_df.schema
        return appended_df

    def read(self) -> DataFrame:
        reader = self._spark.read.schema(self._schema)
        return reader.parquet(self._path, recursiveFileLookup=True)


def _get_run_folder(spark: SparkSession) -> str:
    root = _get_scratch_root(spark)
    if root not in _run_folders:
        run_dir = HadoopPath(spark, f"{root}/rosterloom-{uuid4().hex}")
        run_dir.make_folder()
        run_dir.remove_on_exit()
        _run_folders[root] = run_dir.qualified()
    return _run_folders[root]


def _get_scratch_root(spark: SparkSession) -> str:
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if root := configured_dir or spark.sparkContext.getCheckpointDir():
        return root
    if spark.sparkContext.master.partition("[")[0] == "local":
        return f"file:{tempfile.gettempdir()}"
    raise RosterError("Set spark.checkpoint.dir to a folder that all executors share.")
