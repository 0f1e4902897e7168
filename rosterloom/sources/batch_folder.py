"""Read and write a directory of CSV batch files as rows of ``file_name``, ``modified_at`` and ``csv_text``."""

from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from rosterloom.errors import RosterError
from rosterloom.operators.batches import FILE_NAME_PATTERNS
from rosterloom.primitives.filesystem import HadoopPath, ExecutorFolder
from rosterloom.primitives.keyed import union_all
from rosterloom.primitives.settings import estimate_size_bytes
from rosterloom.sources.dataset import file_stream_reader

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_BYTES_PER_TASK = 64 << 20
_FILE_OPEN_COST_BYTES = 64 << 10
_HIDDEN_PREFIXES = ("_", ".")


def read_folder(spark: SparkSession, folder: str, kind: str | None = None) -> DataFrame:
    """Read files of one kind (default: all) non-recursively. The result is empty if none match.

    Spark's scan skips empty and hidden files, and cannot open file names that contain a colon.
    These are recovered from the file listing and added with a null ``modified_at``.
    """
    folder_path = HadoopPath(spark, folder)
    if not folder_path.is_folder():
        raise RosterError(f"No data folder at {folder}.")
    scan = spark.read.load(
        folder, "binaryFile", pathGlobFilter=FILE_NAME_PATTERNS[kind] if kind else "*"
    )
    scanned_files = _select_file_columns(scan.filter(~_name_has_colon()))
    listed_files, cost_bytes = _list_scanned_files(scan)
    hidden_files = (
        [] if kind else folder_path.file_names(f"[{''.join(_HIDDEN_PREFIXES)}]*")
    )
    hidden_files = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(hidden_files).cast("array<string>"))
    )
    skipped_files = listed_files.join(scanned_files, "file_name", "left_anti").union(
        hidden_files
    )
    files = union_all(
        [scanned_files, _read_skipped_files(skipped_files, folder_path.qualified())]
    )
    # Coalesce because Spark's default 4 MB file open cost would create a task for every few files.
    return files.coalesce(
        max(spark.sparkContext.defaultParallelism, cost_bytes // _BYTES_PER_TASK)
    )


def watch_folder(
    spark: SparkSession,
    folder: str,
    kind: str = "new",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files of the given kind as they arrive in ``folder``."""
    reader = file_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch)
    scan = reader.load(folder, "binaryFile", pathGlobFilter=FILE_NAME_PATTERNS[kind])
    skipped_files = _read_skipped_files(
        _select_file_columns(scan.filter(_name_has_colon())),
        HadoopPath(spark, folder).qualified(),
    )
    return _select_file_columns(scan.filter(~_name_has_colon())).unionByName(
        skipped_files
    )


def write_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``csv_text`` to a file named ``file_name``, on the executors.

    Each write is atomic and idempotent, so readers never see a partial file and task retries are safe.
    """
    spark = files.sparkSession
    staging_name = f".unfinished-{uuid4().hex}"
    folder_uri = HadoopPath(spark, folder).qualified()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_dir = ExecutorFolder(folder_uri)
        for batch in batches:
            for name, text in zip(*batch.to_pydict().values()):
                if "/" in name or name in ("", ".", ".."):
                    raise ValueError(f"Not a plain file name: {name!r}")
                output_dir.write(name, text.encode(), staging_name)
            yield batch.select(["file_name"])

    staging_dir = HadoopPath(spark, f"{folder}/{staging_name}")
    staging_dir.make_folder()
    try:
        written_files = files.select("file_name", "csv_text").mapInArrow(
            write_partition, "file_name string"
        )
        written_files.write.format("noop").mode("append").save()
    finally:
        staging_dir.remove()


def _select_file_columns(scan: DataFrame) -> DataFrame:
    return scan.select(
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string").alias("csv_text"),
    )


def _name_has_colon() -> Column:
    return F.col("_metadata.file_name").contains(":")


def _list_scanned_files(scan: DataFrame) -> tuple[DataFrame, int]:
    """Return the scan's input file names as a DataFrame built in the JVM, and the read cost in bytes."""
    spark = scan.sparkSession
    paths = scan._jdf.inputFiles()
    paths_seq = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(paths)
    encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    uris = DataFrame(
        spark._jsparkSession.createDataset(paths_seq, encoder).toDF(), spark
    )
    file_name = F.url_decode(
        F.replace(F.substring_index("value", "/", -1), F.lit("+"), F.lit("%2B"))
    )
    return (
        uris.select(file_name.alias("file_name")),
        estimate_size_bytes(scan) + len(paths) * _FILE_OPEN_COST_BYTES,
    )


def _read_skipped_files(files: DataFrame, folder_uri: str) -> DataFrame:
    """Add ``csv_text`` for files the scan skipped. Non-hidden files with no colon in the name are empty."""

    @F.arrow_udf(BinaryType())
    def read_contents(names: pa.Array) -> pa.Array:
        def read_file(name: str) -> bytes:
            return (
                ExecutorFolder(folder_uri).read(name)
                if ":" in name or name.startswith(_HIDDEN_PREFIXES)
                else b""
            )

        return pa.array(map(read_file, names.to_pylist()), pa.binary())

    return files.withColumn("csv_text", read_contents("file_name").cast("string"))
