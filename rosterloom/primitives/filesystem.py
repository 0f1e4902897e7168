"""Directory and file operations on the cluster's configured file system."""

import re
from urllib.parse import quote
from uuid import uuid4

import pyarrow.fs
from pyspark.sql import SparkSession


class HadoopPath:
    """A path accessed through the Hadoop FileSystem API, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else ()
        return sorted(entry.getPath().getName() for entry in entries)

    def file_names(self, pattern: str) -> list[str]:
        """Return the names of the files in this directory that match a glob. The glob is applied in the JVM."""
        entries = self._system.listStatus(self._path, self._hadoop.GlobFilter(pattern))
        return [entry.getPath().getName() for entry in entries if entry.isFile()]

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, so that it resolves the same way on every node."""
        return self._system.makeQualified(self._path).toString()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def touch(self) -> None:
        self._system.create(self._path, False).close()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)


class ExecutorFolder:
    """Executor-side directory access, for files that Spark cannot read or write itself.

    ``path`` comes from ``HadoopPath.qualified``. The Hadoop FileSystem API is not available in
    Python workers, so this uses PyArrow with the credentials from the executor's environment.
    """

    def __init__(self, path: str):
        if path.startswith("file:"):
            self._system = pyarrow.fs.LocalFileSystem()
            self._root = path.removeprefix("file:")
        else:
            uri = quote(re.sub("^s3[an]:", "s3:", path), safe=":/@")
            self._system, self._root = pyarrow.fs.FileSystem.from_uri(uri)

    def has(self, name: str) -> bool:
        return self._system.get_file_info(f"{self._root}/{name}").is_file

    def names(self, subdir: str) -> list[str]:
        selector = pyarrow.fs.FileSelector(f"{self._root}/{subdir}")
        return [entry.base_name for entry in self._system.get_file_info(selector)]

    def read(self, name: str) -> bytes:
        with self._system.open_input_file(f"{self._root}/{name}") as stream:
            return stream.read()

    def write(self, name: str, content: bytes, staging_dir: str) -> None:
        """Write a file under ``staging_dir`` and move it into place, so readers never see a partial file.

        The driver creates that subdirectory beforehand, so the write fails on a disk that is not
        shared with the driver.
        """
        staging_path = f"{self._root}/{staging_dir}/{uuid4().hex}"
        with self._system.open_output_stream(staging_path) as stream:
            stream.write(content)
        self._system.move(staging_path, f"{self._root}/{name}")
