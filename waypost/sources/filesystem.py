"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from collections.abc import Iterator
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible to the session. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system, hadoop_path = _get_filesystem_and_path(spark, path)
        self.path: str = self._file_system.makeQualified(hadoop_path).toString()

    def child(self, name: str) -> str:
        """Return the fully qualified path of an entry in this directory."""
        return f"{self.path}/{name}"

    def matches(self, pattern: str) -> Iterator[str]:
        """Yield the entry names that match a glob pattern, in descending order."""
        statuses = (
            self._file_system.globStatus(self._to_path(self.child(pattern))) or []
        )
        for index in reversed(range(len(statuses))):
            yield statuses[index].getPath().getName()

    def has(self, name: str) -> bool:
        """Check whether an entry exists, without listing the directory."""
        return self._file_system.exists(self._to_path(self.child(name)))

    def write_text(self, name: str, text: str = "") -> None:
        """Create a small text file in this directory. Fails if it already exists."""
        with closing(
            self._file_system.create(self._to_path(self.child(name)), False)
        ) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file in this directory."""
        with closing(self._file_system.open(self._to_path(self.child(name)))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in this directory. Fails if `new_name` already exists."""
        src, dst = (self._to_path(self.child(entry)) for entry in (name, new_name))
        if self.has(new_name) or not self._file_system.rename(src, dst):
            raise OSError(f"could not rename {self.child(name)} to {new_name}")

    def create_temporary(self) -> None:
        """Create this directory and delete it on application exit. Fails if it already exists."""
        hadoop_path = self._to_path(self.path)
        if self._file_system.exists(hadoop_path):
            raise FileExistsError(self.path)
        self._file_system.mkdirs(hadoop_path)
        self._file_system.deleteOnExit(hadoop_path)

    def remove(self, name: str) -> None:
        """Recursively delete an entry. Intended only for entries created by the current run."""
        self._file_system.delete(self._to_path(self.child(name)), True)


def is_file(spark: SparkSession, path: str) -> bool:
    """Check whether the path is a regular file rather than a directory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def count_row_groups(spark: SparkSession, path: str, max_files: int = 4) -> int | None:
    """Count a Parquet table's row groups, which limit its read parallelism.

    Stops listing and returns None if the table has more than `max_files` files.
    """
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_iterator = file_system.listFiles(hadoop_path, True)
    files = []
    while file_iterator.hasNext():
        file = file_iterator.next().getPath()
        if file.getName().endswith(".parquet"):
            files.append(file)
        if len(files) > max_files:
            return None
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    return sum(
        reader.readFooter(file_system.getConf(), file).getBlocks().size()
        for file in files
    )


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
