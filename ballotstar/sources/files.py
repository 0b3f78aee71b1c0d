"""Directory listing and small text file I/O on any Hadoop file system configured for Spark."""

import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def read_lines(spark: SparkSession, file_path: str) -> Iterator[str]:
    """Lazily yield the lines of a UTF-8 file, decompressing it if needed."""
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop = jvm.org.apache.hadoop
    java_io = jvm.java.io
    path = hadoop.fs.Path(file_path)
    stream = path.getFileSystem(hadoop_conf).open(path)
    try:
        if codec := hadoop.io.compress.CompressionCodecFactory(hadoop_conf).getCodec(
            path
        ):
            stream = codec.createInputStream(stream)
        reader = java_io.BufferedReader(java_io.InputStreamReader(stream, "UTF-8"))
        yield from iter(reader.readLine, None)
    finally:
        stream.close()


class HadoopDirectory:
    """A directory on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._resolve(".").getFileSystem(spark._jsc.hadoopConfiguration())

    def _resolve(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        """Return whether the file or directory ``name`` exists."""
        return self._fs.exists(self._resolve(name))

    def names(self, subdir: str) -> list[str]:
        """Return the sorted entry names in ``subdir``, or an empty list if it does not exist."""
        statuses = (
            self._fs.listStatus(self._resolve(subdir)) if self.has(subdir) else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.unfinished"
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file, raising ``FileExistsError`` if the target exists or the rename fails."""
        target = self._resolve(new_name)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._resolve(name), target):
            raise FileExistsError(f"{self.path}/{new_name}")
