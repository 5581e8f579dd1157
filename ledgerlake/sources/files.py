"""Small files beside the tables, on any file system that Spark can write to."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Of stored tables. Most of their bytes are ids in hexadecimal digits, which zstd halves and Spark's default leaves as they are.
COMPRESSION = "zstd"


class HadoopFiles:
    """File system calls for the paths below one root."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark.sparkContext._jvm
        self.fs = self.path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def delete(self, p: str) -> None:
        """Remove a file or folder; only for what the same run has made."""
        self.fs.delete(self.path(p), True)

    def create(self, p: str, text: str = "") -> None:
        """Write a new file; an error if there is one already."""
        out = self.fs.create(self.path(p), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, p: str) -> str:
        source = self.fs.open(self.path(p))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        finally:
            source.close()

    def names(self, p: str) -> list[str]:
        """Names of all files and folders directly under p, in order."""
        if not self.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self.fs.listStatus(self.path(p)))
