"""File-system helpers on the cluster's Hadoop FileSystem (HDFS, S3A, local).

Used by the table store for listings and small marker files; data is always
read and written through Spark.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


class Storage:
    def __init__(self, spark: SparkSession):
        self.spark = spark
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._conf = sc._jsc.hadoopConfiguration()

    def _fs(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def is_local(self, path: str) -> bool:
        """Whether a path is on the file system that every process opens by plain paths."""
        return str(self._fs(path)[0].getUri().getScheme()) == "file"

    def exists(self, path: str) -> bool:
        fs, p = self._fs(path)
        return bool(fs.exists(p))

    def children(self, path: str) -> list[str]:
        """Names of the entries of a folder; empty when it does not exist."""
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))

    def write_marker(self, path: str, text: str = "") -> None:
        fs, p = self._fs(path)
        out = fs.create(p, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_marker(self, path: str) -> str:
        fs, p = self._fs(path)
        stream = fs.open(p)
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(str(line))
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def list_files(self, path: str) -> list[str]:
        """Every file below a folder, hidden names included."""
        fs, p = self._fs(path)
        if not fs.exists(p):
            return []
        it = fs.listFiles(p, True)
        out = []
        while it.hasNext():
            out.append(str(it.next().getPath().toString()))
        return out
