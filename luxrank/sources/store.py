"""Tables that are replaced atomically: numbered versions under one folder.

Each write goes to a new version folder. Spark's job commit writes the
``_SUCCESS`` marker only after every data file is in place, so a version
counts once its marker exists and readers never see a half-written table.
The newest complete version is the table. File-system calls go through the
Hadoop FileSystem of the session, so the folder can live on any store Spark
can write to.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{10})$")


class HadoopPaths:
    """The few file-system operations the jobs need, for one session."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def is_file(self, path: str) -> bool:
        return self.exists(path) and bool(self._fs(path).getFileStatus(self._path(path)).isFile())

    def children(self, path: str) -> list[str]:
        """Names of the entries of a folder; empty when it does not exist."""
        if not self.exists(path):
            return []
        return [status.getPath().getName() for status in self._fs(path).listStatus(self._path(path))]

    def files(self, folder: str, ending: str) -> list[str]:
        """Files below a folder with a name ending, as paths within it, in order; hidden ones are left out.

        Spark lists the subfolders in tasks, so that many thousands of them take no longer than a scan.
        """
        if not self.exists(folder):
            return []
        root = self._fs(folder).getFileStatus(self._path(folder)).getPath().toUri().getPath().rstrip("/") + "/"
        reader = self._spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", f"*{ending}")
        names = (unquote(urlsplit(uri).path).removeprefix(root) for uri in reader.load(folder).inputFiles())
        return sorted(name for name in names if not any(part.startswith((".", "_")) for part in name.split("/")))

    def first_lines(self, folder: str, names: list[str]) -> list[str]:
        """The first line of each of some text files of a folder; empty for an empty file."""
        # Looked up once: each lookup costs several calls to the JVM.
        path, fs = self._jvm.org.apache.hadoop.fs.Path, self._fs(folder)
        buffered, decoded = self._jvm.java.io.BufferedReader, self._jvm.java.io.InputStreamReader

        def first_line(name: str) -> str:
            reader = buffered(decoded(fs.open(path(f"{folder}/{name}")), "UTF-8"))
            try:
                return reader.readLine() or ""
            finally:
                reader.close()

        with ThreadPoolExecutor(16) as pool:
            return list(pool.map(first_line, names))

    def delete(self, path: str) -> None:
        """Delete a folder this process wrote."""
        self._fs(path).delete(self._path(path), True)


class VersionedTable:
    """A Parquet table kept as immutable numbered versions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._paths = HadoopPaths(spark)
        self._written: list[int] = []

    def path(self, version: int) -> str:
        return f"{self.root}/v{version:010d}"

    def complete_versions(self) -> list[int]:
        found = []
        for name in self._paths.children(self.root):
            m = _VERSION.match(name)
            if m and self._paths.exists(f"{self.root}/{name}/_SUCCESS"):
                found.append(int(m.group(1)))
        return sorted(found)

    def latest(self) -> int | None:
        versions = self.complete_versions()
        return versions[-1] if versions else None

    def read(self, version: int | None = None) -> DataFrame | None:
        """The given version, or the newest complete one; None when there is none."""
        version = self.latest() if version is None else version
        if version is None:
            return None
        return self.spark.read.parquet(self.path(version))

    def write(self, df: DataFrame, version: int | None = None) -> int:
        """Write a new version and return its number.

        Writing a version number that is already complete is skipped, so a
        replayed stream batch does not write twice; an incomplete one is
        written again from the start.
        """
        if version is None:
            version = (self.latest() or 0) + 1
        elif self._paths.exists(f"{self.path(version)}/_SUCCESS"):
            return version
        df.write.mode("overwrite").parquet(self.path(version))
        self._written.append(version)
        return version

    def drop_superseded(self, keep: int = 2) -> None:
        """Delete versions this object wrote, except the newest ones.

        The version before the newest stays, so a job that reads it can finish.
        """
        for version in sorted(self._written)[:-keep]:
            self._paths.delete(self.path(version))
        self._written = sorted(self._written)[-keep:]
