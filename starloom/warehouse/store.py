"""Where warehouse tables live: plain Parquet folders under one root.

Parquet has no MERGE and a job must not overwrite the table it reads, so a
rewritten table (a dimension after an upsert) goes to a new numbered
version folder; readers take the newest version whose write finished
(``_SUCCESS`` present). A failed write therefore leaves the previous version
current, and a rerun simply writes the next number. Append-only tables
(staging, core sales, load logs) are appended to; the mart fact replaces
whole month partitions.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_VERSION = re.compile(r"^v(\d{6})$")


class TableStore:
    """Versioned and append-only Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers (Hadoop FileSystem, so any cluster store works)
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def _children(self, path: str) -> list[str]:
        fs, p = self._fs_path(path)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- versioned tables
    def _versions(self, name: str) -> list[int]:
        out = []
        for child in self._children(self.path(name)):
            m = _VERSION.match(child)
            if m and self._exists(f"{self.path(name)}/{child}/_SUCCESS"):
                out.append(int(m.group(1)))
        return sorted(out)

    def _all_version_numbers(self, name: str) -> list[int]:
        return sorted(int(m.group(1)) for c in self._children(self.path(name))
                      if (m := _VERSION.match(c)))

    def read(self, name: str) -> DataFrame | None:
        """Current version of a versioned table, or ``None`` if never written."""
        versions = self._versions(name)
        if not versions:
            return None
        return self.spark.read.parquet(f"{self.path(name)}/v{versions[-1]:06d}")

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next version and return it read back."""
        taken = self._all_version_numbers(name)
        nxt = (taken[-1] + 1) if taken else 1
        target = f"{self.path(name)}/v{nxt:06d}"
        df.write.mode("errorifexists").parquet(target)
        return self.spark.read.parquet(target)

    # -- append-only and partitioned tables
    def read_appended(self, name: str, schema=None) -> DataFrame | None:
        """An append-only table, or ``None`` if nothing was written yet.

        A known ``schema`` spares reading file footers to infer it.
        """
        if not self._children(self.path(name)):
            return None
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        try:
            return reader.parquet(self.path(name))
        except AnalysisException:
            return None

    def append(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))

    def replace_partitions(self, name: str, df: DataFrame, partition_by: list[str]) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic overwrite)."""
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(self.path(name)))

    # -- folders of a single run
    def last_complete(self, name: str, part: str, before: str | None = None) -> str | None:
        """The newest folder below ``name`` (of those ``before`` another) whose table ``part`` was written to the end."""
        runs = [r for c in sorted(self._children(self.path(name))) if (r := f"{name}/{c}") < (before or "\uffff")]
        return next((r for r in reversed(runs) if self._exists(f"{self.path(r)}/{part}/_SUCCESS")), None)

    def drop(self, name: str) -> None:
        """Remove a folder that the calling run wrote itself."""
        fs, p = self._fs_path(self.path(name))
        fs.delete(p, True)
