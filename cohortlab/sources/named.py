"""A table under a name of its own that is replaced and updated without ever being unreadable.

Below the table's folder, ``version=N`` holds the whole table and ``changes/after=N/batch=B`` the
rows that a batch changed since. A version counts once its write is complete, which is marked by
Spark's ``_SUCCESS`` file, and the greatest complete one is the table: a failure on the way leaves
the former version and its changes as they were. Earlier versions stay for whoever still reads
them; they may be deleted when nobody does. A table has one writer at a time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


class NamedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _folders(self, below: str, label: str) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(below)
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [s.getPath().getName() for s in files.listStatus(path)] if files.exists(path) else []
        return [n for n in names if n.startswith(f"{label}=")]

    def _is_complete(self, folder: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path)

    def _versions(self) -> list[int]:
        return sorted(int(n.split("=")[1]) for n in self._folders(self.root, "version"))

    def version(self) -> int:
        """Number of the current version; 0 if there is none yet."""
        return next((n for n in reversed(self._versions()) if self._is_complete(self._version_path(n))), 0)

    def _version_path(self, number: int) -> str:
        return os.path.join(self.root, f"version={number}")

    def _changes_path(self, number: int) -> str:
        return os.path.join(self.root, "changes", f"after={number}")

    def replace(self, table: DataFrame) -> DataFrame:
        """Write ``table``, which may read this one, as the new version; return it read back."""
        path = self._version_path(max(self._versions(), default=0) + 1)
        table.write.parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)

    def add_changes(self, rows: DataFrame, batch: str | int) -> None:
        """Add a batch's changed rows; writing a batch again replaces what it wrote."""
        rows.write.mode("overwrite").parquet(os.path.join(self._changes_path(self.version()), f"batch={batch}"))

    def batches(self) -> int:
        """Batches of changes since the current version."""
        return len(self._folders(self._changes_path(self.version()), "batch"))

    def parts(self, columns: tuple[str, ...]) -> list[DataFrame]:
        """The current version and the changes since, as far as there are any."""
        number = self.version()
        changes = self._changes_path(number)
        paths = ([self._version_path(number)] if number else []) + (
            [os.path.join(changes, b) for b in self._folders(changes, "batch") if self._is_complete(os.path.join(changes, b))]
        )
        return [self.spark.read.parquet(p).select(*columns) for p in paths[: bool(number)]] + (
            [self.spark.read.parquet(*paths[bool(number) :]).select(*columns)] if len(paths) > bool(number) else []
        )
