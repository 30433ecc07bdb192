"""Where jobs keep the tables they write.

Written tables go below the session's shared checkpoint folder (``spark.checkpoint.dir``),
which every executor of a cluster can reach; a machine-local folder would not survive the
loss of the machine. Each call takes a fresh sub-folder, so no job overwrites a table that an
earlier result still reads.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_made: ContextVar[list[str] | None] = ContextVar("made_run_folders", default=None)


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; one below its warehouse folder when it names none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        folder = sc.getConf().get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(folder or os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_checkpoints"))
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, label: str = "run") -> str:
    """A fresh folder for the tables of one run, below the shared folder."""
    path = os.path.join(shared_folder(spark), "cohortlab", f"{label}-{uuid.uuid4().hex[:12]}")
    if _made.get() is not None:
        _made.get().append(path)
    return path


@contextmanager
def temporary_folders(spark: SparkSession) -> Iterator[list[str]]:
    """Delete the run folders made inside the block when it ends, also after an error.

    Gives the list of them, in the order of their making; a folder taken off the list stays.
    """
    made: list[str] = []
    token = _made.set(made)
    try:
        yield made
    finally:
        _made.reset(token)
        jvm = spark.sparkContext._jvm
        for path in made:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return a plan that reads it back."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def table_state(spark: SparkSession, path: str) -> tuple:
    """Name, size and modification time of every file of a table, to notice when it changes."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
    found = []
    while files.hasNext():
        f = files.next()
        found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))
