"""Tables that are replaced as a whole, without readers ever seeing half of one.

Each run writes its rows to a new version folder.  Only when they are complete
does an empty file appear in ``commits`` whose name holds a running number and
the version.  Creating that file is the one step that replaces the table:
readers take the version of the last name.  Versions that were written in part
have no such file, and nothing is deleted, so queries that still read the
previous version go on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketprep.session import shared_dir
from marketprep.sinks.writers import write_table


class PublishedTable:
    """The table whose versions lie under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _commits(self) -> list[str]:
        folder, files = self._at("commits")
        return sorted(s.getPath().getName() for s in files.listStatus(folder)) if files.exists(folder) else []

    def _at(self, name: str):
        """Spark's handle on a path of the table, and the file system that holds it."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def publish(self, df: DataFrame, allow_empty: bool = True) -> DataFrame:
        """Replaces the table by ``df`` and returns the written rows.

        Of runs that end at the same time, the one with the last name wins for
        all readers.  With ``allow_empty=False`` an empty result fails and the
        previous version stays.
        """
        version = uuid.uuid4().hex
        written = write_table(df, f"{self.path}/versions/{version}")
        if not allow_empty and written.isEmpty():
            raise ValueError(f"no rows at all: {self.path} keeps its previous version")
        commits = self._commits()
        number = int(commits[-1].split("-")[0]) + 1 if commits else 1
        commit, files = self._at(f"commits/{number:012d}-{version}")
        files.create(commit, False).close()
        return written

    def read(self) -> DataFrame:
        """The newest complete version."""
        commits = self._commits()
        if not commits:
            raise FileNotFoundError(f"nothing was published at {self.path}")
        return self.spark.read.parquet(f"{self.path}/versions/{commits[-1].split('-')[1]}")


def shared_table(spark: SparkSession, name: str) -> PublishedTable:
    """The table ``name`` in the cluster's shared folder."""
    return PublishedTable(spark, f"{shared_dir(spark)}/tables/{name}")
