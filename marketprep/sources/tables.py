"""Scans of the landed tables.

Every table is read from ``<base>/<name>.parquet`` with its declared schema
(``marketprep.schemas``), so the parquet reader prunes columns and pushes
filters down, and no job depends on schema inference.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from marketprep import schemas


#: Landed bars compress to about twelve bytes each, so this is some 700,000 of them.
BAR_BYTES_PER_TASK = 8 * 1024 * 1024


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(schemas.INPUT_TABLES[name]).parquet(table_path(base, name))


def dealt(rows: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    """``rows`` brought together by ``keys`` in ``tasks`` tasks, or in as many as Spark chooses."""
    return rows.repartition(tasks, *keys) if tasks else rows.repartition(*keys)


class MarketTables:
    """Lazy handles on the landed tables under one folder.

    Each attribute is a DataFrame over the parquet file of the same name; no
    data is read until an action runs.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    @cached_property
    def vendor_bars(self) -> DataFrame:
        return self._read("vendor_bars")

    @cached_property
    def bar_tasks(self) -> int | None:
        """Tasks to deal all landed bars to, so that one task's share stays the same however many land.

        None while they are few enough for Spark's own choice.
        """
        path = self.spark._jvm.org.apache.hadoop.fs.Path(table_path(self.base, "vendor_bars"))
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        tasks = files.getContentSummary(path).getLength() // BAR_BYTES_PER_TASK
        if tasks <= self.spark.sparkContext.defaultParallelism:
            return None
        return max(tasks, int(self.spark.conf.get("spark.sql.shuffle.partitions")))

    @cached_property
    def fetch_log(self) -> DataFrame:
        return self._read("fetch_log")

    @cached_property
    def feed_sources(self) -> DataFrame:
        return self._read("feed_sources")

    @cached_property
    def symbol_map(self) -> DataFrame:
        return self._read("symbol_map")

    @cached_property
    def issuers(self) -> DataFrame:
        return self._read("issuers")

    @cached_property
    def corporate_actions(self) -> DataFrame:
        return self._read("corporate_actions")

    @cached_property
    def market_holidays(self) -> DataFrame:
        return self._read("market_holidays")

    @cached_property
    def rate_landmarks(self) -> DataFrame:
        return self._read("rate_landmarks")

    @cached_property
    def rate_checkpoints(self) -> DataFrame:
        return self._read("rate_checkpoints")

    @cached_property
    def vendor_responses(self) -> DataFrame:
        return self._read("vendor_responses")
