"""Streaming monitor of fetch requests per vendor and hour.

Windows are tumbling UTC hours of ``started_at``.  Rows may arrive late and
out of order by any amount, so no watermark discards them: each micro-batch
lands partial counts per (source, hour) under ``counts/batches/batch_id=<n>``,
and the monitor table sums them; every 50 batches the partial counts fold into
a snapshot.  The partial counts are combined map-side, so a
batch writes one row per vendor and hour it touched, and no state store has
to keep every hour forever.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketprep.schemas import FETCH_LOG
from marketprep.session import state_dir
from marketprep.streaming.batches import CompactedLog, table_stream, run_available

COUNT_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("requests", T.LongType()),
        T.StructField("failed", T.LongType()),
        T.StructField("empty", T.LongType()),
        T.StructField("attempts", T.LongType()),
    ]
)


def hourly_counts(fetches: DataFrame) -> DataFrame:
    """Requests, failed, empty and attempts per source and UTC hour of start."""
    return fetches.groupBy("source", F.window("started_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.count_if(F.col("status") == "empty").alias("empty"),
        F.sum("attempts").cast("bigint").alias("attempts"),
    )


def sum_counts(rows: DataFrame) -> DataFrame:
    """Partial counts summed per (source, hour)."""
    return rows.groupBy("source", "window_start").agg(
        *(F.sum(c).cast("bigint").alias(c) for c in ["requests", "failed", "empty", "attempts"])
    )


class FetchMonitor:
    def __init__(self, spark: SparkSession, folder: str, compact_every: int = 50):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.log = CompactedLog(spark, f"{self.folder}/counts", COUNT_SCHEMA, sum_counts, compact_every, bucket_by=None)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        self.log.write(hourly_counts(batch), batch_id)

    def table(self) -> DataFrame:
        return self.log.table()

    def run(self, stream: DataFrame) -> None:
        run_available(stream, self.handle, f"{self.folder}/_checkpoint")


def streaming_fetch_monitor(spark: SparkSession, base: str) -> DataFrame:
    """Streams the fetch log under ``base`` and returns the hourly request counts."""
    monitor = FetchMonitor(spark, state_dir(spark, "fetch_monitor", base))
    monitor.run(table_stream(spark, base, "fetch_log", FETCH_LOG))
    return monitor.table()


# Reference SQL (DuckDB dialect): the same counts over the whole fetch log.
FETCH_MONITOR_SQL = """
SELECT source, time_bucket(INTERVAL 1 HOUR, started_at) AS window_start, count(*) AS requests,
  count(*) FILTER (WHERE status = 'failed') AS failed, count(*) FILTER (WHERE status = 'empty') AS empty,
  CAST(sum(attempts) AS BIGINT) AS attempts
FROM fetch_log GROUP BY source, time_bucket(INTERVAL 1 HOUR, started_at)
"""
