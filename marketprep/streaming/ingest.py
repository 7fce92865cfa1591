"""Streaming ingest of landed vendor bars into the current feed table.

Every micro-batch normalizes its bars against the lookup tables (fetch
log, symbol map, vendor registry), keeps the best row per (source, symbol,
trade_date) within the batch, and writes it with the fetch order it came
from.  The current table is the best row per key over all batches, by the
same precedence as the batch job: a later fetch beats an earlier one however
late the earlier one lands, and exact repeats change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketprep.plans.feeds import KEY, TIE_ORDER, current_rows
from marketprep.schemas import VENDOR_BARS
from marketprep.session import state_dir
from marketprep.sources.tables import MarketTables
from marketprep.sources.vendor_bars import bar_candidates
from marketprep.streaming.batches import (
    table_stream,
    read_compacted,
    run_available,
    write_batch,
    write_snapshot,
)

# One row per key and batch: the batch's best row with its precedence.
UPDATE_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("fetch_id", T.LongType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)


def latest_refresh(rows: DataFrame) -> DataFrame:
    """Each symbol's rows from the newest batch that recomputed it."""
    newest = F.max("batch_id").over(Window.partitionBy("symbol"))
    return rows.withColumn("_newest", newest).where(F.col("batch_id") == F.col("_newest")).drop("_newest")


def batch_best_rows(candidates: DataFrame) -> DataFrame:
    """Within one batch, the best row per key with its precedence columns."""
    best = F.max(F.struct("started_at", "fetch_id", *TIE_ORDER)).alias("_b")
    return candidates.groupBy(*KEY).agg(best).select(
        *KEY, *(F.col(f"_b.{c}").alias(c) for c in ["started_at", "fetch_id", "open", "high", "low", "close", "volume"])
    )


def current_from_updates(updates: DataFrame) -> DataFrame:
    """The current feed rows over every landed batch."""
    return current_rows(updates)


class BarIngest:
    """Upserts landed bars into ``<folder>/updates``.

    ``tables`` supplies the fetch log, symbol map and vendor registry as
    tables that are read at each batch.  Every ``compact_every`` batches the
    update log is folded into a snapshot of the current rows.
    """

    def __init__(self, spark: SparkSession, tables: MarketTables, folder: str, compact_every: int = 50):
        self.spark = spark
        self.tables = tables
        self.folder = folder.rstrip("/")
        self.compact_every = compact_every

    @property
    def updates_path(self) -> str:
        return f"{self.folder}/updates"

    @property
    def snapshots_path(self) -> str:
        return f"{self.folder}/snapshots"

    def updates(self) -> DataFrame:
        """Candidate current rows: the newest snapshot plus later batches."""
        return read_compacted(self.spark, self.updates_path, self.snapshots_path, UPDATE_SCHEMA)

    def current(self) -> DataFrame:
        """The current feed table."""
        return current_from_updates(self.updates()).select(
            "source", "symbol", "trade_date", "open", "high", "low", "close", "volume", "fetch_id"
        )

    def compact(self, upto: int) -> None:
        """Folds every batch up to ``upto`` into one snapshot of current rows."""
        reduced = batch_best_rows(self.updates().where(F.col("batch_id") <= upto))
        write_snapshot(reduced.select(*UPDATE_SCHEMA.fieldNames()), self.snapshots_path, upto)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        r = self.tables
        # Once the fetch log is too large to broadcast, every bar is moved to join it: disabled vendors' bars go first.
        enabled = batch.join(F.broadcast(r.feed_sources.where("enabled")), "source", "left_semi")
        landed = bar_candidates(enabled, r.fetch_log, r.symbol_map, r.feed_sources)
        best = batch_best_rows(landed).select(*UPDATE_SCHEMA.fieldNames())
        written = write_batch(best, self.updates_path, batch_id, bucket_by="symbol")
        self.landed(self.spark.read.schema(UPDATE_SCHEMA).parquet(written).drop("bucket"), batch_id)
        if self.compact_every and (batch_id + 1) % self.compact_every == 0:
            self.compact(batch_id)

    def landed(self, best: DataFrame, batch_id: int) -> None:
        """Called with each batch's best rows once they are written; for tables derived from them."""

    def run(self, stream: DataFrame) -> None:
        """Processes every bar available now; a restart resumes from the checkpoint."""
        run_available(stream, self.handle, f"{self.folder}/_checkpoint")


def bars_stream(spark: SparkSession, base: str) -> DataFrame:
    return table_stream(spark, base, "vendor_bars", VENDOR_BARS)


def streaming_bar_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Adds the bars that landed under ``base`` since the last call to the current feed table, and returns it."""
    ingest = BarIngest(spark, MarketTables(spark, base), state_dir(spark, "bar_ingest", base))
    ingest.run(bars_stream(spark, base))
    return ingest.current()
