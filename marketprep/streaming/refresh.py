"""The price master, kept current as vendor bars land.

A bar changes the master from its date on and nothing before: the scores of
the next 20 bars, those carried forward from them, and the next outlier flag.
So every batch computes the bars of its symbols anew from the earliest date it
touches.  What it needs of the days before is stored as each symbol's tail, so
new and recently revised bars are added without reading old history.  Only a
symbol with a bar from before its tail has its whole history read.

Both the master and the tails are logs in which a later batch replaces what
earlier ones wrote, so repeated batches and restarts change nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketprep.operators.features import by_symbol, liquidity_score, with_features
from marketprep.plans.master import PRICE_MASTER_CTE, as_master, merge_sources
from marketprep.session import state_dir
from marketprep.sources.tables import MarketTables
from marketprep.streaming.batches import CompactedLog, symbol_bucket
from marketprep.streaming.ingest import UPDATE_SCHEMA, BarIngest, bars_stream, batch_best_rows, latest_refresh

#: Trade dates in a symbol's tail, and how many of them a bar's features look back on.
TAIL, LOOKBACK = 60, 19

#: Every source's bars of a symbol's last dates, with the score of the merged bar.
TAIL_SCHEMA = T.StructType([*UPDATE_SCHEMA.fields, T.StructField("liquidity_score", T.DoubleType())])

BAR_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("trade_date", T.DateType()),
        T.StructField("source", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("previous_close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("turnover", T.DoubleType()),
        T.StructField("liquidity_score", T.DoubleType()),
        T.StructField("outlier_flag", T.BooleanType()),
    ]
)


def newest_bars(rows: DataFrame) -> DataFrame:
    """Each bar as the last batch that computed it left it."""
    values = [c for c in BAR_SCHEMA.fieldNames() if c not in ("symbol", "trade_date")]
    newest = F.max_by(F.struct(*values), "batch_id").alias("_bar")
    return rows.groupBy("symbol", "trade_date").agg(newest).select("symbol", "trade_date", "_bar.*")


class MasterRefresh(BarIngest):
    """An ingest that also keeps the price master and its outlier alerts under ``folder``."""

    def __init__(self, spark: SparkSession, tables: MarketTables, folder: str, compact_every: int = 50):
        super().__init__(spark, tables, folder, compact_every)
        self.bars = CompactedLog(spark, f"{self.folder}/master", BAR_SCHEMA, newest_bars, compact_every)
        self.tails = CompactedLog(spark, f"{self.folder}/tails", TAIL_SCHEMA, latest_refresh, compact_every)

    def landed(self, best: DataFrame, batch_id: int) -> None:
        """Brings the master up to date with a batch's best rows."""
        if not self.tails.parts():
            # Nothing came before, so the batch is the whole history, with one row a key.
            known = best.where("symbol IS NOT NULL")
            merged = merge_sources(known.repartition("symbol"), self.tables.feed_sources, by_symbol=False)
            self.store(with_features(merged), known, batch_id)
            return

        touched = best.groupBy("symbol").agg(F.min("trade_date").alias("since")).persist()
        buckets = [row[0] for row in touched.select(symbol_bucket()).distinct().collect()]  # at most BUCKETS numbers
        # A repeated batch must not take its own tails for older ones.
        earlier = self.tails.rows().where((F.col("batch_id") < batch_id) & F.col("bucket").isin(buckets))
        tails = latest_refresh(earlier).select(*TAIL_SCHEMA.fieldNames()).join(touched, "symbol")
        dates = F.array_sort(F.collect_set("trade_date"))  # at most TAIL dates
        too_old = (F.size("dates") == TAIL) & (F.col("since") <= F.get("dates", LOOKBACK - 1))
        reopened = tails.groupBy("symbol", "since").agg(dates.alias("dates")).where(too_old).select("symbol").persist()
        tails = tails.join(reopened, "symbol", "left_anti")

        candidates = best.unionByName(tails.select(*best.columns))
        old_buckets = [row[0] for row in reopened.select(symbol_bucket()).distinct().collect()]
        if old_buckets:
            history = self.updates().where(F.col("bucket").isin(old_buckets)).join(reopened, "symbol", "left_semi")
            candidates = candidates.unionByName(history.select(*best.columns))

        # Bars before the first change keep their scores, whose own 20 bars may lie before the tail.
        scored = tails.where("trade_date < since").select("symbol", "trade_date", "liquidity_score").distinct()
        scores = F.map_from_entries(F.collect_list(F.struct("trade_date", "liquidity_score")))  # at most TAIL dates
        changes = touched.join(scored.groupBy("symbol").agg(scores.alias("scores")), "symbol", "left")
        # Brought together by symbol once, for every step up to the features.
        merged = merge_sources(batch_best_rows(candidates.repartition("symbol")), self.tables.feed_sources, by_symbol=False)
        known = F.map_contains_key("scores", F.col("trade_date"))
        score = F.when(known, F.try_element_at("scores", F.col("trade_date"))).otherwise(liquidity_score())
        featured = with_features(merged.join(changes, "symbol"), score=score)
        try:
            self.store(featured, candidates, batch_id, changed=F.col("trade_date") >= F.col("since"))
        finally:
            for kept in (touched, reopened):
                kept.unpersist()

    def store(self, featured: DataFrame, candidates: DataFrame, batch_id: int, changed: Column | None = None) -> None:
        """Writes the ``changed`` bars (all by default) to the master, and each symbol's tail of ``candidates``."""
        featured = featured.withColumn("previous_close", F.lag("close").over(by_symbol())).drop("scores").persist()
        try:
            self.bars.write(featured if changed is None else featured.where(changed), batch_id)
            newest_first = Window.partitionBy("symbol").orderBy(F.desc("trade_date"))
            last = featured.select("symbol", "trade_date", "liquidity_score", F.row_number().over(newest_first).alias("_nth"))
            last = last.where(F.col("_nth") <= TAIL).drop("_nth").persist()
            # One row per symbol, so that only the tails' rows are moved.
            cuts = F.broadcast(last.groupBy("symbol").agg(F.min("trade_date").alias("_cut")))
            recent = candidates.join(cuts, "symbol").where("trade_date >= _cut")
            self.tails.write(batch_best_rows(recent).join(last, ["symbol", "trade_date"]), batch_id)
            last.unpersist()
        finally:
            featured.unpersist()

    def master(self) -> DataFrame:
        """The price master over all bars landed so far."""
        return as_master(self.bars.table())

    def alerts(self) -> DataFrame:
        """Bars of the master flagged as outliers, with the previous bar's close."""
        return self.bars.table().where("outlier_flag").select("symbol", "trade_date", "close", "previous_close", "source")


def _refreshed(spark: SparkSession, base: str) -> MasterRefresh:
    refresh = MasterRefresh(spark, MarketTables(spark, base), state_dir(spark, "master_refresh", base))
    refresh.run(bars_stream(spark, base))
    return refresh


def streaming_master_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Adds the bars that landed since the last call to the price master, and returns it."""
    return _refreshed(spark, base).master()


def streaming_outlier_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Adds the bars that landed since the last call, and returns the outlier alerts standing then."""
    return _refreshed(spark, base).alerts()


# Reference SQL (DuckDB dialect): the alerts standing once every bar has landed.
OUTLIER_ALERTS_SQL = "WITH " + PRICE_MASTER_CTE + """
SELECT symbol, trade_date, close, previous_close, source FROM (
  SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous_close FROM master)
WHERE outlier_flag
"""
