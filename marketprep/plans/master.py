"""Ranked source merge and the daily price master.

Merge: for each (symbol, trade_date) the enabled source with the lowest
``priority`` wins (equal priorities go to the lower ``source_order``); its
row is taken whole and tagged with the source.  A lower-ranked source only
adds dates that higher-ranked ones lack.

Master: merged bars plus turnover, a rolling liquidity score, an outlier
flag, an adjusted close that copies the close (the feed already trades
smoothly through splits; ``split_adjusted_prices`` back-adjusts on demand),
``mc_eligible`` and the volume rounded half to even into an integer.

Plan shape: current rows are reduced by (source, symbol, trade_date); the
result, bounded per symbol by its number of trading days times vendors, is
hash-partitioned by symbol once, and both the merge aggregation and every
feature window reuse that partitioning without another exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketprep.operators.features import with_features
from marketprep.operators.schema import enforce_schema
from marketprep.plans.feeds import CURRENT_ROWS_CTE, current_rows_from_tables
from marketprep.schemas import PRICE_MASTER
from marketprep.sinks.versions import shared_table
from marketprep.sinks.writers import write_table
from marketprep.sources.tables import MarketTables, dealt

MERGED_COLUMNS = ["symbol", "trade_date", "source", "open", "high", "low", "close", "volume"]

MASTER_COLUMNS = [
    "trade_date",
    "symbol",
    "open",
    "high",
    "low",
    "close",
    "close_adj",
    "volume",
    "turnover",
    "liquidity_score",
    "outlier_flag",
    "source",
    "mc_eligible",
]


def merge_sources(
    current: DataFrame, feed_sources: DataFrame, by_symbol: bool = True, tasks: int | None = None
) -> DataFrame:
    """One row per (symbol, trade_date): the best-ranked source's whole row.

    ``by_symbol`` hash-partitions the input by symbol first, into ``tasks`` if
    given, so later per-symbol windows need no further exchange.
    """
    ranks = F.broadcast(
        feed_sources.where(F.col("enabled")).select("source", "priority", "source_order")
    )
    ranked = current.join(ranks, "source")
    if by_symbol:
        ranked = dealt(ranked, tasks, "symbol")
    best = F.min(
        F.struct("priority", "source_order", "source", "open", "high", "low", "close", "volume")
    ).alias("_best")
    return ranked.groupBy("symbol", "trade_date").agg(best).select(
        "symbol",
        "trade_date",
        *(F.col(f"_best.{c}").alias(c) for c in ["source", "open", "high", "low", "close", "volume"]),
    )


def merged_bars_from_tables(t: MarketTables) -> DataFrame:
    return merge_sources(current_rows_from_tables(t), t.feed_sources, tasks=t.bar_tasks)


def source_merge(spark: SparkSession, base: str) -> DataFrame:
    """Merged daily bars of the landed tables under ``base``."""
    return merged_bars_from_tables(MarketTables(spark, base))


def as_master(featured: DataFrame) -> DataFrame:
    """Merged bars with their features, in the master's columns and types."""
    full = featured.withColumns({"close_adj": F.col("close"), "mc_eligible": F.lit(True)})
    return enforce_schema(full.select(*MASTER_COLUMNS), PRICE_MASTER)


def build_master(merged: DataFrame, pct: float = 50.0) -> DataFrame:
    """The daily price master from merged bars."""
    return as_master(with_features(merged, pct=pct))


def master_from_tables(t: MarketTables, pct: float = 50.0) -> DataFrame:
    return build_master(merged_bars_from_tables(t), pct=pct)


def write_master(master: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Writes the master to the new folder ``path`` and returns the table read back.

    Fails when there are no bars at all.
    """
    written = write_table(master, path, fmt=fmt)
    if written.isEmpty():
        raise ValueError(f"no bars at all: the price master at {path} would be empty")
    return written


def price_master_build(spark: SparkSession, base: str) -> DataFrame:
    """Builds the price master, replaces the published one by it and reads it back.

    Other jobs read it with ``shared_table(spark, "price_master").read()``.
    Fails when there are no bars at all; the previous master then stays.
    """
    master = master_from_tables(MarketTables(spark, base))
    return shared_table(spark, "price_master").publish(master, allow_empty=False)


def source_contribution_counts(merged: DataFrame) -> DataFrame:
    """How many trade dates each source supplied per symbol."""
    return merged.groupBy("symbol", "source").agg(F.count(F.lit(1)).alias("bars"))


def source_contribution(spark: SparkSession, base: str) -> DataFrame:
    """Dates each winning source supplied per symbol in the merged bars."""
    return source_contribution_counts(merged_bars_from_tables(MarketTables(spark, base)))


def exit_impact(current: DataFrame, feed_sources: DataFrame) -> DataFrame:
    """What the merged bars would lose without each source, per symbol it supplies now.

    Without the winner of a date, the runner-up wins, so one pass over the
    current rows serves all sources.
    """
    ranks = F.broadcast(feed_sources.where("enabled").select("source", "priority", "source_order"))
    values = F.struct("open", "high", "low", "close", "volume").alias("bar")
    ranked = F.array_sort(F.collect_list(F.struct("priority", "source_order", "source", values)))  # one row a source
    days = current.join(ranks, "source").repartition("symbol").groupBy("symbol", "trade_date").agg(ranked.alias("_r"))
    winner, runner_up = F.get("_r", 0), F.get("_r", 1)
    lost = runner_up.isNull()
    counts = days.groupBy("symbol", winner["source"].alias("source")).agg(
        F.count("*").alias("bars"),
        F.count_if(lost).alias("lost"),
        F.count_if(~lost & ~winner["bar"].eqNullSafe(runner_up["bar"])).alias("changed"),
    )
    all_bars = F.sum("bars").over(Window.partitionBy("symbol"))
    return counts.select("source", "symbol", "bars", "lost", "changed", (F.col("lost") == all_bars).alias("symbol_lost"))


def vendor_exit_impact(spark: SparkSession, base: str) -> DataFrame:
    """Dates and values that would go or change if a vendor shut down, per vendor and symbol."""
    t = MarketTables(spark, base)
    return exit_impact(current_rows_from_tables(t), t.feed_sources)


def disagreements(current: DataFrame, merged: DataFrame, tol: float = 0.02) -> DataFrame:
    """Losing sources whose close differs from the winner's by more than ``tol``."""
    winners = merged.select(
        "symbol",
        "trade_date",
        F.col("source").alias("winner_source"),
        F.col("close").alias("winner_close"),
    )
    rel = F.abs(F.col("close") - F.col("winner_close")) / F.abs(F.col("winner_close"))
    return (
        current.join(winners, ["symbol", "trade_date"])
        .where(
            (F.col("source") != F.col("winner_source"))
            & F.col("close").isNotNull()
            & F.col("winner_close").isNotNull()
            & (F.col("winner_close") != 0)
        )
        .withColumn("rel_diff", rel)
        .where(F.col("rel_diff") > F.lit(tol))
        .select("symbol", "trade_date", "source", "close", "winner_source", "winner_close", "rel_diff")
    )


def cross_source_disagreement(spark: SparkSession, base: str, tol: float = 0.02) -> DataFrame:
    """Losing vendors whose current close disagrees with the winning close."""
    t = MarketTables(spark, base)
    current = current_rows_from_tables(t)
    return disagreements(current, merge_sources(current, t.feed_sources, tasks=t.bar_tasks), tol=tol)


# Reference SQL (DuckDB dialect) over views named after the landed tables.

MERGED_BARS_CTE = (
    CURRENT_ROWS_CTE
    + r""",
merged AS (
  SELECT symbol, trade_date, source, open, high, low, close, volume FROM (
    SELECT c.*, row_number() OVER (
      PARTITION BY c.symbol, c.trade_date ORDER BY s.priority, s.source_order) AS rn
    FROM current_row c JOIN feed_sources s ON s.source = c.source AND s.enabled) WHERE rn = 1)
"""
)

PRICE_MASTER_CTE = (
    MERGED_BARS_CTE
    + r""",
featured AS (
  SELECT *,
    lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close,
    avg(volume) OVER w20 AS mean20,
    count(volume) OVER w20 AS n20
  FROM merged
  WINDOW w20 AS (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)),
scored AS (
  SELECT *, CASE WHEN volume IS NOT NULL AND n20 >= 5 AND mean20 <> 0 THEN volume / mean20 END AS raw_score
  FROM featured),
master AS (
  SELECT trade_date, symbol, open, high, low, close, close AS close_adj,
    CAST(round_even(volume, 0) AS BIGINT) AS volume,
    close * volume AS turnover,
    last_value(raw_score IGNORE NULLS) OVER (
      PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
    ) AS liquidity_score,
    CASE WHEN close IS NULL OR prev_close IS NULL THEN false
         WHEN prev_close = 0 THEN close <> 0
         ELSE abs(close / prev_close - 1) > 0.5 END AS outlier_flag,
    source, true AS mc_eligible
  FROM scored)
"""
)

SOURCE_MERGE_SQL = "WITH " + MERGED_BARS_CTE + "SELECT * FROM merged"

PRICE_MASTER_SQL = "WITH " + PRICE_MASTER_CTE + "SELECT * FROM master"

SOURCE_CONTRIBUTION_SQL = (
    "WITH " + MERGED_BARS_CTE + "SELECT symbol, source, count(*) AS bars FROM merged GROUP BY symbol, source"
)

CROSS_SOURCE_DISAGREEMENT_SQL = "WITH " + MERGED_BARS_CTE + r"""
SELECT c.symbol, c.trade_date, c.source, c.close, m.source AS winner_source, m.close AS winner_close,
  abs(c.close - m.close) / abs(m.close) AS rel_diff
FROM current_row c JOIN merged m ON m.symbol = c.symbol AND m.trade_date = c.trade_date
WHERE c.source <> m.source AND c.close IS NOT NULL AND m.close IS NOT NULL AND m.close <> 0
  AND abs(c.close - m.close) / abs(m.close) > 0.02
"""

VENDOR_EXIT_IMPACT_SQL = "WITH " + MERGED_BARS_CTE + r""",
without AS (
  SELECT * FROM (
    SELECT gone.source AS gone, c.*, row_number() OVER (
      PARTITION BY gone.source, c.symbol, c.trade_date ORDER BY s.priority, s.source_order) AS rn
    FROM feed_sources gone JOIN current_row c ON c.source <> gone.source
    JOIN feed_sources s ON s.source = c.source AND s.enabled) WHERE rn = 1)
SELECT m.source, m.symbol, count(*) AS bars,
  count(*) FILTER (w.symbol IS NULL) AS lost,
  count(*) FILTER (w.symbol IS NOT NULL AND (m.open IS DISTINCT FROM w.open OR m.high IS DISTINCT FROM w.high
    OR m.low IS DISTINCT FROM w.low OR m.close IS DISTINCT FROM w.close OR m.volume IS DISTINCT FROM w.volume)) AS changed,
  NOT EXISTS (SELECT 1 FROM without o WHERE o.gone = m.source AND o.symbol = m.symbol) AS symbol_lost
FROM merged m LEFT JOIN without w ON w.gone = m.source AND w.symbol = m.symbol AND w.trade_date = m.trade_date
GROUP BY m.source, m.symbol
"""
