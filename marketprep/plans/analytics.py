"""Summaries of the price master: monthly bars, market breadth, leaders and
per-year profiles, plus approximate distinct counts and quantiles for scale.

Every summary is a single aggregation keyed by (symbol, period) or by date,
so Spark combines rows map-side before shuffling.  The approximate jobs use
HyperLogLog++ and Greenwald-Khanna sketches whose memory per group is fixed
by the error bound, not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketprep.plans.feeds import current_rows_from_tables
from marketprep.plans.master import PRICE_MASTER_CTE, master_from_tables
from marketprep.sources.tables import MarketTables


def _master(spark: SparkSession, base: str) -> DataFrame:
    return master_from_tables(MarketTables(spark, base))


def monthly_resample(master: DataFrame) -> DataFrame:
    """Monthly OHLCV bars per symbol (first open, last close, extremes, sums)."""
    return master.groupBy("symbol", F.trunc("trade_date", "month").alias("month")).agg(
        F.min_by("open", "trade_date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "trade_date").alias("close"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.sum("turnover").alias("turnover"),
        F.count(F.lit(1)).alias("bars"),
    )


def monthly_bars(spark: SparkSession, base: str) -> DataFrame:
    """Monthly bars per symbol resampled from the daily master."""
    return monthly_resample(_master(spark, base))


def with_previous_close(master: DataFrame) -> DataFrame:
    w = Window.partitionBy("symbol").orderBy("trade_date")
    return master.withColumn("prev_close", F.lag("close").over(w))


def market_breadth(master: DataFrame) -> DataFrame:
    """Per trade date: symbols trading, advancers, decliners, turnover, outliers."""
    moves = with_previous_close(master)
    known = F.col("close").isNotNull() & F.col("prev_close").isNotNull()
    return moves.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("symbols"),
        F.count_if(known & (F.col("close") > F.col("prev_close"))).alias("advancing"),
        F.count_if(known & (F.col("close") < F.col("prev_close"))).alias("declining"),
        F.sum("turnover").alias("turnover"),
        F.count_if(F.col("outlier_flag")).alias("outliers"),
    )


def daily_market_summary(spark: SparkSession, base: str) -> DataFrame:
    """Market breadth for each trading date of the master."""
    return market_breadth(_master(spark, base))


def turnover_leaders(master: DataFrame, k: int = 10) -> DataFrame:
    """Per trade date, the ``k`` symbols with the highest turnover (ties by symbol).

    The rank filter becomes a per-task group limit before the shuffle, so
    each date's candidates are trimmed to ``k`` in every task first.
    """
    w = Window.partitionBy("trade_date").orderBy(F.col("turnover").desc(), F.col("symbol"))
    return (
        master.where(F.col("turnover").isNotNull())
        .select("trade_date", "symbol", "turnover", "liquidity_score", F.row_number().over(w).alias("rank"))
        .where(F.col("rank") <= k)
        .select("trade_date", F.col("rank").cast("int").alias("rank"), "symbol", "turnover", "liquidity_score")
    )


def top_turnover_daily(spark: SparkSession, base: str) -> DataFrame:
    """The ten highest-turnover symbols of each trading date."""
    return turnover_leaders(_master(spark, base))


def yearly_profile(master: DataFrame) -> DataFrame:
    """Per symbol and year: bars, turnover, mean liquidity, outliers, yearly change."""
    per_year = master.groupBy("symbol", F.year("trade_date").alias("year")).agg(
        F.count(F.lit(1)).alias("bars"),
        F.sum("turnover").alias("turnover"),
        F.avg("liquidity_score").alias("mean_liquidity"),
        F.count_if(F.col("outlier_flag")).alias("outliers"),
        F.min_by("close", "trade_date").alias("first_close"),
        F.max_by("close", "trade_date").alias("last_close"),
    )
    change = F.lit(100.0) * (F.try_divide(F.col("last_close"), F.when(F.col("first_close") != 0, F.col("first_close"))) - 1)
    return per_year.withColumn("change_pct", change)


def symbol_year_summary(spark: SparkSession, base: str) -> DataFrame:
    """Yearly profile of every symbol in the master."""
    return yearly_profile(_master(spark, base))


def daily_returns(master: DataFrame) -> DataFrame:
    """Close-to-close returns where both closes exist and the previous is non-zero."""
    moves = with_previous_close(master)
    return moves.where(
        F.col("close").isNotNull() & F.col("prev_close").isNotNull() & (F.col("prev_close") != 0)
    ).select("symbol", "trade_date", (F.col("close") / F.col("prev_close") - 1).alias("ret"))


def return_quantiles(master: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 1%, 50% and 99% quantiles of each symbol's daily returns.

    The rank error is at most n / ``accuracy``; each result is one of the
    symbol's returns.
    """
    q = F.percentile_approx("ret", [0.01, 0.5, 0.99], accuracy)
    return (
        daily_returns(master)
        .groupBy("symbol")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("symbol", "n", F.col("_q")[0].alias("p01"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p99"))
    )


def approx_return_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per-symbol return quantiles of the master within a rank error."""
    return return_quantiles(_master(spark, base))


def liquidity_medians(master: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median volume and turnover per symbol."""
    return master.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("bars"),
        F.percentile_approx("volume", 0.5, accuracy).cast("bigint").alias("volume_med"),
        F.percentile_approx("turnover", 0.5, accuracy).alias("turnover_med"),
    )


def approx_liquidity_median(spark: SparkSession, base: str) -> DataFrame:
    """Each symbol's median daily volume and turnover within a rank error."""
    return liquidity_medians(_master(spark, base))


def symbols_per_day(current: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct symbols per (trade_date, source) of current feed rows."""
    return current.groupBy("trade_date", "source").agg(
        F.approx_count_distinct("symbol", rsd=rsd).alias("symbols_est")
    )


def approx_symbols_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Per trade date and source, the estimated number of symbols delivered."""
    return symbols_per_day(current_rows_from_tables(MarketTables(spark, base)))


# Reference SQL (DuckDB dialect) over views named after the landed tables.

_M = "WITH " + PRICE_MASTER_CTE

MONTHLY_BARS_SQL = _M + """
SELECT symbol, CAST(date_trunc('month', trade_date) AS DATE) AS month,
  arg_min_null(open, trade_date) AS open, max(high) AS high, min(low) AS low,
  arg_max_null(close, trade_date) AS close, CAST(sum(volume) AS BIGINT) AS volume,
  sum(turnover) AS turnover, count(*) AS bars
FROM master GROUP BY symbol, date_trunc('month', trade_date)
"""

DAILY_MARKET_SUMMARY_SQL = _M + """
SELECT trade_date, count(*) AS symbols,
  count(*) FILTER (WHERE close > prev_close) AS advancing,
  count(*) FILTER (WHERE close < prev_close) AS declining,
  sum(turnover) AS turnover, count(*) FILTER (WHERE outlier_flag) AS outliers
FROM (SELECT *, lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close FROM master)
GROUP BY trade_date
"""

TOP_TURNOVER_DAILY_SQL = _M + """
SELECT trade_date, CAST(rank AS INTEGER) AS rank, symbol, turnover, liquidity_score FROM (
  SELECT *, row_number() OVER (PARTITION BY trade_date ORDER BY turnover DESC, symbol) AS rank
  FROM master WHERE turnover IS NOT NULL)
WHERE rank <= 10
"""

SYMBOL_YEAR_SUMMARY_SQL = _M + """
SELECT *, CASE WHEN first_close IS NULL OR last_close IS NULL OR first_close = 0 THEN NULL
               ELSE 100.0 * (last_close / first_close - 1) END AS change_pct
FROM (
  SELECT symbol, CAST(year(trade_date) AS INTEGER) AS year, count(*) AS bars, sum(turnover) AS turnover,
    avg(liquidity_score) AS mean_liquidity, count(*) FILTER (WHERE outlier_flag) AS outliers,
    arg_min_null(close, trade_date) AS first_close, arg_max_null(close, trade_date) AS last_close
  FROM master GROUP BY symbol, year(trade_date))
"""
