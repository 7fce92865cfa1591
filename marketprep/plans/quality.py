"""Integrity audits of the daily price master.

Each check is a function of the master (and sometimes a reference table)
returning a small DataFrame; ``quality_scorecard`` unions their verdicts.
The row rules differ in how they treat missing values on purpose:

* ``nonpositive_close`` / ``nonpositive_adj_close``: close <= 0; NULL is valid.
* ``high_low``: high >= low must hold; NULL is a violation.
* ``close_range``: low <= close <= high must hold; NULL is a violation.

All per-symbol counts come from one aggregation pass over the master.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketprep.functions.columns import is_weekend
from marketprep.plans.master import PRICE_MASTER_CTE, master_from_tables
from marketprep.sources.tables import MarketTables

# Columns of the master whose missing values are profiled.
PROFILED_COLUMNS = [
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
]


def rule_violations() -> dict[str, Column]:
    """Violation predicate of each price rule (never NULL)."""
    return {
        "nonpositive_close": F.coalesce(F.col("close") <= 0, F.lit(False)),
        "nonpositive_adj_close": F.coalesce(F.col("close_adj") <= 0, F.lit(False)),
        "high_low": ~F.coalesce(F.col("high") >= F.col("low"), F.lit(False)),
        "close_range": ~F.coalesce(F.col("close").between(F.col("low"), F.col("high")), F.lit(False)),
    }


def _master(spark: SparkSession, base: str) -> DataFrame:
    return master_from_tables(MarketTables(spark, base))


def nonpositive_rows(master: DataFrame) -> DataFrame:
    rules = rule_violations()
    return master.where(rules["nonpositive_close"] | rules["nonpositive_adj_close"]).select(
        "symbol",
        "trade_date",
        "close",
        "close_adj",
        rules["nonpositive_close"].alias("close_bad"),
        rules["nonpositive_adj_close"].alias("adj_bad"),
    )


def nonpositive_prices(spark: SparkSession, base: str) -> DataFrame:
    """Master rows whose close or adjusted close is zero or negative."""
    return nonpositive_rows(_master(spark, base))


def high_low_rows(master: DataFrame) -> DataFrame:
    return master.where(rule_violations()["high_low"]).select("symbol", "trade_date", "low", "high")


def high_low_violations(spark: SparkSession, base: str) -> DataFrame:
    """Master rows where high >= low does not hold."""
    return high_low_rows(_master(spark, base))


def close_range_rows(master: DataFrame) -> DataFrame:
    return master.where(rule_violations()["close_range"]).select("symbol", "trade_date", "low", "close", "high")


def close_range_violations(spark: SparkSession, base: str) -> DataFrame:
    """Master rows whose close lies outside [low, high]."""
    return close_range_rows(_master(spark, base))


def price_bound_rows(master: DataFrame, lo: float = 1.0, hi: float = 1_000_000.0) -> DataFrame:
    """Non-null closes outside the inclusive sanity bounds [lo, hi]."""
    return master.where(F.col("close").isNotNull() & ~F.col("close").between(lo, hi)).select(
        "symbol", "trade_date", "close"
    )


def price_bound_violations(spark: SparkSession, base: str) -> DataFrame:
    """Master rows whose close is outside the sanity bounds 1 and 1,000,000."""
    return price_bound_rows(_master(spark, base))


def rule_counts(master: DataFrame) -> DataFrame:
    """Valid and invalid rows per rule and symbol, from one aggregation."""
    rules = rule_violations()
    per_symbol = master.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("_rows"), *(F.count_if(p).alias(name) for name, p in rules.items())
    )
    long = per_symbol.unpivot(["symbol", "_rows"], list(rules), "rule", "invalid")
    return long.select(
        "rule",
        "symbol",
        (F.col("_rows") - F.col("invalid")).alias("valid"),
        F.col("invalid").cast("bigint").alias("invalid"),
        (F.col("invalid") == 0).alias("passed"),
    )


def violation_counts(spark: SparkSession, base: str) -> DataFrame:
    """Valid and invalid master rows per price rule and symbol."""
    return rule_counts(_master(spark, base))


SAMPLED_RULES = ["nonpositive_close", "high_low", "close_range"]


def rule_samples(master: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` violating rows of each rule by symbol and date.

    Each rule is a top-n (``TakeOrderedAndProject``): every task keeps its
    own first n rows, so no task ever holds all violations of a rule.
    """
    rules = rule_violations()
    picked = None
    for name in SAMPLED_RULES:
        first = (
            master.where(rules[name])
            .select("symbol", "trade_date", "open", "high", "low", "close")
            .orderBy("symbol", "trade_date")
            .limit(n)
            .withColumn("rule", F.lit(name))
        )
        picked = first if picked is None else picked.unionByName(first)
    order = F.row_number().over(Window.partitionBy("rule").orderBy("symbol", "trade_date"))
    return picked.select(
        "rule", order.cast("int").alias("rank"), "symbol", "trade_date", "open", "high", "low", "close"
    )


def violation_samples(spark: SparkSession, base: str) -> DataFrame:
    """The first ten offending master rows of each price rule."""
    return rule_samples(_master(spark, base))


def null_counts(master: DataFrame, columns: list[str] = PROFILED_COLUMNS, warn_pct: float = 5.0) -> DataFrame:
    """Missing values per symbol and column; only columns with any are listed."""
    per_symbol = master.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("total"), *(F.count_if(F.col(c).isNull()).alias(c) for c in columns)
    )
    long = per_symbol.unpivot(["symbol", "total"], columns, "column", "nulls").where(F.col("nulls") > 0)
    pct = F.lit(100.0) * F.col("nulls") / F.col("total")
    return long.select(
        "symbol",
        "column",
        F.col("nulls").cast("bigint").alias("nulls"),
        F.col("total").cast("bigint").alias("total"),
        pct.alias("pct"),
        (pct > warn_pct).alias("warn"),
    )


def null_profile(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per symbol and profiled master column."""
    return null_counts(_master(spark, base))


def overview(master: DataFrame) -> DataFrame:
    """Rows, symbols, the sorted symbol list and the date span, as one row.

    Rows are first reduced to one per symbol, so the list holds one entry
    per instrument, never one per bar.
    """
    per_symbol = master.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min("trade_date").alias("_first"),
        F.max("trade_date").alias("_last"),
    )
    return per_symbol.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.count("symbol").alias("symbols"),
        F.sort_array(F.collect_list("symbol")).alias("symbol_list"),
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
    )


def dataset_overview(spark: SparkSession, base: str) -> DataFrame:
    """One-row summary of the master."""
    return overview(_master(spark, base))


def row_reconciliation(master: DataFrame, issuers: DataFrame, tol_pct: float = 1.0) -> DataFrame:
    """Actual against expected rows per symbol of the master or of the issuers."""
    actual = master.groupBy("symbol").agg(F.count(F.lit(1)).alias("actual"))
    expected = issuers.select("symbol", F.col("expected_rows").alias("expected"))
    both = actual.join(expected, "symbol", "full_outer")
    delta = F.col("actual") - F.col("expected")
    known = F.col("expected").isNotNull() & (F.col("expected") != 0)
    pct = F.when(known, F.lit(100.0) * F.abs(delta) / F.col("expected"))
    return both.select(
        "symbol",
        F.coalesce(F.col("actual"), F.lit(0)).cast("bigint").alias("actual"),
        F.col("expected").cast("bigint").alias("expected"),
    ).select(
        "symbol",
        "actual",
        "expected",
        delta.alias("delta"),
        pct.alias("pct"),
        F.when(~known, "n/a").when(pct < tol_pct, "pass").otherwise("fail").alias("status"),
    )


def row_count_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Master row counts against the issuers' expected counts."""
    t = MarketTables(spark, base)
    return row_reconciliation(master_from_tables(t), t.issuers)


def outlier_shares(master: DataFrame, limit_pct: float = 2.0) -> DataFrame:
    """Flagged outliers per symbol plus a total row (symbol NULL), always present."""
    per_symbol = master.groupBy("symbol").agg(
        F.count_if(F.col("outlier_flag")).alias("flagged"), F.count(F.lit(1)).alias("rows")
    )
    pct = F.when(F.col("rows") > 0, F.lit(100.0) * F.col("flagged") / F.col("rows"))
    symbols = per_symbol.select(
        "symbol",
        "flagged",
        "rows",
        pct.alias("pct"),
        F.when(pct > limit_pct, "warn").otherwise("pass").alias("status"),
    )
    totals = per_symbol.agg(
        F.coalesce(F.sum("flagged"), F.lit(0)).cast("bigint").alias("flagged"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )
    total = totals.select(
        F.lit(None).cast("string").alias("symbol"),
        "flagged",
        "rows",
        pct.alias("pct"),
        F.when(F.col("flagged") == 0, "pass").when(pct < limit_pct, "warn").otherwise("fail").alias("status"),
    )
    return symbols.unionByName(total)


def outlier_audit(spark: SparkSession, base: str) -> DataFrame:
    """Flagged outlier counts and shares per symbol and in total."""
    return outlier_shares(_master(spark, base))


def first_outliers(master: DataFrame, n: int = 5) -> DataFrame:
    """Each symbol's earliest ``n`` flagged rows with its flagged total."""
    flagged = master.where(F.col("outlier_flag"))
    w = Window.partitionBy("symbol")
    return (
        flagged.select(
            "symbol",
            "trade_date",
            "close",
            F.row_number().over(w.orderBy("trade_date")).alias("rank"),
            F.count(F.lit(1)).over(w).alias("flagged_total"),
        )
        .where(F.col("rank") <= n)
        .select("symbol", F.col("rank").cast("int").alias("rank"), "trade_date", "close", "flagged_total")
    )


def earliest_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Each symbol's five earliest flagged outlier rows."""
    return first_outliers(_master(spark, base))


def non_trading_rows(master: DataFrame, holidays: DataFrame) -> DataFrame:
    """Master bars on a weekend (tested first) or a listed holiday."""
    # The holiday calendar is a fixed, small table (a few dozen dates a year).
    days = F.broadcast(holidays.select(F.col("holiday_date").alias("trade_date")).distinct()).withColumn(
        "_holiday", F.lit(True)
    )
    reason = F.when(is_weekend("trade_date"), "weekend").when(F.col("_holiday"), "holiday")
    return (
        master.join(days, "trade_date", "left")
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("symbol", "trade_date", "source", "close", "volume", "reason")
    )


def non_trading_day_bars(spark: SparkSession, base: str) -> DataFrame:
    """Master bars dated on a weekend or a listed market holiday."""
    t = MarketTables(spark, base)
    return non_trading_rows(master_from_tables(t), t.market_holidays)


# Reference SQL (DuckDB dialect) over views named after the landed tables.

_M = "WITH " + PRICE_MASTER_CTE

NONPOSITIVE_PRICES_SQL = _M + """
SELECT symbol, trade_date, close, close_adj, coalesce(close <= 0, false) AS close_bad,
  coalesce(close_adj <= 0, false) AS adj_bad
FROM master WHERE close <= 0 OR close_adj <= 0
"""

HIGH_LOW_VIOLATIONS_SQL = _M + """
SELECT symbol, trade_date, low, high FROM master WHERE NOT coalesce(high >= low, false)
"""

CLOSE_RANGE_VIOLATIONS_SQL = _M + """
SELECT symbol, trade_date, low, close, high FROM master
WHERE NOT coalesce(close BETWEEN low AND high, false)
"""

PRICE_BOUND_VIOLATIONS_SQL = _M + """
SELECT symbol, trade_date, close FROM master
WHERE close IS NOT NULL AND (close < 1 OR close > 1000000)
"""

RULE_FLAGS_CTE = """,
flags AS (
  SELECT symbol, trade_date, open, high, low, close,
    coalesce(close <= 0, false) AS nonpositive_close,
    coalesce(close_adj <= 0, false) AS nonpositive_adj_close,
    NOT coalesce(high >= low, false) AS high_low,
    NOT coalesce(close BETWEEN low AND high, false) AS close_range
  FROM master)
"""

VIOLATION_COUNTS_SQL = _M + RULE_FLAGS_CTE + """
SELECT rule, symbol, CAST(count(*) - sum(CAST(bad AS INTEGER)) AS BIGINT) AS valid,
  CAST(sum(CAST(bad AS INTEGER)) AS BIGINT) AS invalid, sum(CAST(bad AS INTEGER)) = 0 AS passed
FROM (
  SELECT symbol, 'nonpositive_close' AS rule, nonpositive_close AS bad FROM flags
  UNION ALL SELECT symbol, 'nonpositive_adj_close', nonpositive_adj_close FROM flags
  UNION ALL SELECT symbol, 'high_low', high_low FROM flags
  UNION ALL SELECT symbol, 'close_range', close_range FROM flags)
GROUP BY rule, symbol
"""

VIOLATION_SAMPLES_SQL = _M + RULE_FLAGS_CTE + """
SELECT rule, CAST(rank AS INTEGER) AS rank, symbol, trade_date, open, high, low, close FROM (
  SELECT *, row_number() OVER (PARTITION BY rule ORDER BY symbol, trade_date) AS rank FROM (
    SELECT 'nonpositive_close' AS rule, * FROM flags WHERE nonpositive_close
    UNION ALL SELECT 'high_low', * FROM flags WHERE high_low
    UNION ALL SELECT 'close_range', * FROM flags WHERE close_range))
WHERE rank <= 10
"""

NULL_PROFILE_SQL = _M + """
SELECT symbol, "column", CAST(nulls AS BIGINT) AS nulls, CAST(total AS BIGINT) AS total,
  100.0 * nulls / total AS pct, 100.0 * nulls / total > 5 AS warn
FROM (
  SELECT symbol, count(*) AS total,
    count(*) FILTER (WHERE open IS NULL) AS open, count(*) FILTER (WHERE high IS NULL) AS high,
    count(*) FILTER (WHERE low IS NULL) AS low, count(*) FILTER (WHERE close IS NULL) AS close,
    count(*) FILTER (WHERE close_adj IS NULL) AS close_adj,
    count(*) FILTER (WHERE volume IS NULL) AS volume,
    count(*) FILTER (WHERE turnover IS NULL) AS turnover,
    count(*) FILTER (WHERE liquidity_score IS NULL) AS liquidity_score,
    count(*) FILTER (WHERE outlier_flag IS NULL) AS outlier_flag,
    count(*) FILTER (WHERE source IS NULL) AS source
  FROM master GROUP BY symbol)
UNPIVOT (nulls FOR "column" IN (open, high, low, close, close_adj, volume, turnover, liquidity_score,
  outlier_flag, source))
WHERE nulls > 0
"""

DATASET_OVERVIEW_SQL = _M + """
SELECT count(*) AS rows, count(DISTINCT symbol) AS symbols,
  coalesce(list_sort(list(DISTINCT symbol)), []) AS symbol_list,
  min(trade_date) AS first_date, max(trade_date) AS last_date
FROM master
"""

ROW_COUNT_RECONCILIATION_SQL = _M + """
SELECT symbol, actual, expected, actual - expected AS delta,
  CASE WHEN expected IS NULL OR expected = 0 THEN NULL ELSE 100.0 * abs(actual - expected) / expected END AS pct,
  CASE WHEN expected IS NULL OR expected = 0 THEN 'n/a'
       WHEN 100.0 * abs(actual - expected) / expected < 1 THEN 'pass' ELSE 'fail' END AS status
FROM (
  SELECT coalesce(a.symbol, i.symbol) AS symbol, CAST(coalesce(a.n, 0) AS BIGINT) AS actual,
    i.expected_rows AS expected
  FROM (SELECT symbol, count(*) AS n FROM master GROUP BY symbol) a
  FULL OUTER JOIN issuers i ON i.symbol = a.symbol)
"""

OUTLIER_AUDIT_SQL = _M + """,
per_symbol AS (
  SELECT symbol, count(*) FILTER (WHERE outlier_flag) AS flagged, count(*) AS rows FROM master GROUP BY symbol)
SELECT symbol, flagged, rows, 100.0 * flagged / rows AS pct,
  CASE WHEN 100.0 * flagged / rows > 2 THEN 'warn' ELSE 'pass' END AS status
FROM per_symbol
UNION ALL
SELECT NULL, flagged, rows, CASE WHEN rows > 0 THEN 100.0 * flagged / rows END,
  CASE WHEN flagged = 0 THEN 'pass' WHEN 100.0 * flagged / rows < 2 THEN 'warn' ELSE 'fail' END
FROM (SELECT CAST(coalesce(sum(flagged), 0) AS BIGINT) AS flagged,
             CAST(coalesce(sum(rows), 0) AS BIGINT) AS rows FROM per_symbol)
"""

EARLIEST_OUTLIERS_SQL = _M + """
SELECT symbol, CAST(rank AS INTEGER) AS rank, trade_date, close, flagged_total FROM (
  SELECT symbol, trade_date, close,
    row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS rank,
    count(*) OVER (PARTITION BY symbol) AS flagged_total
  FROM master WHERE outlier_flag)
WHERE rank <= 5
"""

NON_TRADING_DAY_BARS_SQL = _M + """
SELECT symbol, trade_date, source, close, volume,
  CASE WHEN isodow(trade_date) >= 6 THEN 'weekend' ELSE 'holiday' END AS reason
FROM master
WHERE isodow(trade_date) >= 6 OR trade_date IN (SELECT holiday_date FROM market_holidays)
"""
