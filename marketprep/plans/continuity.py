"""Continuity of each symbol's daily history.

A gap is a pair of consecutive bars of a symbol spanning more than
``min_gap`` business days (Monday to Friday in [previous, next); holidays
are not excluded).  Yearly row counts are checked against a plausible band
of trading days.  Everything is a window over one symbol's bars or one
aggregation pass; no cross join against a calendar is needed because the
years checked are a fixed parameter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketprep.functions.columns import business_days_between
from marketprep.plans.master import PRICE_MASTER_CTE, master_from_tables
from marketprep.sources.tables import MarketTables

YEARS = list(range(2002, 2008))


def _master(spark: SparkSession, base: str) -> DataFrame:
    return master_from_tables(MarketTables(spark, base))


def consecutive_pairs(master: DataFrame) -> DataFrame:
    """Each bar with its symbol's previous bar date (NULL for the first)."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    return master.select(
        "symbol",
        F.lag("trade_date").over(w).alias("prev_date"),
        F.col("trade_date").alias("next_date"),
    )


def gaps(master: DataFrame, min_gap: int = 5) -> DataFrame:
    """Consecutive bars more than ``min_gap`` business days apart."""
    pairs = consecutive_pairs(master).where(F.col("prev_date").isNotNull())
    return (
        pairs.select(
            "symbol",
            "prev_date",
            "next_date",
            F.datediff("next_date", "prev_date").cast("int").alias("calendar_days"),
            business_days_between("prev_date", "next_date").alias("business_days"),
        )
        .where(F.col("business_days") > min_gap)
    )


def date_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Gaps of more than five business days between consecutive master bars."""
    return gaps(_master(spark, base))


def classify_gaps(gap_rows: DataFrame, long: int = 10) -> DataFrame:
    """Cause by the month the gap ends in, and whether it is long."""
    m = F.month("next_date")
    cause = (
        F.when(m.isin(12, 1), "year_end").when(m.isin(6, 7, 8), "ramadan_eid_possible").otherwise("unknown")
    )
    return gap_rows.withColumn("cause", cause).withColumn("is_long", F.col("business_days") > long)


def gap_classification(spark: SparkSession, base: str) -> DataFrame:
    """Date gaps labelled by likely cause, long ones marked."""
    return classify_gaps(gaps(_master(spark, base)))


def verdict_of_gaps(gap_rows: DataFrame, long: int = 10, share: float = 0.8) -> DataFrame:
    """One row: gap count, short gaps, their share and a pass/warn/fail status."""
    counts = gap_rows.agg(
        F.count(F.lit(1)).alias("gaps"), F.count_if(F.col("business_days") <= long).alias("short")
    )
    ratio = F.when(F.col("gaps") > 0, F.col("short") / F.col("gaps"))
    return counts.select(
        "gaps",
        "short",
        ratio.alias("share"),
        F.when(F.col("gaps") == 0, "pass").when(ratio > share, "warn").otherwise("fail").alias("status"),
    )


def gap_verdict(spark: SparkSession, base: str) -> DataFrame:
    """The continuity verdict over all date gaps."""
    return verdict_of_gaps(gaps(_master(spark, base)))


def yearly_counts(master: DataFrame, years: list[int] = YEARS) -> DataFrame:
    """Rows per symbol in each of ``years``, zero-filled, as one column per year."""
    year = F.year("trade_date")
    return master.groupBy("symbol").agg(
        *(F.count_if(year == y).cast("bigint").alias(f"y{y}") for y in years)
    )


def trading_days_pivot(spark: SparkSession, base: str) -> DataFrame:
    """Master rows per symbol and year 2002 to 2007, one column per year."""
    return yearly_counts(_master(spark, base))


def yearly_anomalies(master: DataFrame, years: list[int] = YEARS, lo: int = 200, hi: int = 260) -> DataFrame:
    """Symbol-years with fewer than ``lo`` or more than ``hi`` rows, empty years included."""
    wide = yearly_counts(master, years)
    long = wide.unpivot("symbol", [f"y{y}" for y in years], "_year", "rows")
    return long.select(
        "symbol", F.substring("_year", 2, 4).cast("int").alias("year"), F.col("rows").cast("bigint")
    ).where((F.col("rows") < lo) | (F.col("rows") > hi))


def trading_day_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Symbol-years whose row count falls outside 200 to 260."""
    return yearly_anomalies(_master(spark, base))


def availability(master: DataFrame) -> DataFrame:
    """Span, row count and largest calendar gap (earliest on ties) per symbol."""
    pairs = consecutive_pairs(master).withColumn("_gap", F.datediff("next_date", "prev_date"))
    # min over (-gap, prev_date) picks the largest gap, the earliest one first.
    widest = F.min(
        F.when(
            F.col("prev_date").isNotNull(), F.struct((-F.col("_gap")).alias("neg"), "prev_date", "next_date")
        )
    ).alias("_widest")
    per_symbol = pairs.groupBy("symbol").agg(
        F.min("next_date").alias("first_date"),
        F.max("next_date").alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
        widest,
    )
    return per_symbol.select(
        "symbol",
        "first_date",
        "last_date",
        "rows",
        (-F.col("_widest.neg")).cast("int").alias("largest_gap_days"),
        F.col("_widest.prev_date").alias("gap_before"),
        F.col("_widest.next_date").alias("gap_after"),
    )


def symbol_availability(spark: SparkSession, base: str) -> DataFrame:
    """Per symbol: first and last date, rows and the largest calendar gap."""
    return availability(_master(spark, base))


# Reference SQL (DuckDB dialect) over views named after the landed tables.

_BUSINESS_DAY_NUMBER = (
    "(5 * CAST(floor(date_diff('day', DATE '1970-01-05', {d}) / 7) AS INTEGER)"
    " + least(isodow({d}) - 1, 5))"
)

GAPS_CTE = (
    PRICE_MASTER_CTE
    + """,
pairs AS (
  SELECT symbol, lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_date,
    trade_date AS next_date FROM master),
gap AS (
  SELECT symbol, prev_date, next_date, CAST(date_diff('day', prev_date, next_date) AS INTEGER) AS calendar_days,
    CAST("""
    + _BUSINESS_DAY_NUMBER.format(d="next_date")
    + " - "
    + _BUSINESS_DAY_NUMBER.format(d="prev_date")
    + """ AS INTEGER) AS business_days
  FROM pairs WHERE prev_date IS NOT NULL)
"""
)

DATE_GAPS_SQL = "WITH " + GAPS_CTE + "SELECT * FROM gap WHERE business_days > 5"

GAP_CLASSIFICATION_SQL = "WITH " + GAPS_CTE + """
SELECT *, CASE WHEN month(next_date) IN (12, 1) THEN 'year_end'
               WHEN month(next_date) IN (6, 7, 8) THEN 'ramadan_eid_possible' ELSE 'unknown' END AS cause,
  business_days > 10 AS is_long
FROM gap WHERE business_days > 5
"""

GAP_VERDICT_SQL = "WITH " + GAPS_CTE + """
SELECT gaps, short, CASE WHEN gaps > 0 THEN short / gaps END AS share,
  CASE WHEN gaps = 0 THEN 'pass' WHEN short / gaps > 0.8 THEN 'warn' ELSE 'fail' END AS status
FROM (SELECT count(*) AS gaps, count(*) FILTER (WHERE business_days <= 10) AS short
      FROM gap WHERE business_days > 5)
"""

YEARLY_CTE = (
    PRICE_MASTER_CTE
    + """,
yearly AS (
  SELECT symbol,
    count(*) FILTER (WHERE year(trade_date) = 2002) AS y2002,
    count(*) FILTER (WHERE year(trade_date) = 2003) AS y2003,
    count(*) FILTER (WHERE year(trade_date) = 2004) AS y2004,
    count(*) FILTER (WHERE year(trade_date) = 2005) AS y2005,
    count(*) FILTER (WHERE year(trade_date) = 2006) AS y2006,
    count(*) FILTER (WHERE year(trade_date) = 2007) AS y2007
  FROM master GROUP BY symbol)
"""
)

TRADING_DAYS_PIVOT_SQL = "WITH " + YEARLY_CTE + "SELECT * FROM yearly"

TRADING_DAY_ANOMALIES_SQL = "WITH " + YEARLY_CTE + """
SELECT symbol, CAST(substr(yr, 2, 4) AS INTEGER) AS year, CAST(rows AS BIGINT) AS rows
FROM yearly UNPIVOT (rows FOR yr IN (y2002, y2003, y2004, y2005, y2006, y2007))
WHERE rows < 200 OR rows > 260
"""

SYMBOL_AVAILABILITY_SQL = "WITH " + GAPS_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY calendar_days DESC, prev_date) AS k FROM gap)
SELECT s.symbol, s.first_date, s.last_date, s.rows, r.calendar_days AS largest_gap_days,
  r.prev_date AS gap_before, r.next_date AS gap_after
FROM (SELECT symbol, min(trade_date) AS first_date, max(trade_date) AS last_date, count(*) AS rows
      FROM master GROUP BY symbol) s
LEFT JOIN ranked r ON r.symbol = s.symbol AND r.k = 1
"""
