"""Keeping the merged bars current: what changed, what to fetch, what to doubt.

* ``master_changes_since``: merged bars that fetches added or revised since a
  moment, so that tables built on them can be updated instead of rebuilt.
* ``refetch_plan``: the trading days an instrument lacks, as date ranges to ask
  its vendors for.
* ``outlier_triage``: for each flagged price move, the logged split that
  explains it and how many other vendors saw it too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketprep.functions.columns import is_weekend
from marketprep.plans.actions import SPLIT_LOG_CTE, split_log_from_tables
from marketprep.plans.feeds import KEY, TIE_ORDER, candidates_from_tables, current_rows_from_tables
from marketprep.plans.master import MERGED_BARS_CTE, PRICE_MASTER_CTE, build_master, master_from_tables, merge_sources
from marketprep.sources.tables import MarketTables
from marketprep.sources.vendor_bars import DEFAULT_END, DEFAULT_START, PRICE_COLUMNS

SINCE = dt.datetime(2008, 1, 1, tzinfo=dt.UTC)


def merged_changes(candidates: DataFrame, feed_sources: DataFrame, since: dt.datetime) -> DataFrame:
    """Merged bars that lack in, or differ from, what fetches before ``since`` gave.

    Both states come out of the same two aggregations, so the bars are read
    and shuffled once.
    """
    row = F.struct("started_at", "fetch_id", *TIE_ORDER)
    current = candidates.groupBy(*KEY).agg(
        F.max(row).alias("after"), F.max(F.when(F.col("started_at") < F.lit(since), row)).alias("before")
    )
    ranks = F.broadcast(feed_sources.where("enabled").select("source", "priority", "source_order"))

    def winner(state: str) -> Column:
        ranked = F.struct("priority", "source_order", "source", *(F.col(f"{state}.{c}").alias(c) for c in PRICE_COLUMNS))
        return F.min(F.when(F.col(state).isNotNull(), ranked)).alias(state)

    merged = current.join(ranks, "source").groupBy("symbol", "trade_date").agg(winner("after"), winner("before"))
    values = ["source", *PRICE_COLUMNS]
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"after.{c}").eqNullSafe(F.col(f"before.{c}"))
    return merged.where(F.col("before").isNull() | ~same).select(
        "symbol",
        "trade_date",
        F.when(F.col("before").isNull(), "added").otherwise("revised").alias("change"),
        *(F.col(f"before.{c}").alias(f"old_{c}") for c in ("source", "close", "volume")),
        *(F.col(f"after.{c}").alias(c) for c in values),
    )


def master_changes_since(spark: SparkSession, base: str, since: dt.datetime = SINCE) -> DataFrame:
    """Merged bars added or revised by fetches that started at ``since`` or later."""
    t = MarketTables(spark, base)
    return merged_changes(candidates_from_tables(t), t.feed_sources, since)


def trading_calendar(holidays: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Every day from ``start`` to ``end`` with the number of trading days
    before it (``place``).  The day ``end`` itself does not count as one."""
    spark = holidays.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    closed = holidays.select(F.col("holiday_date").alias("day"), F.lit(True).alias("holiday")).distinct()
    trading = ~is_weekend("day") & F.col("holiday").isNull() & (F.col("day") < F.lit(end))
    # One row per calendar day, however many bars there are, so one task is enough.
    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    marked = days.join(F.broadcast(closed), "day", "left").select("day", trading.alias("trading"))
    return marked.withColumn("place", F.coalesce(F.count_if("trading").over(earlier), F.lit(0)))


def missing_ranges(
    bars: DataFrame, issuers: DataFrame, holidays: DataFrame, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """Runs of trading days since listing on which a symbol has no bar.

    Trading days are numbered, so a run is a step of more than one between a
    symbol's consecutive bars; weekends and holidays have no number and never
    split a run.
    """
    calendar = trading_calendar(holidays, start, end)
    numbered = F.broadcast(calendar.where("trading").select("day", "place"))
    listed = F.greatest(F.least("listed_on", F.lit(end)), F.lit(start))
    firsts = issuers.select("symbol", listed.alias("day")).join(F.broadcast(calendar), "day")
    firsts = firsts.select("symbol", F.col("place").alias("first")).distinct()
    held = bars.join(numbered, bars["trade_date"] == numbered["day"]).select("symbol", "place").join(firsts, "symbol")
    ends = F.array(F.col("first") - 1, F.lit(None))
    fences = firsts.select("symbol", F.explode(ends).alias("place"))
    count = calendar.agg(F.count_if("trading").alias("days"))
    fences = fences.join(F.broadcast(count)).select("symbol", F.coalesce("place", "days").alias("place"))
    places = held.where("place >= first").select("symbol", "place").distinct().unionByName(fences)
    before = F.lag("place").over(Window.partitionBy("symbol").orderBy("place"))
    runs = places.withColumn("before", before).where("place - before > 1")
    begins = numbered.select(F.col("day").alias("range_start"), (F.col("place") - 1).alias("before"))
    stops = numbered.select(F.date_add("day", 1).alias("range_end"), (F.col("place") + 1).alias("place"))
    return runs.join(F.broadcast(begins), "before").join(F.broadcast(stops), "place").select(
        "symbol", "range_start", "range_end", (F.col("place") - F.col("before") - 1).alias("missing_days")
    )


def refetch_plan(spark: SparkSession, base: str) -> DataFrame:
    """Requests for missing trading days, to every enabled vendor that carries the symbol."""
    t = MarketTables(spark, base)
    enabled = F.broadcast(t.feed_sources.where("enabled").select("source"))
    carried = t.symbol_map.where("vendor_symbol IS NOT NULL").join(enabled, "source").select("source", "vendor_symbol", "symbol").distinct()
    return missing_ranges(master_from_tables(t), t.issuers, t.market_holidays).join(carried, "symbol").select(
        "source", "vendor_symbol", "symbol", "range_start", "range_end", "missing_days"
    )


def triage(master: DataFrame, current: DataFrame, split_log: DataFrame, pct: float = 50.0) -> DataFrame:
    """Evidence on each flagged outlier: logged splits since the previous bar,
    and other vendors' closes on the same two dates."""
    in_order = Window.partitionBy("symbol").orderBy("trade_date")
    flagged = master.select(
        "symbol",
        "trade_date",
        "source",
        F.lag("trade_date").over(in_order).alias("prev_date"),
        F.lag("close").over(in_order).alias("prev_close"),
        "close",
        "outlier_flag",
    ).where("outlier_flag").drop("outlier_flag")
    # Each step adds to the flagged bars, so that the master is worked out once.
    bar = F.first(F.struct("source", "prev_date", "prev_close", "close")).alias("bar")  # one row a key
    in_between = (F.col("ex_date") > F.col("prev_date")) & (F.col("ex_date") <= F.col("trade_date"))
    splits = split_log.select(F.col("symbol").alias("split_symbol"), "ex_date", "split_ratio")
    key = ["symbol", "trade_date"]
    explained = flagged.join(splits, (F.col("symbol") == F.col("split_symbol")) & in_between, "left").groupBy(*key).agg(
        bar, F.product("split_ratio").alias("split_ratio")
    )

    day = F.explode(F.array("bar.prev_date", "trade_date")).alias("day")
    seen = current.select(F.col("symbol").alias("seen_symbol"), F.col("trade_date").alias("seen_day"), F.col("source").alias("witness"), F.col("close").alias("seen"))
    # Compared null-safely, the symbol puts no filter of its own on the current rows, and Spark prepares
    # them once for the master and the witnesses.  Bars without a symbol get no votes below.
    same_day = F.col("symbol").eqNullSafe(F.col("seen_symbol")) & (F.col("day") == F.col("seen_day"))
    asked = explained.select("*", day).join(seen, same_day & (F.col("witness") != F.col("bar.source")), "left")
    witnesses = asked.groupBy(*key, "witness").agg(
        F.first("bar").alias("bar"),
        F.first("split_ratio").alias("split_ratio"),
        F.max(F.when(F.col("day") == F.col("bar.prev_date"), F.col("seen"))).alias("then"),
        F.max(F.when(F.col("day") == F.col("trade_date"), F.col("seen"))).alias("now"),
    )
    move = F.try_divide("now", "then") - 1
    agrees = (F.abs(move) > pct / 100) & ((move > 0) == (F.col("bar.close") > F.col("bar.prev_close")))
    counts = F.col("symbol").isNotNull() & (F.col("then") != 0) & F.col("now").isNotNull()
    return witnesses.groupBy(*key).agg(
        F.first("bar").alias("bar"),
        F.first("split_ratio").alias("split_ratio"),
        F.count_if(counts & agrees).alias("confirmed_by"),
        F.count_if(counts & ~agrees).alias("contradicted_by"),
    ).select(
        *key,
        "bar.*",
        (F.try_divide("bar.close", "bar.prev_close") - 1).alias("change"),
        "split_ratio",
        "confirmed_by",
        "contradicted_by",
    )


def outlier_triage(spark: SparkSession, base: str) -> DataFrame:
    """What speaks for and against each flagged price move being real."""
    t = MarketTables(spark, base)
    current = current_rows_from_tables(t)
    return triage(build_master(merge_sources(current, t.feed_sources, tasks=t.bar_tasks)), current, split_log_from_tables(t))


# Reference SQL (DuckDB dialect) over views named after the landed tables.

MASTER_CHANGES_SQL = "WITH " + MERGED_BARS_CTE + """,
old_row AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source, symbol, trade_date
      ORDER BY started_at DESC, fetch_id DESC, volume DESC NULLS LAST, close DESC NULLS LAST,
               open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM candidate WHERE started_at < TIMESTAMPTZ '2008-01-01 00:00:00+00') WHERE rn = 1),
old AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT o.* EXCLUDE (rn), row_number() OVER (
      PARTITION BY o.symbol, o.trade_date ORDER BY s.priority, s.source_order) AS rn
    FROM old_row o JOIN feed_sources s ON s.source = o.source AND s.enabled) WHERE rn = 1)
SELECT m.symbol, m.trade_date, CASE WHEN o.symbol IS NULL THEN 'added' ELSE 'revised' END AS change,
  o.source AS old_source, o.close AS old_close, o.volume AS old_volume,
  m.source, m.open, m.high, m.low, m.close, m.volume
FROM merged m LEFT JOIN old o ON o.symbol = m.symbol AND o.trade_date = m.trade_date
WHERE o.symbol IS NULL OR (m.source, m.open, m.high, m.low, m.close, m.volume)
  IS DISTINCT FROM (o.source, o.open, o.high, o.low, o.close, o.volume)
"""

REFETCH_PLAN_SQL = "WITH " + PRICE_MASTER_CTE + """,
trading_day AS (
  SELECT day, row_number() OVER (ORDER BY day) AS n
  FROM (SELECT CAST(unnest(generate_series(DATE '2002-01-01', DATE '2007-12-30', INTERVAL 1 DAY)) AS DATE) AS day)
  WHERE isodow(day) < 6 AND day NOT IN (SELECT holiday_date FROM market_holidays)),
missing AS (
  SELECT i.symbol, d.day, d.n - row_number() OVER (PARTITION BY i.symbol ORDER BY d.day) AS run
  FROM (SELECT DISTINCT symbol, listed_on FROM issuers) i JOIN trading_day d ON d.day >= i.listed_on
  WHERE NOT EXISTS (SELECT 1 FROM master m WHERE m.symbol = i.symbol AND m.trade_date = d.day)),
missing_range AS (
  SELECT symbol, min(day) AS range_start, CAST(max(day) + 1 AS DATE) AS range_end, count(*) AS missing_days
  FROM missing GROUP BY symbol, run)
SELECT c.source, c.vendor_symbol, r.symbol, r.range_start, r.range_end, r.missing_days
FROM missing_range r JOIN code_map c ON c.symbol = r.symbol JOIN enabled_source e ON e.source = c.source
"""

OUTLIER_TRIAGE_SQL = "WITH " + PRICE_MASTER_CTE + "," + SPLIT_LOG_CTE + """,
flagged AS (
  SELECT * FROM (
    SELECT symbol, trade_date, source, close, outlier_flag,
      lag(trade_date) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_date,
      lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close
    FROM master) WHERE outlier_flag),
witness AS (
  SELECT f.symbol, f.trade_date,
    abs(b.close / a.close - 1) > 0.5 AND (b.close / a.close > 1) = (f.close > f.prev_close) AS agrees
  FROM flagged f
  JOIN current_row a ON a.symbol = f.symbol AND a.trade_date = f.prev_date AND a.source <> f.source
  JOIN current_row b ON b.symbol = f.symbol AND b.trade_date = f.trade_date AND b.source = a.source
  WHERE a.close <> 0 AND b.close IS NOT NULL)
SELECT f.symbol, f.trade_date, f.source, f.prev_date, f.prev_close, f.close,
  CASE WHEN f.prev_close <> 0 THEN f.close / f.prev_close - 1 END AS change,
  (SELECT product(s.split_ratio) FROM split_log s
   WHERE s.symbol = f.symbol AND s.ex_date > f.prev_date AND s.ex_date <= f.trade_date) AS split_ratio,
  (SELECT count(*) FROM witness w WHERE w.symbol = f.symbol AND w.trade_date = f.trade_date AND w.agrees) AS confirmed_by,
  (SELECT count(*) FROM witness w WHERE w.symbol = f.symbol AND w.trade_date = f.trade_date AND NOT w.agrees) AS contradicted_by
FROM flagged f
"""
