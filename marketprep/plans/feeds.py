"""Vendor feed ingest: current rows, quarantine and delivery audits.

Vendors re-deliver the same dates in later fetches, repeat rows inside one
fetch and sometimes send two different rows for one date.  The current row
of a (source, symbol, trade_date) comes from the latest fetch holding it
(latest ``started_at``, then largest ``fetch_id``); inside that fetch the
largest volume wins, then close, open, high and low, NULL lowest.  The winner
is taken whole.

Scale: the winner is picked by one aggregation keyed by (source, symbol,
trade_date), so the dates of an instrument re-fetched again and again (a hot
symbol) are spread over all tasks, whose number grows with the landed bars.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketprep.operators.schema import stored_schemas, type_family_check
from marketprep.schemas import FEED_CONTRACT
from marketprep.sinks.versions import shared_table
from marketprep.sources.tables import MarketTables, dealt, read_table, table_path
from marketprep.sources.vendor_bars import (
    DEFAULT_END,
    DEFAULT_START,
    PRICE_COLUMNS,
    bar_candidates,
    classify_bars,
    ok_mapped_bars,
)

KEY = ["source", "symbol", "trade_date"]

# Inside one fetch, duplicate dates are resolved by these values, largest
# first, NULL lowest.
TIE_ORDER = ["volume", "close", "open", "high", "low"]

CURRENT_ROW_COLUMNS = [*KEY, "open", "high", "low", "close", "volume", "fetch_id"]


def current_rows(candidates: DataFrame) -> DataFrame:
    """One current row per (source, symbol, trade_date) from normalized candidates."""
    # max() of a struct compares field by field with NULL lowest, which is
    # exactly the precedence: latest fetch, then the tie order.
    best = F.max(F.struct("started_at", "fetch_id", *TIE_ORDER)).alias("_best")
    return candidates.groupBy(*KEY).agg(best).select(
        *KEY,
        *(F.col(f"_best.{c}").alias(c) for c in ["open", "high", "low", "close", "volume"]),
        F.col("_best.fetch_id").alias("fetch_id"),
    )


def candidates_from_tables(
    t: MarketTables, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    """Normalized bars; many of them are dealt by key first, so that no task sorts a large share."""
    candidates = bar_candidates(t.vendor_bars, t.fetch_log, t.symbol_map, t.feed_sources, start, end)
    return dealt(candidates, t.bar_tasks, *KEY) if t.bar_tasks else candidates


def current_rows_from_tables(
    t: MarketTables, start: dt.date = DEFAULT_START, end: dt.date = DEFAULT_END
) -> DataFrame:
    return current_rows(candidates_from_tables(t, start, end))


def feed_current_rows(spark: SparkSession, base: str) -> DataFrame:
    """Current feed rows of the landed tables under ``base``, published as the current feed table."""
    return shared_table(spark, "feed_current_rows").publish(current_rows_from_tables(MarketTables(spark, base)))


def quarantined_bars(classified: DataFrame) -> DataFrame:
    """Landed rows that fail a normalization test, with the first reason."""
    return classified.where(F.col("reason").isNotNull()).select(
        "fetch_id", "source", "vendor_symbol", "bar_time", "reason"
    )


def feed_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Every landed bar that normalization rejects, with the first reason, published as the quarantine table."""
    t = MarketTables(spark, base)
    rejected = quarantined_bars(classify_bars(t.vendor_bars, t.fetch_log, t.symbol_map, t.feed_sources))
    return shared_table(spark, "feed_quarantine").publish(rejected)


def fetch_chosen_rows(candidates: DataFrame) -> DataFrame:
    """Per key and fetch, that fetch's row by the tie order."""
    best = F.max(F.struct(*TIE_ORDER)).alias("_best")
    return candidates.groupBy(*KEY, "fetch_id", "started_at").agg(best).select(
        *KEY,
        "fetch_id",
        "started_at",
        *(F.col(f"_best.{c}").alias(c) for c in TIE_ORDER),
    )


def revised_bars(candidates: DataFrame) -> DataFrame:
    """Keys whose chosen rows differ between fetches: current against superseded."""
    # An instrument that is fetched again and again has many rows per key, so
    # both steps are aggregations, which combine rows before the shuffle.
    chosen = fetch_chosen_rows(candidates)
    values = F.struct(*PRICE_COLUMNS)
    newest = F.max(F.struct("started_at", "fetch_id", "close", "volume"))
    latest = chosen.groupBy(*KEY).agg(
        newest.alias("_current"),
        F.count(F.lit(1)).alias("fetches"),
        F.min(values).alias("_lo"),
        F.max(values).alias("_hi"),
    )
    # With NULL ordered lowest, min equals max field by field exactly when
    # all chosen rows are equal (NULL equal to NULL).
    same = F.lit(True)
    for c in PRICE_COLUMNS:
        same = same & F.col(f"_lo.{c}").eqNullSafe(F.col(f"_hi.{c}"))
    changed = latest.where(~same).drop("_lo", "_hi")
    current_fetch = F.struct(F.col("_current.started_at").alias("started_at"), F.col("_current.fetch_id").alias("fetch_id"))
    earlier = chosen.join(changed.select(*KEY, "_current"), KEY).where(F.struct("started_at", "fetch_id") < current_fetch)
    previous = earlier.groupBy(*KEY).agg(newest.alias("_previous"))
    return changed.join(previous, KEY).select(
        *KEY,
        "fetches",
        *[
            F.col(f"_{version}.{column}").alias(f"{version}_{column}")
            for version in ("current", "previous")
            for column in ("fetch_id", "close", "volume")
        ],
    )


def bar_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Source-symbol-dates revised by a later fetch, with both versions."""
    return revised_bars(candidates_from_tables(MarketTables(spark, base)))


def duplicate_deliveries(bars: DataFrame, tasks: int | None = None) -> DataFrame:
    """Exact copies and conflicting dates inside single fetches, per source and symbol.

    ``bars`` are ok, mapped rows with raw values (NaN kept: grouping treats NaN
    as equal to NaN and NULL as equal to NULL, and the two as different).
    """
    row_cols = [c for c in bars.columns if c not in ("symbol", "started_at", "trade_date", "bar_ts")]
    # One fetch is one request window, so hashing by fetch keeps all three
    # aggregations below in the same partitioning without skew.
    by_fetch = dealt(bars, tasks, "fetch_id")
    distinct_rows = by_fetch.groupBy("symbol", "trade_date", *row_cols).agg(
        F.count(F.lit(1)).alias("_n")
    )
    groups = distinct_rows.groupBy("fetch_id", "source", "symbol", "trade_date").agg(
        (F.sum("_n") - F.count(F.lit(1))).alias("_copies"),
        F.when(F.count(F.lit(1)) > 1, 1).otherwise(0).alias("_conflicting"),
    )
    return (
        groups.groupBy("source", "symbol")
        .agg(
            F.sum("_copies").cast("bigint").alias("exact_copies"),
            F.sum("_conflicting").cast("bigint").alias("conflicting_dates"),
        )
        .where((F.col("exact_copies") > 0) | (F.col("conflicting_dates") > 0))
    )


def duplicate_bar_audit(spark: SparkSession, base: str) -> DataFrame:
    """Repeated deliveries inside single fetches per source and symbol."""
    t = MarketTables(spark, base)
    return duplicate_deliveries(ok_mapped_bars(t.vendor_bars, t.fetch_log, t.symbol_map), t.bar_tasks)


def fetch_summary(fetch_log: DataFrame, vendor_bars: DataFrame) -> DataFrame:
    """Requests, retries and delivered rows per (source, status)."""
    delivered = vendor_bars.groupBy("fetch_id").agg(F.count(F.lit(1)).alias("_rows"))
    return (
        fetch_log.join(delivered, "fetch_id", "left")
        .groupBy("source", "status")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.count_if(F.col("attempts") > 1).alias("retried"),
            F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("delivered_rows"),
            F.min("started_at").alias("first_started"),
            F.max("started_at").alias("last_started"),
        )
    )


def fetch_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Fetch requests per source and status with the rows they delivered."""
    t = MarketTables(spark, base)
    return fetch_summary(t.fetch_log, t.vendor_bars)


def validate_schema(spark: SparkSession, base: str) -> DataFrame:
    """Type-family check of the landed bars as stored in every part file (only footers are read)."""
    return type_family_check(spark, stored_schemas(spark, table_path(base, "vendor_bars")), FEED_CONTRACT)


__all__ = [
    "current_rows",
    "current_rows_from_tables",
    "feed_current_rows",
    "feed_quarantine",
    "bar_revisions",
    "duplicate_bar_audit",
    "fetch_outcomes",
    "validate_schema",
    "read_table",
]


# Reference SQL (DuckDB dialect) for the jobs above, over views named after
# the landed tables.  The CTEs are shared by the SQL of later jobs.

LANDED_BARS_CTE = r"""
ok_fetch AS (SELECT fetch_id, started_at FROM fetch_log WHERE status = 'ok'),
code_map AS (
  SELECT DISTINCT source, vendor_symbol, symbol FROM symbol_map WHERE vendor_symbol IS NOT NULL),
enabled_source AS (SELECT source FROM feed_sources WHERE enabled),
parsed_bar AS (
  SELECT b.*,
    CASE WHEN regexp_matches(bar_time,
      '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})$')
    THEN try_cast(bar_time AS TIMESTAMPTZ) END AS bar_ts
  FROM vendor_bars b),
dated_bar AS (
  SELECT *, DATE '1970-01-01' + CAST(floor((epoch(bar_ts) + 25200) / 86400) AS INTEGER) AS trade_date
  FROM parsed_bar),
candidate AS (
  SELECT d.fetch_id, f.started_at, d.source, d.vendor_symbol, m.symbol, d.trade_date,
    CASE WHEN isnan(d.open) THEN NULL ELSE d.open END AS open,
    CASE WHEN isnan(d.high) THEN NULL ELSE d.high END AS high,
    CASE WHEN isnan(d.low) THEN NULL ELSE d.low END AS low,
    CASE WHEN isnan(d.close) THEN NULL ELSE d.close END AS close,
    CASE WHEN isnan(d.volume) THEN NULL ELSE d.volume END AS volume,
    d.dividends, d.stock_splits
  FROM dated_bar d
  JOIN ok_fetch f ON f.fetch_id = d.fetch_id
  JOIN code_map m ON m.source = d.source AND m.vendor_symbol = d.vendor_symbol
  JOIN enabled_source e ON e.source = d.source
  WHERE d.trade_date >= DATE '2002-01-01' AND d.trade_date < DATE '2007-12-31')
"""

CURRENT_ROWS_CTE = (
    LANDED_BARS_CTE
    + r""",
current_row AS (
  SELECT source, symbol, trade_date, open, high, low, close, volume, fetch_id FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source, symbol, trade_date
      ORDER BY started_at DESC, fetch_id DESC, volume DESC NULLS LAST, close DESC NULLS LAST,
               open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM candidate) WHERE rn = 1)
"""
)

FEED_CURRENT_ROWS_SQL = "WITH " + CURRENT_ROWS_CTE + "SELECT * FROM current_row"

FEED_QUARANTINE_SQL = "WITH " + LANDED_BARS_CTE + r"""
SELECT fetch_id, source, vendor_symbol, bar_time, reason FROM (
  SELECT d.fetch_id, d.source, d.vendor_symbol, d.bar_time,
    CASE
      WHEN f.status IS NULL OR f.status <> 'ok' THEN 'failed_fetch'
      WHEN d.bar_ts IS NULL THEN 'bad_time'
      WHEN NOT EXISTS (SELECT 1 FROM symbol_map m WHERE m.source = d.source
                       AND m.vendor_symbol = d.vendor_symbol) THEN 'unmapped'
      WHEN NOT coalesce((SELECT any_value(s.enabled) FROM feed_sources s WHERE s.source = d.source), false)
        THEN 'disabled_source'
      WHEN d.trade_date < DATE '2002-01-01' OR d.trade_date >= DATE '2007-12-31' THEN 'out_of_range'
    END AS reason
  FROM dated_bar d LEFT JOIN fetch_log f ON f.fetch_id = d.fetch_id)
WHERE reason IS NOT NULL
"""

BAR_REVISIONS_SQL = "WITH " + LANDED_BARS_CTE + r""",
chosen AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY source, symbol, trade_date, fetch_id
      ORDER BY volume DESC NULLS LAST, close DESC NULLS LAST, open DESC NULLS LAST,
               high DESC NULLS LAST, low DESC NULLS LAST) AS rn
    FROM candidate) WHERE rn = 1),
ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY source, symbol, trade_date ORDER BY started_at DESC, fetch_id DESC) AS k,
    count(*) OVER (PARTITION BY source, symbol, trade_date) AS fetches
  FROM chosen),
changed AS (
  SELECT source, symbol, trade_date FROM chosen
  GROUP BY source, symbol, trade_date
  HAVING count(DISTINCT (coalesce(CAST(open AS VARCHAR), '~'), coalesce(CAST(high AS VARCHAR), '~'),
    coalesce(CAST(low AS VARCHAR), '~'), coalesce(CAST(close AS VARCHAR), '~'),
    coalesce(CAST(volume AS VARCHAR), '~'))) > 1)
SELECT r.source, r.symbol, r.trade_date, CAST(max(r.fetches) AS BIGINT) AS fetches,
  max(CASE WHEN k = 1 THEN fetch_id END) AS current_fetch_id,
  max(CASE WHEN k = 1 THEN close END) AS current_close,
  max(CASE WHEN k = 1 THEN volume END) AS current_volume,
  max(CASE WHEN k = 2 THEN fetch_id END) AS previous_fetch_id,
  max(CASE WHEN k = 2 THEN close END) AS previous_close,
  max(CASE WHEN k = 2 THEN volume END) AS previous_volume
FROM ranked r JOIN changed c USING (source, symbol, trade_date)
GROUP BY r.source, r.symbol, r.trade_date
"""

DUPLICATE_BAR_AUDIT_SQL = "WITH " + LANDED_BARS_CTE + r""",
ok_mapped AS (
  SELECT d.*, m.symbol FROM dated_bar d
  JOIN ok_fetch f ON f.fetch_id = d.fetch_id
  JOIN code_map m ON m.source = d.source AND m.vendor_symbol = d.vendor_symbol),
distinct_row AS (
  SELECT fetch_id, source, symbol, trade_date, count(*) AS n
  FROM ok_mapped
  GROUP BY fetch_id, source, vendor_symbol, symbol, trade_date, bar_time, open, high, low, close,
           volume, dividends, stock_splits),
grp AS (
  SELECT source, symbol, sum(n) - count(*) AS copies, CASE WHEN count(*) > 1 THEN 1 ELSE 0 END AS conflicting
  FROM distinct_row GROUP BY fetch_id, source, symbol, trade_date)
SELECT source, symbol, CAST(sum(copies) AS BIGINT) AS exact_copies,
  CAST(sum(conflicting) AS BIGINT) AS conflicting_dates
FROM grp GROUP BY source, symbol
HAVING sum(copies) > 0 OR sum(conflicting) > 0
"""

FETCH_OUTCOMES_SQL = r"""
WITH delivered AS (SELECT fetch_id, count(*) AS n FROM vendor_bars GROUP BY fetch_id)
SELECT f.source, f.status, count(*) AS requests,
  count(*) FILTER (WHERE f.attempts > 1) AS retried,
  CAST(coalesce(sum(d.n), 0) AS BIGINT) AS delivered_rows,
  min(f.started_at) AS first_started, max(f.started_at) AS last_started
FROM fetch_log f LEFT JOIN delivered d ON d.fetch_id = f.fetch_id
GROUP BY f.source, f.status
"""

VALIDATE_SCHEMA_SQL = r"""
WITH contract(col, expected, pos) AS (VALUES
  ('fetch_id', 'integer', 1), ('source', 'text', 2), ('vendor_symbol', 'text', 3), ('bar_time', 'text', 4),
  ('open', 'numeric', 5), ('high', 'numeric', 6), ('low', 'numeric', 7), ('close', 'numeric', 8),
  ('volume', 'numeric', 9), ('dividends', 'numeric', 10), ('stock_splits', 'numeric', 11)),
stored AS (
  SELECT column_name,
    CASE lower(data_type) WHEN 'integer' THEN 'int' WHEN 'varchar' THEN 'string' ELSE lower(data_type) END AS actual
  FROM information_schema.columns WHERE table_name = 'vendor_bars')
SELECT c.col AS "column", c.expected, s.actual,
  coalesce(CASE c.expected
    WHEN 'integer' THEN s.actual IN ('tinyint', 'smallint', 'int', 'bigint')
    WHEN 'numeric' THEN s.actual IN ('tinyint', 'smallint', 'int', 'bigint', 'float', 'double')
                        OR s.actual LIKE 'decimal%'
    ELSE s.actual = 'string' OR s.actual LIKE 'varchar%' OR s.actual LIKE 'char%' END, false) AS passed
FROM contract c LEFT JOIN stored s ON s.column_name = c.col
"""
