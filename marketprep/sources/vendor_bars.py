"""Normalization of landed vendor bars.

A landed bar passes five tests, in this order: its fetch succeeded, its
``bar_time`` is an ISO-8601 instant with an offset, its vendor code maps to a
local symbol, its vendor is enabled, and its trade date (the date of
``bar_time`` at UTC+07:00) lies in the requested range.  ``classify_bars``
labels every landed row with the first test it fails; ``bar_candidates``
keeps the rows that pass all of them, one row per mapped symbol.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketprep.functions.columns import market_date, nan_to_null, parse_instant

# Trade dates the price history covers: [start, end).
DEFAULT_START = dt.date(2002, 1, 1)
DEFAULT_END = dt.date(2007, 12, 31)

PRICE_COLUMNS = ["open", "high", "low", "close", "volume"]

# Quarantine reasons, in the order the tests apply.
REASONS = ["failed_fetch", "bad_time", "unmapped", "disabled_source", "out_of_range"]


def with_trade_date(bars: DataFrame) -> DataFrame:
    """Adds ``bar_ts`` (NULL when unparsable) and ``trade_date`` at UTC+07:00."""
    return bars.withColumn("bar_ts", parse_instant("bar_time")).withColumn("trade_date", market_date("bar_ts"))


def with_nulls_for_nan(bars: DataFrame, columns: list[str] = PRICE_COLUMNS) -> DataFrame:
    return bars.withColumns({c: nan_to_null(c) for c in columns})


def mapped_codes(symbol_map: DataFrame) -> DataFrame:
    """Distinct configured (source, vendor_symbol) pairs."""
    return symbol_map.where(F.col("vendor_symbol").isNotNull()).select("source", "vendor_symbol").distinct()


def classify_bars(
    vendor_bars: DataFrame,
    fetch_log: DataFrame,
    symbol_map: DataFrame,
    feed_sources: DataFrame,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
) -> DataFrame:
    """Every landed row with ``reason``: the first failing test, or NULL.

    The joins only look keys up (fetch ids and sources are unique, codes are
    de-duplicated first), so the row count of ``vendor_bars`` is preserved.
    """
    fetches = fetch_log.select("fetch_id", F.col("status").alias("_status"))
    codes = mapped_codes(symbol_map).withColumn("_mapped", F.lit(True))
    sources = F.broadcast(feed_sources.select("source", F.col("enabled").alias("_enabled")))
    bars = with_trade_date(vendor_bars)
    joined = (
        bars.join(fetches, "fetch_id", "left")
        .join(codes, ["source", "vendor_symbol"], "left")
        .join(sources, "source", "left")
    )
    reason = (
        F.when(F.coalesce(F.col("_status") != "ok", F.lit(True)), "failed_fetch")
        .when(F.col("bar_ts").isNull(), "bad_time")
        .when(F.col("_mapped").isNull(), "unmapped")
        .when(~F.coalesce(F.col("_enabled"), F.lit(False)), "disabled_source")
        .when(
            (F.col("trade_date") < F.lit(start)) | (F.col("trade_date") >= F.lit(end)),
            "out_of_range",
        )
    )
    return joined.withColumn("reason", reason).drop("_status", "_mapped", "_enabled")


def ok_mapped_bars(
    vendor_bars: DataFrame, fetch_log: DataFrame, symbol_map: DataFrame
) -> DataFrame:
    """Bars of ok fetches whose code maps to a symbol, with ``symbol``,
    ``started_at`` and ``trade_date``; values exactly as delivered."""
    fetches = fetch_log.where(F.col("status") == "ok").select("fetch_id", "started_at")
    codes = symbol_map.where(F.col("vendor_symbol").isNotNull()).select(
        "source", "vendor_symbol", "symbol"
    ).distinct()
    return with_trade_date(vendor_bars).join(fetches, "fetch_id").join(codes, ["source", "vendor_symbol"])


def bar_candidates(
    vendor_bars: DataFrame,
    fetch_log: DataFrame,
    symbol_map: DataFrame,
    feed_sources: DataFrame,
    start: dt.date = DEFAULT_START,
    end: dt.date = DEFAULT_END,
) -> DataFrame:
    """Rows that pass every normalization test, NaN read as NULL.

    Columns: fetch_id, started_at, source, vendor_symbol, symbol, trade_date,
    open, high, low, close, volume, dividends, stock_splits.
    """
    enabled = F.broadcast(feed_sources.where(F.col("enabled")).select("source"))
    # Spark parses the bar's time anew wherever the date is named, so both ends are tested at once.
    place = F.try_divide(F.datediff("trade_date", F.lit(start)), F.lit(max((end - start).days, 0)))
    bars = ok_mapped_bars(vendor_bars, fetch_log, symbol_map).join(enabled, "source").where(F.floor(place) == 0)
    return with_nulls_for_nan(bars).select(
        "fetch_id",
        "started_at",
        "source",
        "vendor_symbol",
        "symbol",
        "trade_date",
        *PRICE_COLUMNS,
        "dividends",
        "stock_splits",
    )
