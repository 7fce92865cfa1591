"""Declared schemas of the landed input tables and of the tables the jobs write.

Inputs are always read with these schemas, never inferred, so a vendor that
changes a column type is caught at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

VENDOR_BARS = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("vendor_symbol", T.StringType()),
        T.StructField("bar_time", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("dividends", T.DoubleType()),
        T.StructField("stock_splits", T.DoubleType()),
    ]
)

FETCH_LOG = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("vendor_symbol", T.StringType()),
        T.StructField("range_start", T.DateType()),
        T.StructField("range_end", T.DateType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("attempts", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("error_message", T.StringType()),
    ]
)

FEED_SOURCES = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("enabled", T.BooleanType()),
        T.StructField("priority", T.IntegerType()),
        T.StructField("source_order", T.IntegerType()),
        T.StructField("pause_seconds", T.DoubleType()),
        T.StructField("disabled_reason", T.StringType()),
    ]
)

SYMBOL_MAP = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("vendor_symbol", T.StringType()),
        T.StructField("symbol", T.StringType()),
    ]
)

ISSUERS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("issuer_name", T.StringType()),
        T.StructField("board", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("expected_rows", T.LongType()),
    ]
)

CORPORATE_ACTIONS = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("ex_date", T.DateType()),
        T.StructField("action_type", T.StringType()),
        T.StructField("ratio", T.DoubleType()),
        T.StructField("impact", T.StringType()),
        T.StructField("adjustment_method", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

MARKET_HOLIDAYS = T.StructType(
    [
        T.StructField("holiday_date", T.DateType()),
        T.StructField("description", T.StringType()),
    ]
)

RATE_LANDMARKS = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("effective_date", T.DateType()),
        T.StructField("rate_pct", T.DoubleType()),
        T.StructField("published_at", T.TimestampType()),
    ]
)

RATE_CHECKPOINTS = T.StructType(
    [
        T.StructField("series", T.StringType()),
        T.StructField("month", T.DateType()),
        T.StructField("label", T.StringType()),
        T.StructField("expected_pct", T.DoubleType()),
        T.StructField("tolerance", T.DoubleType()),
    ]
)

VENDOR_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("vendor_symbol", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)

INPUT_TABLES: dict[str, T.StructType] = {
    "vendor_bars": VENDOR_BARS,
    "fetch_log": FETCH_LOG,
    "feed_sources": FEED_SOURCES,
    "symbol_map": SYMBOL_MAP,
    "issuers": ISSUERS,
    "corporate_actions": CORPORATE_ACTIONS,
    "market_holidays": MARKET_HOLIDAYS,
    "rate_landmarks": RATE_LANDMARKS,
    "rate_checkpoints": RATE_CHECKPOINTS,
    "vendor_responses": VENDOR_RESPONSES,
}

# The daily price master, one row per symbol and trade date.
PRICE_MASTER = T.StructType(
    [
        T.StructField("trade_date", T.DateType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("close_adj", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("turnover", T.DoubleType()),
        T.StructField("liquidity_score", T.DoubleType()),
        T.StructField("outlier_flag", T.BooleanType()),
        T.StructField("source", T.StringType()),
        T.StructField("mc_eligible", T.BooleanType()),
    ]
)

SPLIT_LOG = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("ex_date", T.DateType()),
        T.StructField("split_ratio", T.DoubleType()),
        T.StructField("cumulative_multiplier", T.DoubleType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("source", T.StringType()),
    ]
)

# The landed-bar contract checked by type family: column -> family.
FEED_CONTRACT: list[tuple[str, str]] = [
    ("fetch_id", "integer"),
    ("source", "text"),
    ("vendor_symbol", "text"),
    ("bar_time", "text"),
    ("open", "numeric"),
    ("high", "numeric"),
    ("low", "numeric"),
    ("close", "numeric"),
    ("volume", "numeric"),
    ("dividends", "numeric"),
    ("stock_splits", "numeric"),
]

# The price master's columns checked by type family in the audit.
MASTER_CONTRACT: list[tuple[str, str]] = [
    ("symbol", "text"),
    ("open", "numeric"),
    ("high", "numeric"),
    ("low", "numeric"),
    ("close", "numeric"),
    ("close_adj", "numeric"),
    ("volume", "integer"),
    ("turnover", "numeric"),
    ("liquidity_score", "numeric"),
    ("source", "text"),
]
