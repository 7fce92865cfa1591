"""The dividend ledger and its summaries.

Payments extracted from JSON and HTML responses are mapped to local symbols
through the vendor's code, attached to their issuer and de-duplicated: one
ledger row per (symbol, ex_date, amount), credited to the alphabetically
smallest source that reported it.  Amounts are per share as published, not
split-adjusted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketprep.functions.columns import safe_ratio
from marketprep.operators.asof import asof_lookup
from marketprep.plans.actions import adjusted_from_tables, split_log_from_tables, with_multiplier
from marketprep.plans.master import PRICE_MASTER_CTE, master_from_tables
from marketprep.session import run_dir
from marketprep.sinks.versions import shared_table
from marketprep.sinks.writers import write_dividends
from marketprep.sources.dividend_payloads import CURRENCY, all_payments, html_dividends, html_rejects, json_dividends
from marketprep.sources.tables import MarketTables, dealt


def build_ledger(payments: DataFrame, symbol_map: DataFrame, issuers: DataFrame) -> DataFrame:
    """One row per distinct (symbol, ex_date, amount) of mapped, listed payments."""
    codes = symbol_map.where(F.col("vendor_symbol").isNotNull()).select("source", "vendor_symbol", "symbol").distinct()
    named = issuers.select("symbol", F.col("issuer_name").alias("issuer"))
    mapped = payments.join(codes, ["source", "vendor_symbol"]).join(named, "symbol")
    return mapped.groupBy("symbol", "ex_date", "amount").agg(
        F.min("issuer").alias("issuer"), F.min("source").alias("source")
    ).select("issuer", "symbol", "ex_date", "amount", F.lit(CURRENCY).alias("currency"), "source")


def ledger_from_tables(t: MarketTables) -> DataFrame:
    return build_ledger(all_payments(t.vendor_responses), t.symbol_map, t.issuers)


def dividend_ledger_build(spark: SparkSession, base: str) -> DataFrame:
    """Builds and publishes the ledger, writes it as UTF-8 CSV under display headers too, returns the ledger.

    Unparsable table rows are written beside it as ``html_rejects``.
    """
    t = MarketTables(spark, base)
    ledger = shared_table(spark, "dividend_ledger").publish(ledger_from_tables(t))
    folder = run_dir(spark, "dividend_ledger")
    write_dividends(ledger, f"{folder}/ledger")
    html_rejects(t.vendor_responses).write.mode("errorifexists").parquet(f"{folder}/html_rejects")
    return ledger


def dividends_from_json(spark: SparkSession, base: str) -> DataFrame:
    """Dividend payments of the JSON chart payloads."""
    return json_dividends(MarketTables(spark, base).vendor_responses)


def dividends_from_html(spark: SparkSession, base: str) -> DataFrame:
    """Dividend payments of the HTML dividend tables, 2002 to 2007."""
    return html_dividends(MarketTables(spark, base).vendor_responses)


def dividend_html_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Dividend table rows that cannot be parsed."""
    return html_rejects(MarketTables(spark, base).vendor_responses)


def ledger_summary(ledger: DataFrame) -> DataFrame:
    """Per (symbol, issuer): payments and total, mean, min, max to 2 places (half to even).

    Amounts are summed as decimals so the rounding does not depend on the
    order in which partial sums are merged.
    """
    amount = F.col("amount").cast("decimal(24,6)")
    return ledger.groupBy("symbol", "issuer").agg(
        F.count(F.lit(1)).alias("payments"),
        F.bround(F.sum(amount), 2).cast("double").alias("total"),
        F.bround(F.sum(amount) / F.count("amount"), 2).cast("double").alias("mean"),
        F.bround(F.min(amount), 2).cast("double").alias("min"),
        F.bround(F.max(amount), 2).cast("double").alias("max"),
    )


def dividend_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per-issuer summary of the dividend ledger."""
    return ledger_summary(ledger_from_tables(MarketTables(spark, base)))


def yields(ledger: DataFrame, master: DataFrame) -> DataFrame:
    """Each payment against the last master close on or before its ex-date."""
    bars = master.select("symbol", "trade_date", "close")
    matched = asof_lookup(
        ledger.select("symbol", "ex_date", "amount"), bars, ["symbol"], "ex_date", "trade_date",
        ["trade_date", "close"], "backward", True, "_p",
    )
    close = F.col("_p.close")
    return matched.select(
        "symbol",
        "ex_date",
        "amount",
        F.col("_p.trade_date").alias("price_date"),
        close.alias("close"),
        (F.lit(100.0) * F.try_divide(F.col("amount"), F.when(close != 0, close))).alias("yield_pct"),
    )


def total_returns(
    adjusted: DataFrame, ledger: DataFrame, split_log: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Daily returns on split-adjusted closes and the payments since the last bar.

    A payment counts on the first bar on or after its ex-date, in the shares
    of the symbol's last bar; payments up to the first bar or after the last
    one count nowhere.
    """
    bars = adjusted.select("symbol", "trade_date", F.col("trade_date").alias("_bar"), "close_adj")
    payments = ledger.select("symbol", F.col("ex_date").alias("trade_date"), "amount")
    both = dealt(bars.unionByName(payments, allowMissingColumns=True), tasks, "symbol")
    stacked = with_multiplier(both, split_log)
    # Backwards in time, so that the minimum runs along instead of being taken anew for each row.
    onward = Window.partitionBy("symbol").orderBy(F.desc("trade_date")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last_multiplier = F.max_by("multiplier", "_bar").over(Window.partitionBy("symbol"))
    placed = stacked.select(
        "symbol",
        F.min("_bar").over(onward).alias("trade_date"),
        "close_adj",
        (F.col("amount") * F.col("multiplier") / last_multiplier).alias("_paid"),
    )
    days = placed.where(F.col("trade_date").isNotNull()).groupBy("symbol", "trade_date").agg(
        F.max("close_adj").alias("close_adj"), F.sum("_paid").alias("_paid")
    )
    in_order = Window.partitionBy("symbol").orderBy("trade_date")
    paid = F.when(F.row_number().over(in_order) > 1, F.col("_paid"))
    return days.select(
        "symbol",
        "trade_date",
        "close_adj",
        F.lag("close_adj").over(in_order).alias("prev_close_adj"),
        F.coalesce(paid, F.lit(0.0)).alias("dividend_adj"),
    ).withColumn("total_return", safe_ratio(F.col("close_adj") + F.col("dividend_adj"), F.col("prev_close_adj")) - 1)


def dividend_adjusted_returns(spark: SparkSession, base: str) -> DataFrame:
    """What a holder earned each day: the price change and the dividends paid."""
    t = MarketTables(spark, base)
    return total_returns(adjusted_from_tables(t), ledger_from_tables(t), split_log_from_tables(t), t.bar_tasks)


def dividend_yield_asof(spark: SparkSession, base: str) -> DataFrame:
    """Dividend yield of each ledger payment on the last close at or before its ex-date."""
    t = MarketTables(spark, base)
    return yields(ledger_from_tables(t), master_from_tables(t))


# Reference SQL (DuckDB dialect) over views named after the landed tables.

PAYMENTS_CTE = r"""
json_body AS (
  SELECT response_id, source, vendor_symbol,
    json_extract(body, '$.chart.result[0].events.dividends') AS d
  FROM vendor_responses
  WHERE content_type = 'application/json' AND body IS NOT NULL AND json_valid(body)),
json_entry AS (
  SELECT response_id, source, vendor_symbol, d, unnest(json_keys(d)) AS k
  FROM json_body WHERE d IS NOT NULL AND json_type(d) = 'OBJECT'),
json_payment AS (
  SELECT response_id, source, vendor_symbol,
    DATE '1970-01-01' + CAST(floor((try_cast(k AS BIGINT) + 25200) / 86400) AS INTEGER) AS ex_date,
    coalesce(CAST(json_extract(d, '$."' || k || '".amount') AS DOUBLE), 0.0) AS amount,
    'IDR' AS currency
  FROM json_entry),
page AS (
  SELECT response_id, source, vendor_symbol,
    CASE WHEN regexp_matches(body, '(?is)<table\b[^>]*\bid\s*=\s*["'']dividendHistory["''][^>]*>')
           THEN regexp_extract(body, '(?is)<table\b[^>]*\bid\s*=\s*["'']dividendHistory["''][^>]*>(.*?)(?:</table>|$)', 1)
         WHEN regexp_matches(body, '(?is)<table\b[^>]*\bclass\s*=\s*["'']dividendTbl["''][^>]*>')
           THEN regexp_extract(body, '(?is)<table\b[^>]*\bclass\s*=\s*["'']dividendTbl["''][^>]*>(.*?)(?:</table>|$)', 1)
    END AS t
  FROM vendor_responses WHERE content_type = 'text/html' AND body IS NOT NULL),
piece AS (
  SELECT response_id, source, vendor_symbol, regexp_split_to_array(t, '(?i)<tr\b[^>]*>') AS parts
  FROM page WHERE t IS NOT NULL),
table_row AS (
  SELECT response_id, source, vendor_symbol, unnest(parts) AS r, generate_subscripts(parts, 1) AS i FROM piece),
cells AS (
  SELECT response_id, source, vendor_symbol, CAST(i - 2 AS INTEGER) AS row_number,
    list_transform(regexp_split_to_array(r, '(?i)<td\b[^>]*>')[2:],
      lambda x: regexp_replace(x, '(?is)</?t[dhr]\b.*$', '')) AS c
  FROM table_row WHERE i >= 3),
texts AS (
  SELECT response_id, source, vendor_symbol, row_number,
    regexp_replace(regexp_replace(c[1], '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g') AS date_text,
    regexp_replace(regexp_replace(c[2], '<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g') AS amount_text
  FROM cells WHERE len(c) >= 3),
parsed AS (
  SELECT *,
    CASE WHEN regexp_matches(date_text, '^\d{1,2}/\d{1,2}/\d{4}$')
         THEN CAST(try_strptime(date_text, '%m/%d/%Y') AS DATE) END AS ex_date,
    try_cast(replace(amount_text, ',', '') AS DOUBLE) AS amount
  FROM texts),
html_payment AS (
  SELECT response_id, source, vendor_symbol, row_number, ex_date, amount, 'IDR' AS currency
  FROM parsed WHERE ex_date IS NOT NULL AND year(ex_date) BETWEEN 2002 AND 2007 AND amount IS NOT NULL),
payment AS (
  SELECT response_id, source, vendor_symbol, ex_date, amount FROM json_payment
  UNION ALL SELECT response_id, source, vendor_symbol, ex_date, amount FROM html_payment),
ledger AS (
  SELECT min(i.issuer_name) AS issuer, m.symbol, p.ex_date, p.amount, 'IDR' AS currency, min(p.source) AS source
  FROM payment p
  JOIN (SELECT DISTINCT source, vendor_symbol, symbol FROM symbol_map WHERE vendor_symbol IS NOT NULL) m
    ON m.source = p.source AND m.vendor_symbol = p.vendor_symbol
  JOIN issuers i ON i.symbol = m.symbol
  GROUP BY m.symbol, p.ex_date, p.amount)
"""

DIVIDENDS_FROM_JSON_SQL = "WITH " + PAYMENTS_CTE + "SELECT * FROM json_payment"

DIVIDENDS_FROM_HTML_SQL = "WITH " + PAYMENTS_CTE + "SELECT * FROM html_payment"

DIVIDEND_HTML_REJECTS_SQL = "WITH " + PAYMENTS_CTE + """
SELECT response_id, row_number, date_text, amount_text,
  CASE WHEN ex_date IS NULL THEN 'bad_date' ELSE 'bad_amount' END AS reason
FROM parsed
WHERE ex_date IS NULL OR (year(ex_date) BETWEEN 2002 AND 2007 AND amount IS NULL)
"""

DIVIDEND_LEDGER_SQL = "WITH " + PAYMENTS_CTE + "SELECT * FROM ledger"

DIVIDEND_SUMMARY_SQL = "WITH " + PAYMENTS_CTE + """
SELECT symbol, issuer, count(*) AS payments,
  CAST(round_even(sum(CAST(amount AS DECIMAL(24, 6))), 2) AS DOUBLE) AS total,
  CAST(round_even(sum(CAST(amount AS DECIMAL(24, 6))) / count(amount), 2) AS DOUBLE) AS mean,
  CAST(round_even(min(CAST(amount AS DECIMAL(24, 6))), 2) AS DOUBLE) AS min,
  CAST(round_even(max(CAST(amount AS DECIMAL(24, 6))), 2) AS DOUBLE) AS max
FROM ledger GROUP BY symbol, issuer
"""

DIVIDEND_YIELD_ASOF_SQL = "WITH " + PRICE_MASTER_CTE + "," + PAYMENTS_CTE + """,
priced AS (
  SELECT l.symbol, l.ex_date, l.amount,
    (SELECT max(trade_date) FROM master m WHERE m.symbol = l.symbol AND m.trade_date <= l.ex_date) AS price_date
  FROM ledger l)
SELECT p.symbol, p.ex_date, p.amount, p.price_date, m.close,
  CASE WHEN m.close IS NULL OR m.close = 0 THEN NULL ELSE 100.0 * p.amount / m.close END AS yield_pct
FROM priced p LEFT JOIN master m ON m.symbol = p.symbol AND m.trade_date = p.price_date
"""
