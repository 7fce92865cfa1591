"""Corporate actions: the split log, as-of multipliers and split checks.

Raw records come from two registrars and may repeat.  Splits and reverse
splits with a positive ratio feed the share multiplier; rights issues are
dilutive but never feed it.  The split log holds, per symbol and ex-date,
the day's joint ratio and the running cumulative multiplier; everything
downstream reads it through backward as-of lookups (``operators.asof``).

Scale: the split log is keyed by symbol and tiny next to prices, but it is
never broadcast blindly; as-of lookups stack it with the bars of the same
symbol inside one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketprep.functions.columns import is_weekend, offset_label, safe_ratio
from marketprep.operators.asof import asof_lookups
from marketprep.operators.features import carry_forward, liquidity_score
from marketprep.plans.feeds import LANDED_BARS_CTE
from marketprep.plans.master import PRICE_MASTER_CTE, master_from_tables
from marketprep.session import run_dir
from marketprep.sinks.writers import write_split_log
from marketprep.sources.tables import MarketTables
from marketprep.sources.vendor_bars import bar_candidates

MULTIPLIER_TYPES = ["split", "reverse_split"]


def feeds_multiplier() -> F.Column:
    return F.col("action_type").isin(*MULTIPLIER_TYPES) & F.col("ratio").isNotNull() & (F.col("ratio") > 0)


def build_split_log(actions: DataFrame, source: str = "corporate_actions") -> DataFrame:
    """Per symbol and ex-date: the day's split ratio and the cumulative multiplier."""
    events = actions.where(feeds_multiplier()).select("symbol", "ex_date", "action_type", "ratio").distinct()
    per_day = events.groupBy("symbol", "ex_date").agg(F.product("ratio").alias("split_ratio"))
    upto = Window.partitionBy("symbol").orderBy("ex_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "symbol",
        "ex_date",
        "split_ratio",
        F.product("split_ratio").over(upto).alias("cumulative_multiplier"),
        F.lit(True).alias("verified"),
        F.lit(source).alias("source"),
    )


def split_log_from_tables(t: MarketTables) -> DataFrame:
    return build_split_log(t.corporate_actions)


def split_log_build(spark: SparkSession, base: str) -> DataFrame:
    """Builds the split log, writes it as CSV with a header and reads it back."""
    log = split_log_from_tables(MarketTables(spark, base))
    return write_split_log(log, f"{run_dir(spark, 'split_log')}/split_log")


def recovered_ratios(split_log: DataFrame) -> DataFrame:
    """Split ratio recovered from consecutive multipliers (1 before the first)."""
    w = Window.partitionBy("symbol").orderBy("ex_date")
    prev = F.lag("cumulative_multiplier", 1, 1.0).over(w)
    return split_log.withColumn(
        "recovered_ratio",
        F.when(prev > 0, F.col("cumulative_multiplier") / prev).otherwise(F.col("cumulative_multiplier")),
    )


def split_ratio_recovery(spark: SparkSession, base: str) -> DataFrame:
    """The split log with each day's ratio recovered from consecutive multipliers.

    Recovering the ratio undoes the running product, so ``recovered_ratio``
    equals ``split_ratio`` on every row of a consistent log.
    """
    log = split_log_from_tables(MarketTables(spark, base))
    return recovered_ratios(log).select(
        "symbol", "ex_date", "split_ratio", "cumulative_multiplier", "recovered_ratio"
    )


def catalogue(actions: DataFrame) -> DataFrame:
    """Distinct actions of all kinds, merging repeated and double-sourced records."""
    return actions.groupBy("symbol", "ex_date", "action_type", "ratio").agg(
        F.sort_array(F.collect_set("source")).alias("sources"),
        F.count(F.lit(1)).alias("records"),
        F.min("recorded_at").alias("first_recorded_at"),
    ).select(
        "symbol",
        "ex_date",
        "action_type",
        "ratio",
        "sources",
        "records",
        "first_recorded_at",
        (F.col("action_type") == "rights_issue").alias("dilutive"),
        feeds_multiplier().alias("feeds_multiplier"),
    )


def corporate_action_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue of distinct corporate actions with their sources."""
    return catalogue(MarketTables(spark, base).corporate_actions)


def ratio_conflicts(actions: DataFrame) -> DataFrame:
    """(symbol, ex_date, action_type) groups whose records disagree on the ratio."""
    grouped = actions.groupBy("symbol", "ex_date", "action_type").agg(
        F.sort_array(F.collect_set("ratio")).alias("ratios"),
        (F.count_if(F.col("ratio").isNull()) > 0).alias("has_null"),
        F.sort_array(F.collect_set("source")).alias("sources"),
    )
    distinct_values = F.size("ratios") + F.when(F.col("has_null"), 1).otherwise(0)
    return grouped.where(distinct_values > 1)


def corporate_action_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Corporate-action groups whose records disagree on the ratio."""
    return ratio_conflicts(MarketTables(spark, base).corporate_actions)


def with_multiplier(prices: DataFrame, split_log: DataFrame) -> DataFrame:
    """Adds ``multiplier``: the cumulative multiplier in force on each row's date (1.0 if none).

    A symbol has a handful of splits, so the log becomes one sorted array of
    (ex_date, multiplier) steps per symbol, and each price row picks the last
    step on or before its date.
    """
    steps = split_log.groupBy("symbol").agg(
        F.sort_array(F.collect_list(F.struct("ex_date", "cumulative_multiplier"))).alias("_steps")
    )
    in_force = F.filter("_steps", lambda step: step["ex_date"] <= F.col("trade_date"))
    last_step = F.try_element_at(in_force, F.lit(-1))
    return (
        prices.join(steps, "symbol", "left")
        .withColumn("multiplier", F.coalesce(last_step["cumulative_multiplier"], F.lit(1.0)))
        .drop("_steps")
    )


def share_multipliers(master: DataFrame, split_log: DataFrame) -> DataFrame:
    return with_multiplier(master.select("symbol", "trade_date"), split_log)


def share_multiplier_asof(spark: SparkSession, base: str) -> DataFrame:
    """Every master row with the cumulative share multiplier in force on its date."""
    t = MarketTables(spark, base)
    return share_multipliers(master_from_tables(t), split_log_from_tables(t))


def with_split_factor(prices: DataFrame, split_log: DataFrame) -> DataFrame:
    """Adds ``factor``, which restates a price relative to its symbol's last bar.

    factor = m(trade_date) / m(last trade_date of the symbol), so splits after
    a symbol's last bar change nothing.
    """
    whole = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    factor = F.col("multiplier") / F.last("multiplier").over(whole)
    return with_multiplier(prices, split_log).withColumn("factor", factor).drop("multiplier")


def adjust_for_splits(master: DataFrame, split_log: DataFrame) -> DataFrame:
    """Back-adjusts close, low and high relative to each symbol's last bar.  Open is never adjusted."""
    rows = with_split_factor(master.select("symbol", "trade_date", "close", "low", "high"), split_log)
    return rows.select(
        "symbol",
        "trade_date",
        "close",
        "factor",
        (F.col("close") * F.col("factor")).alias("close_adj"),
        (F.col("low") * F.col("factor")).alias("low_adj"),
        (F.col("high") * F.col("factor")).alias("high_adj"),
    )


def adjusted_from_tables(t: MarketTables) -> DataFrame:
    return adjust_for_splits(master_from_tables(t), split_log_from_tables(t))


def split_adjusted_prices(spark: SparkSession, base: str) -> DataFrame:
    """Master prices back-adjusted for splits relative to each symbol's last bar."""
    return adjusted_from_tables(MarketTables(spark, base))


def adjust_volume(master: DataFrame, split_log: DataFrame) -> DataFrame:
    """Volume in the shares of each symbol's last bar, and the liquidity score on it.

    Turnover is money, which a split leaves as it is.
    """
    rows = with_split_factor(master.select("symbol", "trade_date", "volume", "turnover"), split_log)
    scored = rows.withColumn("volume_adj", F.col("volume") / F.col("factor")).withColumn(
        "_score", liquidity_score("volume_adj")
    )
    return scored.select(
        "symbol", "trade_date", "volume", "factor", "volume_adj", "turnover", carry_forward("_score").alias("liquidity_adj")
    )


def split_adjusted_volume(spark: SparkSession, base: str) -> DataFrame:
    """Volume and liquidity that stay comparable across a split."""
    t = MarketTables(spark, base)
    return adjust_volume(master_from_tables(t), split_log_from_tables(t))


def adjusted_returns(adjusted: DataFrame) -> DataFrame:
    """Daily returns on split-adjusted closes."""
    prev = F.lag("close_adj").over(Window.partitionBy("symbol").orderBy("trade_date"))
    return adjusted.select("symbol", "trade_date", "close_adj", prev.alias("prev_close_adj")).withColumn(
        "ret", safe_ratio(F.col("close_adj"), F.col("prev_close_adj")) - 1
    )


def adjusted_daily_returns(spark: SparkSession, base: str) -> DataFrame:
    """Close-to-close returns on split-adjusted closes."""
    return adjusted_returns(adjusted_from_tables(MarketTables(spark, base)))


def validate_splits(master: DataFrame, split_log: DataFrame, tol: float = 0.02) -> DataFrame:
    """Checks each logged split against the close ratio across its ex-date."""
    bars = master.select("symbol", "trade_date", "close")
    events = split_log.select("symbol", "ex_date", "split_ratio")
    # One stacked table serves both sides: the last bar strictly before the
    # ex-date and the first bar on or after it.
    both = asof_lookups(
        events, bars, ["symbol"], "ex_date", "trade_date", ["trade_date", "close"],
        [("_b", "backward", False), ("_a", "forward", True)],
    )
    expected = F.lit(1.0) / F.col("split_ratio")
    observed = safe_ratio(F.col("after_close"), F.col("before_close"))
    return (
        both.select(
            "symbol",
            "ex_date",
            "split_ratio",
            F.col("_b.trade_date").alias("before_date"),
            F.col("_b.close").alias("before_close"),
            F.col("_a.trade_date").alias("after_date"),
            F.col("_a.close").alias("after_close"),
        )
        .withColumn("expected", expected)
        .withColumn("observed", observed)
        .withColumn(
            "passed",
            F.coalesce(F.abs(F.col("observed") - F.col("expected")) / F.col("expected") <= tol, F.lit(False)),
        )
    )


def split_validation(spark: SparkSession, base: str) -> DataFrame:
    """Each logged split verified against the prices around its ex-date."""
    t = MarketTables(spark, base)
    return validate_splits(master_from_tables(t), split_log_from_tables(t))


def event_windows(master: DataFrame, split_log: DataFrame, k: int = 2) -> DataFrame:
    """Bars around each split: anchor on the nearest bar (earlier on ties), k each side."""
    numbered = master.select(
        "symbol",
        "trade_date",
        "close",
        F.row_number().over(Window.partitionBy("symbol").orderBy("trade_date")).alias("pos"),
    )
    events = split_log.select("symbol", "ex_date")
    near = asof_lookups(
        events, numbered, ["symbol"], "ex_date", "trade_date", ["trade_date", "pos"],
        [("_b", "backward", True), ("_a", "forward", True)],
    )
    d_before = F.datediff("ex_date", "_b.trade_date")
    d_after = F.datediff("_a.trade_date", "ex_date")
    take_before = F.col("_a").isNull() | (F.col("_b").isNotNull() & (d_before <= d_after))
    anchored = near.where(F.col("_b").isNotNull() | F.col("_a").isNotNull()).select(
        "symbol",
        "ex_date",
        F.when(take_before, F.col("_b.trade_date")).otherwise(F.col("_a.trade_date")).alias("anchor_date"),
        F.when(take_before, F.col("_b.pos")).otherwise(F.col("_a.pos")).alias("anchor_pos"),
    )
    offsets = anchored.withColumn("offset", F.explode(F.sequence(F.lit(-k), F.lit(k))))
    wanted = offsets.withColumn("pos", F.col("anchor_pos") + F.col("offset"))
    return wanted.join(numbered, ["symbol", "pos"]).select(
        "symbol",
        "ex_date",
        F.col("offset").cast("int").alias("offset"),
        offset_label("offset").alias("label"),
        "trade_date",
        "close",
        F.datediff("anchor_date", "ex_date").cast("int").alias("anchor_days"),
        F.lit(True).alias("review"),
    )


def split_event_window(spark: SparkSession, base: str) -> DataFrame:
    """Bars around each logged split for manual review."""
    t = MarketTables(spark, base)
    return event_windows(master_from_tables(t), split_log_from_tables(t))


def trading_day_check(actions: DataFrame, holidays: DataFrame) -> DataFrame:
    """Each distinct action's ex-date checked against weekends and listed holidays."""
    days = F.broadcast(holidays.select(F.col("holiday_date").alias("ex_date")).distinct()).withColumn(
        "_holiday", F.lit(True)
    )
    reason = F.when(is_weekend("ex_date"), "weekend").when(F.col("_holiday"), "holiday")
    return (
        actions.select("symbol", "ex_date", "action_type")
        .distinct()
        .join(days, "ex_date", "left")
        .select("symbol", "ex_date", "action_type", reason.alias("reason"))
        .select("symbol", "ex_date", "action_type", F.col("reason").isNull().alias("valid"), "reason")
    )


def ex_date_verification(spark: SparkSession, base: str) -> DataFrame:
    """Whether each corporate-action ex-date falls on a trading day."""
    t = MarketTables(spark, base)
    return trading_day_check(t.corporate_actions, t.market_holidays)


def reconcile_vendor_splits(candidates: DataFrame, split_log: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Split days reported by vendors against the split log."""
    vendor = (
        candidates.where(F.col("stock_splits") > 0)
        .groupBy("symbol", F.col("trade_date").alias("day"))
        .agg(F.max("stock_splits").alias("vendor_ratio"))
    )
    log = split_log.select("symbol", F.col("ex_date").alias("day"), F.col("split_ratio").alias("log_ratio"))
    both = vendor.join(log, ["symbol", "day"], "full_outer")
    status = (
        F.when(F.col("vendor_ratio").isNull(), "log_only")
        .when(F.col("log_ratio").isNull(), "vendor_only")
        .when(F.abs(F.col("vendor_ratio") - F.col("log_ratio")) <= F.lit(rel_tol) * F.col("log_ratio"), "match")
        .otherwise("ratio_differs")
    )
    return both.select("symbol", "day", "vendor_ratio", "log_ratio", status.alias("status"))


def vendor_split_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Vendor-reported split days reconciled with the split log."""
    t = MarketTables(spark, base)
    candidates = bar_candidates(t.vendor_bars, t.fetch_log, t.symbol_map, t.feed_sources)
    return reconcile_vendor_splits(candidates, split_log_from_tables(t))


# Reference SQL (DuckDB dialect) over views named after the landed tables.

SPLIT_LOG_CTE = """
split_event AS (
  SELECT DISTINCT symbol, ex_date, action_type, ratio FROM corporate_actions
  WHERE action_type IN ('split', 'reverse_split') AND ratio IS NOT NULL AND ratio > 0),
split_day AS (SELECT symbol, ex_date, product(ratio) AS split_ratio FROM split_event GROUP BY symbol, ex_date),
split_log AS (
  SELECT symbol, ex_date, split_ratio,
    product(split_ratio) OVER (PARTITION BY symbol ORDER BY ex_date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_multiplier,
    true AS verified, 'corporate_actions' AS source
  FROM split_day)
"""

SPLIT_LOG_SQL = "WITH " + SPLIT_LOG_CTE + "SELECT * FROM split_log"

SPLIT_RATIO_RECOVERY_SQL = "WITH " + SPLIT_LOG_CTE + """
SELECT symbol, ex_date, split_ratio, cumulative_multiplier,
  CASE WHEN prev > 0 THEN cumulative_multiplier / prev ELSE cumulative_multiplier END AS recovered_ratio
FROM (SELECT *, coalesce(lag(cumulative_multiplier) OVER (PARTITION BY symbol ORDER BY ex_date), 1.0) AS prev
      FROM split_log)
"""

CORPORATE_ACTION_CATALOGUE_SQL = """
SELECT symbol, ex_date, action_type, ratio, list_sort(list(DISTINCT source)) AS sources, count(*) AS records,
  min(recorded_at) AS first_recorded_at, action_type = 'rights_issue' AS dilutive,
  action_type IN ('split', 'reverse_split') AND ratio IS NOT NULL AND ratio > 0 AS feeds_multiplier
FROM corporate_actions GROUP BY symbol, ex_date, action_type, ratio
"""

CORPORATE_ACTION_CONFLICTS_SQL = """
SELECT symbol, ex_date, action_type,
  coalesce(list_sort(list(DISTINCT ratio) FILTER (WHERE ratio IS NOT NULL)), []) AS ratios,
  count(*) FILTER (WHERE ratio IS NULL) > 0 AS has_null,
  list_sort(list(DISTINCT source)) AS sources
FROM corporate_actions GROUP BY symbol, ex_date, action_type
HAVING count(DISTINCT ratio) + CASE WHEN count(*) FILTER (WHERE ratio IS NULL) > 0 THEN 1 ELSE 0 END > 1
"""

_MS = "WITH " + PRICE_MASTER_CTE + "," + SPLIT_LOG_CTE

MULTIPLIER_CTE = """,
with_m AS (
  SELECT m.*, coalesce((SELECT s.cumulative_multiplier FROM split_log s
                        WHERE s.symbol = m.symbol AND s.ex_date <= m.trade_date
                        ORDER BY s.ex_date DESC LIMIT 1), 1.0) AS multiplier
  FROM master m)
"""

SHARE_MULTIPLIER_ASOF_SQL = _MS + MULTIPLIER_CTE + "SELECT symbol, trade_date, multiplier FROM with_m"

ADJUSTED_CTE = (
    MULTIPLIER_CTE
    + """,
adjusted AS (
  SELECT symbol, trade_date, close,
    multiplier / last_value(multiplier) OVER (PARTITION BY symbol ORDER BY trade_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS factor, low, high
  FROM with_m)
"""
)

SPLIT_ADJUSTED_PRICES_SQL = _MS + ADJUSTED_CTE + """
SELECT symbol, trade_date, close, factor, close * factor AS close_adj, low * factor AS low_adj,
  high * factor AS high_adj FROM adjusted
"""

ADJUSTED_DAILY_RETURNS_SQL = _MS + ADJUSTED_CTE + """
SELECT symbol, trade_date, close_adj, prev_close_adj,
  CASE WHEN prev_close_adj IS NULL OR close_adj IS NULL OR prev_close_adj = 0 THEN NULL
       ELSE close_adj / prev_close_adj - 1 END AS ret
FROM (SELECT symbol, trade_date, close * factor AS close_adj,
        lag(close * factor) OVER (PARTITION BY symbol ORDER BY trade_date) AS prev_close_adj FROM adjusted)
"""

SPLIT_VALIDATION_SQL = _MS + """,
sides AS (
  SELECT s.symbol, s.ex_date, s.split_ratio,
    (SELECT max(trade_date) FROM master m WHERE m.symbol = s.symbol AND m.trade_date < s.ex_date) AS before_date,
    (SELECT min(trade_date) FROM master m WHERE m.symbol = s.symbol AND m.trade_date >= s.ex_date) AS after_date
  FROM split_log s),
closes AS (
  SELECT x.*, b.close AS before_close, a.close AS after_close
  FROM sides x
  LEFT JOIN master b ON b.symbol = x.symbol AND b.trade_date = x.before_date
  LEFT JOIN master a ON a.symbol = x.symbol AND a.trade_date = x.after_date)
SELECT symbol, ex_date, split_ratio, before_date, before_close, after_date, after_close,
  1.0 / split_ratio AS expected,
  CASE WHEN before_close IS NULL OR after_close IS NULL OR before_close = 0 THEN NULL
       ELSE after_close / before_close END AS observed,
  coalesce(abs(CASE WHEN before_close = 0 THEN NULL ELSE after_close / before_close END - 1.0 / split_ratio)
           / (1.0 / split_ratio) <= 0.02, false) AS passed
FROM closes
"""

SPLIT_EVENT_WINDOW_SQL = _MS + """,
numbered AS (
  SELECT symbol, trade_date, close, row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS pos FROM master),
anchor AS (
  SELECT * FROM (
    SELECT s.symbol, s.ex_date, n.trade_date AS anchor_date, n.pos AS anchor_pos,
      row_number() OVER (PARTITION BY s.symbol, s.ex_date
                         ORDER BY abs(date_diff('day', s.ex_date, n.trade_date)), n.trade_date) AS k
    FROM split_log s JOIN numbered n ON n.symbol = s.symbol) WHERE k = 1)
SELECT a.symbol, a.ex_date, CAST(o.offset AS INTEGER) AS offset,
  CASE WHEN o.offset = 0 THEN 'T' WHEN o.offset > 0 THEN 'T+' || o.offset ELSE 'T' || o.offset END AS label,
  n.trade_date, n.close, CAST(date_diff('day', a.ex_date, a.anchor_date) AS INTEGER) AS anchor_days,
  true AS review
FROM anchor a CROSS JOIN (SELECT unnest(range(-2, 3)) AS offset) o
JOIN numbered n ON n.symbol = a.symbol AND n.pos = a.anchor_pos + o.offset
"""

EX_DATE_VERIFICATION_SQL = """
SELECT symbol, ex_date, action_type, reason IS NULL AS valid, reason FROM (
  SELECT DISTINCT symbol, ex_date, action_type,
    CASE WHEN isodow(ex_date) >= 6 THEN 'weekend'
         WHEN ex_date IN (SELECT holiday_date FROM market_holidays) THEN 'holiday' END AS reason
  FROM corporate_actions)
"""

VENDOR_SPLIT_RECONCILIATION_SQL = "WITH " + LANDED_BARS_CTE + "," + SPLIT_LOG_CTE + """,
vendor AS (
  SELECT symbol, trade_date AS day, max(stock_splits) AS vendor_ratio
  FROM candidate WHERE stock_splits > 0 GROUP BY symbol, trade_date),
log AS (SELECT symbol, ex_date AS day, split_ratio AS log_ratio FROM split_log)
SELECT coalesce(v.symbol, l.symbol) AS symbol, coalesce(v.day, l.day) AS day, v.vendor_ratio, l.log_ratio,
  CASE WHEN v.vendor_ratio IS NULL THEN 'log_only' WHEN l.log_ratio IS NULL THEN 'vendor_only'
       WHEN abs(v.vendor_ratio - l.log_ratio) <= 1e-9 * l.log_ratio THEN 'match' ELSE 'ratio_differs' END AS status
FROM vendor v FULL OUTER JOIN log l ON l.symbol = v.symbol AND l.day = v.day
"""
