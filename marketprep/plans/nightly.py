"""The nightly refresh: every preparation job in order, each output written.

Order: current feed rows, rejected feed rows, price master, split log, rate curves (with the
risk-free layout and the series that break the invariants), dividend ledger
(with unparsable table rows) and the audit (findings and verdict).  Each
step reads the previous step's written table, not its plan, so a failure
late in the run never recomputes the early steps and lineage stays short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketprep.plans.actions import split_log_from_tables
from marketprep.plans.dividends import ledger_from_tables
from marketprep.plans.feeds import current_rows_from_tables, quarantined_bars
from marketprep.plans.master import build_master, merge_sources, write_master
from marketprep.plans.rates import curve_from_tables, invariants, write_risk_free
from marketprep.plans.scorecard import findings, verdict
from marketprep.session import run_dir
from marketprep.sinks.writers import write_dividends, write_split_log, write_table
from marketprep.sources.dividend_payloads import html_rejects
from marketprep.sources.tables import MarketTables
from marketprep.sources.vendor_bars import classify_bars


def refresh(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Runs every step over the tables under ``base``, writing under ``out``.

    Returns one row per written table: step, path and row count.
    """
    t = MarketTables(spark, base)
    out = out.rstrip("/")
    written: list[tuple[str, str, DataFrame]] = []

    def keep(step: str, path: str, df: DataFrame) -> DataFrame:
        written.append((step, path, df))
        return df

    current = keep("feed_current_rows", f"{out}/feed_current_rows",
                   write_table(current_rows_from_tables(t), f"{out}/feed_current_rows"))
    keep("feed_quarantine", f"{out}/feed_quarantine",
         write_table(quarantined_bars(classify_bars(t.vendor_bars, t.fetch_log, t.symbol_map, t.feed_sources)),
                     f"{out}/feed_quarantine"))
    master = keep("price_master", f"{out}/price_master",
                  write_master(build_master(merge_sources(current, t.feed_sources, tasks=t.bar_tasks)), f"{out}/price_master"))
    split_log = keep("split_log", f"{out}/split_log", write_split_log(split_log_from_tables(t), f"{out}/split_log"))
    curve = keep("rate_curve", f"{out}/rate_curve", write_table(curve_from_tables(t), f"{out}/rate_curve"))
    keep("risk_free", f"{out}/risk_free", write_risk_free(curve, f"{out}/risk_free"))
    keep("invalid_series", f"{out}/invalid_series",
         write_table(invariants(curve).where(~F.col("passed")), f"{out}/invalid_series"))
    keep("dividend_ledger", f"{out}/dividend_ledger", write_dividends(ledger_from_tables(t), f"{out}/dividend_ledger"))
    keep("dividend_html_rejects", f"{out}/dividend_html_rejects",
         write_table(html_rejects(t.vendor_responses), f"{out}/dividend_html_rejects"))
    found = keep("quality_findings", f"{out}/quality_findings",
                 write_table(findings(master, split_log, t.issuers), f"{out}/quality_findings"))
    keep("quality_scorecard", f"{out}/quality_scorecard", write_table(verdict(found), f"{out}/quality_scorecard"))

    summary = [(step, path, df.count()) for step, path, df in written]
    return spark.createDataFrame(summary, "step string, path string, rows bigint")


def nightly_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Runs the nightly refresh into a new folder under the shared folder."""
    return refresh(spark, base, run_dir(spark, "nightly"))
