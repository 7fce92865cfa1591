"""The quality scorecard: every audit as findings, totalled into one verdict.

Each check contributes rows of (check, subject, status, observed, threshold)
with status 'pass', 'warn' or 'fail'.  The audit passes when nothing fails;
warnings are reported but do not fail it.  Checks that need no scan (the
schema check) are computed from metadata; all others share one price master,
which is written once to the shared folder so the checks read it instead of
rebuilding it (and a lost executor costs a re-read, not a rebuild).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketprep.operators.schema import type_family_check
from marketprep.plans.actions import event_windows, split_log_from_tables
from marketprep.plans.continuity import gaps, verdict_of_gaps, yearly_anomalies
from marketprep.plans.master import master_from_tables
from marketprep.plans.quality import null_counts, outlier_shares, row_reconciliation, rule_counts
from marketprep.schemas import MASTER_CONTRACT
from marketprep.session import run_dir
from marketprep.sinks.writers import write_table
from marketprep.sources.tables import MarketTables

FINDING_COLUMNS = ["check", "subject", "status", "observed", "threshold"]


def _finding(check: str, subject: Column, status: Column, observed: Column, threshold: str) -> list[Column]:
    return [
        F.lit(check).alias("check"),
        subject.cast("string").alias("subject"),
        status.alias("status"),
        observed.cast("string").alias("observed"),
        F.lit(threshold).alias("threshold"),
    ]


def findings(
    master: DataFrame,
    split_log: DataFrame,
    issuers: DataFrame,
) -> DataFrame:
    """All audit findings over a master and a split log."""
    rows = row_reconciliation(master, issuers).select(
        *_finding(
            "row_count",
            F.col("symbol"),
            F.when(F.col("status") == "fail", "fail").otherwise("pass"),
            F.format_string("%d of %s", F.col("actual"), F.coalesce(F.col("expected").cast("string"), F.lit("n/a"))),
            "difference under 1%",
        )
    )
    nulls = null_counts(master).select(
        *_finding(
            "nulls",
            F.concat_ws(".", "symbol", "column"),
            F.when(F.col("warn"), "warn").otherwise("pass"),
            F.format_string("%.2f%%", F.col("pct")),
            "at most 5% null",
        )
    )
    schema = type_family_check(master.sparkSession, master.schema, MASTER_CONTRACT).select(
        *_finding(
            "schema",
            F.col("column"),
            F.when(F.col("passed"), "pass").otherwise("fail"),
            F.coalesce(F.col("actual"), F.lit("absent")),
            "type family",
        )
    )
    rules = rule_counts(master).select(
        *_finding(
            "price_rule",
            F.concat_ws(".", "rule", "symbol"),
            F.when(F.col("passed"), "pass").otherwise("fail"),
            F.col("invalid"),
            "no violations",
        )
    )
    outliers = outlier_shares(master).select(
        *_finding(
            "outliers",
            F.coalesce(F.col("symbol"), F.lit("total")),
            F.col("status"),
            F.format_string("%.2f%%", F.coalesce(F.col("pct"), F.lit(0.0))),
            "under 2%",
        )
    )
    reviews = event_windows(master, split_log).where(F.col("offset") == 0).select(
        *_finding(
            "split_boundary",
            F.concat_ws(".", F.col("symbol"), F.col("ex_date").cast("string")),
            F.lit("warn"),
            F.format_string("anchor %d days from ex-date", F.col("anchor_days")),
            "manual review",
        )
    )
    continuity = verdict_of_gaps(gaps(master)).select(
        *_finding(
            "continuity", F.lit("all"), F.col("status"), F.format_string("%d gaps", F.col("gaps")), "over 80% short"
        )
    )
    anomalies = yearly_anomalies(master)
    yearly = anomalies.select(
        *_finding(
            "trading_days",
            F.concat_ws(".", F.col("symbol"), F.col("year").cast("string")),
            F.lit("fail"),
            F.col("rows"),
            "200 to 260 rows",
        )
    )
    parts = [rows, nulls, schema, rules, outliers, reviews, continuity, yearly]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def verdict(found: DataFrame) -> DataFrame:
    """One row: checks, passed, warnings, failed and the overall verdict."""
    totals = found.agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("status") == "pass").alias("passed"),
        F.count_if(F.col("status") == "warn").alias("warnings"),
        F.count_if(F.col("status") == "fail").alias("failed"),
    )
    return totals.withColumn("verdict", F.when(F.col("failed") > 0, "fail").otherwise("pass"))


def findings_from_tables(spark: SparkSession, base: str) -> DataFrame:
    """Findings over a master written once to the shared folder and read by every check."""
    t = MarketTables(spark, base)
    master = write_table(master_from_tables(t), f"{run_dir(spark, 'audit')}/price_master")
    return findings(master, split_log_from_tables(t), t.issuers)


def quality_findings(spark: SparkSession, base: str) -> DataFrame:
    """Every audit finding over the master and split log built from ``base``."""
    return findings_from_tables(spark, base)


def quality_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """The audit verdict: passes, warnings and failures over every check."""
    return verdict(findings_from_tables(spark, base))
