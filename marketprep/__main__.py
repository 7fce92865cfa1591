"""Command line: run the nightly refresh, or one job, over a folder of landed tables.

    python -m marketprep nightly TABLES OUT
    python -m marketprep job NAME TABLES OUT [--format parquet|csv]

``spark-submit`` works the same way with this file's package on the path.  The
session comes from the environment (master, memory, checkpoint folder), with
the settings of ``marketprep.session.RECOMMENDED_CONF`` added.
"""

from __future__ import annotations

import argparse
import sys

from marketprep.plans import (
    actions,
    analytics,
    continuity,
    dividends,
    feeds,
    master,
    quality,
    rates,
    scorecard,
)
from marketprep.plans.nightly import refresh
from marketprep.session import build_session
from marketprep.sinks.writers import write_table

# Jobs that read a table folder and return one result table.
JOBS = {
    "feed_current_rows": feeds.feed_current_rows,
    "feed_quarantine": feeds.feed_quarantine,
    "bar_revisions": feeds.bar_revisions,
    "duplicate_bar_audit": feeds.duplicate_bar_audit,
    "fetch_outcomes": feeds.fetch_outcomes,
    "validate_schema": feeds.validate_schema,
    "source_merge": master.source_merge,
    "source_contribution": master.source_contribution,
    "cross_source_disagreement": master.cross_source_disagreement,
    "price_master": lambda spark, base: master.master_from_tables(master.MarketTables(spark, base)),
    "violation_counts": quality.violation_counts,
    "violation_samples": quality.violation_samples,
    "null_profile": quality.null_profile,
    "dataset_overview": quality.dataset_overview,
    "row_count_reconciliation": quality.row_count_reconciliation,
    "outlier_audit": quality.outlier_audit,
    "earliest_outliers": quality.earliest_outliers,
    "non_trading_day_bars": quality.non_trading_day_bars,
    "date_gaps": continuity.date_gaps,
    "gap_verdict": continuity.gap_verdict,
    "trading_days_pivot": continuity.trading_days_pivot,
    "trading_day_anomalies": continuity.trading_day_anomalies,
    "symbol_availability": continuity.symbol_availability,
    "monthly_bars": analytics.monthly_bars,
    "daily_market_summary": analytics.daily_market_summary,
    "top_turnover_daily": analytics.top_turnover_daily,
    "symbol_year_summary": analytics.symbol_year_summary,
    "split_log": lambda spark, base: actions.split_log_from_tables(actions.MarketTables(spark, base)),
    "split_adjusted_prices": actions.split_adjusted_prices,
    "split_validation": actions.split_validation,
    "split_event_window": actions.split_event_window,
    "corporate_action_catalogue": actions.corporate_action_catalogue,
    "rate_curve": lambda spark, base: rates.curve_from_tables(rates.MarketTables(spark, base)),
    "rate_checkpoint_check": rates.rate_checkpoint_check,
    "monthly_excess_returns": rates.monthly_excess_returns,
    "dividend_ledger": lambda spark, base: dividends.ledger_from_tables(dividends.MarketTables(spark, base)),
    "dividend_summary": dividends.dividend_summary,
    "dividend_yield_asof": dividends.dividend_yield_asof,
    "quality_findings": scorecard.quality_findings,
    "quality_scorecard": scorecard.quality_scorecard,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marketprep", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    nightly = sub.add_parser("nightly", help="run every step and write each output under OUT")
    nightly.add_argument("tables", help="folder holding <table>.parquet for every landed table")
    nightly.add_argument("out", help="new folder for the outputs")
    job = sub.add_parser("job", help="run one job and write its result to OUT")
    job.add_argument("name", choices=sorted(JOBS))
    job.add_argument("tables")
    job.add_argument("out", help="new folder for the result")
    job.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "nightly":
        refresh(spark, args.tables, args.out).show(truncate=False)
    else:
        written = write_table(JOBS[args.name](spark, args.tables), args.out, fmt=args.format)
        print(f"{args.name}: {written.count()} rows written to {args.out}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
