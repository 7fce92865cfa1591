"""Master audits, continuity checks and summaries against reference SQL."""

from __future__ import annotations

import pytest

from frames import assert_same_rows, duckdb_views, spark_rows
from marketprep.plans import analytics, continuity, quality

CASES = [
    ("nonpositive_prices", quality.nonpositive_prices, quality.NONPOSITIVE_PRICES_SQL),
    ("high_low_violations", quality.high_low_violations, quality.HIGH_LOW_VIOLATIONS_SQL),
    ("close_range_violations", quality.close_range_violations, quality.CLOSE_RANGE_VIOLATIONS_SQL),
    ("price_bound_violations", quality.price_bound_violations, quality.PRICE_BOUND_VIOLATIONS_SQL),
    ("violation_counts", quality.violation_counts, quality.VIOLATION_COUNTS_SQL),
    ("violation_samples", quality.violation_samples, quality.VIOLATION_SAMPLES_SQL),
    ("null_profile", quality.null_profile, quality.NULL_PROFILE_SQL),
    ("dataset_overview", quality.dataset_overview, quality.DATASET_OVERVIEW_SQL),
    ("row_count_reconciliation", quality.row_count_reconciliation, quality.ROW_COUNT_RECONCILIATION_SQL),
    ("outlier_audit", quality.outlier_audit, quality.OUTLIER_AUDIT_SQL),
    ("earliest_outliers", quality.earliest_outliers, quality.EARLIEST_OUTLIERS_SQL),
    ("non_trading_day_bars", quality.non_trading_day_bars, quality.NON_TRADING_DAY_BARS_SQL),
    ("date_gaps", continuity.date_gaps, continuity.DATE_GAPS_SQL),
    ("gap_classification", continuity.gap_classification, continuity.GAP_CLASSIFICATION_SQL),
    ("gap_verdict", continuity.gap_verdict, continuity.GAP_VERDICT_SQL),
    ("trading_days_pivot", continuity.trading_days_pivot, continuity.TRADING_DAYS_PIVOT_SQL),
    ("trading_day_anomalies", continuity.trading_day_anomalies, continuity.TRADING_DAY_ANOMALIES_SQL),
    ("symbol_availability", continuity.symbol_availability, continuity.SYMBOL_AVAILABILITY_SQL),
    ("monthly_bars", analytics.monthly_bars, analytics.MONTHLY_BARS_SQL),
    ("daily_market_summary", analytics.daily_market_summary, analytics.DAILY_MARKET_SUMMARY_SQL),
    ("top_turnover_daily", analytics.top_turnover_daily, analytics.TOP_TURNOVER_DAILY_SQL),
    ("symbol_year_summary", analytics.symbol_year_summary, analytics.SYMBOL_YEAR_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name, job, sql):
    base = request.getfixturevalue(folder)
    actual = spark_rows(job(spark, base))
    expected = duckdb_views(base).execute(sql).fetchdf()
    expected.columns = list(actual.columns)
    assert_same_rows(actual, expected)
