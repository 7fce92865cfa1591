"""Corporate-action jobs against reference SQL on the test tables."""

from __future__ import annotations

import pytest

from frames import assert_same_rows, duckdb_views, spark_rows
from marketprep.plans import actions

CASES = [
    ("split_log_build", actions.split_log_build, actions.SPLIT_LOG_SQL),
    ("corporate_action_catalogue", actions.corporate_action_catalogue, actions.CORPORATE_ACTION_CATALOGUE_SQL),
    ("corporate_action_conflicts", actions.corporate_action_conflicts, actions.CORPORATE_ACTION_CONFLICTS_SQL),
    ("share_multiplier_asof", actions.share_multiplier_asof, actions.SHARE_MULTIPLIER_ASOF_SQL),
    ("split_adjusted_prices", actions.split_adjusted_prices, actions.SPLIT_ADJUSTED_PRICES_SQL),
    ("adjusted_daily_returns", actions.adjusted_daily_returns, actions.ADJUSTED_DAILY_RETURNS_SQL),
    ("split_validation", actions.split_validation, actions.SPLIT_VALIDATION_SQL),
    ("split_event_window", actions.split_event_window, actions.SPLIT_EVENT_WINDOW_SQL),
    ("ex_date_verification", actions.ex_date_verification, actions.EX_DATE_VERIFICATION_SQL),
    ("vendor_split_reconciliation", actions.vendor_split_reconciliation, actions.VENDOR_SPLIT_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name, job, sql):
    base = request.getfixturevalue(folder)
    actual = spark_rows(job(spark, base))
    expected = duckdb_views(base).execute(sql).fetchdf()
    expected.columns = list(actual.columns)
    assert_same_rows(actual, expected)
