"""Dividend extraction and ledger jobs against reference SQL on the test tables."""

from __future__ import annotations

import pytest

from frames import assert_same_rows, duckdb_views, spark_rows
from marketprep.plans import dividends

CASES = [
    ("dividends_from_json", dividends.dividends_from_json, dividends.DIVIDENDS_FROM_JSON_SQL),
    ("dividends_from_html", dividends.dividends_from_html, dividends.DIVIDENDS_FROM_HTML_SQL),
    ("dividend_html_rejects", dividends.dividend_html_rejects, dividends.DIVIDEND_HTML_REJECTS_SQL),
    ("dividend_ledger_build", dividends.dividend_ledger_build, dividends.DIVIDEND_LEDGER_SQL),
    ("dividend_summary", dividends.dividend_summary, dividends.DIVIDEND_SUMMARY_SQL),
    ("dividend_yield_asof", dividends.dividend_yield_asof, dividends.DIVIDEND_YIELD_ASOF_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name, job, sql):
    base = request.getfixturevalue(folder)
    actual = spark_rows(job(spark, base))
    expected = duckdb_views(base).execute(sql).fetchdf()
    expected.columns = list(actual.columns)
    assert_same_rows(actual, expected)
