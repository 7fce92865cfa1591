"""Feed ingest, merge and master against reference SQL on the test tables."""

from __future__ import annotations

import pytest

from frames import assert_same_rows, duckdb_views, spark_rows
from marketprep.plans import feeds, master

CASES = [
    ("feed_current_rows", feeds.feed_current_rows, feeds.FEED_CURRENT_ROWS_SQL),
    ("feed_quarantine", feeds.feed_quarantine, feeds.FEED_QUARANTINE_SQL),
    ("bar_revisions", feeds.bar_revisions, feeds.BAR_REVISIONS_SQL),
    ("duplicate_bar_audit", feeds.duplicate_bar_audit, feeds.DUPLICATE_BAR_AUDIT_SQL),
    ("fetch_outcomes", feeds.fetch_outcomes, feeds.FETCH_OUTCOMES_SQL),
    ("source_merge", master.source_merge, master.SOURCE_MERGE_SQL),
    ("price_master", lambda s, b: master.master_from_tables(master.MarketTables(s, b)), master.PRICE_MASTER_SQL),
    ("source_contribution", master.source_contribution, master.SOURCE_CONTRIBUTION_SQL),
    ("vendor_exit_impact", master.vendor_exit_impact, master.VENDOR_EXIT_IMPACT_SQL),
    ("cross_source_disagreement", master.cross_source_disagreement, master.CROSS_SOURCE_DISAGREEMENT_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, name, job, sql):
    base = request.getfixturevalue(folder)
    actual = spark_rows(job(spark, base))
    expected = duckdb_views(base).execute(sql).fetchdf()
    expected.columns = list(actual.columns)
    assert_same_rows(actual, expected)


def test_runner_up_takes_over_when_a_vendor_goes(spark):
    # Bars made up for the test: another close, equal bars without prices, and dates of one vendor alone.
    bars = [("a", "X", 1, 5.0), ("b", "X", 1, 6.0), ("a", "X", 2, None), ("b", "X", 2, None), ("a", "X", 3, 5.0), ("b", "X", 4, 5.0), ("a", "Y", 1, 5.0)]
    current = spark.createDataFrame(bars, "source string, symbol string, day int, close double").selectExpr(
        "source", "symbol", "make_date(2005, 1, day) AS trade_date", "close AS open", "close AS high", "close AS low", "close", "1D AS volume")
    sources = spark.createDataFrame([("a", 1, 1, True), ("b", 2, 2, True)], "source string, priority int, source_order int, enabled boolean")
    found = sorted(tuple(r) for r in master.exit_impact(current, sources).collect())
    assert found == [("a", "X", 3, 1, 1, False), ("a", "Y", 1, 1, 0, True), ("b", "X", 1, 1, 0, False)]
