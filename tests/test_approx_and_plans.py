"""Approximate jobs against brute force, order independence, and plan shape."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, spark_rows
from marketprep.plans import analytics, feeds, master, quality
from marketprep.sources.tables import MarketTables


def test_symbols_per_day_within_five_percent(spark, sf001):
    est = analytics.approx_symbols_per_day(spark, sf001)
    exact = (
        feeds.feed_current_rows(spark, sf001)
        .groupBy("trade_date", "source")
        .agg(F.count_distinct("symbol").alias("exact"))
    )
    both = est.join(exact, ["trade_date", "source"], "full_outer").collect()
    assert both and all(r.symbols_est is not None and r.exact is not None for r in both)
    assert all(abs(r.symbols_est - r.exact) <= 0.05 * r.exact for r in both)


def _rank_ok(values: list[float], got: float, q: float) -> bool:
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted(values)) if v == got]
    return bool(ranks) and any(abs(r - target) <= 0.01 * n for r in ranks)


def test_return_quantiles_within_rank_error(spark, sf001):
    m = master.master_from_tables(MarketTables(spark, sf001))
    est = {r.symbol: r for r in analytics.return_quantiles(m).collect()}
    by_symbol: dict[str, list[float]] = {}
    for r in analytics.daily_returns(m).collect():
        by_symbol.setdefault(r.symbol, []).append(r.ret)
    assert set(est) == set(by_symbol)
    for symbol, values in by_symbol.items():
        row = est[symbol]
        assert row.n == len(values)
        for q, got in [(0.01, row.p01), (0.5, row.p50), (0.99, row.p99)]:
            assert _rank_ok(values, got, q), (symbol, q)


def test_liquidity_medians_within_rank_error(spark, odd):
    m = master.master_from_tables(MarketTables(spark, odd))
    est = {r.symbol: r for r in analytics.liquidity_medians(m).collect()}
    rows = m.select("symbol", "volume", "turnover").collect()
    for symbol, row in est.items():
        mine = [r for r in rows if r.symbol == symbol]
        assert row.bars == len(mine)
        volumes = [float(r.volume) for r in mine if r.volume is not None]
        turnovers = [r.turnover for r in mine if r.turnover is not None]
        assert (row.volume_med is None) == (not volumes)
        if volumes:
            assert _rank_ok(volumes, float(row.volume_med), 0.5)
        if turnovers:
            assert _rank_ok(turnovers, row.turnover_med, 0.5)


def test_master_ignores_input_order_and_partitioning(spark, odd):
    t = MarketTables(spark, odd)
    expected = spark_rows(master.master_from_tables(t))

    class Shuffled(MarketTables):
        @property
        def vendor_bars(self):
            return t.vendor_bars.repartition(7).orderBy(F.rand(seed=3))

    actual = spark_rows(master.master_from_tables(Shuffled(spark, odd)))
    assert_same_rows(actual, expected)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [master.source_merge, quality.violation_counts, analytics.top_turnover_daily, quality.null_profile],
)
def test_plans_stay_in_the_jvm(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(quality.dataset_overview(spark, sf0001))
    scans = [line for line in plan.splitlines() if "vendor_bars.parquet" in line and "ReadSchema" in line]
    assert scans
    # Every scan of the bars prunes the dividend and split columns the master never uses.
    for line in scans:
        read_schema = line.split("ReadSchema:")[1]
        assert "stock_splits" not in read_schema and "dividends" not in read_schema
