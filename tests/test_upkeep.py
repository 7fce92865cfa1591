"""Changes, fetch plans and outlier evidence: reference SQL and small hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest

from frames import assert_same_rows, duckdb_views, spark_rows
from marketprep.plans import upkeep
from marketprep.plans.master import source_merge
from marketprep.sinks.versions import PublishedTable

D = dt.date

CASES = [
    (upkeep.master_changes_since, upkeep.MASTER_CHANGES_SQL),
    (upkeep.refetch_plan, upkeep.REFETCH_PLAN_SQL),
    (upkeep.outlier_triage, upkeep.OUTLIER_TRIAGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    actual = spark_rows(job(spark, base))
    expected = duckdb_views(base).execute(sql).fetchdf()
    expected.columns = list(actual.columns)
    assert_same_rows(actual, expected)


def test_changes_since_the_beginning_and_the_end(spark, sf001):
    first, last = dt.datetime(1990, 1, 1, tzinfo=dt.UTC), dt.datetime(2100, 1, 1, tzinfo=dt.UTC)
    everything = upkeep.master_changes_since(spark, sf001, first)
    merged = source_merge(spark, sf001)
    assert everything.where("change = 'added'").select(merged.columns).exceptAll(merged).isEmpty()
    assert everything.count() == merged.count()
    assert upkeep.master_changes_since(spark, sf001, last).isEmpty()


def test_weekends_and_holidays_never_split_a_range(spark):
    holidays = spark.createDataFrame([(D(2004, 1, 12),)], "holiday_date date")
    issuers = spark.createDataFrame([("AAAA", D(2004, 1, 7)), ("BBBB", D(2004, 1, 13)), ("CCCC", D(2005, 1, 1))], "symbol string, listed_on date")
    bars = spark.createDataFrame([("AAAA", D(2004, 1, 5)), ("AAAA", D(2004, 1, 8)), ("AAAA", D(2004, 1, 14)), ("AAAA", D(2004, 1, 10))], "symbol string, trade_date date")
    found = upkeep.missing_ranges(bars, issuers, holidays, D(2004, 1, 1), D(2004, 1, 16)).collect()
    assert sorted(tuple(r) for r in found) == [
        ("AAAA", D(2004, 1, 7), D(2004, 1, 8), 1),
        ("AAAA", D(2004, 1, 9), D(2004, 1, 14), 2),
        ("AAAA", D(2004, 1, 15), D(2004, 1, 16), 1),
        ("BBBB", D(2004, 1, 13), D(2004, 1, 16), 3),
    ]


def test_a_split_a_confirmed_move_and_a_vendor_error(spark):
    days = [D(2004, 1, 5), D(2004, 1, 8), D(2004, 1, 9), D(2004, 1, 12)]
    rows = [("AAAA", d, "main", c, flag) for d, c, flag in zip(days, [100.0, 20.0, 60.0, 600.0], [False, True, True, True], strict=True)]
    master = spark.createDataFrame(rows, "symbol string, trade_date date, source string, close double, outlier_flag boolean")
    others = {"main": [100.0, 20.0, 60.0, 600.0], "second": [100.0, 20.0, 59.0, 61.0], "third": [0.0, 20.0, None, 60.0]}
    seen = [(s, "AAAA", d, c) for s, closes in others.items() for d, c in zip(days, closes, strict=True)]
    current = spark.createDataFrame(seen, "source string, symbol string, trade_date date, close double")
    log = spark.createDataFrame([("AAAA", D(2004, 1, 5), 3.0), ("AAAA", D(2004, 1, 6), 2.5), ("AAAA", D(2004, 1, 8), 2.0)], "symbol string, ex_date date, split_ratio double")
    found = upkeep.triage(master, current, log).orderBy("trade_date").collect()
    assert [(r.prev_date, r.split_ratio, r.confirmed_by, r.contradicted_by) for r in found] == [
        (days[0], 5.0, 1, 0),
        (days[1], None, 1, 0),
        (days[2], None, 0, 1),
    ]


def test_moves_without_a_symbol_or_another_vendor_stay(spark):
    days = [D(2004, 1, 5), D(2004, 1, 6)]
    rows = [(s, d, "main", c, c > 10) for s in (None, "AAAA") for d, c in zip(days, [10.0, 30.0], strict=True)]
    master = spark.createDataFrame(rows, "symbol string, trade_date date, source string, close double, outlier_flag boolean")
    seen = [("second", None, d, c) for d, c in zip(days, [10.0, 30.0], strict=True)]
    current = spark.createDataFrame(seen, "source string, symbol string, trade_date date, close double")
    log = spark.createDataFrame([(None, days[1], 3.0), ("AAAA", days[1], None)], "symbol string, ex_date date, split_ratio double")
    found = upkeep.triage(master, current, log).orderBy("symbol").collect()
    assert [tuple(r) for r in found] == [(s, days[1], "main", days[0], 10.0, 30.0, 2.0, None, 0, 0) for s in (None, "AAAA")]


def test_triage_reads_the_bars_and_builds_the_master_once(spark, sf0001):
    found = upkeep.outlier_triage(spark, sf0001)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].splitlines()
    assert sum("FileScan" in line and "bar_time" in line for line in plan) == 1
    assert sum("Window [lag(trade_date" in line for line in plan) == 1


def test_readers_see_the_last_complete_version(spark, tmp_path):
    table = PublishedTable(spark, str(tmp_path / "prices"))
    with pytest.raises(FileNotFoundError):
        table.read()
    first = table.publish(spark.range(3))
    table.publish(spark.range(5))
    # A version that was never committed, as a run leaves it that dies while writing.
    spark.range(9).write.parquet(str(tmp_path / "prices" / "versions" / "unfinished"))
    with pytest.raises(ValueError, match="previous version"):
        table.publish(spark.range(0), allow_empty=False)
    assert PublishedTable(spark, str(tmp_path / "prices")).read().count() == 5
    assert first.count() == 3
