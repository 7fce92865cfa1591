"""More landed bars mean more tasks, not larger ones, and what is written is not worked out again."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from frames import assert_same_rows, spark_rows
from marketprep.plans import dividends, feeds, upkeep
from marketprep.plans.master import master_from_tables
from marketprep.sources import tables
from marketprep.streaming import batches, ingest, refresh

TASKS = 23


@pytest.fixture
def many_bars(sf0001, monkeypatch):
    """Makes the bars of the smallest tables count as enough for ``TASKS`` tasks."""
    size = os.path.getsize(tables.table_path(sf0001, "vendor_bars"))
    return lambda: monkeypatch.setattr(tables, "BAR_BYTES_PER_TASK", size // TASKS)


@pytest.mark.parametrize(
    "job", [lambda s, b: master_from_tables(tables.MarketTables(s, b)), dividends.dividend_adjusted_returns]
)
def test_histories_are_dealt_to_as_many_tasks_as_the_bars_need(spark, sf0001, many_bars, job):
    few = spark_rows(job(spark, sf0001))
    many_bars()
    assert job(spark, sf0001).rdd.getNumPartitions() == TASKS
    assert_same_rows(spark_rows(job(spark, sf0001)), few)


@pytest.mark.parametrize("job", [feeds.duplicate_bar_audit, upkeep.refetch_plan])
def test_audits_deal_bars_to_as_many_tasks_as_they_need(spark, sf0001, many_bars, capsys, job):
    few = spark_rows(job(spark, sf0001))
    many_bars()
    plan = job(spark, sf0001)
    plan.explain()
    assert f", {TASKS}), REPARTITION_BY_NUM" in capsys.readouterr().out
    assert_same_rows(spark_rows(plan), few)


def test_a_single_batch_is_read_as_it_was_written(spark):
    def reduce(rows):
        raise AssertionError("rows of one batch were reduced again")

    schema = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("bars", T.LongType())])
    log = batches.CompactedLog(spark, tempfile.mkdtemp(prefix="run-log-"), schema, reduce, compact_every=0)
    log.write(spark.createDataFrame([("ABCD", 3), ("EFGH", 4)], schema), 0)
    assert sorted(map(tuple, log.table().collect())) == [("ABCD", 3), ("EFGH", 4)]
    log.write(spark.createDataFrame([("ABCD", 5)], schema), 1)
    with pytest.raises(AssertionError):
        log.table()


def test_later_steps_read_a_batch_from_its_written_rows(spark, sf0001, monkeypatch):
    read = []
    monkeypatch.setattr(ingest.BarIngest, "landed", lambda job, best, batch_id: read.extend(best.inputFiles()))
    market = tables.MarketTables(spark, sf0001)
    job = ingest.BarIngest(spark, market, tempfile.mkdtemp(prefix="run-ingest-"))
    job.handle(market.vendor_bars, 0)
    assert read and all("/updates/batch_id=0/" in file for file in read)


def test_bars_of_disabled_vendors_never_meet_the_fetch_log(spark, sf0001, monkeypatch):
    joined = []
    candidates = ingest.bar_candidates
    monkeypatch.setattr(ingest, "bar_candidates", lambda bars, *others: (joined.append(bars), candidates(bars, *others))[1])
    market = tables.MarketTables(spark, sf0001)
    ingest.BarIngest(spark, market, tempfile.mkdtemp(prefix="run-ingest-")).handle(market.vendor_bars, 0)
    enabled = {row.source for row in market.feed_sources.where("enabled").collect()}
    assert {row.source for row in joined[0].select("source").distinct().collect()} == enabled
    assert {row.source for row in market.vendor_bars.select("source").distinct().collect()} > enabled


def test_the_first_bars_are_merged_without_choosing_among_them_again(spark, sf0001, monkeypatch):
    chosen = []
    best_rows = refresh.batch_best_rows
    monkeypatch.setattr(refresh, "batch_best_rows", lambda rows: (chosen.append(rows), best_rows(rows))[1])
    market = tables.MarketTables(spark, sf0001)
    job = refresh.MasterRefresh(spark, market, tempfile.mkdtemp(prefix="run-master-"))
    job.handle(market.vendor_bars, 0)
    assert len(chosen) == 1  # for the tails only
    assert_same_rows(spark_rows(job.master()), spark_rows(master_from_tables(market)))


def test_the_first_bars_are_read_once_to_build_the_master(spark, sf0001, monkeypatch):
    plans = []
    write = batches.CompactedLog.write
    monkeypatch.setattr(batches.CompactedLog, "write", lambda log, rows, n: (plans.append(rows._jdf.queryExecution().toString()), write(log, rows, n)))
    market = tables.MarketTables(spark, sf0001)
    job = refresh.MasterRefresh(spark, market, tempfile.mkdtemp(prefix="run-master-"))
    job.handle(market.vendor_bars, 0)
    master = plans[0].split("== Physical Plan ==")[1]
    assert sum("FileScan" in line and "trade_date" in line for line in master.splitlines()) == 1


def test_bars_without_a_symbol_stay_out_of_the_refreshed_master(spark, sf0001):
    market = tables.MarketTables(spark, sf0001)
    lost = market.symbol_map.where("vendor_symbol IS NOT NULL").agg(F.min("symbol")).first()[0]
    market.symbol_map = market.symbol_map.withColumn("symbol", F.when(F.col("symbol") != lost, F.col("symbol")))
    job = refresh.MasterRefresh(spark, market, tempfile.mkdtemp(prefix="run-master-"))
    job.handle(market.vendor_bars, 0)
    assert_same_rows(spark_rows(job.master()), spark_rows(master_from_tables(market).where("symbol IS NOT NULL")))
