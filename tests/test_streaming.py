"""Streaming jobs: final tables equal the batch jobs, whatever the batch split,
arrival order or restarts."""

from __future__ import annotations

import os
import random
import tempfile

from pyspark.sql import functions as F

from frames import assert_same_rows, duckdb_views, spark_rows
from marketprep.plans import dividends, feeds
from marketprep.plans.feeds import current_rows_from_tables
from marketprep.plans.master import master_from_tables
from marketprep.schemas import FETCH_LOG, VENDOR_BARS, VENDOR_RESPONSES
from marketprep.sources.tables import MarketTables, read_table
from marketprep.streaming import ingest, ledger, monitor, refresh
from marketprep.streaming.batches import landed_stream


def _land_in_pieces(spark, base, name, pieces, seed):
    """Copies a table into ``pieces`` parquet files in shuffled order; returns the folder and files."""
    folder = tempfile.mkdtemp(prefix="run-landing-")
    df = read_table(spark, base, name)
    parts = df.randomSplit([1.0] * pieces, seed=seed)
    random.Random(seed).shuffle(parts)
    return folder, parts


def _write_piece(part, folder, i):
    part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"piece-{i:03d}"))


def test_bar_ingest_survives_restarts_and_any_order(spark, sf001):
    landing, parts = _land_in_pieces(spark, sf001, "vendor_bars", 4, seed=7)
    work = tempfile.mkdtemp(prefix="run-ingest-")
    tables = MarketTables(spark, sf001)
    job = ingest.BarIngest(spark, tables, work)
    # First run sees two pieces, the restart sees the rest.
    for i, part in enumerate(parts[:2]):
        _write_piece(part, landing, i)
    job.run(landed_stream(spark, landing + "/*", VENDOR_BARS, max_files_per_trigger=1))
    for i, part in enumerate(parts[2:], start=2):
        _write_piece(part, landing, i)
    restarted = ingest.BarIngest(spark, tables, work)
    restarted.run(landed_stream(spark, landing + "/*", VENDOR_BARS, max_files_per_trigger=1))
    expected = spark_rows(feeds.feed_current_rows(spark, sf001))
    actual = spark_rows(restarted.current().select(*expected.columns))
    assert_same_rows(actual, expected)


def test_compaction_keeps_the_current_table(spark, odd):
    landing, parts = _land_in_pieces(spark, odd, "vendor_bars", 5, seed=13)
    for i, part in enumerate(parts):
        _write_piece(part, landing, i)
    job = ingest.BarIngest(spark, MarketTables(spark, odd), tempfile.mkdtemp(prefix="run-ingest-"), compact_every=2)
    job.run(landed_stream(spark, landing + "/*", VENDOR_BARS, max_files_per_trigger=1))
    # Batches 0-1 and 0-3 were folded into snapshots; batch 4 is read on top.
    assert os.path.isdir(os.path.join(job.snapshots_path, "upto=3"))
    expected = spark_rows(feeds.feed_current_rows(spark, odd))
    assert_same_rows(spark_rows(job.current().select(*expected.columns)), expected)


def test_replayed_batch_does_not_double_count(spark, sf001):
    landing, parts = _land_in_pieces(spark, sf001, "vendor_bars", 2, seed=3)
    for i, part in enumerate(parts):
        _write_piece(part, landing, i)
    work = tempfile.mkdtemp(prefix="run-ingest-")
    tables = MarketTables(spark, sf001)
    job = ingest.BarIngest(spark, tables, work)
    stream = landed_stream(spark, landing + "/*", VENDOR_BARS, max_files_per_trigger=1)
    batch = read_table(spark, sf001, "vendor_bars")
    # Writing the same batch id twice, as a replay after a crash does, keeps one copy.
    job.handle(batch, 0)
    job.handle(batch, 0)
    assert job.updates().count() == feeds.feed_current_rows(spark, sf001).count()
    assert stream.isStreaming


def test_master_refresh_equals_a_rebuild_in_any_order_and_after_restarts(spark, sf001):
    landing, parts = _land_in_pieces(spark, sf001, "vendor_bars", 3, seed=11)
    work = tempfile.mkdtemp(prefix="run-master-")
    for i, part in enumerate(parts):
        _write_piece(part, landing, i)
        if i:
            job = refresh.MasterRefresh(spark, MarketTables(spark, sf001), work, compact_every=2)
            job.run(landed_stream(spark, landing + "/*", VENDOR_BARS, max_files_per_trigger=1))
    master = spark_rows(master_from_tables(MarketTables(spark, sf001)))
    assert_same_rows(spark_rows(job.master()), master)
    alerts = duckdb_views(sf001).execute(refresh.OUTLIER_ALERTS_SQL).fetchdf()
    assert_same_rows(spark_rows(job.alerts()), alerts)


def test_master_refresh_reads_no_history_for_new_days(spark, sf0001, monkeypatch):
    tables = MarketTables(spark, sf0001)
    bars = tables.vendor_bars
    days = current_rows_from_tables(tables).select("trade_date").distinct().orderBy("trade_date").collect()
    fetched = F.to_date(F.substring("bar_time", 1, 10))
    late, last = days[-30].trade_date, days[-8].trade_date
    job = refresh.MasterRefresh(spark, tables, tempfile.mkdtemp(prefix="run-master-"), compact_every=3)
    readable = fetched.isNotNull()
    job.handle(bars.where(readable & (fetched < late)), 0)
    history = job.updates
    monkeypatch.setattr(job, "updates", lambda: (_ for _ in ()).throw(AssertionError("old history was read")))
    job.handle(bars.where(readable & (fetched >= late) & (fetched < last)), 1)
    job.handle(bars.where(readable & (fetched >= late) & (fetched < last)), 1)  # repeated after a crash
    monkeypatch.setattr(job, "updates", history)
    job.handle(bars.where(~readable | (fetched >= last)), 2)
    assert_same_rows(spark_rows(job.master()), spark_rows(master_from_tables(tables)))


def test_stream_jobs_go_on_where_they_stopped(spark, sf0001, monkeypatch):
    folder = tempfile.mkdtemp(prefix="run-resume-")
    for name in ("fetch_log", "feed_sources", "symbol_map"):
        read_table(spark, sf0001, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    first, second = read_table(spark, sf0001, "vendor_bars").randomSplit([0.5, 0.5], seed=1)
    seen = []
    handle = ingest.BarIngest.handle
    monkeypatch.setattr(ingest.BarIngest, "handle", lambda job, batch, n: (seen.append(batch.count()), handle(job, batch, n)))
    for part in (first, second):
        part.write.mode("append").parquet(os.path.join(folder, "vendor_bars.parquet"))
        current = spark_rows(ingest.streaming_bar_ingest(spark, folder))
    assert seen == [first.count(), second.count()]
    assert_same_rows(current, spark_rows(feeds.feed_current_rows(spark, sf0001)[list(current.columns)]))


def test_ledger_refresh_matches_batch_ledger(spark, sf001):
    landing, parts = _land_in_pieces(spark, sf001, "vendor_responses", 3, seed=5)
    for i, part in enumerate(parts):
        _write_piece(part, landing, i)
    job = ledger.LedgerRefresh(spark, MarketTables(spark, sf001), tempfile.mkdtemp(prefix="run-ledger-"), compact_every=2)
    job.run(landed_stream(spark, landing + "/*", VENDOR_RESPONSES, max_files_per_trigger=1))
    expected = spark_rows(dividends.dividend_ledger_build(spark, sf001))
    assert_same_rows(spark_rows(job.ledger().select(*expected.columns)), expected)


def test_fetch_monitor_counts_late_rows(spark, sf001):
    landing, parts = _land_in_pieces(spark, sf001, "fetch_log", 3, seed=9)
    for i, part in enumerate(parts):
        _write_piece(part, landing, i)
    job = monitor.FetchMonitor(spark, tempfile.mkdtemp(prefix="run-monitor-"), compact_every=2)
    job.run(landed_stream(spark, landing + "/*", FETCH_LOG, max_files_per_trigger=1))
    expected = duckdb_views(sf001).execute(monitor.FETCH_MONITOR_SQL).fetchdf()
    actual = spark_rows(job.table())
    expected.columns = list(actual.columns)
    assert_same_rows(actual, expected)


def test_registered_stream_jobs_run_on_a_table_folder(spark, sf0001):
    current = spark_rows(ingest.streaming_bar_ingest(spark, sf0001))
    expected = spark_rows(feeds.feed_current_rows(spark, sf0001))
    assert_same_rows(current[expected.columns], expected)


def test_streams_read_a_table_that_is_a_folder_of_part_files(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="run-folders-")
    for name in ("vendor_bars", "fetch_log", "feed_sources", "symbol_map", "issuers", "vendor_responses"):
        read_table(spark, sf0001, name).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    for job in (
        ingest.streaming_bar_ingest,
        refresh.streaming_outlier_alerts,
        refresh.streaming_master_refresh,
        ledger.streaming_ledger_refresh,
        monitor.streaming_fetch_monitor,
    ):
        from_folder = spark_rows(job(spark, folder))
        assert len(from_folder)
        assert_same_rows(from_folder, spark_rows(job(spark, sf0001)))
