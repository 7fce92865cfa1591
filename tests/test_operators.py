"""Operators on small hand-built rows: expected values and threshold boundaries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketprep.plans import actions, continuity, master, quality
from marketprep.plans.dividends import ledger_summary, total_returns
from marketprep.schemas import SPLIT_LOG

D = dt.date

MERGED = "symbol string, trade_date date, source string, open double, high double, low double, close double, volume double"
SOURCES = "source string, enabled boolean, priority int, source_order int, pause_seconds double, disabled_reason string"
CURRENT = "source string, symbol string, trade_date date, open double, high double, low double, close double, volume double, fetch_id bigint"


def weekdays(start: dt.date, end: dt.date):
    d = start
    while d <= end:
        if d.weekday() < 5:
            yield d
        d += dt.timedelta(days=1)


def bars(spark, symbol, closes, volumes=None, start=D(2004, 1, 5)):
    days = list(weekdays(start, start + dt.timedelta(days=3 * len(closes) + 7)))[: len(closes)]
    volumes = volumes or [100.0] * len(closes)
    rows = [(symbol, d, "primary", c, c, c, c, v) for d, c, v in zip(days, closes, volumes)]
    return spark.createDataFrame(rows, MERGED)


def test_merge_prefers_ranked_source_and_fills_gaps(spark):
    sources = spark.createDataFrame(
        [("primary", True, 1, 1, 1.0, None), ("fallback", True, 2, 2, 1.0, None), ("off", False, 0, 3, 1.0, "retired")],
        SOURCES,
    )
    rows = [
        ("primary", "AAAA", D(2002, 1, 1), None, None, None, 10.0, 100.0, 1),
        ("primary", "AAAA", D(2002, 1, 2), None, None, None, 11.0, 100.0, 1),
        ("fallback", "AAAA", D(2002, 1, 1), None, None, None, 99.0, 100.0, 2),
        ("fallback", "AAAA", D(2002, 1, 2), None, None, None, 99.0, 100.0, 2),
        ("fallback", "AAAA", D(2002, 1, 3), None, None, None, 30.0, 100.0, 2),
        ("fallback", "AAAA", D(2002, 1, 4), None, None, None, 31.0, 100.0, 2),
        ("off", "AAAA", D(2002, 1, 5), None, None, None, 5.0, 100.0, 3),
    ]
    merged = master.merge_sources(spark.createDataFrame(rows, CURRENT), sources).orderBy("trade_date")
    got = [(r.trade_date, r.close, r.source) for r in merged.collect()]
    assert got == [
        (D(2002, 1, 1), 10.0, "primary"),
        (D(2002, 1, 2), 11.0, "primary"),
        (D(2002, 1, 3), 30.0, "fallback"),
        (D(2002, 1, 4), 31.0, "fallback"),
    ]
    # Merging the output again with nothing else gives it back unchanged.
    again = master.merge_sources(
        merged.select("source", "symbol", "trade_date", "open", "high", "low", "close", "volume", F.lit(0).alias("fetch_id")),
        sources,
    )
    assert sorted(again.collect()) == sorted(merged.collect())
    assert master.merge_sources(spark.createDataFrame([], CURRENT), sources).count() == 0


def test_winning_row_is_taken_whole(spark):
    sources = spark.createDataFrame([("a", True, 1, 1, 1.0, None), ("b", True, 2, 2, 1.0, None)], SOURCES)
    rows = [
        ("a", "AAAA", D(2002, 1, 1), 1.0, 2.0, 0.5, None, 100.0, 1),
        ("b", "AAAA", D(2002, 1, 1), 1.0, 2.0, 0.5, 1.5, 100.0, 2),
    ]
    (row,) = master.merge_sources(spark.createDataFrame(rows, CURRENT), sources).collect()
    assert row.source == "a" and row.close is None


def test_equal_priorities_go_to_registry_order(spark):
    sources = spark.createDataFrame([("late", True, 2, 3, 1.0, None), ("early", True, 2, 2, 1.0, None)], SOURCES)
    rows = [("late", "AAAA", D(2002, 1, 1), 1.0, 1.0, 1.0, 1.0, 1.0, 1), ("early", "AAAA", D(2002, 1, 1), 2.0, 2.0, 2.0, 2.0, 2.0, 2)]
    (row,) = master.merge_sources(spark.createDataFrame(rows, CURRENT), sources).collect()
    assert row.source == "early"


def test_volume_rounds_half_to_even(spark):
    m = master.build_master(bars(spark, "AAAA", [1.0, 1.0, 1.0], [2.5, 33.33, 6460033.5])).orderBy("trade_date")
    assert [r.volume for r in m.collect()] == [2, 33, 6460034]


def test_liquidity_score_needs_five_volumes(spark):
    m = master.build_master(bars(spark, "AAAA", [1.0] * 5, [5.0, 3.0, 8.0, 2.0, 9.0])).orderBy("trade_date")
    scores = [r.liquidity_score for r in m.collect()]
    assert scores[:4] == [None] * 4
    assert scores[4] == pytest.approx(9.0 / 5.4)


def test_undefined_liquidity_score_carries_forward(spark):
    volumes = [5.0, 3.0, 8.0, 2.0, 9.0] + [0.0] * 20 + [None]
    m = master.build_master(bars(spark, "AAAA", [1.0] * len(volumes), volumes)).orderBy("trade_date")
    scores = [r.liquidity_score for r in m.collect()]
    last_defined = scores[4]
    # Zero volumes score 0 while the mean is non-zero, then 0/0 carries 0 forward.
    assert scores[5] == 0.0
    assert scores[-1] == scores[-2]
    assert last_defined == pytest.approx(9.0 / 5.4)


def test_outlier_flag_rules(spark):
    m = master.build_master(bars(spark, "AAAA", [100.0, 150.0, 0.0, 0.0, 5.0, None, 20.0])).orderBy("trade_date")
    assert [r.outlier_flag for r in m.collect()] == [False, False, True, False, True, False, False]


def test_turnover_uses_unrounded_volume(spark):
    (row,) = master.build_master(bars(spark, "AAAA", [10.0], [2.5])).collect()
    assert row.turnover == 25.0 and row.volume == 2


SPLITS = [
    ("UNVR", D(2003, 8, 6), 10.0),
    ("ASII", D(2004, 3, 1), 10.0),
    ("BBCA", D(2004, 5, 28), 2.0),
    ("BBCA", D(2007, 6, 25), 2.0),
    ("TLKM", D(2004, 8, 23), 2.0),
]
ACTIONS = "symbol string, ex_date date, action_type string, ratio double, impact string, adjustment_method string, source string, recorded_at timestamp"


def split_actions(spark, splits=SPLITS, extra=()):
    when = dt.datetime(2001, 1, 1)
    rows = [(s, d, "split", r, "share_count", "backward", "exchange_bulletin", when) for s, d, r in splits]
    return spark.createDataFrame(rows + list(extra), ACTIONS)


def test_cumulative_multipliers_and_asof_lookup(spark):
    log = actions.build_split_log(split_actions(spark))
    probes = [
        ("UNVR", D(2003, 1, 1), 1.0), ("UNVR", D(2003, 8, 6), 10.0), ("UNVR", D(2003, 9, 1), 10.0),
        ("ASII", D(2004, 2, 28), 1.0), ("ASII", D(2004, 3, 1), 10.0),
        ("BBCA", D(2004, 1, 1), 1.0), ("BBCA", D(2004, 5, 28), 2.0), ("BBCA", D(2004, 6, 1), 2.0),
        ("BBCA", D(2007, 6, 24), 2.0), ("BBCA", D(2007, 6, 25), 4.0), ("BBCA", D(2007, 7, 1), 4.0),
        ("TLKM", D(2004, 8, 22), 1.0), ("TLKM", D(2004, 8, 23), 2.0), ("XXXX", D(2004, 8, 23), 1.0),
    ]
    df = spark.createDataFrame([(s, d) for s, d, _ in probes], "symbol string, trade_date date")
    got = {(r.symbol, r.trade_date): r.multiplier for r in actions.with_multiplier(df, log).collect()}
    assert got == {(s, d): m for s, d, m in probes}


def test_splits_on_one_day_collapse_and_recover(spark):
    extra = [
        ("ZZZZ", D(2005, 1, 3), "split", 2.0, "share_count", "backward", "exchange_bulletin", dt.datetime(2005, 1, 1)),
        ("ZZZZ", D(2005, 1, 3), "split", 5.0, "share_count", "backward", "exchange_bulletin", dt.datetime(2005, 1, 1)),
        # The same event from the second registrar counts once.
        ("ZZZZ", D(2005, 1, 3), "split", 5.0, "share_count", "backward", "registrar_notice", dt.datetime(2005, 1, 2)),
        ("ZZZZ", D(2005, 6, 1), "rights_issue", 1.2, "dilution", "none", "exchange_bulletin", dt.datetime(2005, 1, 2)),
        ("ZZZZ", D(2005, 7, 1), "reverse_split", 0.5, "share_count", "backward", "exchange_bulletin", dt.datetime(2005, 1, 2)),
    ]
    log = actions.build_split_log(split_actions(spark, [], extra)).orderBy("ex_date").collect()
    assert [(r.ex_date, r.split_ratio, r.cumulative_multiplier) for r in log] == [
        (D(2005, 1, 3), 10.0, 10.0),
        (D(2005, 7, 1), 0.5, 5.0),
    ]
    recovered = actions.recovered_ratios(actions.build_split_log(split_actions(spark, [], extra))).collect()
    assert all(r.recovered_ratio == pytest.approx(r.split_ratio) for r in recovered)


def _prices(spark, rows):
    return spark.createDataFrame(
        [(s, d, c, c, c) for s, d, c in rows], "symbol string, trade_date date, close double, low double, high double"
    )


@pytest.mark.parametrize(
    "closes,passed",
    [((3200.0, 1600.0, 1625.0), True), ((3200.0, 3150.0, 3175.0), False)],
)
def test_split_validation(spark, closes, passed):
    log = actions.build_split_log(split_actions(spark, [("BBCA", D(2004, 5, 28), 2.0)]))
    days = [D(2004, 5, 27), D(2004, 5, 28), D(2004, 5, 31)]
    prices = _prices(spark, [("BBCA", d, c) for d, c in zip(days, closes)])
    (row,) = actions.validate_splits(prices, log).collect()
    assert row.passed is passed
    assert row.before_date == D(2004, 5, 27) and row.after_date == D(2004, 5, 28)


def test_split_validation_fails_without_a_before_bar(spark):
    log = actions.build_split_log(split_actions(spark, [("BBCA", D(2004, 5, 28), 2.0)]))
    (row,) = actions.validate_splits(_prices(spark, [("BBCA", D(2004, 5, 28), 1600.0)]), log).collect()
    assert row.passed is False and row.before_date is None


def test_back_adjustment_ignores_later_splits(spark):
    days = list(weekdays(D(2004, 1, 1), D(2004, 12, 31)))
    prices = _prices(spark, [("BBCA", d, 3100.0) for d in days] + [("ASII", d, 500.0) for d in days])
    log = actions.build_split_log(split_actions(spark))
    adjusted = {(r.symbol, r.trade_date): r.close_adj for r in actions.adjust_for_splits(prices, log).collect()}
    assert adjusted[("BBCA", D(2004, 5, 27))] == 1550.0
    assert adjusted[("BBCA", D(2004, 5, 28))] == 3100.0
    assert adjusted[("BBCA", D(2004, 12, 31))] == 3100.0
    assert adjusted[("ASII", D(2004, 2, 27))] == 50.0
    assert adjusted[("ASII", D(2004, 3, 1))] == 500.0


def test_event_window_anchors_on_the_earlier_bar_on_ties(spark):
    prices = _prices(spark, [("AAAA", d, float(i)) for i, d in enumerate([D(2004, 3, 1), D(2004, 3, 3), D(2004, 3, 5)])])
    log = actions.build_split_log(split_actions(spark, [("AAAA", D(2004, 3, 2), 2.0), ("NONE", D(2004, 3, 2), 2.0)]))
    rows = actions.event_windows(prices.withColumn("volume", F.lit(1)), log).orderBy("offset").collect()
    assert [(r.offset, r.label, r.trade_date) for r in rows] == [
        (0, "T", D(2004, 3, 1)),
        (1, "T+1", D(2004, 3, 3)),
        (2, "T+2", D(2004, 3, 5)),
    ]
    assert rows[0].anchor_days == -1


def _master_rows(spark, symbol, days, flags=None):
    flags = flags or [False] * len(days)
    rows = [(d, symbol, 1.0, 1.0, 1.0, 1.0, 1.0, 1, 1.0, None, f, "primary", True) for d, f in zip(days, flags)]
    from marketprep.schemas import PRICE_MASTER

    return spark.createDataFrame(rows, PRICE_MASTER)


def test_volume_and_liquidity_are_comparable_across_a_split(spark):
    days = [D(2005, 1, d) for d in range(3, 9)]
    bars = _master_rows(spark, "AAAA", days).unionByName(_master_rows(spark, "BBBB", days[:1]))
    # 100 shares a day before a 2:1 split on the 6th, 200 from then on; one day without volume.
    volume = F.when(F.col("trade_date") == days[1], None).when(F.col("trade_date") < days[3], 100).otherwise(200)
    split_log = spark.createDataFrame(
        [("AAAA", days[3], 2.0, 2.0, True, "x"), ("BBBB", days[3], 2.0, 2.0, True, "x")], SPLIT_LOG
    )
    rows = actions.adjust_volume(bars.withColumn("volume", volume.cast("bigint")), split_log).orderBy("symbol", "trade_date").collect()
    assert [r.volume_adj for r in rows] == [200.0, None, 200.0, 200.0, 200.0, 200.0, 100.0]
    assert [r.liquidity_adj for r in rows] == [None] * 5 + [1.0, None]
    assert {r.turnover for r in rows} == {1.0}


def test_total_returns_count_payments_on_the_next_bar(spark):
    closes = [(D(2005, 1, 3), 1000.0), (D(2005, 1, 4), 980.0), (D(2005, 1, 7), 980.0), (D(2005, 1, 10), None)]
    adjusted = spark.createDataFrame([("AAAA", d, c) for d, c in closes], "symbol string, trade_date date, close_adj double")
    # On the first bar, on the second, between two bars (twice, before a 2:1 split), and after the last bar.
    paid = [(D(2005, 1, 3), 7.0), (D(2005, 1, 4), 60.0), (D(2005, 1, 5), 98.0), (D(2005, 1, 6), 98.0), (D(2005, 1, 11), 5.0)]
    ledger = spark.createDataFrame([("AAAA", d, a) for d, a in paid], "symbol string, ex_date date, amount double")
    split_log = spark.createDataFrame([("AAAA", D(2005, 1, 7), 2.0, 2.0, True, "x")], SPLIT_LOG)
    rows = total_returns(adjusted, ledger, split_log).orderBy("trade_date").collect()
    assert [r.dividend_adj for r in rows] == [0.0, 30.0, 98.0, 0.0]
    assert [r.total_return and round(r.total_return, 9) for r in rows] == [None, 0.01, 0.1, None]


def test_gap_boundaries(spark):
    m = _master_rows(spark, "AAAA", [D(2005, 1, 3), D(2005, 1, 10), D(2005, 1, 18)])
    got = [(r.prev_date, r.business_days) for r in continuity.gaps(m).collect()]
    # Monday to the next Monday is 5 business days (no gap); Monday to the Tuesday after is 6.
    assert got == [(D(2005, 1, 10), 6)]


def test_gap_verdict_needs_more_than_80_percent_short(spark):
    schema = "symbol string, prev_date date, next_date date, calendar_days int, business_days int"
    rows = [("A", D(2005, 1, 1), D(2005, 1, 2), 9, 6)] * 8 + [("A", D(2005, 1, 1), D(2005, 1, 2), 20, 15)] * 2
    (row,) = continuity.verdict_of_gaps(spark.createDataFrame(rows, schema)).collect()
    assert (row.gaps, row.short, row.status) == (10, 8, "fail")
    (empty,) = continuity.verdict_of_gaps(spark.createDataFrame([], schema)).collect()
    assert empty.status == "pass" and empty.share is None


def test_yearly_anomaly_boundaries(spark):
    frames = []
    for symbol, year, n in [("A", 2004, 199), ("B", 2004, 200), ("C", 2004, 260), ("D", 2004, 261)]:
        days = list(weekdays(D(year, 1, 1), D(year, 12, 31)))[:n] if n <= 262 else []
        frames.append(_master_rows(spark, symbol, days))
    m = frames[0]
    for f in frames[1:]:
        m = m.unionByName(f)
    got = {(r.symbol, r.year, r.rows) for r in continuity.yearly_anomalies(m, years=[2004]).collect()}
    assert got == {("A", 2004, 199), ("D", 2004, 261)}


def test_outlier_audit_thresholds(spark):
    days = list(weekdays(D(2005, 1, 1), D(2005, 12, 31)))[:100]
    m = _master_rows(spark, "AAAA", days, [i < 2 for i in range(100)])
    rows = {r.symbol: r for r in quality.outlier_shares(m).collect()}
    assert rows["AAAA"].pct == 2.0 and rows["AAAA"].status == "pass"
    assert rows[None].status == "fail"
    (total,) = quality.outlier_shares(m.limit(0)).collect()
    assert total.symbol is None and total.status == "pass" and total.rows == 0


def test_row_count_reconciliation(spark):
    days = list(weekdays(D(2005, 1, 1), D(2005, 12, 31)))[:99]
    m = _master_rows(spark, "AAAA", days)
    issuers = spark.createDataFrame(
        [("AAAA", "PT A", "main", D(1990, 1, 1), 100), ("BBBB", "PT B", "main", D(1990, 1, 1), 50), ("CCCC", "PT C", "main", D(1990, 1, 1), None)],
        "symbol string, issuer_name string, board string, listed_on date, expected_rows bigint",
    )
    got = {r.symbol: (r.actual, r.status) for r in quality.row_reconciliation(m, issuers).collect()}
    assert got == {"AAAA": (99, "fail"), "BBBB": (0, "fail"), "CCCC": (0, "n/a")}


def test_price_rules_treat_nulls_differently(spark):
    from marketprep.schemas import PRICE_MASTER

    rows = [
        (D(2005, 1, 3), "AAAA", 1.0, 2.0, 1.0, None, None, 1, None, None, False, "p", True),
        (D(2005, 1, 4), "AAAA", 1.0, 1.0, 2.0, 1.5, 1.5, 1, None, None, False, "p", True),
        (D(2005, 1, 5), "AAAA", 1.0, 2.0, 1.0, 0.0, 0.0, 1, None, None, False, "p", True),
    ]
    m = spark.createDataFrame(rows, PRICE_MASTER)
    assert quality.nonpositive_rows(m).count() == 1
    assert {r.trade_date for r in quality.high_low_rows(m).collect()} == {D(2005, 1, 4)}
    # A null close, an inverted range and a close below low all leave [low, high].
    assert {r.trade_date for r in quality.close_range_rows(m).collect()} == {D(2005, 1, 3), D(2005, 1, 4), D(2005, 1, 5)}
    counts = {(r.rule, r.symbol): (r.valid, r.invalid) for r in quality.rule_counts(m).collect()}
    assert counts[("close_range", "AAAA")] == (0, 3)
    assert counts[("nonpositive_close", "AAAA")] == (2, 1)


def test_dividend_summary_rounds_to_two_places(spark):
    ledger = spark.createDataFrame(
        [("PT X", "XXXX", D(2002 + i, 6, 1), a, "IDR", "tapeline") for i, a in enumerate([250.0, 300.0, 350.0, 400.0, 500.0, 625.0])],
        "issuer string, symbol string, ex_date date, amount double, currency string, source string",
    )
    (row,) = ledger_summary(ledger).collect()
    assert (row.payments, row.total, row.mean, row.min, row.max) == (6, 2425.0, 404.17, 250.0, 625.0)


def test_largest_gap_earliest_wins_and_single_bar_has_none(spark):
    m = _master_rows(spark, "AAAA", [D(2005, 1, 3), D(2005, 1, 6), D(2005, 1, 7), D(2005, 1, 10)]).unionByName(
        _master_rows(spark, "BBBB", [D(2005, 1, 3)])
    )
    rows = {r.symbol: r for r in continuity.availability(m).collect()}
    a = rows["AAAA"]
    assert (a.rows, a.largest_gap_days, a.gap_before, a.gap_after) == (4, 3, D(2005, 1, 3), D(2005, 1, 6))
    b = rows["BBBB"]
    assert (b.rows, b.largest_gap_days, b.gap_before, b.gap_after) == (1, None, None, None)


def test_dividend_yield_uses_the_last_close_on_or_before_the_ex_date(spark):
    from marketprep.plans.dividends import yields

    days = [D(2004, 6, 1), D(2004, 6, 2), D(2004, 6, 4)]
    master_rows = _master_rows(spark, "AAAA", days).withColumn(
        "close", F.when(F.col("trade_date") == D(2004, 6, 4), None).otherwise(F.lit(200.0))
    )
    ledger = spark.createDataFrame(
        [("PT A", "AAAA", D(2004, 6, 3), 10.0, "IDR", "q"), ("PT A", "AAAA", D(2004, 6, 4), 10.0, "IDR", "q"),
         ("PT A", "AAAA", D(2004, 5, 1), 10.0, "IDR", "q")],
        "issuer string, symbol string, ex_date date, amount double, currency string, source string",
    )
    got = {r.ex_date: (r.price_date, r.close, r.yield_pct) for r in yields(ledger, master_rows).collect()}
    assert got == {
        D(2004, 6, 3): (D(2004, 6, 2), 200.0, 5.0),
        D(2004, 6, 4): (D(2004, 6, 4), None, None),  # the matched bar's close is missing
        D(2004, 5, 1): (None, None, None),
    }


def test_overview_of_an_empty_master_is_one_row(spark):
    m = _master_rows(spark, "AAAA", [D(2005, 1, 3)]).limit(0)
    (row,) = quality.overview(m).collect()
    assert (row.rows, row.symbols, row.symbol_list, row.first_date, row.last_date) == (0, 0, [], None, None)
    days = [D(2005, 1, 3), D(2005, 1, 4)]
    both = _master_rows(spark, "ZZZZ", days).unionByName(_master_rows(spark, "AAAA", days[:1]))
    (row,) = quality.overview(both).collect()
    assert (row.rows, row.symbols, row.symbol_list, row.first_date, row.last_date) == (
        3, 2, ["AAAA", "ZZZZ"], D(2005, 1, 3), D(2005, 1, 4)
    )


def test_top_n_reports_keep_n_with_ties_by_symbol(spark):
    from marketprep.plans import analytics
    from marketprep.schemas import PRICE_MASTER

    day = D(2005, 1, 3)
    rows = [(day, f"S{i:03d}", 1.0, 1.0, 2.0, 1.5, 1.5, 1, float(100 - i // 2), None, False, "p", True) for i in range(30)]
    m = spark.createDataFrame(rows, PRICE_MASTER)
    leaders = [(r.rank, r.symbol) for r in analytics.turnover_leaders(m).orderBy("rank").collect()]
    # Turnover ties come in pairs; the smaller symbol ranks first.
    assert leaders == [(i + 1, f"S{i:03d}") for i in range(10)]
    samples = quality.rule_samples(m).collect()
    # Every row has high below low: the first ten by symbol are sampled for both rules.
    assert {r.rule for r in samples} == {"high_low", "close_range"}
    for rule in ("high_low", "close_range"):
        got = sorted((r.rank, r.symbol) for r in samples if r.rule == rule)
        assert got == [(i + 1, f"S{i:03d}") for i in range(10)]


def test_weekend_is_reported_before_holiday(spark):
    days = [D(2005, 1, 1), D(2005, 1, 3), D(2005, 1, 4)]  # Saturday, Monday, Tuesday
    holidays = spark.createDataFrame(
        [(D(2005, 1, 1), "New Year"), (D(2005, 1, 3), "made-up holiday for the test")],
        "holiday_date date, description string",
    )
    got = {r.trade_date: r.reason for r in quality.non_trading_rows(_master_rows(spark, "AAAA", days), holidays).collect()}
    assert got == {D(2005, 1, 1): "weekend", D(2005, 1, 3): "holiday"}
    events = split_actions(spark, [("AAAA", d, 2.0) for d in days])
    checks = {r.ex_date: (r.valid, r.reason) for r in actions.trading_day_check(events, holidays).collect()}
    assert checks == {D(2005, 1, 1): (False, "weekend"), D(2005, 1, 3): (False, "holiday"), D(2005, 1, 4): (True, None)}


def test_monthly_bar_keeps_a_missing_first_open(spark):
    from marketprep.plans import analytics
    from marketprep.schemas import PRICE_MASTER

    rows = [
        (D(2005, 1, 3), "AAAA", None, 12.0, 9.0, 10.0, 10.0, 100, 1000.0, None, False, "p", True),
        (D(2005, 1, 4), "AAAA", 10.5, 13.0, None, 11.0, 11.0, None, None, None, False, "p", True),
        (D(2005, 2, 1), "AAAA", 11.0, 11.0, 11.0, None, None, None, None, None, False, "p", True),
    ]
    got = {r.month: r for r in analytics.monthly_resample(spark.createDataFrame(rows, PRICE_MASTER)).collect()}
    jan, feb = got[D(2005, 1, 1)], got[D(2005, 2, 1)]
    assert (jan.open, jan.high, jan.low, jan.close, jan.volume, jan.turnover, jan.bars) == (None, 13.0, 9.0, 11.0, 100, 1000.0, 2)
    assert (feb.close, feb.volume, feb.turnover, feb.bars) == (None, None, None, 1)


def test_null_warning_and_yearly_change_boundaries(spark):
    from marketprep.plans import analytics
    from marketprep.schemas import PRICE_MASTER

    days = list(weekdays(D(2005, 1, 1), D(2005, 12, 31)))[:20]
    rows = [(d, "AAAA", 1.0, 1.0, 1.0, 0.0 if i == 0 else 2.0, 1.0, 1, 1.0, None if i == 0 else 1.0, False, "p", True)
            for i, d in enumerate(days)]
    m = spark.createDataFrame(rows, PRICE_MASTER)
    nulls = {r.column: (r.nulls, r.pct, r.warn) for r in quality.null_counts(m).collect()}
    # One null in twenty is exactly 5%, which does not warn.
    assert nulls == {"liquidity_score": (1, 5.0, False)}
    (year,) = analytics.yearly_profile(m).collect()
    assert (year.first_close, year.last_close, year.change_pct) == (0.0, 2.0, None)


def test_vendor_split_reconciliation_statuses(spark):
    candidates = spark.createDataFrame(
        [("AAAA", D(2004, 5, 28), 2.0), ("AAAA", D(2004, 5, 28), 0.0), ("BBBB", D(2004, 6, 1), 5.0),
         ("CCCC", D(2004, 7, 1), 4.0), ("CCCC", D(2004, 7, 2), 0.0)],
        "symbol string, trade_date date, stock_splits double",
    )
    log = actions.build_split_log(
        split_actions(spark, [("AAAA", D(2004, 5, 28), 2.0), ("BBBB", D(2004, 6, 1), 2.0), ("DDDD", D(2004, 8, 2), 10.0)])
    )
    got = {(r.symbol, r.day): r.status for r in actions.reconcile_vendor_splits(candidates, log).collect()}
    assert got == {
        ("AAAA", D(2004, 5, 28)): "match",
        ("BBBB", D(2004, 6, 1)): "ratio_differs",
        ("CCCC", D(2004, 7, 1)): "vendor_only",
        ("DDDD", D(2004, 8, 2)): "log_only",
    }


def test_disagreement_tolerance_is_strict(spark):
    rows = [
        ("win", "AAAA", D(2005, 1, 3), None, None, None, 100.0, 1.0, 1),
        ("lose", "AAAA", D(2005, 1, 3), None, None, None, 102.0, 1.0, 2),  # exactly 2%: not listed
        ("win", "AAAA", D(2005, 1, 4), None, None, None, 100.0, 1.0, 1),
        ("lose", "AAAA", D(2005, 1, 4), None, None, None, 102.5, 1.0, 2),
        ("win", "AAAA", D(2005, 1, 5), None, None, None, 0.0, 1.0, 1),
        ("lose", "AAAA", D(2005, 1, 5), None, None, None, 5.0, 1.0, 2),  # zero winner: skipped
    ]
    current = spark.createDataFrame(rows, CURRENT)
    sources = spark.createDataFrame([("win", True, 1, 1, 1.0, None), ("lose", True, 2, 2, 1.0, None)], SOURCES)
    got = [(r.trade_date, r.source, r.winner_source, round(r.rel_diff, 6))
           for r in master.disagreements(current, master.merge_sources(current, sources)).collect()]
    assert got == [(D(2005, 1, 4), "lose", "win", 0.025)]
