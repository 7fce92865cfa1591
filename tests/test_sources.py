"""Landed-bar normalization and dividend payload extraction on hand-built rows."""

from __future__ import annotations

import datetime as dt

from marketprep.schemas import VENDOR_BARS, VENDOR_RESPONSES
from marketprep.sources import dividend_payloads as dp
from marketprep.sources import vendor_bars as vb

D = dt.date


def test_bar_time_becomes_the_market_date(spark):
    rows = [
        ("2005-05-05 00:00:00+07:00", D(2005, 5, 5)),
        ("2004-12-02T17:00:00Z", D(2004, 12, 3)),  # evening UTC is the next market day
        ("2004-12-02T16:59:59Z", D(2004, 12, 2)),
        ("2005-01-25T09:00:00+07:00", D(2005, 1, 25)),
        ("2005-01-25T09:00:00.123+07:00", D(2005, 1, 25)),
        ("2005-01-25T09:00:00", None),  # no offset
        ("2005-02-30T00:00:00+07:00", None),  # no such day
        ("garbage", None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in rows], "bar_time string")
    got = {r.bar_time: r.trade_date for r in vb.with_trade_date(df).collect()}
    assert got == dict(rows)


def _bars(spark, rows):
    full = [(f, s, v, t, 1.0, 1.0, 1.0, c, vol, 0.0, 0.0) for f, s, v, t, c, vol in rows]
    return spark.createDataFrame(full, VENDOR_BARS)


def test_quarantine_reasons_in_order(spark):
    fetch_log = spark.createDataFrame(
        [(1, "a", "A.XJ", D(2002, 1, 1), D(2002, 4, 1), dt.datetime(2002, 4, 2), 1, "ok", None),
         (2, "a", "A.XJ", D(2002, 1, 1), D(2002, 4, 1), dt.datetime(2002, 4, 3), 3, "failed", "timeout")],
        "fetch_id bigint, source string, vendor_symbol string, range_start date, range_end date, "
        "started_at timestamp, attempts int, status string, error_message string",
    )
    symbol_map = spark.createDataFrame(
        [("a", "A.XJ", "AAAA"), ("off", "A XJ", "AAAA"), ("b", None, "AAAA")], "source string, vendor_symbol string, symbol string"
    )
    sources = spark.createDataFrame(
        [("a", True, 1, 1, 1.0, None), ("off", False, 2, 2, 1.0, "retired"), ("b", True, 3, 3, 1.0, None)],
        "source string, enabled boolean, priority int, source_order int, pause_seconds double, disabled_reason string",
    )
    bars = _bars(
        spark,
        [
            (9, "a", "A.XJ", "2002-01-02T00:00:00+07:00", 1.0, 1.0),  # fetch unknown
            (2, "a", "A.XJ", "2002-01-02T00:00:00+07:00", 1.0, 1.0),  # failed fetch
            (1, "a", "A.XJ", "2002-01-02", 1.0, 1.0),  # no time or offset
            (1, "a", "B.XJ", "2002-01-02T00:00:00+07:00", 1.0, 1.0),  # unknown code
            (1, "b", None, "2002-01-02T00:00:00+07:00", 1.0, 1.0),  # not configured for this vendor
            (1, "off", "A XJ", "2002-01-02T00:00:00+07:00", 1.0, 1.0),  # disabled vendor
            (1, "a", "A.XJ", "2001-12-31T16:59:59Z", 1.0, 1.0),  # still 2001 at UTC+07:00
            (1, "a", "A.XJ", "2001-12-31T17:00:00Z", 1.0, 1.0),  # 2002-01-01 at UTC+07:00
        ],
    )
    classified = vb.classify_bars(bars, fetch_log, symbol_map, sources)
    assert classified.count() == 8
    reasons = [r.reason for r in classified.orderBy("fetch_id").collect()]
    assert sorted(reasons, key=str) == sorted(
        ["failed_fetch", "failed_fetch", "bad_time", "unmapped", "unmapped", "disabled_source", "out_of_range", None], key=str
    )
    passing = vb.bar_candidates(bars, fetch_log, symbol_map, sources).collect()
    assert [(r.symbol, r.trade_date) for r in passing] == [("AAAA", D(2002, 1, 1))]


def _responses(spark, rows):
    when = dt.datetime(2008, 1, 1)
    full = [(i, s, v, when, ct, 200, body) for i, (s, v, ct, body) in enumerate(rows)]
    return spark.createDataFrame(full, VENDOR_RESPONSES)


def test_json_payloads(spark):
    # Payloads made up for the test: one complete, one missing an amount, and broken ones.
    good = '{"chart":{"result":[{"events":{"dividends":{"1022432400":{"amount":115.34,"date":1022432400},' \
           '"1056906000":{"date":1056906000}}}}],"error":null}}'
    rows = [
        ("tapeline", "A.XJ", "application/json", good),
        ("tapeline", "B.XJ", "application/json", good[:60]),
        ("tapeline", "C.XJ", "application/json", '{"chart":{"result":null,"error":{"code":"Not Found"}}}'),
        ("tapeline", "D.XJ", "application/json", None),
        ("tapeline", "E.XJ", "application/json", "<html><body>Internal error</body></html>"),
        ("tapeline", "F.XJ", "text/html", good),
    ]
    got = sorted((r.vendor_symbol, r.ex_date, r.amount) for r in dp.json_dividends(_responses(spark, rows)).collect())
    assert got == [("A.XJ", D(2002, 5, 27), 115.34), ("A.XJ", D(2003, 6, 30), 0.0)]


PAGE = """<html><body><table id="quoteTable"><tr><td>1/2/2003</td><td>9</td><td>x</td></tr></table>
<table id="dividendHistory"><tr><th>Ex-Dividend Date</th><th>Dividend</th><th>Type</th></tr>
<tr><td>6/22/1999</td><td>99.83</td><td>Cash</td></tr>
<tr><td>
      05/27/2002
      </td><td>1,096.00</td><td>Cash</td></tr>
<tr><td>2003-06-17</td><td>135.66</td><td>Cash</td></tr>
<tr><td>06/15/2005</td><td><span class="num">151.77</span></td><td>Cash</td></tr>
<tr><td>06/09/2006</td><td>--</td><td>Cash</td></tr>
<tr><td>07/23/2008</td><td>--</td><td>Cash</td></tr>
<tr><td>7/1/2007</td><td>12</td></tr>
</table></body></html>"""

CLASS_PAGE = """<html><body><table class="dividendTbl"><tr><th>Date</th></tr>
<tr><td>1/2/2004</td><td>7.5</td><td>Cash</td></tr></table></body></html>"""


def test_html_tables(spark):
    # Pages made up for the test: an unrelated table first, messy cells, short rows.
    responses = _responses(
        spark,
        [
            ("quotehub", "XJ:A", "text/html", PAGE),
            ("quotehub", "XJ:B", "text/html", CLASS_PAGE),
            ("quotehub", "XJ:C", "text/html", "<html><body><p>no table</p></body></html>"),
            ("quotehub", "XJ:D", "text/html", PAGE[: PAGE.index("06/15/2005")]),  # truncated
        ],
    )
    payments = sorted((r.vendor_symbol, r.row_number, r.ex_date, r.amount) for r in dp.html_dividends(responses).collect())
    assert payments == [
        ("XJ:A", 2, D(2002, 5, 27), 1096.0),
        ("XJ:A", 4, D(2005, 6, 15), 151.77),
        ("XJ:B", 1, D(2004, 1, 2), 7.5),
        ("XJ:D", 2, D(2002, 5, 27), 1096.0),
    ]
    rejects = sorted((r.response_id, r.row_number, r.date_text, r.amount_text, r.reason) for r in dp.html_rejects(responses).collect())
    # The bad amount in 2008 is outside the covered years, so it is dropped silently.
    assert rejects == [
        (0, 3, "2003-06-17", "135.66", "bad_date"),
        (0, 5, "06/09/2006", "--", "bad_amount"),
        (3, 3, "2003-06-17", "135.66", "bad_date"),
    ]


def test_only_whole_json_bodies_give_payments(spark):
    # Payloads made up for the test: text after the object, two objects, an amount sent as text.
    body = '{"chart":{"result":[{"events":{"dividends":{"1022432400":{"amount":%s}}}}]}}'
    rows = [
        ("tapeline", "A.XJ", "application/json", body % "1.5" + " trailing"),
        ("tapeline", "B.XJ", "application/json", body % "1.5" + "," + body % "1.5"),
        ("tapeline", "C.XJ", "application/json", body % '"115.34"'),
        ("tapeline", "D.XJ", "application/json", ""),
        ("tapeline", "E.XJ", "application/json", (body % "1.5").replace('"', "'")),
    ]
    got = [(r.vendor_symbol, r.amount) for r in dp.json_dividends(_responses(spark, rows)).collect()]
    assert got == [("C.XJ", 115.34)]


def test_html_table_names_and_amounts_are_exact(spark):
    # Pages made up for the test: near misses of the table's id and class, and words that look like numbers.
    table = "<TABLE %s><tr><th>Date</th></tr><tr><td>1/2/2004</td><td>%s</td><td>Cash</td></tr></TABLE>"
    pages = [
        table % ('data-id="dividendHistory"', "1"),
        table % ('id="DIVIDENDHISTORY"', "1"),
        table % ('class="DividendTBL"', "1"),
        "<!-- " + table % ('id="dividendHistory"', "1") + " -->",
        table % ('ID="dividendHistory"', "7d"),
        table % ('ID="dividendHistory"', "NaN"),
        table % ('ID="dividendHistory"', "Infinity"),
        table % ('ID="dividendHistory"', "1,250.5"),
    ]
    responses = _responses(spark, [("quotehub", f"XJ:{i}", "text/html", page) for i, page in enumerate(pages)])
    assert [(r.vendor_symbol, r.amount) for r in dp.html_dividends(responses).collect()] == [("XJ:7", 1250.5)]
    assert sorted(r.amount_text for r in dp.html_rejects(responses).collect()) == ["7d", "Infinity", "NaN"]


def _fetches(spark, rows):
    return spark.createDataFrame(
        [(f, s, v, D(2005, 1, 1), D(2005, 4, 1), started, 1, "ok", None) for f, s, v, started in rows],
        "fetch_id bigint, source string, vendor_symbol string, range_start date, range_end date, "
        "started_at timestamp, attempts int, status string, error_message string",
    )


def test_duplicate_audit_tells_nan_from_null(spark):
    from marketprep.plans import feeds

    nan = float("nan")
    fetch_log = _fetches(spark, [(1, "a", "A.XJ", dt.datetime(2005, 4, 2))])
    symbol_map = spark.createDataFrame([("a", "A.XJ", "AAAA")], "source string, vendor_symbol string, symbol string")
    bars = _bars(
        spark,
        [
            (1, "a", "A.XJ", "2005-01-03T00:00:00+07:00", nan, 10.0),
            (1, "a", "A.XJ", "2005-01-03T00:00:00+07:00", nan, 10.0),  # exact copy: NaN equals NaN
            (1, "a", "A.XJ", "2005-01-03T00:00:00+07:00", None, 10.0),  # NULL differs from NaN
            (1, "a", "A.XJ", "2005-01-04T00:00:00+07:00", 5.0, 10.0),
            (1, "a", "A.XJ", "2005-01-04T00:00:00+07:00", 5.0, 10.0),
        ],
    )
    (row,) = feeds.duplicate_deliveries(vb.ok_mapped_bars(bars, fetch_log, symbol_map)).collect()
    assert (row.source, row.symbol, row.exact_copies, row.conflicting_dates) == ("a", "AAAA", 2, 1)


def test_revisions_compare_null_as_equal(spark):
    from marketprep.plans import feeds

    fetch_log = _fetches(
        spark,
        [(1, "a", "A.XJ", dt.datetime(2005, 4, 2)), (2, "a", "A.XJ", dt.datetime(2005, 5, 2)),
         (3, "a", "A.XJ", dt.datetime(2005, 6, 2))],
    )
    symbol_map = spark.createDataFrame([("a", "A.XJ", "AAAA")], "source string, vendor_symbol string, symbol string")
    sources = spark.createDataFrame(
        [("a", True, 1, 1, 1.0, None)],
        "source string, enabled boolean, priority int, source_order int, pause_seconds double, disabled_reason string",
    )
    bars = _bars(
        spark,
        [
            # 2005-01-03: re-delivered unchanged (a NULL close both times) - not a revision.
            (1, "a", "A.XJ", "2005-01-03T00:00:00+07:00", None, 10.0),
            (2, "a", "A.XJ", "2005-01-03T00:00:00+07:00", None, 10.0),
            # 2005-01-04: revised twice; the newest fetch is current, the one before it superseded.
            (1, "a", "A.XJ", "2005-01-04T00:00:00+07:00", 5.0, 10.0),
            (2, "a", "A.XJ", "2005-01-04T00:00:00+07:00", 6.0, 10.0),
            (3, "a", "A.XJ", "2005-01-04T00:00:00+07:00", 7.0, 12.0),
        ],
    )
    rows = feeds.revised_bars(vb.bar_candidates(bars, fetch_log, symbol_map, sources)).collect()
    assert [(r.trade_date, r.fetches, r.current_fetch_id, r.current_close, r.current_volume,
             r.previous_fetch_id, r.previous_close) for r in rows] == [(D(2005, 1, 4), 3, 3, 7.0, 12.0, 2, 6.0)]


def test_classification_keeps_one_row_per_landed_bar(spark):
    fetch_log = _fetches(spark, [(1, "a", "A.XJ", dt.datetime(2005, 4, 2))])
    # A code configured for two symbols (made up for the test) must not duplicate quarantine rows.
    symbol_map = spark.createDataFrame(
        [("a", "A.XJ", "AAAA"), ("a", "A.XJ", "AAAB")], "source string, vendor_symbol string, symbol string"
    )
    sources = spark.createDataFrame(
        [("a", True, 1, 1, 1.0, None)],
        "source string, enabled boolean, priority int, source_order int, pause_seconds double, disabled_reason string",
    )
    bars = _bars(
        spark,
        [(1, "a", "A.XJ", "2005-01-03T00:00:00+07:00", 1.0, 1.0), (1, "a", "A.XJ", "1999-01-04T00:00:00+07:00", 1.0, 1.0)],
    )
    classified = vb.classify_bars(bars, fetch_log, symbol_map, sources)
    assert classified.count() == 2
    assert sorted(r.reason or "" for r in classified.collect()) == ["", "out_of_range"]
    # Normalization maps the passing bar to both configured symbols.
    assert sorted(r.symbol for r in vb.bar_candidates(bars, fetch_log, symbol_map, sources).collect()) == ["AAAA", "AAAB"]


def test_fetch_outcomes_ignore_unknown_fetches(spark):
    from marketprep.plans import feeds

    fetch_log = spark.createDataFrame(
        [(1, "a", "A.XJ", D(2005, 1, 1), D(2005, 4, 1), dt.datetime(2005, 4, 2), 1, "ok", None),
         (2, "a", "A.XJ", D(2005, 1, 1), D(2005, 4, 1), dt.datetime(2005, 4, 3), 3, "ok", None),
         (3, "a", "A.XJ", D(2005, 4, 1), D(2005, 7, 1), dt.datetime(2005, 7, 2), 2, "failed", "made-up timeout")],
        "fetch_id bigint, source string, vendor_symbol string, range_start date, range_end date, "
        "started_at timestamp, attempts int, status string, error_message string",
    )
    bars = _bars(spark, [(f, "a", "A.XJ", "2005-01-03T00:00:00+07:00", 1.0, 1.0) for f in (1, 1, 2, 3, 9, 9)])
    got = {(r.source, r.status): (r.requests, r.retried, r.delivered_rows) for r in feeds.fetch_summary(fetch_log, bars).collect()}
    assert got == {("a", "ok"): (2, 1, 3), ("a", "failed"): (1, 1, 1)}


def test_html_table_names_need_no_quotes(spark):
    # Pages made up for the test: unquoted attributes, and longer names that only start alike.
    table = "<table %s><tr><th>Date</th></tr><tr><td>1/2/2004</td><td>%s</td><td>Cash</td></tr></table>"
    pages = [
        table % ("id=dividendHistory", "1"),
        table % ("class=dividendTbl width=9", "2"),
        table % ("id=dividendHistory2", "3"),
        table % ("class=dividendTbl", "4") + table % ("border=0 id=dividendHistory", "5"),
    ]
    responses = _responses(spark, [("quotehub", f"XJ:{i}", "text/html", page) for i, page in enumerate(pages)])
    found = {(r.vendor_symbol, r.amount) for r in dp.html_dividends(responses).collect()}
    assert found == {("XJ:0", 1.0), ("XJ:1", 2.0), ("XJ:3", 5.0)}


def test_html_tables_in_cells_and_missing_end_tags(spark):
    # Pages made up for the test: a table in a layout table, one in a cell, and cells and rows without end tags.
    inner = "<table><tr><td>3/3/2003</td><td>3</td><td>x</td></tr></table>"
    table = f"""<table id="dividendHistory"><tr><th>Date</th></tr>
      <tr><td>1/2/2004</td><td>7.5</td><td>Cash {inner} paid</td></tr>
      <tr><td>{inner}</td><td>1</td><td>Cash</td></tr>
      <tr><td>2/3/2005<td>8.5<td>Cash
      <tr><td>3/4/2006<td><table><tr><td>9.5</table><td>Cash</table>"""
    after = "<table><tr><td>5/5/2005</td><td>5</td><td>x</td></tr></table>"
    pages = [table + after, f"<table><tr><td>{table}</td><td>4/4/2004</td><td>4</td><td>x</td></tr></table>"]
    responses = _responses(spark, [("quotehub", f"XJ:{i}", "text/html", page) for i, page in enumerate(pages)])
    for page in range(2):
        own = responses.where(f"vendor_symbol = 'XJ:{page}'")
        found = sorted((r.row_number, r.ex_date, r.amount) for r in dp.html_dividends(own).collect())
        assert found == [(1, D(2004, 1, 2), 7.5), (3, D(2005, 2, 3), 8.5), (4, D(2006, 3, 4), 9.5)]
        assert [(r.row_number, r.date_text) for r in dp.html_rejects(own).collect()] == [(2, "3/3/20033x")]
