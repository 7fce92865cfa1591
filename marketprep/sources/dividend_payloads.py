"""Extraction of dividend payments from raw vendor responses.

Two payload kinds are supported, both parsed with Spark's own JSON and
regular-expression functions so the work stays in the JVM and scales with
the number of responses:

* JSON chart payloads: one payment per entry of
  ``chart.result[0].events.dividends``, keyed by epoch seconds.  A null,
  truncated or non-JSON body, a null result or a missing path gives no rows.
* HTML pages: the first ``<table>`` with id ``dividendHistory``, else the
  first with class ``dividendTbl``.  Rows after the header are numbered from
  1; rows with fewer than three ``<td>`` cells are skipped.  Cell text has
  its tags removed and is trimmed.  Cell 0 is a month/day/year date, cell 1
  an amount with thousands commas.  A table inside a cell adds text to that
  cell, but no rows or cells; end tags of rows and cells may be missing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketprep.functions.columns import epoch_seconds_market_date

CURRENCY = "IDR"
JSON_TYPE = "application/json"
HTML_TYPE = "text/html"

# The part of a chart payload that carries dividends.
CHART_SCHEMA = (
    "array<struct<chart: struct<result: array<struct<events: struct<"
    "dividends: map<string, struct<amount: string>>>>>>>>"
)

# The page from the dividend table on: by id first, else by class.
# Tag and attribute names may be in any case, values only as written here, with or without quotes.
_TABLE_BY_ID = r"""(?s)<(?i:table)\b[^>]*\s(?i:id)\s*=\s*(?:"dividendHistory"|'dividendHistory'|dividendHistory(?=[\s>]))[^>]*>(.*)$"""
_TABLE_BY_CLASS = r"""(?s)<(?i:table)\b[^>]*\s(?i:class)\s*=\s*(?:"dividendTbl"|'dividendTbl'|dividendTbl(?=[\s>]))[^>]*>(.*)$"""
_COMMENT = r"(?s)<!--.*?-->"
# A row runs from its <tr> to the next <tr> or the end of the table.
_ROW = r"(?is)<tr\b[^>]*>(.*?)(?=<tr\b|$)"
# A cell runs from its <td> to the next tag of a cell or row, or the end of the row.
_CELL = r"(?is)<td\b[^>]*>(.*?)(?=</?t[dhr]\b|$)"

_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"

YEARS = (2002, 2007)


def _number(text: Column) -> Column:
    """A decimal number, or NULL; words and suffixes that a cast would accept do not count."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def json_dividends(responses: DataFrame) -> DataFrame:
    """Payments from JSON chart payloads: response_id, source, vendor_symbol, ex_date, amount, currency."""
    # Read as the only element of an array, a body with text after its object is malformed.
    parsed = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), CHART_SCHEMA, {"allowSingleQuotes": "false"})
    payloads = responses.where(F.col("content_type") == JSON_TYPE).select(
        "response_id", "source", "vendor_symbol", parsed.alias("_j")
    )
    payloads = payloads.where(F.size("_j") == 1)
    first = F.get(F.get("_j", 0).getField("chart").getField("result"), 0)
    entries = payloads.select(
        "response_id", "source", "vendor_symbol", F.explode(first.getField("events").getField("dividends"))
    )
    return entries.select(
        "response_id",
        "source",
        "vendor_symbol",
        epoch_seconds_market_date(F.col("key").try_cast("bigint")).alias("ex_date"),
        F.coalesce(_number(F.col("value.amount")), F.lit(0.0)).alias("amount"),
        F.lit(CURRENCY).alias("currency"),
    )


def _cell_text(c: Column) -> Column:
    """Cell content with tags removed and surrounding white space trimmed."""
    return F.regexp_replace(F.regexp_replace(c, r"<[^>]*>", ""), r"^\s+|\s+$", "")


def _own_content(rest: Column) -> Column:
    """Content of the table that ``rest`` starts in, up to its end tag or that of the page.

    The page is cut before each table tag and the depth counted along the
    pieces; those that lie in an inner table lose their tags.
    """

    def step(state: Column, piece: Column) -> Column:
        change = F.when(piece.rlike(r"^(?i)</table\b"), -1).when(piece.rlike(r"^(?i)<table\b"), 1).otherwise(0)
        depth = F.when(state["depth"] > 0, state["depth"] + change).otherwise(0)
        text = F.when(depth == 1, piece).when(depth > 1, F.regexp_replace(piece, r"<[^>]*>", "")).otherwise("")
        return F.struct(depth.alias("depth"), F.concat(state["kept"], F.array(text)).alias("kept"))

    start = F.struct(F.lit(1).alias("depth"), F.array().cast("array<string>").alias("kept"))
    pieces = F.split(rest, r"(?i)(?=</?table\b)")
    return F.aggregate(pieces, start, step, lambda state: F.array_join(state["kept"], ""))


def dividend_table_rows(responses: DataFrame) -> DataFrame:
    """Data rows of each page's dividend table with at least three cells.

    Columns: response_id, source, vendor_symbol, row_number, date_text,
    amount_text, ex_date (NULL when the date does not parse), amount (NULL
    when the amount does not parse).
    """
    pages = responses.where((F.col("content_type") == HTML_TYPE) & F.col("body").isNotNull())
    pages = pages.withColumn("body", F.regexp_replace("body", _COMMENT, ""))
    table = (
        F.when(F.col("body").rlike(_TABLE_BY_ID), F.regexp_extract("body", _TABLE_BY_ID, 1))
        .when(F.col("body").rlike(_TABLE_BY_CLASS), F.regexp_extract("body", _TABLE_BY_CLASS, 1))
    )
    tables = pages.select("response_id", "source", "vendor_symbol", table.alias("_rest")).where(
        F.col("_rest").isNotNull()
    ).withColumn("_table", _own_content(F.col("_rest")))
    rows = tables.select(
        "response_id",
        "source",
        "vendor_symbol",
        F.posexplode(F.regexp_extract_all("_table", F.lit(_ROW), 1)).alias("row_number", "_row"),
    ).where(F.col("row_number") > 0)
    cells = rows.withColumn("_cells", F.regexp_extract_all("_row", F.lit(_CELL), 1)).where(F.size("_cells") >= 3)
    texts = cells.select(
        "response_id",
        "source",
        "vendor_symbol",
        F.col("row_number").cast("int").alias("row_number"),
        _cell_text(F.col("_cells")[0]).alias("date_text"),
        _cell_text(F.col("_cells")[1]).alias("amount_text"),
    )
    month_day_year = F.col("date_text").rlike(r"^\d{1,2}/\d{1,2}/\d{4}$")
    return texts.withColumn(
        "ex_date", F.when(month_day_year, F.try_to_date("date_text", "M/d/yyyy"))
    ).withColumn("amount", _number(F.regexp_replace("amount_text", ",", "")))


def _in_years(years: tuple[int, int]) -> Column:
    return F.year("ex_date").between(years[0], years[1])


def html_dividends(responses: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """Payments from HTML dividend tables dated within ``years`` (inclusive)."""
    rows = dividend_table_rows(responses)
    return rows.where(F.col("ex_date").isNotNull() & _in_years(years) & F.col("amount").isNotNull()).select(
        "response_id",
        "source",
        "vendor_symbol",
        "row_number",
        "ex_date",
        "amount",
        F.lit(CURRENCY).alias("currency"),
    )


def html_rejects(responses: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """Table rows that cannot be parsed: a bad date, or a bad amount in a covered year."""
    rows = dividend_table_rows(responses)
    reason = F.when(F.col("ex_date").isNull(), "bad_date").when(
        _in_years(years) & F.col("amount").isNull(), "bad_amount"
    )
    return rows.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "response_id", "row_number", "date_text", "amount_text", "reason"
    )


def all_payments(responses: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """JSON and HTML payments stacked: response_id, source, vendor_symbol, ex_date, amount."""
    cols = ["response_id", "source", "vendor_symbol", "ex_date", "amount"]
    return json_dividends(responses).select(*cols).unionByName(html_dividends(responses, years).select(*cols))
