"""Per-symbol time-series features over daily bars.

All windows are partitioned by symbol and ordered by trade date.  A symbol
holds one row per trading day, so a partition is bounded by the length of
its history, whatever the number of symbols.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketprep.functions.columns import col_or_name


def by_symbol(key: str = "symbol", order: str = "trade_date") -> Window:
    return Window.partitionBy(key).orderBy(order)


def turnover(close: Column | str = "close", volume: Column | str = "volume") -> Column:
    """Close times volume in double precision, on the unrounded volume; NULL if either is NULL."""
    return col_or_name(close) * col_or_name(volume)


def liquidity_score(
    volume: str = "volume", n: int = 20, min_n: int = 5, key: str = "symbol", order: str = "trade_date"
) -> Column:
    """Volume over the mean volume of the last ``n`` rows, this one included.

    Defined when at least ``min_n`` of those volumes are non-null, the volume
    itself is non-null and the mean is non-zero, NULL otherwise;
    ``with_features`` then carries the latest earlier defined score forward
    into the undefined rows (NULL before the first one).
    """
    w = by_symbol(key, order)
    frame = w.rowsBetween(-(n - 1), 0)
    v = F.col(volume)
    mean = F.avg(v).over(frame)
    return F.when(v.isNotNull() & (F.count(v).over(frame) >= min_n) & (mean != 0), F.try_divide(v, mean))


def carry_forward(c: str, key: str = "symbol", order: str = "trade_date") -> Column:
    """Latest non-null value of ``c`` up to and including the current row."""
    return F.last(F.col(c), ignorenulls=True).over(
        by_symbol(key, order).rowsBetween(Window.unboundedPreceding, 0)
    )


def outlier_flag(close: str = "close", pct: float = 50.0, key: str = "symbol", order: str = "trade_date") -> Column:
    """True when the close moves more than ``pct`` percent from the previous bar.

    A move from 0 to a non-zero close counts; a missing side, the first bar
    and 0 to 0 do not.
    """
    c = F.col(close)
    prev = F.lag(c).over(by_symbol(key, order))
    move = F.abs(F.try_divide(c, F.when(prev != 0, prev)) - 1)
    return F.coalesce(
        F.when(prev == 0, c != 0).otherwise(move > F.lit(pct / 100.0)),
        F.lit(False),
    )


def with_features(
    bars: DataFrame, pct: float = 50.0, n: int = 20, min_n: int = 5, score: Column | None = None
) -> DataFrame:
    """Adds turnover, liquidity_score and outlier_flag to merged daily bars.

    ``score`` takes the place of the rolling score before it is carried forward.
    """
    return (
        bars.withColumn("turnover", turnover())
        .withColumn("_score", liquidity_score(n=n, min_n=min_n) if score is None else score)
        .withColumn("liquidity_score", carry_forward("_score"))
        .withColumn("outlier_flag", outlier_flag(pct=pct))
        .drop("_score")
    )
