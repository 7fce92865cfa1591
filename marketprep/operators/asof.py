"""As-of lookups: for each probe row, the nearest event row on one side in time.

Spark has no public as-of join, and a range join would emit every
(probe, earlier event) pair.  Here probes and events are stacked into one
table, sorted once per key within a window, and a running ``last(...,
ignorenulls)`` carries the latest event forward to each probe.  The work is
linear in rows; each window partition is one key's rows (for market data a
symbol's history), so no pairs are ever formed.

Several lookups (say, the last event before and the first event at or after)
share one stacked table: they differ only in sort order inside the same
partition, so they cost one shuffle together.

The matched event is carried as one struct, so an event whose value
columns are NULL still counts as a match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_PROBE, _EVENT = 0, 1


def asof_lookups(
    probes: DataFrame,
    events: DataFrame,
    by: list[str],
    probe_time: str,
    event_time: str,
    values: list[str],
    lookups: list[tuple[str, str, bool]],
) -> DataFrame:
    """Adds one struct column per lookup holding the matched event's ``values``.

    Each lookup is ``(alias, direction, inclusive)``.  ``"backward"`` matches
    the latest event at or before the probe time (strictly before when not
    inclusive); ``"forward"`` the earliest event at or after it (strictly
    after when not inclusive).  No match gives NULL.  One output row per probe.
    """
    value_struct = F.struct(*(F.col(v) for v in values))
    event_type = events.select(value_struct.alias("v")).schema["v"].dataType
    probe_cols = probes.columns
    probe_type = probes.select(F.struct(*probe_cols).alias("p")).schema["p"].dataType
    stacked = probes.select(
        *(F.col(k) for k in by),
        F.col(probe_time).alias("_t"),
        F.lit(_PROBE).alias("_kind"),
        F.struct(*probe_cols).alias("_probe"),
        F.lit(None).cast(event_type).alias("_event"),
    ).unionByName(
        events.select(
            *(F.col(k) for k in by),
            F.col(event_time).alias("_t"),
            F.lit(_EVENT).alias("_kind"),
            F.lit(None).cast(probe_type).alias("_probe"),
            value_struct.alias("_event"),
        )
    )
    matches = []
    for alias, direction, inclusive in lookups:
        if direction not in ("backward", "forward"):
            raise ValueError(f"unknown direction {direction!r}")
        time_order = F.col("_t").asc() if direction == "backward" else F.col("_t").desc()
        # At equal times an inclusive lookup must see the event before the probe.
        kind_order = F.col("_kind").desc() if inclusive else F.col("_kind").asc()
        w = Window.partitionBy(*by).orderBy(time_order, kind_order).rowsBetween(Window.unboundedPreceding, 0)
        matches.append(F.last("_event", ignorenulls=True).over(w).alias(alias))
    carried = stacked.select("_probe", *matches)
    return carried.where(F.col("_probe").isNotNull()).select(
        *(F.col(f"_probe.{c}").alias(c) for c in probe_cols), *(F.col(a) for a, _, _ in lookups)
    )


def asof_lookup(
    probes: DataFrame,
    events: DataFrame,
    by: list[str],
    probe_time: str,
    event_time: str,
    values: list[str],
    direction: str = "backward",
    inclusive: bool = True,
    alias: str = "match",
) -> DataFrame:
    """One as-of lookup: adds struct column ``alias`` (NULL when nothing matches)."""
    return asof_lookups(probes, events, by, probe_time, event_time, values, [(alias, direction, inclusive)])
