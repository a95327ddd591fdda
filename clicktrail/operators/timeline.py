"""Running totals over each visitor's timeline, however busy the visitor.

A timeline has one row per ``visitor_id`` and instant ``at``. A plain window per visitor would send a
shared cookie, which can hold a third of all visits, to one task. Here the timeline is cut into clock
hours: one window runs within each hour, one aggregate per hour is carried on to the visitor's later
hours, and the two are put together. An hour has at most 3.6 million instants of a clock that logs
milliseconds, and a visitor has at most as many carried rows as the history has hours, so no task
grows with the number of visits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def hour_number(at: Column) -> Column:
    """Clock hours since 1970, free of time zones."""
    return F.unix_date(F.to_date(at)) * 24 + F.hour(at)


def running(events: DataFrame, sums: Sequence[str] = (), latest: Sequence[str] = (), onwards: bool = False) -> DataFrame:
    """``events`` with columns replaced by their running sum (``sums``) or maximum (``latest``).

    Each row covers its visitor's rows up to and including itself, or from itself on if ``onwards``.
    ``events`` has one row per ``visitor_id`` and ``at``, neither NULL. NULL values add nothing.
    """
    direction = F.desc if onwards else F.asc
    within = Window.partitionBy("visitor_id", "hour").orderBy(direction("at")).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("visitor_id").orderBy(direction("hour")).rowsBetween(Window.unboundedPreceding, -1)
    reducers = {**{c: F.sum for c in sums}, **{c: F.max for c in latest}}

    slotted = events.withColumn("hour", hour_number(F.col("at")))
    per_hour = slotted.groupBy("visitor_id", "hour").agg(*(reduce(c).alias(c) for c, reduce in reducers.items()))
    carried = per_hour.select(
        "visitor_id", "hour", *(reduce(c).over(before).alias(f"carried_{c}") for c, reduce in reducers.items())
    )
    own = slotted.withColumns({c: reduce(c).over(within) for c, reduce in reducers.items()})
    both = own.join(carried, ["visitor_id", "hour"])
    totals = {c: F.coalesce(F.col(c), F.lit(0)) + F.coalesce(F.col(f"carried_{c}"), F.lit(0)) for c in sums}
    maxima = {c: F.greatest(F.col(c), F.col(f"carried_{c}")) for c in latest}
    return both.withColumns(totals | maxima).select(*events.columns)
