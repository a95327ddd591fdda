"""Credit for paid channels by their removal effect in a Markov chain of clicks.

Each visitor with paid clicks walks from a start through the channels (source and medium) clicked to a won
deal or to none. A channel's removal effect is the share of wins lost if every walk ended at that channel.

The steps of all walks are counted in Spark, within clock hours of a visitor, with the last channel of
one hour passed on to the next, so a busy cookie's clicks never meet in one task. Only the
counted steps between channels reach the driver, where one matrix inverse gives all removal effects.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from clicktrail.functions.rules import PAID_MEDIUMS, WON_STATUS
from clicktrail.operators.attribution import paid_sessions
from clicktrail.operators.credit import won_deals
from clicktrail.operators.timeline import hour_number
from clicktrail.plans.runtime import computed_once

# Most pairs of consecutive channels that the driver takes. Channels are tags typed by people, so real
# histories have some thousand pairs; more of them mean that ids leak into the source tag.
MOST_PAIRS = 1_000_000


def channel_steps(clicks: DataFrame, ends: DataFrame) -> DataFrame:
    """``steps`` counted per pair of consecutive states, over the walks of all visitors.

    ``clicks`` has ``visitor_id``, ``at``, ``source`` and ``medium``; ``ends`` has the latest deal
    (``ends_at``) of visitors with deals, after which clicks are left out. ``before`` and ``after`` are
    channels; a NULL ``before`` is the start. At the end of a walk ``after`` is NULL and ``won`` is set.
    """
    channel = F.struct("source", "medium")
    counted = (
        clicks.groupBy("visitor_id", hour_number(F.col("at")).alias("hour"), "at", channel.alias("channel"))
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    by_hour = Window.partitionBy("visitor_id").orderBy("hour")
    hours = (
        clicks.groupBy("visitor_id", hour_number(F.col("at")).alias("hour"))
        .agg(F.min("at").alias("first_at"), F.max(F.struct("at", channel.alias("channel"))).alias("last"))
        .join(ends, "visitor_id", "left")
        .select(
            "visitor_id",
            "hour",
            "ends_at",
            F.lag("last.channel").over(by_hour).alias("earlier"),
            F.lead("first_at").over(by_hour).alias("later_at"),
        )
    )
    within = Window.partitionBy("visitor_id", "hour").orderBy("at", "channel")
    last_hour = F.col("later_at").isNull() | F.coalesce(F.col("later_at") > F.col("ends_at"), F.lit(False))
    walked = (
        counted.join(hours, ["visitor_id", "hour"])
        .filter(F.col("ends_at").isNull() | (F.col("at") <= F.col("ends_at")))
        .withColumn("before", F.coalesce(F.lag("channel").over(within), "earlier"))
        .withColumn("ended", F.lead("at").over(within).isNull() & last_hour)
    )

    def step(before: str, after: str | None, steps: Column) -> Column:
        to = F.col(after) if after else F.lit(None).cast("struct<source:string,medium:string>")
        won = F.lit(None).cast("boolean") if after else F.col("ends_at").isNotNull()
        return F.struct(F.col(before).alias("before"), to.alias("after"), won.alias("won"), steps.cast("long").alias("steps"))

    repeated = F.col("clicks") - 1
    taken = F.array(step("before", "channel", F.lit(1)), step("channel", "channel", repeated), step("channel", None, F.col("ended")))
    return (
        walked.select(F.inline(taken))
        .filter("steps > 0")
        .groupBy("before", "after", "won")
        .agg(F.sum("steps").alias("steps"))
    )


def removal_effects(steps: list[Row]) -> dict[tuple[str | None, str], float | None]:
    """Each channel's removal effect, from the rows of :func:`channel_steps`; None if no walk is won.

    With N the expected visits between channels, the chance to be won through channel c is the chance to
    reach c at all, N[start, c] / N[c, c], times the chance to win from there.
    """
    number = {tuple(c): i for i, c in enumerate({r["after"] for r in steps if r["after"]})}
    start = len(number)
    moves, won = np.zeros((start + 1, start + 1)), np.zeros(start + 1)
    left = np.zeros(start + 1)
    for r in steps:
        before = number[tuple(r["before"])] if r["before"] else start
        left[before] += r["steps"]
        if r["after"]:
            moves[before, number[tuple(r["after"])]] += r["steps"]
        elif r["won"]:
            won[before] += r["steps"]
    if not won.any():
        return dict.fromkeys(number)
    visits = np.linalg.inv(np.eye(start + 1) - moves / left[:, None])
    win_from = visits @ (won / left)
    return {c: float(visits[start, i] / visits[i, i] * win_from[i] / win_from[start]) for c, i in number.items()}


def data_driven_attribution(
    sessions: DataFrame, leads: DataFrame, paid: Iterable[str] = PAID_MEDIUMS, won_status: int = WON_STATUS
) -> DataFrame:
    """``removal_effect`` of every paid channel, with all won deals and their money shared in proportion to it.

    Deals count if made at or after their visitor's first click. Clicks after a visitor's latest deal are left
    out. Sources are compared in lower case. Without deals the three figures are NULL.
    """
    clicks = (
        paid_sessions(sessions, paid)
        .filter(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
        .select("visitor_id", F.col("visit_date").alias("at"), F.lower("source").alias("source"), "medium")
    )
    known = won_deals(leads, won_status)
    first_clicks = clicks.groupBy("visitor_id").agg(F.min("at").alias("first_click"))
    deals = computed_once(known.join(first_clicks, "visitor_id").filter("at >= first_click").drop("first_click"))
    purchases, revenue = deals.agg(F.sum("deals"), F.sum("revenue")).first()

    ends = deals.groupBy("visitor_id").agg(F.max("at").alias("ends_at"))
    steps = channel_steps(clicks, ends).take(MOST_PAIRS + 1)
    if len(steps) > MOST_PAIRS:
        raise ValueError(f"over {MOST_PAIRS} pairs of channels follow each other: clean the source tags first")
    effects = removal_effects(steps)
    total = sum(effect or 0 for effect in effects.values())
    rows = [
        (*channel, *((effect, purchases * effect / total, float(revenue) * effect / total) if purchases else (None,) * 3))
        for channel, effect in effects.items()
    ]
    columns = "source string, medium string, removal_effect double, purchases double, revenue double"
    return sessions.sparkSession.createDataFrame(rows, columns)
