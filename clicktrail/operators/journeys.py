"""Visitors' histories: what keeps a lead from a paid click, paths before a deal, and cohorts by first visit.

All three reduce the visits to a few rows per visitor before leads are joined: one row, one per source, or
one per week. A busy visitor's visits are merged map-side and never meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.expressions import day, monday_of
from clicktrail.functions.rules import PAID_MEDIUMS, WON_STATUS

# In the order in which they are tried; the first that applies is a lead's reason.
REASONS = ("no_visitor", "unknown_visitor", "no_paid_visit", "no_date", "before_last_click", "matched")


def lead_reasons(sessions: DataFrame, leads: DataFrame, paid: Iterable[str] = PAID_MEDIUMS) -> DataFrame:
    """``leads`` with ``reason``: what keeps each from its visitor's latest paid click, or ``matched``.

    ``no_visitor``: the lead has no visitor_id; ``unknown_visitor``: no visit has it; ``no_paid_visit``: none of
    its visits is paid; ``no_date``: the lead or one of the paid visits is undated; ``before_last_click``: the
    lead is older than the latest paid visit.
    """
    clicked = F.coalesce(F.col("medium").isin(list(paid)), F.lit(False))
    seen = (
        sessions.filter(F.col("visitor_id").isNotNull())
        .groupBy("visitor_id")
        .agg(
            F.max(clicked).alias("clicked"),
            F.max(clicked & F.col("visit_date").isNull()).alias("undated"),
            F.max(F.when(clicked, F.col("visit_date"))).alias("last_click"),
        )
        .join(leads.select("visitor_id").distinct(), "visitor_id", "left_semi")
    )
    reason = (
        F.when(F.col("visitor_id").isNull(), REASONS[0])
        .when(F.col("clicked").isNull(), REASONS[1])
        .when(~F.col("clicked"), REASONS[2])
        .when(F.col("created_at").isNull() | F.col("undated"), REASONS[3])
        .when(F.col("created_at") < F.col("last_click"), REASONS[4])
        .otherwise(REASONS[5])
    )
    return leads.join(seen, "visitor_id", "left").select(*leads.columns, reason.alias("reason"))


def reconciliation(reasoned: DataFrame, won_status: int = WON_STATUS) -> DataFrame:
    """Leads, visitors and money per reason of :func:`lead_reasons`; always all six reasons."""
    won = F.col("status_id") == won_status
    sums = {
        "leads_count": F.count(F.lit(1)),
        "visitors_count": F.count_distinct("visitor_id"),
        "total_amount": F.sum("amount"),
        "purchases_count": F.count(F.when(won, 1)),
        "revenue": F.sum(F.when(won, F.col("amount"))),
    }
    counted = reasoned.groupBy("reason").agg(*(value.alias(name) for name, value in sums.items()))
    every = reasoned.sparkSession.createDataFrame([(reason,) for reason in REASONS], "reason string")
    return every.join(counted, "reason", "left").select("reason", *(F.coalesce(name, F.lit(0)).alias(name) for name in sums))


def conversion_paths(sessions: DataFrame, leads: DataFrame, won_status: int = WON_STATUS) -> DataFrame:
    """Won deals, their revenue and mean days since the first visit, per sequence of traffic sources before them.

    A path names the lower-cased sources of all visits at or before the deal, each once, in the order of their
    first visit. Deals without such visits share the NULL path.

    A source is on a deal's path exactly if its first visit is, so one first visit per visitor and source decides.
    """
    deals = leads.filter(F.col("status_id") == won_status).select("visitor_id", "created_at", "amount")
    known = deals.select("visitor_id").distinct()
    firsts = (
        sessions.filter(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
        .groupBy("visitor_id", F.lower("source").alias("source"))
        .agg(F.min("visit_date").alias("first_visit"))
        .join(known, "visitor_id", "left_semi")
        .groupBy("visitor_id")
        .agg(F.sort_array(F.collect_list(F.struct("first_visit", "source"))).alias("sources"))
    )
    before = F.filter("sources", lambda s: s["first_visit"] <= F.col("created_at"))
    walked = deals.join(firsts, "visitor_id", "left").withColumn("sources", F.when(F.size(before) > 0, before))
    days = F.datediff(day(F.col("created_at")), day(F.col("sources")[0]["first_visit"]))
    return (
        walked.groupBy(F.array_join(F.col("sources.source"), " > ").alias("path"))
        .agg(
            F.count(F.lit(1)).alias("purchases_count"),
            F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue"),
            F.avg(days).alias("avg_days"),
        )
    )


def acquisition_cohorts(sessions: DataFrame, leads: DataFrame, won_status: int = WON_STATUS) -> DataFrame:
    """Returning visitors and purchases per week, for visitors grouped by the week and source of their first visit.

    Weeks are named by their Monday. Purchases count in the week they were made, even before the first visit.
    """
    dated = sessions.filter(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
    weekly = dated.groupBy("visitor_id", monday_of(F.col("visit_date")).alias("week")).agg(
        F.min(F.struct("visit_date", F.lower("source").alias("source"))).alias("first")
    )
    cohorts = weekly.groupBy("visitor_id").agg(F.min("first").alias("first")).select(
        "visitor_id", monday_of(F.col("first.visit_date")).alias("cohort_week"), "first.source"
    )
    bought = (
        leads.filter((F.col("status_id") == won_status) & F.col("created_at").isNotNull())
        .groupBy("visitor_id", monday_of(F.col("created_at")).alias("week"))
        .agg(F.count(F.lit(1)).alias("purchases_count"), F.sum("amount").alias("revenue"))
    )
    visits = weekly.select("visitor_id", "week", F.lit(1).alias("active_visitors"))
    counts = ("active_visitors", "purchases_count", "revenue")
    weeks = (
        visits.unionByName(bought, allowMissingColumns=True)
        .join(cohorts, "visitor_id")
        .groupBy("cohort_week", "source", "week")
        .agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts))
    )
    # Every visitor of a cohort is active in its first week.
    cohort = Window.partitionBy("cohort_week", "source")
    size = F.max(F.when(F.col("week") == F.col("cohort_week"), F.col("active_visitors"))).over(cohort)
    return weeks.select("cohort_week", "source", "week", size.alias("cohort_size"), *counts)
