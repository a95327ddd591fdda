"""Traffic reports over the raw visit log (no attribution).

A visit counts when it carries a visitor_id; repeated rows each count, so
these are visit counts, not visitor counts, unless a name says distinct.
Every report is one grouped aggregate on the scan. Summing per-day counts in a
second step would give the same numbers, because counts are additive, but one
aggregate needs only one shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.expressions import day, day_string, iso_weekday_label, monday_of
from clicktrail.functions.rules import ORGANIC_MEDIUM


def _visits() -> Column:
    return F.count("visitor_id").alias("visitors_count")


def traffic_by_day(sessions: DataFrame) -> DataFrame:
    """Visits and distinct visitors per calendar day, source and medium as logged.

    The distinct count is planned as two aggregations (by group and visitor,
    then by group), so a visitor with very many visits is reduced map-side.
    """
    return (
        sessions.groupBy(day(F.col("visit_date")).alias("date"), "source", "medium")
        .agg(
            F.count("visitor_id").alias("visits"),
            F.countDistinct("visitor_id").alias("visitors"),
        )
        .select("source", "medium", "date", "visits", "visitors")
    )


def total_visits(sessions: DataFrame) -> DataFrame:
    """One row: visits that carry a visitor_id; NULL when there are no sessions at all."""
    return sessions.agg(
        F.when(F.count(F.lit(1)) > 0, F.count("visitor_id")).alias("visitors_count")
    )


def unique_visitors(sessions: DataFrame) -> DataFrame:
    """One row: exact number of distinct non-NULL visitor_id values."""
    return sessions.agg(F.countDistinct("visitor_id").alias("distinct_visitors_count"))


def visits_by_day(sessions: DataFrame) -> DataFrame:
    """Visits per ``yyyy-MM-dd`` day, most visited first."""
    return (
        sessions.groupBy(day_string(F.col("visit_date")).alias("date"))
        .agg(_visits())
        .orderBy(F.desc("visitors_count"), F.asc_nulls_last("date"))
    )


def visits_by_week(sessions: DataFrame) -> DataFrame:
    """Visits per week, labelled by its Monday as ``yyyy-MM-dd``, most visited first."""
    return (
        sessions.groupBy(day_string(monday_of(F.col("visit_date"))).alias("monday_date"))
        .agg(_visits())
        .orderBy(F.desc("visitors_count"), F.asc_nulls_last("monday_date"))
    )


def visits_by_weekday(sessions: DataFrame) -> DataFrame:
    """Visits per ISO weekday label such as ``1.Monday   ``, most visited first."""
    return (
        sessions.groupBy(iso_weekday_label(F.col("visit_date")).alias("day_of_week_combined"))
        .agg(_visits())
        .orderBy(F.desc("visitors_count"), F.asc_nulls_last("day_of_week_combined"))
    )


def top_sources(sessions: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` sources (exact text) with the most visits, most visited first."""
    return (
        sessions.groupBy("source")
        .agg(_visits())
        .orderBy(F.desc("visitors_count"), F.asc_nulls_last("source"))
        .limit(n)
    )


def visits_by_medium(sessions: DataFrame) -> DataFrame:
    """Visits per medium as logged, NULL its own row, all mediums, most visited first."""
    return (
        sessions.groupBy("medium")
        .agg(_visits())
        .orderBy(F.desc("visitors_count"), F.asc_nulls_last("medium"))
    )


def approx_unique_visitors_by_day(sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct visitors per calendar day and source, for very large logs.

    HyperLogLog++ sketches (relative standard deviation ``rsd``) are merged
    map-side, so the shuffle carries one fixed-size sketch per group and task
    instead of every distinct visitor. Groups without a visitor_id give 0.
    """
    return sessions.groupBy(day(F.col("visit_date")).alias("date"), "source").agg(
        F.approx_count_distinct("visitor_id", rsd).cast("double").alias("visitors_estimate")
    )


def organic_vs_spend(
    sessions: DataFrame, ads: DataFrame, organic: str = ORGANIC_MEDIUM
) -> DataFrame:
    """Organic visits per day beside the all-time ad spend charged to that day's tagged visits.

    A session matching an ad row on source, medium, campaign and content (any
    ad date) is charged that row's spend. Rather than emitting every session
    x ad pair, visits are counted per (day, tags) and ad spend summed per tags;
    the charged cost of a day is the sum of count x spend, which is the same
    number. Only days (not a NULL day) with both organic visits and a matched
    tag are returned, in date order.

    Plan shape. The visit log is scanned and aggregated once. The per-tag
    counts are left-joined to the per-tag spend (one row per tag, so no count
    is repeated) and one per-day aggregate gives both the charged cost and the
    organic count. An inner join would push NOT NULL tests on the tags down to
    the scan, and a separate organic count would then need a second scan.
    """
    tags = ("source", "medium", "campaign", "content")
    ad_tags = ("utm_source", "utm_medium", "utm_campaign", "utm_content")
    visits_per_tag = sessions.groupBy(day(F.col("visit_date")).alias("visit_date"), *tags).agg(
        F.count(F.lit(1)).alias("visits")
    )
    spend_per_tag = ads.groupBy(*ad_tags).agg(F.sum("daily_spent").alias("tag_spend"))
    condition = None
    for t, a in zip(tags, ad_tags):
        term = visits_per_tag[t] == spend_per_tag[a]
        condition = term if condition is None else condition & term
    matched = spend_per_tag.withColumn("matched", F.lit(1))
    per_day = (
        visits_per_tag.join(matched, condition, "left")
        .groupBy("visit_date")
        .agg(
            F.sum(F.col("visits") * F.col("tag_spend")).alias("total_cost"),
            F.count("matched").alias("matched_tags"),
            F.sum(F.when(F.col("medium") == organic, F.col("visits"))).alias("count_organic"),
        )
    )
    return (
        per_day.filter(
            F.col("visit_date").isNotNull()
            & (F.col("matched_tags") > 0)
            & F.col("count_organic").isNotNull()
        )
        .select("visit_date", "total_cost", "count_organic")
        .orderBy("visit_date")
    )
