"""Credit for leads and won deals, judged lead by lead.

:mod:`clicktrail.operators.attribution` keeps one click and one lead per visitor. The reports here look
at every lead on its own: which paid click came last before it, and how its money is shared over all
clicks that led to it. A busy visitor's clicks and leads are never paired with each other; running
totals over one sorted timeline (:mod:`clicktrail.operators.timeline`) give the same numbers.

Clicks are paid sessions with a visitor_id and a visit_date. A click at the instant of a lead counts as
before it. Only visitors with leads reach the timeline; their clicks are kept in the checkpoint folder
(:func:`~clicktrail.plans.runtime.computed_once`), so the visits are scanned once per report.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.functions.expressions import day
from clicktrail.functions.rules import PAID_MEDIUMS, UTM_KEY, WON_STATUS
from clicktrail.operators.attribution import LEAD_FIELDS, paid_sessions
from clicktrail.operators.skew import skew_safe_join
from clicktrail.operators.spend import stack_ads
from clicktrail.operators.timeline import running
from clicktrail.plans.runtime import computed_once

SOURCE_FIELDS = ("clicked_at", "utm_source", "utm_medium", "utm_campaign", "utm_content")


def traceable(leads: DataFrame) -> DataFrame:
    """Leads that can have a click: those with a visitor and a creation time."""
    return leads.filter(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull())


def clicks_of(visitors: DataFrame, sessions: DataFrame, paid: Iterable[str]) -> DataFrame:
    """Dated paid sessions of the visitors in ``visitors``; those of a busy visitor are spread over several tasks.

    The tasks hold the visitors they look for and let the sessions pass by, so sessions are never sorted.
    """
    dated = paid_sessions(sessions, paid).filter(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
    known = visitors.select(F.col("visitor_id").alias("known_id")).distinct()
    return skew_safe_join(dated, known, "visitor_id", "known_id", "inner", hold_small=True).drop("known_id")


def lead_sources(sessions: DataFrame, leads: DataFrame, paid: Iterable[str] = PAID_MEDIUMS) -> DataFrame:
    """Every lead with the latest paid click of its visitor at or before it.

    All rows of ``leads`` are kept, their columns unchanged. ``clicked_at`` and the four tags are NULL
    where no click precedes the lead. Among clicks at one instant the largest tags are taken, all from
    one session.
    """
    asked = traceable(leads)
    click = F.struct(
        F.col("visit_date").alias("clicked_at"),
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
        F.col("content").alias("utm_content"),
    )
    clicks = clicks_of(asked, sessions, paid).select("visitor_id", F.col("visit_date").alias("at"), click.alias("click"))
    moments = asked.select("visitor_id", F.col("created_at").alias("at"), F.lit(True).alias("asked"))
    events = computed_once(
        clicks.unionByName(moments, allowMissingColumns=True)
        .groupBy("visitor_id", "at")
        .agg(F.max("click").alias("click"), F.max("asked").alias("asked"))
    )
    answers = running(events, latest=["click"]).filter("asked").select(
        "visitor_id", F.col("at").alias("created_at"), "click"
    )
    return leads.join(answers, ["visitor_id", "created_at"], "left").select(
        "lead_id", "visitor_id", *LEAD_FIELDS[1:], *(F.col("click")[name].alias(name) for name in SOURCE_FIELDS)
    )


def won_deals(leads: DataFrame, won_status: int) -> DataFrame:
    """Number and money of won deals per visitor and instant."""
    return (
        traceable(leads)
        .filter(F.col("status_id") == won_status)
        .groupBy("visitor_id", F.col("created_at").alias("at"))
        .agg(F.count(F.lit(1)).alias("deals"), F.coalesce(F.sum("amount"), F.lit(0)).alias("revenue"))
    )


def tagged_clicks(sessions: DataFrame, deals: DataFrame, paid: Iterable[str]) -> DataFrame:
    """Clicks per visitor, instant and campaign; repeated sessions each count."""
    return computed_once(
        clicks_of(deals, sessions, paid)
        .groupBy(
            "visitor_id",
            F.col("visit_date").alias("at"),
            F.col("source").alias("utm_source"),
            F.col("medium").alias("utm_medium"),
            F.col("campaign").alias("utm_campaign"),
        )
        .agg(F.count(F.lit(1)).alias("tagged"))
    )


def _clicks_and_deals(tagged: DataFrame, deals: DataFrame) -> DataFrame:
    """One row per visitor and instant with its ``clicks``, ``deals`` and ``revenue`` (0 where none)."""
    clicks = tagged.select("visitor_id", "at", F.col("tagged").alias("clicks"))
    columns = ("clicks", "deals", "revenue")
    both = clicks.unionByName(deals, allowMissingColumns=True)
    return both.groupBy("visitor_id", "at").agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in columns))


def attribution_model_comparison(
    sessions: DataFrame, leads: DataFrame, paid: Iterable[str] = PAID_MEDIUMS, won_status: int = WON_STATUS
) -> DataFrame:
    """Purchases and revenue per campaign under first-click, last-click and evenly shared credit.

    Each won deal with clicks is one purchase. ``first`` and ``last`` credit the clicks at its earliest
    and latest instant, ties sharing equally; ``even`` credits all its clicks equally.

    A click's even share is the sum of deals / clicks-so-far over all later deals, so one running count
    forwards and one running sum backwards replace the pairs of deals and clicks.
    """
    deals = won_deals(leads, won_status)
    tagged = tagged_clicks(sessions, deals, paid)
    events = _clicks_and_deals(tagged, deals).withColumn("before", F.col("clicks"))
    counted = running(events, sums=["before"]).filter("before > 0")
    shares = counted.withColumns(
        {
            "deals_on": F.col("deals"),
            "revenue_on": F.col("revenue"),
            "deals_even": F.col("deals") / F.col("before"),
            "revenue_even": F.col("revenue") / F.col("before"),
        }
    )
    onwards = running(shares, sums=["deals_on", "revenue_on", "deals_even", "revenue_even"], onwards=True)

    def at_click(column: Column) -> Column:
        return F.max(F.when(F.col("clicks") > 0, column))

    # The count of clicks so far stays the same until the next click: it names the click that deals came last from.
    is_first = F.col("clicks") == F.col("before")
    credits = (
        onwards.groupBy("visitor_id", "before")
        .agg(
            F.min("at").alias("at"),
            F.max("clicks").alias("clicks"),
            at_click(F.col("deals_on")).alias("deals_on"),
            at_click(F.when(is_first, F.col("deals_on")).otherwise(0)).alias("purchases_first"),
            at_click(F.when(is_first, F.col("revenue_on")).otherwise(0)).alias("revenue_first"),
            F.sum("deals").alias("purchases_last"),
            F.sum("revenue").alias("revenue_last"),
            at_click(F.col("deals_even")).alias("purchases_even"),
            at_click(F.col("revenue_even")).alias("revenue_even"),
        )
        .filter("deals_on > 0")
    )
    share = F.col("tagged") / F.col("clicks")

    def total(name: str, part: Column) -> Column:
        return F.sum(F.col(name) * part).alias(name)

    return (
        tagged.join(credits, ["visitor_id", "at"])
        .groupBy(*UTM_KEY)
        .agg(
            total("purchases_first", share),
            total("purchases_last", share),
            total("purchases_even", F.col("tagged")),
            total("revenue_first", share),
            total("revenue_last", share),
            total("revenue_even", F.col("tagged")),
        )
    )


def last_click_of_deals(tagged: DataFrame, deals: DataFrame) -> DataFrame:
    """``deals`` that have clicks, with ``last``: the instant (``at``) and number (``clicks``) of the latest ones."""
    last = F.when(F.col("clicks") > 0, F.struct("at", "clicks"))
    events = _clicks_and_deals(tagged, deals).withColumn("last", last)
    return running(events, latest=["last"]).filter((F.col("deals") > 0) & F.col("last").isNotNull())


def revenue_by_last_click(
    sessions: DataFrame, leads: DataFrame, paid: Iterable[str] = PAID_MEDIUMS, won_status: int = WON_STATUS
) -> DataFrame:
    """Won revenue per campaign and day of the deal, credited to each deal's latest click.

    Clicks tied for latest share a deal equally. Returns the UTM key, ``day`` and ``revenue``.
    """
    deals = won_deals(leads, won_status)
    tagged = tagged_clicks(sessions, deals, paid)
    credited = (
        last_click_of_deals(tagged, deals)
        .groupBy("visitor_id", "last", day(F.col("at")).alias("day"))
        .agg(F.sum("revenue").alias("revenue"))
        .select("visitor_id", "last.at", "last.clicks", "day", "revenue")
    )
    revenue = F.sum(F.col("revenue") * F.col("tagged") / F.col("clicks")).alias("revenue")
    return tagged.join(credited, ["visitor_id", "at"]).groupBy(*UTM_KEY, "day").agg(revenue)


def campaign_payback(
    sessions: DataFrame,
    leads: DataFrame,
    vk_ads: DataFrame,
    ya_ads: DataFrame,
    paid: Iterable[str] = PAID_MEDIUMS,
    won_status: int = WON_STATUS,
) -> DataFrame:
    """Each advertised campaign's spend and won revenue to date, for every day that adds to either.

    Campaigns with a NULL tag keep their spend but are credited with no deal. ``roi_to_date`` is in
    percent of the cost, NULL while that is 0.
    """
    spent = (
        stack_ads(vk_ads, ya_ads)
        .groupBy(*UTM_KEY, F.col("campaign_date").alias("day"))
        .agg(F.coalesce(F.sum("daily_spent"), F.lit(0)).alias("cost"))
    )
    campaigns = spent.select(*UTM_KEY).distinct()
    earned = revenue_by_last_click(sessions, leads, paid, won_status).join(campaigns, list(UTM_KEY), "left_semi")
    days = (
        spent.unionByName(earned, allowMissingColumns=True)
        .groupBy(*UTM_KEY, "day")
        .agg(F.sum("cost").alias("cost"), F.sum("revenue").alias("revenue"))
    )
    # A campaign has one row per day here, so its window stays as short as the history.
    to_date = Window.partitionBy(*UTM_KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cost, revenue = F.col("cost_to_date"), F.col("revenue_to_date")
    return days.select(
        *UTM_KEY,
        "day",
        F.coalesce(F.sum("cost").over(to_date), F.lit(0)).alias("cost_to_date"),
        F.coalesce(F.sum("revenue").over(to_date), F.lit(0.0)).alias("revenue_to_date"),
    ).withColumn("roi_to_date", F.when(cost != 0, (revenue - cost) * 100 / cost))
