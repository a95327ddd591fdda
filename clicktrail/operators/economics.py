"""Unit economics and dashboard reports over the marts.

Every report here reads a mart (a table with one row per day, UTM key and
cost), which is small next to the visit log, so each is a single aggregate.
Ratios of money and counts are exact and rounded half away from zero (see
:func:`~clicktrail.functions.expressions.rounded_ratio`).

Cost conventions follow the dashboard: cost per visitor, lead and purchase
divide the cost sum with NULL as 0, while return on spend uses the plain
cost sum, so it is NULL where no spend matched.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.expressions import plain_ratio, rounded_ratio
from clicktrail.functions.rules import JUNE_2023_WEEKS


def _zero() -> Column:
    return F.lit(0).cast("long")


def _cost_or_zero() -> Column:
    return F.sum(F.coalesce(F.col("total_cost"), _zero()))


def _roi(revenue: Column, cost: Column) -> Column:
    return rounded_ratio(revenue - cost, cost, percent=True)


def attributed_totals(mart: DataFrame) -> DataFrame:
    """One row: total visitors, leads, purchases and the number of distinct sources."""
    return mart.agg(
        F.sum("visitors_count").alias("visitors_count"),
        F.sum("leads_count").alias("leads_count"),
        F.sum("purchases_count").alias("purchases_count"),
        F.countDistinct("utm_source").alias("count_utm_source"),
    )


def week_label(day: Column, weeks: Sequence[tuple[str, date, date]] = JUNE_2023_WEEKS) -> Column:
    """Label of the inclusive date range holding ``day``; NULL outside every range."""
    label = None
    for name, first, last in weeks:
        hit = day.between(F.lit(first), F.lit(last))
        label = F.when(hit, F.lit(name)) if label is None else label.when(hit, F.lit(name))
    return label


def weekly_visitors_by_source(
    mart: DataFrame, weeks: Sequence[tuple[str, date, date]] = JUNE_2023_WEEKS
) -> DataFrame:
    """Attributed visitors per week bucket and source; dates outside the buckets get NULL week."""
    return (
        mart.groupBy(week_label(F.col("visit_date"), weeks).alias("week"), "utm_source")
        .agg(F.sum("visitors_count").alias("visitors_count"))
        .orderBy(F.asc_nulls_last("week"), F.desc("visitors_count"), F.asc_nulls_last("utm_source"))
    )


def conversion_rates(mart: DataFrame) -> DataFrame:
    """One row: leads per visitor and purchases per lead, in percent to 2 decimals."""
    visitors, leads, purchases = (F.sum(c) for c in ("visitors_count", "leads_count", "purchases_count"))
    return mart.agg(
        rounded_ratio(leads, visitors, percent=True).alias("conversion_leads"),
        rounded_ratio(purchases, leads, percent=True).alias("conversion_paid"),
    )


def attributed_cost_revenue(mart: DataFrame) -> DataFrame:
    """One row: spend matched to attributed visitors, and their won revenue."""
    return mart.agg(F.sum("total_cost").alias("total_cost"), F.sum("revenue").alias("revenue"))


def _unit_columns() -> list[Column]:
    cost = _cost_or_zero()
    return [
        rounded_ratio(cost, F.sum("visitors_count")).alias("cpu"),
        rounded_ratio(cost, F.sum("leads_count")).alias("cpl"),
        rounded_ratio(cost, F.sum("purchases_count")).alias("cppu"),
        _roi(F.sum("revenue"), F.sum("total_cost")).alias("roi"),
    ]


def unit_economics(mart: DataFrame) -> DataFrame:
    """One row: cost per visitor, lead and purchase, and return on spend in percent."""
    return mart.agg(*_unit_columns())


def unit_economics_by_source(mart: DataFrame) -> DataFrame:
    """As :func:`unit_economics` per utm_source, for sources with some matched spend."""
    return (
        mart.groupBy("utm_source")
        .agg(*_unit_columns(), F.sum("total_cost").alias("known_cost"))
        .filter(F.col("known_cost").isNotNull())
        .select("utm_source", "cpu", "cpl", "cppu", "roi")
    )


def _per(mart: DataFrame, dimension: str, metric: str) -> DataFrame:
    """One unit-economics ratio per value of ``dimension``, for groups where it is defined."""
    if metric == "roi":
        cost = F.sum("total_cost")
        grouped = mart.groupBy(dimension).agg(
            _roi(F.sum("revenue"), cost).alias(metric), cost.alias("divisor")
        )
    else:
        counts = {"cpu": "visitors_count", "cpl": "leads_count", "cppu": "purchases_count"}
        divisor = F.sum(counts[metric])
        grouped = mart.groupBy(dimension).agg(
            rounded_ratio(_cost_or_zero(), divisor).alias(metric), divisor.alias("divisor")
        )
    return grouped.filter(F.col("divisor") != 0).select(dimension, metric)


def cpu_by_medium(mart: DataFrame) -> DataFrame:
    """Cost per attributed visitor for each utm_medium."""
    return _per(mart, "utm_medium", "cpu")


def cpl_by_medium(mart: DataFrame) -> DataFrame:
    """Cost per attributed lead for each utm_medium."""
    return _per(mart, "utm_medium", "cpl")


def cppu_by_medium(mart: DataFrame) -> DataFrame:
    """Cost per won purchase for each utm_medium."""
    return _per(mart, "utm_medium", "cppu")


def roi_by_medium(mart: DataFrame) -> DataFrame:
    """Return on matched spend, in percent, for each utm_medium with spend."""
    return _per(mart, "utm_medium", "roi")


def _ranked(mart: DataFrame, metric: str) -> DataFrame:
    return _per(mart, "utm_campaign", metric).orderBy(
        F.desc_nulls_first(metric), F.asc_nulls_last("utm_campaign")
    )


def cpu_by_campaign(mart: DataFrame) -> DataFrame:
    """Cost per attributed visitor for each utm_campaign, highest first."""
    return _ranked(mart, "cpu")


def cpl_by_campaign(mart: DataFrame) -> DataFrame:
    """Cost per attributed lead for each utm_campaign, highest first."""
    return _ranked(mart, "cpl")


def cppu_by_campaign(mart: DataFrame) -> DataFrame:
    """Cost per won purchase for each utm_campaign, highest first."""
    return _ranked(mart, "cppu")


def roi_by_campaign(mart: DataFrame) -> DataFrame:
    """Return on matched spend, in percent, for each utm_campaign with spend, highest first."""
    return _ranked(mart, "roi")


def cost_revenue_by_source(mart: DataFrame) -> DataFrame:
    """Matched spend and won revenue per utm_source (NULL as 0), costliest first."""
    return (
        mart.groupBy("utm_source")
        .agg(
            _cost_or_zero().alias("source_total_cost"),
            F.sum(F.coalesce(F.col("revenue"), _zero())).alias("source_revenue"),
        )
        .orderBy(F.desc("source_total_cost"), F.desc("source_revenue"), F.asc_nulls_last("utm_source"))
    )


def top_campaign_days(range_mart: DataFrame, n: int = 15) -> DataFrame:
    """The ``n`` best rows of the range-joined mart.

    Ordered by revenue descending (NULLs last), visit day ascending, visitors
    descending, then the UTM tags ascending (NULLs last); total_cost breaks
    the remaining ties.
    """
    return range_mart.orderBy(
        F.desc_nulls_last("revenue"),
        F.asc_nulls_last("visit_date"),
        F.desc_nulls_last("visitors_count"),
        F.asc_nulls_last("utm_source"),
        F.asc_nulls_last("utm_medium"),
        F.asc_nulls_last("utm_campaign"),
        F.asc_nulls_last("total_cost"),
    ).limit(n)


def campaign_summary(ledger: DataFrame) -> DataFrame:
    """The all-time campaign ledger with unrounded cost per visitor, lead and purchase and ROI.

    Each ratio is NULL when its divisor is 0; spend-only campaigns keep their
    cost with ROI -100. Ordered by ROI ascending, NULLs last.
    """
    cost = F.col("total_cost")
    roi = F.when(
        cost != 0, ((F.col("revenue") - cost).cast("double") / cost.cast("double")) * 100
    )
    return ledger.withColumns(
        {
            "cpu": plain_ratio(cost, F.col("visitors_count")),
            "cpl": plain_ratio(cost, F.col("leads_count")),
            "cppu": plain_ratio(cost, F.col("purchases_count")),
            "roi": roi,
        }
    ).orderBy(
        F.asc_nulls_last("roi"),
        F.asc_nulls_last("utm_source"),
        F.asc_nulls_last("utm_medium"),
        F.asc_nulls_last("utm_campaign"),
    )
