"""Every report as a job of ``(spark, location)``.

``location`` is a folder holding the four input tables (``sessions``,
``leads``, ``vk_ads``, ``ya_ads``; see :class:`~clicktrail.sources.tables.Tables`).
Each function reads what it needs and returns a lazy DataFrame, so one action
runs the whole pipeline as a single optimized plan: filters reach the Parquet
scans, unused columns are never read, and shared steps reuse their shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail.operators import attribution as attr
from clicktrail.operators import channels, credit
from clicktrail.operators import economics as econ
from clicktrail.operators import intervals
from clicktrail.operators import journeys
from clicktrail.operators import leads as lead_reports
from clicktrail.operators import lift
from clicktrail.operators import marts
from clicktrail.operators import spend as spend_reports
from clicktrail.operators import tagging
from clicktrail.operators import traffic
from clicktrail.sources.tables import Tables


def _tables(spark: SparkSession, location: str) -> Tables:
    return Tables(spark, location)


# Attribution


def attribute_visitors(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return attr.attribute_visitors(t.sessions(), t.leads())


def attribute_converters(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return attr.attribute_converters(t.sessions(), t.leads())


def attribute_non_organic(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return attr.attribute_non_organic(t.sessions(), t.leads())


def attribute_drop_stale(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return attr.attribute_drop_stale(t.sessions(), t.leads())


# Spend


def spend_by_platform_day(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return spend_reports.spend_by_platform_day(t.vk_ads(), t.ya_ads())


def spend_non_organic(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return spend_reports.spend_non_organic(t.vk_ads(), t.ya_ads())


def spend_by_day(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return spend_reports.spend_by_day(t.vk_ads(), t.ya_ads())


def spend_detail(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return spend_reports.spend_detail(t.vk_ads(), t.ya_ads())


def _ads(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return spend_reports.stack_ads(t.vk_ads(), t.ya_ads())


def total_spend(spark: SparkSession, location: str) -> DataFrame:
    return spend_reports.total_spend(_ads(spark, location))


def spend_yandex(spark: SparkSession, location: str) -> DataFrame:
    return spend_reports.spend_yandex(_ads(spark, location))


def spend_vk(spark: SparkSession, location: str) -> DataFrame:
    return spend_reports.spend_vk(_ads(spark, location))


def spend_by_source(spark: SparkSession, location: str) -> DataFrame:
    return spend_reports.spend_by_source(_ads(spark, location))


# Marts


def channel_mart(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    visitors = attr.attribute_visitors(t.sessions(), t.leads())
    return marts.channel_mart(visitors, spend_reports.spend_by_platform_day(t.vk_ads(), t.ya_ads()))


def campaign_detail_spend_report(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    visitors = attr.attribute_visitors_by_ad(t.sessions(), t.leads())
    return marts.ad_day_report(visitors, spend_reports.spend_detail(t.vk_ads(), t.ya_ads()))


def channel_mart_range(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    visitors = attr.attribute_non_organic(t.sessions(), t.leads())
    return marts.channel_mart_range(visitors, spend_reports.spend_non_organic(t.vk_ads(), t.ya_ads()))


def daily_outcomes(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return marts.daily_outcomes(attr.attribute_drop_stale(t.sessions(), t.leads()))


def campaign_ledger(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    outcomes = marts.daily_outcomes(attr.attribute_drop_stale(t.sessions(), t.leads()))
    return marts.campaign_ledger(spend_reports.spend_by_day(t.vk_ads(), t.ya_ads()), outcomes)


def unmatched_spend(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    visitors = attr.attribute_visitors(t.sessions(), t.leads())
    return marts.unmatched_spend(visitors, spend_reports.spend_by_platform_day(t.vk_ads(), t.ya_ads()))


# Dashboard reports over the channel mart


def attributed_totals(spark: SparkSession, location: str) -> DataFrame:
    return econ.attributed_totals(channel_mart(spark, location))


def weekly_visitors_by_source(spark: SparkSession, location: str) -> DataFrame:
    return econ.weekly_visitors_by_source(channel_mart(spark, location))


def conversion_rates(spark: SparkSession, location: str) -> DataFrame:
    return econ.conversion_rates(channel_mart(spark, location))


def attributed_cost_revenue(spark: SparkSession, location: str) -> DataFrame:
    return econ.attributed_cost_revenue(channel_mart(spark, location))


def unit_economics(spark: SparkSession, location: str) -> DataFrame:
    return econ.unit_economics(channel_mart(spark, location))


def unit_economics_by_source(spark: SparkSession, location: str) -> DataFrame:
    return econ.unit_economics_by_source(channel_mart(spark, location))


def cpu_by_medium(spark: SparkSession, location: str) -> DataFrame:
    return econ.cpu_by_medium(channel_mart(spark, location))


def cpl_by_medium(spark: SparkSession, location: str) -> DataFrame:
    return econ.cpl_by_medium(channel_mart(spark, location))


def cppu_by_medium(spark: SparkSession, location: str) -> DataFrame:
    return econ.cppu_by_medium(channel_mart(spark, location))


def roi_by_medium(spark: SparkSession, location: str) -> DataFrame:
    return econ.roi_by_medium(channel_mart(spark, location))


def cpu_by_campaign(spark: SparkSession, location: str) -> DataFrame:
    return econ.cpu_by_campaign(channel_mart(spark, location))


def cpl_by_campaign(spark: SparkSession, location: str) -> DataFrame:
    return econ.cpl_by_campaign(channel_mart(spark, location))


def cppu_by_campaign(spark: SparkSession, location: str) -> DataFrame:
    return econ.cppu_by_campaign(channel_mart(spark, location))


def roi_by_campaign(spark: SparkSession, location: str) -> DataFrame:
    return econ.roi_by_campaign(channel_mart(spark, location))


def cost_revenue_by_source(spark: SparkSession, location: str) -> DataFrame:
    return econ.cost_revenue_by_source(channel_mart(spark, location))


def top_campaign_days(spark: SparkSession, location: str) -> DataFrame:
    return econ.top_campaign_days(channel_mart_range(spark, location))


def campaign_summary(spark: SparkSession, location: str) -> DataFrame:
    return econ.campaign_summary(campaign_ledger(spark, location))


# Traffic


def _sessions(spark: SparkSession, location: str) -> DataFrame:
    return _tables(spark, location).sessions()


def traffic_by_day(spark: SparkSession, location: str) -> DataFrame:
    return traffic.traffic_by_day(_sessions(spark, location))


def total_visits(spark: SparkSession, location: str) -> DataFrame:
    return traffic.total_visits(_sessions(spark, location))


def unique_visitors(spark: SparkSession, location: str) -> DataFrame:
    return traffic.unique_visitors(_sessions(spark, location))


def visits_by_day(spark: SparkSession, location: str) -> DataFrame:
    return traffic.visits_by_day(_sessions(spark, location))


def visits_by_week(spark: SparkSession, location: str) -> DataFrame:
    return traffic.visits_by_week(_sessions(spark, location))


def visits_by_weekday(spark: SparkSession, location: str) -> DataFrame:
    return traffic.visits_by_weekday(_sessions(spark, location))


def top_sources(spark: SparkSession, location: str) -> DataFrame:
    return traffic.top_sources(_sessions(spark, location))


def visits_by_medium(spark: SparkSession, location: str) -> DataFrame:
    return traffic.visits_by_medium(_sessions(spark, location))


def approx_unique_visitors_by_day(spark: SparkSession, location: str) -> DataFrame:
    return traffic.approx_unique_visitors_by_day(_sessions(spark, location))


def organic_vs_spend(spark: SparkSession, location: str) -> DataFrame:
    return traffic.organic_vs_spend(_sessions(spark, location), _ads(spark, location))


# Leads


def _facts(spark: SparkSession, location: str) -> DataFrame:
    return lead_reports.lead_facts(_tables(spark, location).leads())


def lead_facts(spark: SparkSession, location: str) -> DataFrame:
    return _facts(spark, location)


def total_leads(spark: SparkSession, location: str) -> DataFrame:
    return lead_reports.total_leads(_facts(spark, location))


def total_purchases(spark: SparkSession, location: str) -> DataFrame:
    return lead_reports.total_purchases(_facts(spark, location))


def lead_purchase_rate(spark: SparkSession, location: str) -> DataFrame:
    return lead_reports.lead_purchase_rate(_facts(spark, location))


def total_revenue(spark: SparkSession, location: str) -> DataFrame:
    return lead_reports.total_revenue(_facts(spark, location))


def average_order_value(spark: SparkSession, location: str) -> DataFrame:
    return lead_reports.average_order_value(_facts(spark, location))


def revenue_by_day(spark: SparkSession, location: str) -> DataFrame:
    return lead_reports.revenue_by_day(_facts(spark, location))


def funnel(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return lead_reports.funnel(t.sessions(), t.leads())


def top_attributed_leads(spark: SparkSession, location: str) -> DataFrame:
    return lead_reports.top_attributed_leads(attribute_converters(spark, location))


def leads_by_close_date(spark: SparkSession, location: str) -> DataFrame:
    return lead_reports.leads_by_close_date(attribute_visitors(spark, location))


def days_to_close(spark: SparkSession, location: str) -> DataFrame:
    return lead_reports.days_to_close(attribute_visitors(spark, location))


# Credit per lead


def attribution_model_comparison(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return credit.attribution_model_comparison(t.sessions(), t.leads())


def campaign_payback(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return credit.campaign_payback(t.sessions(), t.leads(), t.vk_ads(), t.ya_ads())


def campaign_roi_intervals(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return intervals.campaign_roi_intervals(t.sessions(), t.leads(), t.vk_ads(), t.ya_ads())


def data_driven_attribution(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return channels.data_driven_attribution(t.sessions(), t.leads())


def mistagged_visits(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return tagging.mistagged_visits(t.sessions(), t.vk_ads(), t.ya_ads())


# Visitors' histories


def conversion_paths(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return journeys.conversion_paths(t.sessions(), t.leads())


def acquisition_cohorts(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return journeys.acquisition_cohorts(t.sessions(), t.leads())


def organic_lift_by_campaign(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location)
    return lift.organic_lift_by_campaign(t.sessions(), t.vk_ads(), t.ya_ads())
