"""Relations that must hold between reports, sort orders, and results independent of partitioning."""

import pytest
from pyspark.sql import functions as F

from clicktrail.operators import attribution as attr
from clicktrail.operators import marts, spend
from clicktrail.operators.skew import ROWS_PER_TASK_SETTING
from clicktrail.plans import reports
from clicktrail.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def location(request, data_dir):
    return str(data_dir / request.param)


def one(df):
    return df.collect()[0][0]


def total(df, column):
    return df.agg(F.sum(column)).collect()[0][0] or 0


def test_one_row_per_paid_visitor(spark, location):
    sessions = Tables(spark, location).sessions()
    paid = attr.paid_sessions(sessions)
    visitors = reports.attribute_visitors(spark, location)
    groups = paid.select("visitor_id").distinct().count()
    assert visitors.count() == groups
    assert visitors.select("visitor_id").distinct().count() == groups


def test_mart_counts_nest(spark, location):
    mart = reports.channel_mart(spark, location)
    broken = mart.filter(
        (F.col("purchases_count") > F.col("leads_count")) | (F.col("leads_count") > F.col("visitors_count"))
    )
    assert broken.count() == 0


def test_visit_reports_sum_to_total_visits(spark, location):
    visits = one(reports.total_visits(spark, location)) or 0
    for name in ("visits_by_day", "visits_by_week", "visits_by_weekday", "visits_by_medium"):
        assert total(getattr(reports, name)(spark, location), "visitors_count") == visits, name


def test_spend_reports_sum_to_total_spend(spark, location):
    spent = one(reports.total_spend(spark, location))
    assert total(reports.spend_by_source(spark, location), "consumption_utm_source") == spent
    assert total(reports.campaign_summary(spark, location), "total_cost") == spent
    assert total(reports.spend_detail(spark, location), "total_daily_spent") == spent
    assert total(reports.campaign_detail_spend_report(spark, location), "total_daily_spent") == spent


def test_close_date_reports_agree(spark, location):
    by_date = total(reports.leads_by_close_date(spark, location), "leads_count")
    by_days = total(reports.days_to_close(spark, location), "leads_count")
    assert by_date == by_days


def _sorted_by(rows, key, reverse=False):
    values = [key(r) for r in rows]
    return values == sorted(values, reverse=reverse)


def test_documented_orders(spark, location):
    rows = reports.visits_by_day(spark, location).collect()
    assert _sorted_by(rows, lambda r: r["visitors_count"], reverse=True)
    rows = reports.spend_by_source(spark, location).collect()
    assert _sorted_by(rows, lambda r: r["consumption_utm_source"] or 0, reverse=True)
    rows = reports.revenue_by_day(spark, location).collect()
    assert _sorted_by(rows, lambda r: (r["date"] is None, r["date"] or ""))
    rows = reports.cpu_by_campaign(spark, location).collect()
    assert _sorted_by(rows, lambda r: r["cpu"], reverse=True)
    rows = reports.campaign_summary(spark, location).collect()
    assert _sorted_by(rows, lambda r: (r["roi"] is None, r["roi"] or 0.0))
    rows = reports.top_attributed_leads(spark, location).collect()
    assert len(rows) <= 10
    assert _sorted_by(rows, lambda r: (r["amount"] is None, -(r["amount"] or 0)))


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_repartitioned_input_gives_the_same_results(spark, location):
    t = Tables(spark, location)
    sessions, leads = t.sessions(), t.leads()
    vk, ya = t.vk_ads(), t.ya_ads()
    shuffled = sessions.repartition(7, "source")
    leads_shuffled = leads.repartition(3)
    for rule in (attr.attribute_visitors, attr.attribute_converters, attr.attribute_drop_stale):
        assert bag(rule(shuffled, leads_shuffled)) == bag(rule(sessions, leads)), rule.__name__
    by_platform = spend.spend_by_platform_day(vk, ya)
    assert bag(marts.channel_mart(attr.attribute_visitors(shuffled, leads_shuffled), by_platform)) == bag(
        marts.channel_mart(attr.attribute_visitors(sessions, leads), by_platform)
    )


def test_splitting_busy_visitors_changes_no_result(spark, location):
    t = Tables(spark, location)
    sessions, leads = t.sessions(), t.leads()
    rules = (attr.attribute_visitors, attr.attribute_converters, attr.attribute_drop_stale)
    whole = [bag(rule(sessions, leads)) for rule in rules]
    # Every visitor with more than three rows is split over buckets.
    spark.conf.set(ROWS_PER_TASK_SETTING, "3")
    try:
        split = [bag(rule(sessions, leads)) for rule in rules]
    finally:
        spark.conf.unset(ROWS_PER_TASK_SETTING)
    assert split == whole
