"""Every operator on the hand-made data set, against answers worked out by hand."""

from datetime import date, datetime

import pytest

from clicktrail.functions.expressions import rounded_ratio
from clicktrail.operators import attribution as attr
from clicktrail.operators import economics as econ
from clicktrail.operators import leads as lead_reports
from clicktrail.operators import marts
from clicktrail.operators import spend
from clicktrail.operators import traffic
from tests import edge_data


@pytest.fixture(scope="module")
def tables(spark):
    return edge_data.frames(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def brief(df):
    """(visitor, visit day, source, lead) per attribution row, as a set."""
    out = set()
    for r in df.collect():
        visit = r["visit_date"]
        visit_day = visit if isinstance(visit, (str, date)) and not isinstance(visit, datetime) else visit.date()
        if isinstance(visit_day, date):
            visit_day = visit_day.strftime("%m-%d")
        else:
            visit_day = visit_day[5:]
        out.add((r["visitor_id"], visit_day, r["utm_source"], r["lead_id"]))
    return out


def test_attribute_visitors(tables):
    sessions, leads, _, _ = tables
    got = brief(attr.attribute_visitors(sessions, leads))
    assert got == {
        ("a", "06-02", "vk", "L1"),
        ("b", "06-03", "yandex", None),
        ("c", "06-02", "VK", None),
        ("f", "06-01", "telegram", "L4"),
    }


def test_attribute_converters(tables):
    sessions, leads, _, _ = tables
    got = brief(attr.attribute_converters(sessions, leads))
    assert got == {
        ("a", "06-02", "vk", "L1"),
        ("b", "06-01", "yandex", "L2"),
        ("f", "06-01", "telegram", "L4"),
        (None, "06-03", "yandex", None),
    }


def test_attribute_non_organic(tables):
    sessions, leads, _, _ = tables
    df = attr.attribute_non_organic(sessions, leads)
    assert brief(df) == {
        ("a", "06-02", "vk", "L1"),
        ("b", "06-03", "yandex", None),
        ("c", "06-02", "vk", None),
        ("d", "06-02", "blog", "L3"),
        ("f", "06-01", "telegram", "L4"),
    }
    by_visitor = {r["visitor_id"]: r for r in df.collect()}
    assert by_visitor["a"]["visit_date"] == "2023-06-02"
    assert by_visitor["a"]["created_at"] == "2023-06-04"


def test_attribute_drop_stale(tables):
    sessions, leads, _, _ = tables
    df = attr.attribute_drop_stale(sessions, leads)
    assert brief(df) == {("a", "06-02", "vk", "L1"), ("c", "06-02", "VK", None), ("f", "06-01", "telegram", "L4")}
    amounts = {r["visitor_id"]: r["amount"] for r in df.collect()}
    assert amounts == {"a": 1000, "c": 0, "f": 300}
    assert df.schema["visit_date"].dataType.simpleString() == "date"


def _mart(tables):
    sessions, leads, vk, ya = tables
    return marts.channel_mart(
        attr.attribute_visitors(sessions, leads), spend.spend_by_platform_day(vk, ya)
    )


def test_channel_mart(tables):
    assert set(rows(_mart(tables))) == {
        (date(2023, 6, 2), 1, "vk", "cpc", "c1", 40, 1, 1, 1000),
        (date(2023, 6, 1), 1, "telegram", "tg", None, None, 1, 0, 0),
        (date(2023, 6, 2), 1, "VK", "cpc", "c1", None, 0, 0, 0),
        (date(2023, 6, 3), 1, "yandex", "cpc", "c1", 60, 0, 0, 0),
    }


def _range_mart(tables):
    sessions, leads, vk, ya = tables
    return marts.channel_mart_range(
        attr.attribute_non_organic(sessions, leads), spend.spend_non_organic(vk, ya)
    )


def test_channel_mart_range_multiplies_earlier_equal_costs(tables):
    assert sorted(rows(_range_mart(tables)), key=repr) == sorted(
        [
            ("2023-06-02", 2, "vk", "cpc", "c1", 40, 1, 1, 1000),
            ("2023-06-01", 1, "telegram", "tg", None, None, 1, 0, 0),
            ("2023-06-02", 1, "blog", "referral", "c2", None, 1, 1, 0),
            ("2023-06-03", 2, "yandex", "cpc", "c1", 100, 0, 0, 0),
            ("2023-06-03", 1, "yandex", "cpc", "c1", 60, 0, 0, 0),
        ],
        key=repr,
    )


def test_top_campaign_days_order(tables):
    got = rows(econ.top_campaign_days(_range_mart(tables), n=3))
    assert [r[0] for r in got] == ["2023-06-02", "2023-06-01", "2023-06-02"]
    assert got[0][-1] == 1000


def test_mart_reports(tables):
    mart = _mart(tables)
    assert rows(econ.attributed_totals(mart)) == [(4, 2, 1, 4)]
    assert rows(econ.conversion_rates(mart)) == [(50.0, 50.0)]
    assert rows(econ.attributed_cost_revenue(mart)) == [(100, 1000)]
    assert rows(econ.unit_economics(mart)) == [(25.0, 50.0, 100.0, 900.0)]
    assert set(rows(econ.unit_economics_by_source(mart))) == {
        ("vk", 40.0, 40.0, 40.0, 2400.0),
        ("yandex", 60.0, None, None, -100.0),
    }
    assert set(rows(econ.cpu_by_medium(mart))) == {("cpc", 33.33), ("tg", 0.0)}
    assert set(rows(econ.cpl_by_medium(mart))) == {("cpc", 100.0), ("tg", 0.0)}
    assert set(rows(econ.cppu_by_medium(mart))) == {("cpc", 100.0)}
    assert set(rows(econ.roi_by_medium(mart))) == {("cpc", 900.0)}
    assert rows(econ.cpu_by_campaign(mart)) == [("c1", 33.33), (None, 0.0)]
    assert rows(econ.cpl_by_campaign(mart)) == [("c1", 100.0), (None, 0.0)]
    assert rows(econ.cppu_by_campaign(mart)) == [("c1", 100.0)]
    assert rows(econ.roi_by_campaign(mart)) == [("c1", 900.0)]
    assert rows(econ.cost_revenue_by_source(mart)) == [
        ("yandex", 60, 0),
        ("vk", 40, 1000),
        ("VK", 0, 0),
        ("telegram", 0, 0),
    ]


def test_weekly_buckets(tables):
    got = set(rows(econ.weekly_visitors_by_source(_mart(tables))))
    assert got == {("1_week", "vk", 1), ("1_week", "telegram", 1), ("1_week", "VK", 1), ("1_week", "yandex", 1)}


def test_funnel_and_lead_totals(tables):
    sessions, leads, _, _ = tables
    assert set(rows(lead_reports.funnel(sessions, leads))) == {("Visits", 10), ("Leads", 6), ("Positive Leads", 4)}
    facts = lead_reports.lead_facts(leads)
    assert rows(lead_reports.total_leads(facts)) == [(6,)]
    assert rows(lead_reports.total_purchases(facts)) == [(4,)]
    assert rows(lead_reports.lead_purchase_rate(facts)) == [(66,)]
    assert rows(lead_reports.total_revenue(facts)) == [(2500,)]
    assert rows(lead_reports.average_order_value(facts)) == [(625.0,)]
    assert rows(lead_reports.revenue_by_day(facts)) == [
        ("2023-06-01", None),
        ("2023-06-02", 1500),
        ("2023-06-04", 1000),
    ]


def test_traffic(tables):
    sessions = tables[0]
    assert rows(traffic.total_visits(sessions)) == [(10,)]
    assert rows(traffic.unique_visitors(sessions)) == [(7,)]
    assert rows(traffic.visits_by_day(sessions)) == [("2023-06-01", 4), ("2023-06-02", 4), ("2023-06-03", 2)]
    assert rows(traffic.visits_by_week(sessions)) == [("2023-05-29", 10)]
    assert rows(traffic.visits_by_weekday(sessions)) == [
        ("4.Thursday ", 4),
        ("5.Friday   ", 4),
        ("6.Saturday ", 2),
    ]
    assert rows(traffic.top_sources(sessions, n=2)) == [("yandex", 3), ("google", 2)]
    medium = dict(rows(traffic.visits_by_medium(sessions)))
    assert medium == {"cpc": 5, "organic": 2, "referral": 1, "tg": 1, None: 1}
    by_day = {(r["date"], r["source"], r["medium"]): (r["visits"], r["visitors"]) for r in traffic.traffic_by_day(sessions).collect()}
    assert by_day[(date(2023, 6, 1), "yandex", "cpc")] == (2, 2)


def test_spend_reports(tables):
    _, _, vk, ya = tables
    ads = spend.stack_ads(vk, ya)
    assert rows(spend.total_spend(ads)) == [(325,)]
    assert rows(spend.spend_yandex(ads)) == [(260,)]
    assert rows(spend.spend_vk(ads)) == [(65,)]
    assert rows(spend.spend_by_source(ads)) == [("yandex", 260), ("vk", 65)]
    assert len(rows(spend.spend_detail(vk, ya))) == 5
    assert sum(r[-1] for r in rows(spend.spend_by_day(vk, ya))) == 325


def test_organic_vs_spend(tables):
    sessions, _, vk, ya = tables
    got = rows(traffic.organic_vs_spend(sessions, spend.stack_ads(vk, ya)))
    assert got == [(date(2023, 6, 1), 520, 1), (date(2023, 6, 3), 260, 1)]


def test_close_dates(tables):
    sessions, leads, _, _ = tables
    visitors = attr.attribute_visitors(sessions, leads)
    assert rows(lead_reports.leads_by_close_date(visitors)) == [(date(2023, 6, 2), 1), (date(2023, 6, 4), 1)]
    assert rows(lead_reports.days_to_close(visitors)) == [(1, 1), (2, 1)]


def test_campaign_summary(tables):
    sessions, leads, vk, ya = tables
    ledger = marts.campaign_ledger(
        spend.spend_by_day(vk, ya), marts.daily_outcomes(attr.attribute_drop_stale(sessions, leads))
    )
    got = rows(econ.campaign_summary(ledger))
    assert got == [
        ("vk", "cpc", "c9", 0, 25, 0, 0, 0, None, None, None, -100.0),
        ("yandex", "cpc", "c1", 0, 260, 0, 0, 0, None, None, None, -100.0),
        ("vk", "cpc", "c1", 1, 40, 1, 1, 1000, 40.0, 40.0, 40.0, 2400.0),
        ("VK", "cpc", "c1", 1, 0, 0, 0, 0, 0.0, None, None, None),
        ("telegram", "tg", None, 1, 0, 1, 0, 300, 0.0, 0.0, None, None),
    ]


def test_unmatched_spend(tables):
    sessions, leads, vk, ya = tables
    by_platform = spend.spend_by_platform_day(vk, ya)
    got = set(rows(marts.unmatched_spend(attr.attribute_visitors(sessions, leads), by_platform)))
    assert got == {
        (date(2023, 6, 1), 25, "vk", "cpc", "c9"),
        (date(2023, 6, 1), 100, "yandex", "cpc", "c1"),
        (date(2023, 6, 2), 100, "yandex", "cpc", "c1"),
    }


def test_ratios_round_half_away_from_zero(spark):
    # Each pair is exactly half-way between two hundredths; binary fractions get the first and third wrong.
    pairs = [(201, 200, 1.01, 100.5), (-201, 200, -1.01, -100.5), (23, 160, 0.14, 14.38), (1, 8, 0.13, 12.5), (5, 0, None, None)]
    df = spark.createDataFrame(pairs, "n long, d long, ratio double, percent double")
    got = df.select("ratio", rounded_ratio(df.n, df.d), "percent", rounded_ratio(df.n, df.d, percent=True)).collect()
    assert all(r[0] == r[1] and r[2] == r[3] for r in got), got
