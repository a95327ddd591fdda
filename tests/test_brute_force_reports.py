"""Reports against plain Python over the rows, on the small tables and the copy with odd rows."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from clicktrail.operators.marts import channel_mart_range
from clicktrail.plans import reports
from clicktrail.sources.tables import Tables

WON_REASON, WON_STATUS = "Успешная продажа", 142


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def location(request, data_dir):
    if not (data_dir / request.param).exists():
        pytest.skip(f"no {request.param} tables")
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def rows(spark, location):
    tables = Tables(spark, location)
    return {name: getattr(tables, name)().collect() for name in ("sessions", "leads", "vk_ads", "ya_ads")}


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_non_organic_attribution(spark, location, rows):
    """Each visitor has their latest tagged, non-organic click, and a lead exactly when one follows it."""
    clicks, leads = defaultdict(list), defaultdict(list)
    for s in rows["sessions"]:
        if s["medium"] is not None and s["medium"] != "organic":
            clicks[s["visitor_id"]].append(s)
    for lead in rows["leads"]:
        leads[lead["visitor_id"]].append(lead)
    got = reports.attribute_non_organic(spark, location).collect()
    assert Counter(r["visitor_id"] for r in got) == Counter(list(clicks))
    for r in got:
        own = clicks[r["visitor_id"]]
        undated = [s for s in own if s["visit_date"] is None]
        last = undated or [s for s in own if s["visit_date"] == max(s["visit_date"] for s in own)]
        tags = {(s["source"] and s["source"].lower(), s["medium"], s["campaign"]) for s in last}
        assert (r["utm_source"], r["utm_medium"], r["utm_campaign"]) in tags
        clicked = last[0]["visit_date"]
        assert r["visit_date"] == (clicked and clicked.strftime("%Y-%m-%d"))
        follow = {
            lead["lead_id"]: lead
            for lead in leads[r["visitor_id"]]
            if r["visitor_id"] is not None and clicked and lead["created_at"] and lead["created_at"] >= clicked
        }
        assert (r["lead_id"] in follow) if follow else r["lead_id"] is None
        if follow:
            assert r["amount"] in {x["amount"] for x in rows["leads"] if x["lead_id"] == r["lead_id"]}


def test_simple_totals(spark, location, rows):
    sessions, leads, ads = rows["sessions"], rows["leads"], rows["vk_ads"] + rows["ya_ads"]
    expected = {
        "total_visits": sum(s["visitor_id"] is not None for s in sessions),
        "unique_visitors": len({s["visitor_id"] for s in sessions} - {None}),
        "total_revenue": sum(x["amount"] or 0 for x in leads),
        "total_spend": sum(a["daily_spent"] or 0 for a in ads),
    }
    for name, value in expected.items():
        assert [r[0] for r in getattr(reports, name)(spark, location).collect()] == [value], name


def test_spend_per_day(spark, location, rows):
    sums = defaultdict(int)
    for a in rows["vk_ads"] + rows["ya_ads"]:
        sums[a["campaign_date"], a["utm_source"], a["utm_medium"], a["utm_campaign"]] += a["daily_spent"] or 0
    df = reports.spend_by_day(spark, location)
    days = [c for c in df.columns if c.endswith("date")][0]
    got = {(r[days], r["utm_source"], r["utm_medium"], r["utm_campaign"]): r["total_cost"] or 0 for r in df.collect()}
    assert got == dict(sums)


def test_traffic_by_day(spark, location, rows):
    groups = defaultdict(list)
    for s in rows["sessions"]:
        groups[s["source"], s["medium"], s["visit_date"] and s["visit_date"].date()].append(s["visitor_id"])
    got = {(r["source"], r["medium"], r["date"]): (r["visits"], r["visitors"]) for r in reports.traffic_by_day(spark, location).collect()}
    assert got == {k: (sum(v is not None for v in ids), len(set(ids) - {None})) for k, ids in groups.items()}


def test_range_mart_counts_each_earlier_cost_once_per_visitor_group(spark):
    """Invented rows: a day's visitors meet every distinct spend day up to their own."""
    visitors = spark.createDataFrame(
        [("a", "2023-06-03", "vk", "cpc", "c", None, None, None, None, None), ("b", "2023-06-03", "vk", "cpc", "c", "L", "2023-06-04", 50, WON_REASON, WON_STATUS)],
        "visitor_id string, visit_date string, utm_source string, utm_medium string, utm_campaign string, "
        "lead_id string, created_at string, amount long, closing_reason string, status_id long",
    )
    spend = spark.createDataFrame(
        [("2023-06-01", "vk", "cpc", "c", 10), ("2023-06-03", "vk", "cpc", "c", 7), ("2023-06-05", "vk", "cpc", "c", 90)],
        "campaign_date string, utm_source string, utm_medium string, utm_campaign string, total_cost long",
    )
    got = {r["total_cost"]: (r["visitors_count"], r["leads_count"], r["revenue"]) for r in channel_mart_range(visitors, spend).collect()}
    assert got == {10: (2, 1, 50), 7: (2, 1, 50)}
    assert date(2023, 6, 5).isoformat() not in {r["visit_date"] for r in channel_mart_range(visitors, spend).collect()}
