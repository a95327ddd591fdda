"""Credit per lead and tag repairs against plain Python over all pairs of leads and clicks."""

from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicktrail.functions.rules import PAID_MEDIUMS
from clicktrail.operators import credit, intervals, tagging
from clicktrail.operators.skew import ROWS_PER_TASK_SETTING
from clicktrail.plans import jobs, reports
from clicktrail.sources import schemas
from clicktrail.sources.tables import Tables
from tests import edge_data

START = datetime(2023, 6, 1, 22)


def clicks_before(lead, sessions):
    return [
        s
        for s in sessions
        if s["medium"] in PAID_MEDIUMS
        and None not in (s["visitor_id"], s["visit_date"], lead["created_at"])
        and s["visitor_id"] == lead["visitor_id"]
        and s["visit_date"] <= lead["created_at"]
    ]


def tags(session):
    return session["source"], session["medium"], session["campaign"]


def check_sources(got, sessions, leads):
    assert sorted(r["lead_id"] for r in got) == sorted(x["lead_id"] for x in leads)
    by_visitor, by_id = defaultdict(list), {x["lead_id"]: x for x in leads}
    for s in sessions:
        by_visitor[s["visitor_id"]].append(s)
    for r in got:
        lead = by_id[r["lead_id"]]
        assert all(r[c] == lead[c] for c in schemas.LEADS.fieldNames())
        clicks = clicks_before(lead, by_visitor[lead["visitor_id"]])
        last = max((s["visit_date"] for s in clicks), default=None)
        possible = {(*tags(s), s["content"]) for s in clicks if s["visit_date"] == last} or {(None,) * 4}
        assert r["clicked_at"] == last
        assert (r["utm_source"], r["utm_medium"], r["utm_campaign"], r["utm_content"]) in possible


def expected_models(sessions, leads):
    credit_by_tag = defaultdict(lambda: [0.0] * 6)
    by_visitor = defaultdict(list)
    for s in sessions:
        by_visitor[s["visitor_id"]].append(s)
    for lead in leads:
        clicks = clicks_before(lead, by_visitor[lead["visitor_id"]]) if lead["status_id"] == 142 else []
        if not clicks:
            continue
        ends = [min(s["visit_date"] for s in clicks), max(s["visit_date"] for s in clicks)]
        chosen = [[s for s in clicks if s["visit_date"] == end] for end in ends] + [clicks]
        for model, group in enumerate(chosen):
            for s in group:
                credit_by_tag[tags(s)][model] += 1 / len(group)
                credit_by_tag[tags(s)][3 + model] += (lead["amount"] or 0) / len(group)
    return credit_by_tag


def check_models(got, sessions, leads):
    found = {(r["utm_source"], r["utm_medium"], r["utm_campaign"]): list(r)[3:] for r in got}
    expected = expected_models(sessions, leads)
    assert len(got) == len(found) and found.keys() == expected.keys()
    for key, values in expected.items():
        assert found[key] == pytest.approx(values, rel=1e-9, abs=1e-9), key


def check_payback(got, sessions, leads, ads):
    campaigns = {(a["utm_source"], a["utm_medium"], a["utm_campaign"]) for a in ads}
    cost, revenue, days = defaultdict(int), defaultdict(float), set()
    for a in ads:
        key = (a["utm_source"], a["utm_medium"], a["utm_campaign"])
        cost[key, a["campaign_date"]] += a["daily_spent"]
        days.add((key, a["campaign_date"]))
    by_visitor = defaultdict(list)
    for s in sessions:
        by_visitor[s["visitor_id"]].append(s)
    for lead in leads:
        clicks = clicks_before(lead, by_visitor[lead["visitor_id"]]) if lead["status_id"] == 142 else []
        last = [s for s in clicks if s["visit_date"] == max(x["visit_date"] for x in clicks)]
        for s in last:
            if tags(s) in campaigns and None not in tags(s):
                revenue[tags(s), lead["created_at"].date()] += (lead["amount"] or 0) / len(last)
                days.add((tags(s), lead["created_at"].date()))
    assert len(got) == len(days)
    by_campaign = defaultdict(list)
    for key, day in days:
        by_campaign[key].append(day)
    for r in got:
        key = (r["utm_source"], r["utm_medium"], r["utm_campaign"])
        assert (key, r["day"]) in days
        so_far = [d for d in by_campaign[key] if d <= r["day"]]
        spent, earned = sum(cost[key, d] for d in so_far), sum(revenue[key, d] for d in so_far)
        assert r["cost_to_date"] == spent
        assert r["revenue_to_date"] == pytest.approx(earned)
        assert r["roi_to_date"] == (pytest.approx((earned - spent) * 100 / spent) if spent else None)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def location(request, data_dir):
    if not (data_dir / request.param).exists():
        pytest.skip(f"no {request.param} tables")
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def rows(spark, location):
    tables = Tables(spark, location)
    return {name: getattr(tables, name)().collect() for name in ("sessions", "leads", "vk_ads", "ya_ads")}


def test_saved_lead_sources(spark, location, rows, tmp_path):
    saved = jobs.lead_sources(spark, location, str(tmp_path / "out"))
    check_sources(saved.collect(), rows["sessions"], rows["leads"])
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(rows["leads"])


def test_models_on_the_tables(spark, location, rows):
    check_models(reports.attribution_model_comparison(spark, location).collect(), rows["sessions"], rows["leads"])


def test_payback_on_the_tables(spark, location, rows):
    got = reports.campaign_payback(spark, location).collect()
    check_payback(got, rows["sessions"], rows["leads"], rows["vk_ads"] + rows["ya_ads"])
    last = {}
    for r in sorted(got, key=lambda r: r["day"]):
        last[r["utm_source"], r["utm_medium"], r["utm_campaign"]] = r["cost_to_date"]
    assert sum(last.values()) == reports.total_spend(spark, location).first()[0]


# Random clicks and leads of few visitors at few instants, so that ties, repeats and clicks hours apart are common.
visitors = st.sampled_from(["a", "a", "a", "b", None])
instants = st.one_of(st.none(), st.integers(0, 12).map(lambda n: START + timedelta(minutes=25 * n)))
session_rows = st.lists(
    st.tuples(visitors, instants, st.sampled_from(["vk", "VK", "yandex"]), st.sampled_from(["cpc", "tg", "organic", None]), st.sampled_from(["c1", None]), st.just("x")),
    max_size=25,
)
lead_rows = st.lists(
    st.tuples(visitors, st.sampled_from([None, 0, 100, 250]), instants, st.none(), st.sampled_from([142, 142, 143])),
    max_size=10,
).map(lambda leads: [(f"L{i}", *lead) for i, lead in enumerate(leads)])


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sessions=session_rows, leads=lead_rows)
def test_random_timelines(spark, sessions, leads):
    visits, deals, vk, ya = edge_data.frames(spark, sessions=sessions, leads=leads)
    session_dicts, lead_dicts = visits.collect(), deals.collect()
    check_sources(credit.lead_sources(visits, deals).collect(), session_dicts, lead_dicts)
    check_models(credit.attribution_model_comparison(visits, deals).collect(), session_dicts, lead_dicts)
    check_payback(credit.campaign_payback(visits, deals, vk, ya).collect(), session_dicts, lead_dicts, vk.collect() + ya.collect())


def expected_mistagged(sessions, ads):
    def plain(triple):
        return tuple(tag.strip(" ").lower() for tag in triple)

    ad_triples = {(a["utm_source"], a["utm_medium"], a["utm_campaign"]) for a in ads}
    matchable = [t for t in ad_triples if None not in t]
    logged = defaultdict(list)
    for s in sessions:
        if None not in tags(s) and tags(s) not in ad_triples:
            logged[tags(s)].append(s["visitor_id"])
    return {
        (*triple, *ad, len(ids), len(set(ids) - {None}))
        for triple, ids in logged.items()
        for ad in matchable
        if plain(ad) == plain(triple)
    }


def test_mistagged_visits_on_the_tables(spark, location, rows):
    got = [tuple(r) for r in reports.mistagged_visits(spark, location).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected_mistagged(rows["sessions"], rows["vk_ads"] + rows["ya_ads"])


def test_mistagged_visits_compare_letter_case_and_outer_spaces_only(spark):
    # Invented tags: Cyrillic capitals, outer and inner spaces, a tab, and two ads that differ in case.
    when = START
    sessions = [
        ("a", when, "VK", "cpc", " Осень ", "x"),
        ("a", when, "VK", "cpc", " Осень ", "x"),
        (None, None, "VK", "cpc", " Осень ", "x"),
        ("b", when, "vk", "cpc", "осень", "x"),
        ("b", when, "vk", "cpc", "о сень", "x"),
        ("b", when, "vk", "cpc", "осень\t", "x"),
        ("b", when, "vk", None, "осень", "x"),
    ]
    ads = [("One", "vk", "cpc", campaign, "x", when.date(), 1) for campaign in ("осень", "осень", "ОСЕНЬ")]
    ads.append(("One", "vk", None, "осень", "x", when.date(), 1))
    visits, _, vk, ya = edge_data.frames(spark, sessions=sessions, vk_ads=ads, ya_ads=[])
    got = {tuple(r) for r in tagging.mistagged_visits(visits, vk, ya).collect()}
    assert got == {("VK", "cpc", " Осень ", "vk", "cpc", ad, 3, 1) for ad in ("осень", "ОСЕНЬ")}
    repaired = visits.replace({"VK": "vk"}, subset=["source"]).replace({" Осень ": "осень"}, subset=["campaign"])
    assert tagging.mistagged_visits(repaired, vk, ya).isEmpty()


def test_clicks_of_a_busy_visitor_are_spread_over_tasks(spark, shuffled, tmp_path):
    # Invented visits: one cookie has nearly all of them.
    visits = spark.range(4000).select(
        F.when(F.col("id") % 100 == 0, F.col("id").cast("string")).otherwise("busy").alias("visitor_id"),
        F.lit(START).cast("timestamp_ntz").alias("visit_date"),
        *(F.lit(x).alias(c) for c, x in {"source": "vk", "medium": "cpc", "campaign": "c1", "content": "x"}.items()),
    )
    visits.write.parquet(str(tmp_path / "visits"))
    visitors = spark.createDataFrame([("busy",), ("busy",), ("100",), (None,)], "visitor_id string")
    spark.conf.set(ROWS_PER_TASK_SETTING, "100")
    try:
        clicks = credit.clicks_of(visitors, spark.read.parquet(str(tmp_path / "visits")), PAID_MEDIUMS)
        per_task = [r["count"] for r in clicks.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset(ROWS_PER_TASK_SETTING)
    assert sum(per_task) == 3961
    assert max(per_task) < 2000


def test_payback_is_right_when_busy_visitors_are_split(spark, shuffled, location, rows):
    spark.conf.set(ROWS_PER_TASK_SETTING, "3")
    try:
        got = reports.campaign_payback(spark, location).collect()
        check_payback(got, rows["sessions"], rows["leads"], rows["vk_ads"] + rows["ya_ads"])
    finally:
        spark.conf.unset(ROWS_PER_TASK_SETTING)


@pytest.mark.parametrize("report", [credit.revenue_by_last_click, intervals.credited_values])
def test_visits_are_not_sorted_to_find_those_of_buyers(spark, shuffled, location, monkeypatch, report):
    monkeypatch.setattr(credit, "computed_once", lambda df: df)
    tables = Tables(spark, location)
    plan = report(tables.sessions(), tables.leads())._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "big_bucket" in line]
    assert joins and all("ShuffledHashJoin" in line for line in joins)
