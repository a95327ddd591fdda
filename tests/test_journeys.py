"""Reconciliation, paths, cohorts and organic lift against plain Python over all rows."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from clicktrail.functions.rules import PAID_MEDIUMS
from clicktrail.operators import journeys, lift
from clicktrail.plans import jobs, reports
from clicktrail.sources.tables import Tables
from tests import edge_data


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def location(request, data_dir):
    if not (data_dir / request.param).exists():
        pytest.skip(f"no {request.param} tables")
    return str(data_dir / request.param)


@pytest.fixture(scope="module")
def rows(spark, location):
    tables = Tables(spark, location)
    return {name: getattr(tables, name)().collect() for name in ("sessions", "leads", "vk_ads", "ya_ads")}


def by_visitor(sessions):
    found = defaultdict(list)
    for s in sessions:
        found[s["visitor_id"]].append(s)
    return found


def reason_of(lead, visits):
    clicks = [s["visit_date"] for s in visits if s["medium"] in PAID_MEDIUMS]
    if lead["visitor_id"] is None:
        return "no_visitor"
    if not visits:
        return "unknown_visitor"
    if not clicks:
        return "no_paid_visit"
    if lead["created_at"] is None or None in clicks:
        return "no_date"
    return "before_last_click" if lead["created_at"] < max(clicks) else "matched"


def test_crm_reconciliation(spark, location, rows, tmp_path):
    got = jobs.crm_reconciliation(spark, location, str(tmp_path / "out")).collect()
    visits, groups = by_visitor(rows["sessions"]), {reason: [] for reason in journeys.REASONS}
    for lead in rows["leads"]:
        groups[reason_of(lead, visits.get(lead["visitor_id"], []))].append(lead)
    assert {tuple(r) for r in got} == {
        (
            reason,
            len(leads),
            len({x["visitor_id"] for x in leads} - {None}),
            sum(x["amount"] or 0 for x in leads),
            sum(x["status_id"] == 142 for x in leads),
            sum(x["amount"] or 0 for x in leads if x["status_id"] == 142),
        )
        for reason, leads in groups.items()
    }
    saved = spark.read.parquet(str(tmp_path / "out"))
    assert Counter(r["reason"] for r in saved.collect()) == {k: len(v) for k, v in groups.items() if v}
    with_lead = reports.attribute_visitors(spark, location).filter("lead_id IS NOT NULL").count()
    assert {r["reason"]: r["visitors_count"] for r in got}["matched"] == with_lead


def test_conversion_paths(spark, location, rows):
    visits, expected = by_visitor(rows["sessions"]), defaultdict(list)
    for lead in rows["leads"]:
        if lead["status_id"] != 142:
            continue
        own = visits.get(lead["visitor_id"], []) if lead["visitor_id"] and lead["created_at"] else []
        before = sorted((s["visit_date"], s["source"].lower()) for s in own if s["visit_date"] and s["visit_date"] <= lead["created_at"])
        path = " > ".join(dict.fromkeys(source for _, source in before)) if before else None
        expected[path].append((lead["amount"] or 0, (lead["created_at"].date() - before[0][0].date()).days if before else None))
    got = {r["path"]: r for r in reports.conversion_paths(spark, location).collect()}
    assert got.keys() == expected.keys()
    for path, deals in expected.items():
        assert (got[path]["purchases_count"], got[path]["revenue"]) == (len(deals), sum(a for a, _ in deals))
        assert got[path]["avg_days"] == (None if path is None else pytest.approx(np.mean([d for _, d in deals])))


def test_acquisition_cohorts(spark, location, rows):
    def monday(moment):
        return (moment - timedelta(days=moment.weekday())).date()

    cohort, active, bought, money = {}, defaultdict(set), Counter(), Counter()
    for visitor, visits in by_visitor(rows["sessions"]).items():
        dated = sorted((s["visit_date"], s["source"].lower()) for s in visits if s["visit_date"])
        if visitor is not None and dated:
            cohort[visitor] = (monday(dated[0][0]), dated[0][1])
            for moment, _ in dated:
                active[(*cohort[visitor], monday(moment))].add(visitor)
    for lead in rows["leads"]:
        if lead["status_id"] == 142 and lead["created_at"] and lead["visitor_id"] in cohort:
            key = (*cohort[lead["visitor_id"]], monday(lead["created_at"]))
            bought[key] += 1
            money[key] += lead["amount"] or 0
    sizes = Counter(cohort.values())
    expected = {(*k, sizes[k[:2]], len(active[k]), bought[k], money[k]) for k in {*active, *bought}}
    assert {tuple(r) for r in reports.acquisition_cohorts(spark, location).collect()} == expected


def check_lift(got, sessions, ads, max_lag):
    organic = Counter(s["visit_date"].date() for s in sessions if s["medium"] == "organic" and s["visit_date"])
    spent, ad_days = defaultdict(Counter), {a["campaign_date"] for a in ads}
    for a in ads:
        spent[a["utm_source"], a["utm_medium"], a["utm_campaign"]][a["campaign_date"]] += a["daily_spent"]
    assert len(got) == len(spent) * (max_lag + 1)
    for r in got:
        later = timedelta(days=r["lag"])
        days = [d for d in ad_days if organic[d + later]]
        x = [spent[r["utm_source"], r["utm_medium"], r["utm_campaign"]][d] for d in days]
        y = [organic[d + later] for d in days]
        constant = len(days) < 2 or len(set(x)) == 1 or len(set(y)) == 1
        assert r["days"] == len(days)
        assert r["correlation"] == (None if constant else pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9))


def test_organic_lift(spark, location, rows):
    got = reports.organic_lift_by_campaign(spark, location).collect()
    check_lift(got, rows["sessions"], rows["vk_ads"] + rows["ya_ads"], 7)


def test_organic_lift_of_few_days(spark):
    # Invented visits on three days: at longer lags one day or none is left, and one campaign spends the same daily.
    days = [datetime(2023, 6, d, 9) for d in (1, 2, 2, 3, 3, 3)]
    visits, _, vk, ya = edge_data.frames(spark, sessions=[(None, d, "google", "organic", None, None) for d in days])
    got = lift.organic_lift_by_campaign(visits, vk, ya, max_lag=4).collect()
    check_lift(got, visits.collect(), vk.collect() + ya.collect(), 4)


def test_a_busy_visitors_visits_are_merged_before_they_meet_the_deals(spark, shuffled, rows, location):
    tables = Tables(spark, location)
    plan = journeys.conversion_paths(tables.sessions(), tables.leads())._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("LeftSemi") < plan.index("min(visit_date")
