"""Channel credit against chains with each channel taken out, and return intervals against independent draws."""

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from pyspark.sql import functions as F

from clicktrail.functions.rules import PAID_MEDIUMS
from clicktrail.operators import channels, intervals
from clicktrail.operators.skew import ROWS_PER_TASK_SETTING
from clicktrail.plans import reports
from clicktrail.sources.tables import Tables
from tests import edge_data
from tests.test_credit import START, clicks_before, lead_rows, session_rows, tags


def chance_to_win(steps, removed=None):
    """Probability of a win from the start, by letting the walk run on until nearly all of it has ended."""
    totals = Counter()
    for (a, _), n in steps.items():
        totals[a] += n
    states = {s: i for i, s in enumerate({s for pair in steps for s in pair})}
    move = np.zeros((len(states), len(states)))
    for (a, b), n in steps.items():
        move[states[a], states["lost" if a == removed and "lost" in states else b]] += n / totals[a]
    if removed is not None and "lost" not in states:
        move[states[removed]] = 0
    for end in {"won", "lost"} & states.keys():
        move[states[end], states[end]] = 1
    for _ in range(40):
        move = move @ move
    return move[states["start"], states["won"]] if "won" in states else 0.0


def expected_channels(sessions, leads):
    clicks, deals = defaultdict(list), defaultdict(list)
    for s in sessions:
        if s["medium"] in PAID_MEDIUMS and None not in (s["visitor_id"], s["visit_date"]):
            clicks[s["visitor_id"]].append((s["visit_date"], s["source"].lower(), s["medium"]))
    for x in leads:
        own = clicks.get(x["visitor_id"])
        if own and x["status_id"] == 142 and x["created_at"] and x["created_at"] >= min(own)[0]:
            deals[x["visitor_id"]].append((x["created_at"], x["amount"] or 0))
    steps = Counter()
    for visitor, own in clicks.items():
        end = max(deals[visitor])[0] if deals[visitor] else None
        walk = [c[1:] for c in sorted(own) if end is None or c[0] <= end]
        steps.update(zip(["start", *walk], [*walk, "won" if end else "lost"], strict=True))
    seen = {b for _, b in steps if b not in ("won", "lost")}
    every = [deal for own in deals.values() for deal in own]
    if not every:
        return {c: (None,) * 3 for c in seen}
    whole = chance_to_win(steps)
    effects = {c: 1 - chance_to_win(steps, c) / whole for c in seen}
    total = sum(effects.values())
    return {c: (e, len(every) * e / total, sum(a for _, a in every) * e / total) for c, e in effects.items()}


def check_channels(got, sessions, leads):
    expected = expected_channels(sessions, leads)
    found = {(r["source"], r["medium"]): tuple(r)[2:] for r in got}
    assert len(got) == len(found) and found.keys() == expected.keys()
    for channel, values in expected.items():
        assert found[channel] == (values if values[0] is None else pytest.approx(values, rel=1e-6, abs=1e-6)), channel


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def location(request, data_dir):
    if not (data_dir / request.param).exists():
        pytest.skip(f"no {request.param} tables")
    return str(data_dir / request.param)


def test_channels_on_the_tables(spark, location):
    tables = Tables(spark, location)
    got = reports.data_driven_attribution(spark, location).collect()
    check_channels(got, tables.sessions().collect(), tables.leads().collect())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sessions=session_rows, leads=lead_rows)
def test_channels_on_random_timelines(spark, sessions, leads):
    visits, deals, _, _ = edge_data.frames(spark, sessions=sessions, leads=leads)
    check_channels(channels.data_driven_attribution(visits, deals).collect(), visits.collect(), deals.collect())


def test_intervals_hold_the_middle_of_independent_draws(spark, location):
    tables = Tables(spark, location)
    ads = tables.vk_ads().collect() + tables.ya_ads().collect()
    cost, values, visits = Counter(), defaultdict(list), defaultdict(list)
    for a in ads:
        cost[tags_of_ad(a)] += a["daily_spent"]
    for s in tables.sessions().collect():
        visits[s["visitor_id"]].append(s)
    for lead in tables.leads().collect():
        clicks = clicks_before(lead, visits[lead["visitor_id"]]) if lead["status_id"] == 142 else []
        last = [s for s in clicks if s["visit_date"] == max(x["visit_date"] for x in clicks)]
        for campaign, clicked in Counter(map(tags, last)).items():
            values[campaign].append((lead["amount"] or 0) * clicked / len(last))
    got = reports.campaign_roi_intervals(spark, location).collect()
    assert len(got) == sum(c > 0 for c in cost.values())
    random = np.random.default_rng(5)
    for r in got:
        campaign, spent = tuple(r)[:3], r["total_cost"]
        own = np.array(values[campaign] if None not in campaign else [])
        assert spent == cost[campaign] and r["revenue"] == pytest.approx(own.sum())
        assert r["roi"] == pytest.approx((own.sum() - spent) * 100 / spent)
        drawn = (random.poisson(1, (50_000, len(own))) @ own - spent) * 100 / spent
        rounding = 1e-9 * (1 + abs(drawn).max())
        assert np.mean(drawn < r["roi_low"] - rounding) <= 0.04 and np.mean(drawn <= r["roi_low"] + rounding) >= 0.01
        assert np.mean(drawn > r["roi_high"] + rounding) <= 0.04 and np.mean(drawn >= r["roi_high"] - rounding) >= 0.01


def tags_of_ad(ad):
    return ad["utm_source"], ad["utm_medium"], ad["utm_campaign"]


def test_intervals_are_the_same_on_every_run_and_need_no_leads(spark):
    ads = [("One", "vk", "cpc", "c1", "x", START.date(), 50), ("Free", "vk", "cpc", "c2", "x", START.date(), 0)]
    sessions = [("a", START, "vk", "cpc", "c1", "x")]
    leads = [(f"L{i}", "a", 100 + i, START, None, 142) for i in range(9)]
    frames = edge_data.frames(spark, sessions=sessions, leads=leads, vk_ads=ads, ya_ads=[])
    first, again = (intervals.campaign_roi_intervals(*frames).collect() for _ in range(2))
    assert first == again and len(first) == 1 and first[0]["roi_low"] < first[0]["roi"] < first[0]["roi_high"]
    frames = edge_data.frames(spark, sessions=sessions, leads=[], vk_ads=ads, ya_ads=[])
    assert [tuple(r)[3:] for r in intervals.campaign_roi_intervals(*frames).collect()] == [(50, 0.0, -100.0, -100.0, -100.0)]


def test_draws_of_many_campaigns_are_spread_and_held_one_at_a_time(spark):
    columns = "utm_source string, utm_medium string, utm_campaign string, value double, leads long"
    values = spark.createDataFrame([("vk", "cpc", f"c{i % 50}", float(i), 1) for i in range(5000)], columns)
    drawn = intervals.revenue_draws(values).select("utm_campaign", F.size("drawn"), F.spark_partition_id()).collect()
    assert {size for _, size, _ in drawn} == {intervals.DRAWS}
    assert len({task for *_, task in drawn}) > 1
    assert max(Counter(campaign for campaign, *_ in drawn).values()) <= intervals.SPREAD

    taken = []

    def batches():
        for i in range(3):
            taken.append(i)
            yield pd.DataFrame([("vk", "cpc", f"c{i}", 1.0, 1, i)])

    assert next(intervals._drawn_sums(batches()))["utm_campaign"].tolist() == ["c0"]
    assert taken == [0, 1]


def test_credited_values_are_the_same_when_busy_visitors_are_split(spark, shuffled, location):
    tables = Tables(spark, location)
    whole = Counter(map(tuple, intervals.credited_values(tables.sessions(), tables.leads()).collect()))
    spark.conf.set(ROWS_PER_TASK_SETTING, "3")
    try:
        split = Counter(map(tuple, intervals.credited_values(tables.sessions(), tables.leads()).collect()))
    finally:
        spark.conf.unset(ROWS_PER_TASK_SETTING)
    assert whole and split == whole
