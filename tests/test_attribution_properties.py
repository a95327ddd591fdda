"""The attribution rules and the same-day mart against brute force over random small inputs.

Each check states a rule directly in Python over all sessions and leads and
accepts any valid choice where the rule leaves one open (ties in time, which of
several qualifying leads).
"""

from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clicktrail.functions.rules import PAID_MEDIUMS
from clicktrail.operators import attribution as attr
from clicktrail.sources import schemas

# Invented visits and leads: few visitors and instants so that ties, NULLs and repeats are common.
_times = st.one_of(st.none(), st.sampled_from([datetime(2023, 6, d, h) for d in (1, 2) for h in (9, 12)]))
_visitors = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
_session = st.tuples(
    _visitors,
    _times,
    st.sampled_from(["vk", "yandex"]),
    st.one_of(st.none(), st.sampled_from(["cpc", "tg", "organic"])),
    st.one_of(st.none(), st.sampled_from(["c1", "c2"])),
    st.just("x"),
)
_lead = st.tuples(
    st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"])),
    st.integers(0, 900),
    _times,
    st.sampled_from([142, 143]),
)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frames(spark, sessions, leads):
    lead_rows = [(f"L{i}", v, amount, t, "reason", status) for i, (v, amount, t, status) in enumerate(leads)]
    return (
        spark.createDataFrame(sessions, schemas.SESSIONS),
        spark.createDataFrame(lead_rows, schemas.LEADS),
        {r[0]: r for r in lead_rows},
    )


def _latest(times):
    """The latest of ``times``, where None counts as the latest."""
    return None if None in times else max(times)


def _is_paid(session):
    return session[3] in PAID_MEDIUMS


@SETTINGS
@given(sessions=st.lists(_session, max_size=14), leads=st.lists(_lead, max_size=6))
def test_attribute_visitors_brute_force(spark, sessions, leads):
    s_df, l_df, lead_by_id = _frames(spark, sessions, leads)
    rows = attr.attribute_visitors(s_df, l_df).collect()
    paid = [s for s in sessions if _is_paid(s)]
    visitors = {s[0] for s in paid}
    assert sorted(map(repr, (r["visitor_id"] for r in rows))) == sorted(map(repr, visitors))
    for r in rows:
        mine = [s for s in paid if s[0] == r["visitor_id"]]
        latest = _latest([s[1] for s in mine])
        assert r["visit_date"] == latest
        assert (r["utm_source"], r["utm_medium"], r["utm_campaign"]) in {
            (s[2], s[3], s[4]) for s in mine if s[1] == latest
        }
        after = [
            lid
            for lid, lead in lead_by_id.items()
            if r["visitor_id"] is not None
            and lead[1] == r["visitor_id"]
            and latest is not None
            and lead[3] is not None
            and lead[3] >= latest
        ]
        if after:
            assert r["lead_id"] in after
            assert r["amount"] == lead_by_id[r["lead_id"]][2]
        else:
            assert r["lead_id"] is None


@SETTINGS
@given(sessions=st.lists(_session, max_size=14), leads=st.lists(_lead, max_size=6))
def test_attribute_converters_brute_force(spark, sessions, leads):
    s_df, l_df, lead_by_id = _frames(spark, sessions, leads)
    rows = attr.attribute_converters(s_df, l_df).collect()
    paid = [s for s in sessions if _is_paid(s)]

    def pairs_of(session):
        return [
            lid
            for lid, lead in lead_by_id.items()
            if session[0] is not None
            and lead[1] == session[0]
            and session[1] is not None
            and lead[3] is not None
            and lead[3] >= session[1]
        ]

    paired = [s for s in paid if pairs_of(s)]
    unpaired = [s for s in paid if not pairs_of(s)]
    converters = {s[0] for s in paired}
    credited = [r for r in rows if r["visitor_id"] is not None]
    fallback = [r for r in rows if r["visitor_id"] is None]
    assert sorted(r["visitor_id"] for r in credited) == sorted(converters)
    for r in credited:
        mine = [s for s in paired if s[0] == r["visitor_id"]]
        latest = max(s[1] for s in mine)
        assert r["visit_date"] == latest
        at_latest = [s for s in mine if s[1] == latest]
        assert (r["utm_source"], r["utm_medium"], r["utm_campaign"]) in {(s[2], s[3], s[4]) for s in at_latest}
        assert r["lead_id"] in {lid for s in at_latest for lid in pairs_of(s)}
    if unpaired:
        assert len(fallback) == 1
        row = fallback[0]
        latest = _latest([s[1] for s in unpaired])
        assert row["visit_date"] == latest
        assert (row["utm_source"], row["utm_medium"], row["utm_campaign"]) in {
            (s[2], s[3], s[4]) for s in unpaired if s[1] == latest
        }
        assert row["lead_id"] is None and row["amount"] is None
    else:
        assert fallback == []


@SETTINGS
@given(sessions=st.lists(_session, max_size=14), leads=st.lists(_lead, max_size=6))
def test_attribute_drop_stale_brute_force(spark, sessions, leads):
    s_df, l_df, lead_by_id = _frames(spark, sessions, leads)
    collected = attr.attribute_drop_stale(s_df, l_df).collect()
    rows = {r["visitor_id"]: r for r in collected}
    paid = [s for s in sessions if _is_paid(s)]
    assert len(collected) == len(rows)
    for visitor in {s[0] for s in paid}:
        mine = [s for s in paid if s[0] == visitor]
        latest = _latest([s[1] for s in mine])
        own = [lid for lid, lead in lead_by_id.items() if visitor is not None and lead[1] == visitor]

        def stale(lid):
            created = lead_by_id[lid][3]
            return created is not None and latest is not None and created < latest

        fresh = [lid for lid in own if not stale(lid)]
        if not own:
            assert visitor in rows
        elif not fresh:
            assert visitor not in rows
        if visitor not in rows:
            continue
        r = rows[visitor]
        assert r["visit_date"] == (latest.date() if latest is not None else None)
        assert (r["utm_source"], r["utm_medium"], r["utm_campaign"]) in {
            (s[2], s[3], s[4]) for s in mine if s[1] == latest
        }
        if own:
            assert r["lead_id"] in fresh
            assert r["amount"] == (lead_by_id[r["lead_id"]][2] or 0)
        else:
            assert r["lead_id"] is None and r["amount"] == 0
    assert set(rows) <= {s[0] for s in paid}


# Invented attributed rows and spend rows for the mart: few keys and days, NULL tags and days,
# repeated spend rows, and keys with spend on both platforms.
_day_times = st.one_of(st.none(), st.sampled_from([datetime(2023, 6, d, 10) for d in (1, 2)]))
_tag = st.one_of(st.none(), st.sampled_from(["k1", "k2"]))
_attributed = st.tuples(
    _day_times,
    _tag,
    st.one_of(st.none(), st.integers(0, 500)),
    st.sampled_from([None, 142, 143]),
)
_spend_row = st.tuples(st.sampled_from([1, 2]), _tag, st.integers(1, 50))


@SETTINGS
@given(
    visitors=st.lists(_attributed, max_size=12),
    vk=st.lists(_spend_row, max_size=6),
    ya=st.lists(_spend_row, max_size=6),
)
def test_channel_mart_brute_force(spark, visitors, vk, ya):
    from collections import defaultdict
    from datetime import date

    from clicktrail.operators import marts, spend

    attributed = [
        (f"v{i}", t, "vk", "cpc", campaign, None if status is None else f"L{i}", t, amount, "r", status)
        for i, (t, campaign, amount, status) in enumerate(visitors)
    ]
    v_df = spark.createDataFrame(
        attributed,
        "visitor_id string, visit_date timestamp_ntz, utm_source string, utm_medium string, "
        "utm_campaign string, lead_id string, created_at timestamp_ntz, amount long, "
        "closing_reason string, status_id long",
    )

    def ads(rows):
        return [("n", "vk", "cpc", c, "x", date(2023, 6, d), s) for d, c, s in rows]

    by_platform = spend.spend_by_platform_day(
        spark.createDataFrame(ads(vk), schemas.ADS), spark.createDataFrame(ads(ya), schemas.ADS)
    )
    got = marts.channel_mart(v_df, by_platform).collect()

    costs = []
    for platform in (vk, ya):
        sums = defaultdict(int)
        for d, c, s in platform:
            sums[(date(2023, 6, d), c)] += s
        costs += [(key, total) for key, total in sums.items()]
    groups = defaultdict(lambda: [0, 0, 0, 0])
    for t, campaign, amount, status in visitors:
        day = t.date() if t is not None else None
        matched = [cost for (d, c), cost in costs if c is not None and c == campaign and d == day]
        for cost in matched or [None]:
            g = groups[(day, campaign, cost)]
            g[0] += 1
            g[1] += status is not None
            g[2] += status == 142
            g[3] += amount if status == 142 and amount is not None else 0
    expected = sorted(
        ((day, n, "vk", "cpc", c, cost, leads, won, revenue) for (day, c, cost), (n, leads, won, revenue) in groups.items()),
        key=repr,
    )
    assert sorted(map(tuple, got), key=repr) == expected
