"""Spend per ad and day beside the visitors credited to that ad, on hand-derived rows."""

from datetime import date, datetime

from clicktrail.operators import attribution as attr
from clicktrail.operators import marts, spend
from clicktrail.sources import schemas

# Invented visits: a tie on time with two ads, NULL content, a NULL visitor, an
# unpaid visit, an older click of the same visitor and a repeated row.
SESSIONS = [
    ("v1", datetime(2023, 6, 1, 10), "vk", "cpc", "c1", "adA"),
    ("v1", datetime(2023, 6, 2, 10), "vk", "cpc", "c1", "adA"),
    ("v2", datetime(2023, 6, 2, 11), "vk", "cpc", "c1", "adA"),
    ("v2", datetime(2023, 6, 2, 11), "vk", "cpc", "c1", "adB"),
    ("v3", datetime(2023, 6, 2, 12), "vk", "cpc", "c1", None),
    ("v4", datetime(2023, 6, 2, 9), "vk", "organic", "c1", "adA"),
    (None, datetime(2023, 6, 2, 8), "vk", "cpc", "c1", "adA"),
    ("v5", datetime(2023, 6, 2, 13), "vk", "cpc", "c1", "adA"),
    ("v5", datetime(2023, 6, 2, 13), "vk", "cpc", "c1", "adA"),
]

# Invented leads: v2's lead predates the click; v5 has two later leads, the latest is credited.
LEADS = [
    ("L1", "v1", 500, datetime(2023, 6, 3, 9), "won", 142),
    ("L2", "v2", 300, datetime(2023, 6, 1, 9), "won", 142),
    ("L3", "v5", 200, datetime(2023, 6, 5, 9), "lost", 143),
    ("L4", "v5", 900, datetime(2023, 6, 2, 14), "won", 142),
]

JUNE_1, JUNE_2 = date(2023, 6, 1), date(2023, 6, 2)

# Invented spend: a repeated row, a second campaign name on the same ad, a day
# without credited visitors and an ad with NULL content.
VK = [
    ("Spring", "vk", "cpc", "c1", "adA", JUNE_2, 100),
    ("Spring", "vk", "cpc", "c1", "adA", JUNE_2, 100),
    ("Spring", "vk", "cpc", "c1", "adB", JUNE_2, 70),
    ("Spring", "vk", "cpc", "c1", "adA", JUNE_1, 10),
    ("Spring", "vk", "cpc", "c1", None, JUNE_2, 5),
]
YA = [("Spring copy", "vk", "cpc", "c1", "adA", JUNE_2, 50)]


def test_ad_day_report(spark):
    sessions = spark.createDataFrame(SESSIONS, schemas.SESSIONS)
    leads = spark.createDataFrame(LEADS, schemas.LEADS)
    visitors = attr.attribute_visitors_by_ad(sessions, leads)
    detail = spend.spend_detail(
        spark.createDataFrame(VK, schemas.ADS), spark.createDataFrame(YA, schemas.ADS)
    )
    got = marts.ad_day_report(visitors, detail)
    assert tuple(got.columns) == marts.AD_REPORT_COLUMNS
    expected = [
        ("Spring", "vk", "cpc", "c1", "adA", JUNE_2, 200, 3, 2, 1, 500),
        ("Spring copy", "vk", "cpc", "c1", "adA", JUNE_2, 50, 3, 2, 1, 500),
        ("Spring", "vk", "cpc", "c1", "adB", JUNE_2, 70, 1, 0, 0, 0),
        ("Spring", "vk", "cpc", "c1", "adA", JUNE_1, 10, 0, 0, 0, 0),
        ("Spring", "vk", "cpc", "c1", None, JUNE_2, 5, 0, 0, 0, 0),
    ]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(expected, key=repr)


def test_visitors_by_ad_credit_the_same_session(spark):
    sessions = spark.createDataFrame(SESSIONS, schemas.SESSIONS)
    leads = spark.createDataFrame(LEADS, schemas.LEADS)
    by_ad = attr.attribute_visitors_by_ad(sessions, leads).drop("utm_content")
    plain = attr.attribute_visitors(sessions, leads)
    assert sorted(map(tuple, by_ad.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
