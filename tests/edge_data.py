"""A small hand-made data set whose correct answers were worked out by hand.

Every row is invented for the tests; each has a purpose noted beside it.
All dates are in June 2023.
"""

from datetime import date, datetime

from clicktrail.sources import schemas


def ts(day: int, hour: int, minute: int = 0) -> datetime:
    return datetime(2023, 6, day, hour, minute)


SESSIONS = [
    ("a", ts(1, 10), "yandex", "cpc", "c1", "x"),  # earlier paid click loses
    ("a", ts(2, 10), "vk", "cpc", "c1", "x"),  # last paid click wins
    ("a", ts(3, 10), "google", "organic", None, None),  # later organic visit is ignored
    ("b", ts(1, 11), "yandex", "cpc", "c1", "x"),  # click before the lead
    ("b", ts(3, 11), "yandex", "cpc", "c1", "x"),  # click after the lead
    ("c", ts(2, 12), "VK", "cpc", "c1", "x"),  # upper-case source, no lead
    ("d", ts(2, 13), "blog", "referral", "c2", "x"),  # neither paid nor organic
    ("e", ts(1, 9), "google", "organic", None, None),  # organic only
    ("f", ts(1, 23, 59), "telegram", "tg", None, None),  # NULL campaign, two leads
    ("g", ts(2, 8), "direct", None, None, None),  # NULL medium
]

LEADS = [
    ("L1", "a", 1000, ts(4, 9), "Успешная продажа", 142),  # ordinary sale
    ("L2", "b", 500, ts(2, 9), "Успешная продажа", 142),  # between two clicks
    ("L3", "d", 0, ts(2, 13), "Успешно реализовано", 143),  # same instant as the click
    ("L4", "f", 300, ts(2, 0, 1), "lost", 143),  # next calendar day, money without a win
    ("L5", "f", 700, ts(2, 0), "Успешная продажа", 142),  # earlier lead of the same visitor
    ("L6", "z", None, ts(1, 8), None, 143),  # visitor never seen
]

VK_ADS = [
    ("One", "vk", "cpc", "c1", "x", date(2023, 6, 2), 40),
    ("Nine", "vk", "cpc", "c9", "x", date(2023, 6, 1), 25),  # spend with no visits
]

YA_ADS = [
    ("One", "yandex", "cpc", "c1", "x", date(2023, 6, 1), 100),
    ("One", "yandex", "cpc", "c1", "x", date(2023, 6, 2), 100),
    ("One", "yandex", "cpc", "c1", "x", date(2023, 6, 3), 60),
]


def frames(spark, sessions=SESSIONS, leads=LEADS, vk_ads=VK_ADS, ya_ads=YA_ADS):
    """The four tables as DataFrames with the declared schemas."""
    return (
        spark.createDataFrame(sessions, schemas.SESSIONS),
        spark.createDataFrame(leads, schemas.LEADS),
        spark.createDataFrame(vk_ads, schemas.ADS),
        spark.createDataFrame(ya_ads, schemas.ADS),
    )


def write_tables(spark, folder, **tables):
    """Write the four tables as Parquet below ``folder`` in the reader's layout."""
    sessions, leads, vk_ads, ya_ads = frames(spark, **tables)
    for name, df in (("sessions", sessions), ("leads", leads), ("vk_ads", vk_ads), ("ya_ads", ya_ads)):
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return str(folder)
