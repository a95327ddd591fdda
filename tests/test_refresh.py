"""The incrementally refreshed mart equals a full rebuild over all rows."""

from datetime import date, datetime

import pytest

from clicktrail.operators import attribution as attr
from clicktrail.operators import marts, spend
from clicktrail.plans import refresh
from clicktrail.sources.tables import Tables
from tests import edge_data

# Rows that arrive after the first build (all invented for the test).
LATE_SESSIONS = [
    ("c", datetime(2023, 6, 3, 9), "yandex", "cpc", "c1", "x"),  # moves c's last click to another day
    ("h", datetime(2023, 6, 4, 9), "vk", "cpm", "c5", "x"),  # a new visitor on a new day
    (None, datetime(2023, 6, 2, 7), "vk", "cpc", "c1", "x"),  # visit without a cookie
]
LATE_LEADS = [
    ("L7", "b", 900, datetime(2023, 6, 6, 12), "Успешная продажа", 142),  # new outcome for b
]
LATE_VK = [
    ("One", "vk", "cpc", "c1", "x", date(2023, 6, 2), 15),  # late spend for an old day
]


def append(spark, folder, rows_by_table, mode):
    sessions, leads, vk, ya = edge_data.frames(
        spark,
        sessions=rows_by_table.get("sessions", []),
        leads=rows_by_table.get("leads", []),
        vk_ads=rows_by_table.get("vk_ads", []),
        ya_ads=rows_by_table.get("ya_ads", []),
    )
    for name, df in (("sessions", sessions), ("leads", leads), ("vk_ads", vk), ("ya_ads", ya)):
        df.coalesce(1).write.mode(mode).parquet(f"{folder}/{name}")


def full_mart(tables):
    visitors = attr.attribute_visitors(tables.sessions(), tables.leads())
    return marts.channel_mart(visitors, spend.spend_by_platform_day(tables.vk_ads(), tables.ya_ads()))


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture()
def inputs(spark, tmp_path):
    folder = tmp_path / "inputs"
    first = {
        "sessions": edge_data.SESSIONS,
        "leads": edge_data.LEADS,
        "vk_ads": edge_data.VK_ADS,
        "ya_ads": edge_data.YA_ADS,
    }
    append(spark, folder, first, "overwrite")
    return folder


def test_refresh_matches_rebuild(spark, inputs, tmp_path):
    tables = Tables(spark, str(inputs), "{name}")
    store = refresh.MartStore(spark, str(tmp_path / "store"))
    assert bag(store.build(tables)) == bag(full_mart(tables))
    before = {r["visit_date"] for r in store.mart().collect()}

    append(spark, inputs, {"sessions": LATE_SESSIONS, "leads": LATE_LEADS, "vk_ads": LATE_VK}, "append")
    refreshed = store.refresh(tables)
    assert bag(refreshed) == bag(full_mart(tables))
    after = {r["visit_date"] for r in refreshed.collect()}
    assert date(2023, 6, 4) in after and before <= after | {date(2023, 6, 2)}

    # The store has taken in exactly the files now present.
    assert store._version() == 2
    assert bag(store._files().select("table", "file")) == bag(store._current_files(tables).select("table", "file"))

    # A second run with nothing new changes nothing and records no version.
    assert bag(store.refresh(tables)) == bag(full_mart(tables))
    assert store._version() == 2


def test_refresh_interrupted_before_commit_gives_the_same_mart(spark, inputs, tmp_path, monkeypatch):
    tables = Tables(spark, str(inputs), "{name}")
    store = refresh.MartStore(spark, str(tmp_path / "store"))
    store.build(tables)
    append(spark, inputs, {"sessions": LATE_SESSIONS, "leads": LATE_LEADS, "vk_ads": LATE_VK}, "append")

    original = refresh.MartStore._commit

    def stop(self, version, files, base):
        raise RuntimeError("stopped before commit")

    monkeypatch.setattr(refresh.MartStore, "_commit", stop)
    with pytest.raises(RuntimeError):
        store.refresh(tables)
    monkeypatch.setattr(refresh.MartStore, "_commit", original)
    assert bag(store.refresh(tables)) == bag(full_mart(tables))


def test_emptied_day_is_cleared(spark, tmp_path):
    folder = tmp_path / "inputs"
    only = [("a", datetime(2023, 6, 1, 10), "vk", "cpc", "c1", "x")]
    append(spark, folder, {"sessions": only}, "overwrite")
    tables = Tables(spark, str(folder), "{name}")
    store = refresh.MartStore(spark, str(tmp_path / "store"))
    assert [r["visit_date"] for r in store.build(tables).collect()] == [date(2023, 6, 1)]
    moved = [("a", datetime(2023, 6, 5, 10), "vk", "cpc", "c1", "x")]
    append(spark, folder, {"sessions": moved}, "append")
    assert [r["visit_date"] for r in store.refresh(tables).collect()] == [date(2023, 6, 5)]


def test_days_of_a_stopped_run_are_mended_by_the_next(spark, inputs, tmp_path, monkeypatch):
    tables = Tables(spark, str(inputs), "{name}")
    store = refresh.MartStore(spark, str(tmp_path / "store"))
    store.build(tables)
    append(spark, inputs, {"sessions": [("a", datetime(2023, 6, 5, 9), "vk", "cpc", "c1", "x")]}, "append")
    with monkeypatch.context() as stopped:
        stopped.setattr(refresh.MartStore, "_commit", lambda *a, **b: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.refresh(tables)
    append(spark, inputs, {"sessions": [("a", datetime(2023, 6, 9, 9), "vk", "cpc", "c1", "x")]}, "append")
    assert bag(store.refresh(tables)) == bag(full_mart(tables))


def test_a_replaced_file_and_a_path_with_spaces(spark, inputs, tmp_path):
    folder = tmp_path / "in puts ü"
    folder.mkdir()
    for name in refresh.INPUTS:
        spark.read.parquet(f"{inputs}/{name}").toPandas().to_parquet(folder / f"{name}.parquet", coerce_timestamps="us")
    tables = Tables(spark, str(folder))
    store = refresh.MartStore(spark, str(tmp_path / "store"))
    store.build(tables)
    longer = edge_data.frames(spark, sessions=edge_data.SESSIONS + LATE_SESSIONS)[0]
    longer.toPandas().to_parquet(folder / "sessions.parquet", coerce_timestamps="us")
    assert bag(store.refresh(tables)) == bag(full_mart(tables))


def test_a_refresh_rewrites_only_the_buckets_of_visitors_with_new_sessions(spark, tmp_path):
    folder = tmp_path / "inputs"
    # Invented visitors, enough to fill all buckets.
    many = [(f"v{i}", datetime(2023, 6, 1 + i % 5, 10), "vk", "cpc", "c1", "x") for i in range(200)]
    append(spark, folder, {"sessions": many}, "overwrite")
    tables = Tables(spark, str(folder), "{name}")
    store = refresh.MartStore(spark, str(tmp_path / "store"), buckets=16)
    store.build(tables)
    append(spark, folder, {"sessions": [("v7", datetime(2023, 6, 9, 9), "vk", "cpc", "c1", "x")]}, "append")
    assert bag(store.refresh(tables)) == bag(full_mart(tables))
    written = {v: len(list((tmp_path / "store/state/visits" / f"version={v}").glob("bucket=*"))) for v in (1, 2)}
    assert written == {1: 16, 2: 1}

    # Another number of buckets leads to a rebuild; a new lead alone then rewrites no bucket.
    store = refresh.MartStore(spark, str(tmp_path / "store"), buckets=4)
    assert bag(store.refresh(tables)) == bag(full_mart(tables))
    append(spark, folder, {"leads": [("L1", "v7", 900, datetime(2023, 6, 10), None, 142)]}, "append")
    assert bag(store.refresh(tables)) == bag(full_mart(tables))
    assert not list((tmp_path / "store/state/visits/version=4").glob("bucket=*"))
