"""Streaming jobs end equal to the batch reports, across restarts and late files."""

from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from clicktrail.operators import attribution as attr
from clicktrail.operators import spend, traffic
from clicktrail.sources import schemas
from clicktrail.streaming import jobs
from clicktrail.streaming.results import SavedResult
from tests import edge_data

# A late file: rows logged days after the visits they describe (invented for the test).
LATE = [
    ("a", datetime(2023, 6, 5, 10), "yandex", "cpc", "c3", "x"),  # later than a's current click
    ("b", datetime(2023, 5, 30, 10), "vk", "cpc", "c1", "x"),  # older than b's current click
    ("a", datetime(2023, 6, 5, 10), "yandex", "cpc", "c3", "x"),  # repeated row
    (None, datetime(2023, 6, 1, 12), "vk", "cpc", "c1", "x"),  # no visitor
    ("k", None, "vk", "cpc", "c1", "x"),  # no visit time
]


def write_files(spark, folder, rows, schema, chunks):
    size = max(1, -(-len(rows) // chunks))
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i : i + size], schema).coalesce(1).write.mode("append").parquet(str(folder))


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def expected_last_click(spark, rows):
    sessions = spark.createDataFrame(rows, schemas.SESSIONS).filter("visitor_id IS NOT NULL AND visit_date IS NOT NULL")
    latest = attr.latest_session(attr.paid_sessions(sessions))
    return latest.selectExpr(
        "visitor_id", "visit_date", "source AS utm_source", "medium AS utm_medium", "campaign AS utm_campaign"
    )


def test_last_paid_click_stream_with_restart(spark, tmp_path):
    source = tmp_path / "sessions"
    write_files(spark, source, edge_data.SESSIONS, schemas.SESSIONS, chunks=3)
    target = str(tmp_path / "out")
    first = jobs.last_paid_click_stream(spark, str(source), target, max_files_per_trigger=1)
    assert bag(first) == bag(expected_last_click(spark, edge_data.SESSIONS))

    write_files(spark, source, LATE, schemas.SESSIONS, chunks=1)
    again = jobs.last_paid_click_stream(spark, str(source), target, max_files_per_trigger=1)
    assert bag(again) == bag(expected_last_click(spark, edge_data.SESSIONS + LATE))


def test_daily_traffic_stream_counts_late_rows_once(spark, tmp_path):
    source = tmp_path / "sessions"
    write_files(spark, source, edge_data.SESSIONS, schemas.SESSIONS, chunks=2)
    target = str(tmp_path / "out")
    jobs.daily_traffic_stream(spark, str(source), target, max_files_per_trigger=1)
    write_files(spark, source, LATE, schemas.SESSIONS, chunks=2)
    got = jobs.daily_traffic_stream(spark, str(source), target, max_files_per_trigger=1)
    everything = spark.createDataFrame(edge_data.SESSIONS + LATE, schemas.SESSIONS)
    assert bag(got) == bag(traffic.traffic_by_day(everything))


def test_spend_stream(spark, tmp_path):
    vk, ya = tmp_path / "vk", tmp_path / "ya"
    write_files(spark, vk, edge_data.VK_ADS, schemas.ADS, chunks=2)
    write_files(spark, ya, edge_data.YA_ADS, schemas.ADS, chunks=3)
    target = str(tmp_path / "out")
    jobs.spend_by_day_stream(spark, str(vk), str(ya), target, max_files_per_trigger=1)
    repeat = [edge_data.YA_ADS[0]]  # the same spend row arriving again counts again
    write_files(spark, ya, repeat, schemas.ADS, chunks=1)
    got = jobs.spend_by_day_stream(spark, str(vk), str(ya), target, max_files_per_trigger=1)
    vk_df = spark.createDataFrame(edge_data.VK_ADS, schemas.ADS)
    ya_df = spark.createDataFrame(edge_data.YA_ADS + repeat, schemas.ADS)
    assert bag(got) == bag(spend.spend_by_day(vk_df, ya_df))


def test_daily_traffic_stream_counts_a_returning_visitor_once(spark, tmp_path):
    # Invented visits: visitor "a" comes back in a later file and after a restart,
    # in the same day, source and medium group; a NULL visit time forms its own day.
    day_one = datetime(2023, 6, 2, 9)
    files = [
        [("a", day_one, "vk", "cpc", "c1", "x"), ("a", day_one, "vk", "cpc", "c1", "x")],
        [("b", day_one, "vk", "cpc", "c1", "x"), ("a", None, "vk", "cpc", "c1", "x")],
        [("a", day_one, "vk", "cpc", "c1", "y"), ("c", day_one, "vk", "cpc", "c2", "x")],
        [("a", None, "vk", "cpc", "c1", "x"), ("b", day_one, "vk", "cpc", "c1", "z")],
    ]
    source = tmp_path / "sessions"
    target = str(tmp_path / "out")
    for rows in files[:2]:
        write_files(spark, source, rows, schemas.SESSIONS, chunks=1)
    jobs.daily_traffic_stream(spark, str(source), target, max_files_per_trigger=1)
    for rows in files[2:]:
        write_files(spark, source, rows, schemas.SESSIONS, chunks=1)
    got = jobs.daily_traffic_stream(spark, str(source), target, max_files_per_trigger=1)
    assert bag(got) == sorted(
        [("vk", "cpc", day_one.date(), 6, 3), ("vk", "cpc", None, 2, 1)], key=repr
    )
    everything = spark.createDataFrame([r for rows in files for r in rows], schemas.SESSIONS)
    assert bag(got) == bag(traffic.traffic_by_day(everything))


@pytest.mark.parametrize("column", ["medium", "visit_date", "content"])
def test_a_file_lacking_a_column_stops_the_stream_before_it_writes(spark, tmp_path, column):
    source, target = tmp_path / "sessions", str(tmp_path / "out")
    write_files(spark, source, edge_data.SESSIONS, schemas.SESSIONS, chunks=1)
    before = bag(jobs.last_paid_click_stream(spark, str(source), target))
    late = spark.createDataFrame(LATE, schemas.SESSIONS)
    late.drop(column).coalesce(1).write.mode("append").parquet(str(source))
    with pytest.raises(StreamingQueryException, match=f"lacks column {column}"):
        jobs.last_paid_click_stream(spark, str(source), target)
    assert bag(jobs.last_paid_clicks(target).current(spark)) == before


def test_results_read_the_same_before_between_and_after_compactions(spark, tmp_path, monkeypatch):
    source, vk, ya = tmp_path / "sessions", tmp_path / "vk", tmp_path / "ya"
    targets = [str(tmp_path / name) for name in ("clicks", "traffic", "spend")]

    def run_all():
        return (
            jobs.last_paid_click_stream(spark, str(source), targets[0], max_files_per_trigger=1),
            jobs.daily_traffic_stream(spark, str(source), targets[1], max_files_per_trigger=1),
            jobs.spend_by_day_stream(spark, str(vk), str(ya), targets[2], max_files_per_trigger=1),
        )

    def compacted():
        rows = jobs.compact_stream_results(spark, *targets).collect()
        assert len(rows) == sum(len(bag(result)) for result in results)
        paid, visits, costs = ([r for r in rows if r["stream"] == s] for s in ("last_paid_click", "daily_traffic", "spend_by_day"))
        assert sorted(((r["visitor_id"], r["clicked_at"], *r[4:7]) for r in paid), key=repr) == bag(results[0])
        assert sorted(((r["utm_source"], r["utm_medium"], r["day"], r["visits"], r["visitors"]) for r in visits), key=repr) == bag(results[1])
        assert sorted(((r["day"], *r[4:7], r["total_cost"]) for r in costs), key=repr) == bag(results[2])
        return sorted(rows, key=repr)

    write_files(spark, source, edge_data.SESSIONS, schemas.SESSIONS, chunks=2)
    write_files(spark, vk, edge_data.VK_ADS, schemas.ADS, chunks=1)
    write_files(spark, ya, edge_data.YA_ADS, schemas.ADS, chunks=1)
    results = run_all()
    first = compacted()
    assert compacted() == first

    # Late files go on from the compacted results; then a compaction stops before it takes effect.
    write_files(spark, source, LATE, schemas.SESSIONS, chunks=2)
    write_files(spark, ya, [edge_data.YA_ADS[0]], schemas.ADS, chunks=1)
    results = run_all()
    everything = spark.createDataFrame(edge_data.SESSIONS + LATE, schemas.SESSIONS)
    assert bag(results[0]) == bag(expected_last_click(spark, edge_data.SESSIONS + LATE))
    assert bag(results[1]) == bag(traffic.traffic_by_day(everything))
    with monkeypatch.context() as stopped:
        stopped.setattr(SavedResult, "_switch", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.compact_stream_results(spark, *targets)
    compacted()

    # A batch replayed after the compaction brings what the snapshot already has.
    clicks = jobs.last_paid_clicks(targets[0])
    clicks.batch_writer(spark)(clicks.current(spark).filter("visitor_id = 'a'"), 3)
    compacted()


def test_streams_keep_only_new_rows_per_batch_and_skip_batches_replayed_after_a_compaction(spark, tmp_path):
    source, target = tmp_path / "sessions", str(tmp_path / "out")
    # Invented visits: the second file has one visitor of the first.
    visit = ("a", datetime(2023, 6, 2, 9), "vk", "cpc", "c1", "x")
    write_files(spark, source, [visit, visit, ("b", *visit[1:])], schemas.SESSIONS, chunks=1)
    jobs.daily_traffic_stream(spark, str(source), target)
    write_files(spark, source, [visit], schemas.SESSIONS, chunks=1)
    got = bag(jobs.daily_traffic_stream(spark, str(source), target))
    assert got == [("vk", "cpc", visit[1].date(), 4, 2)]
    assert not [*tmp_path.glob("out/*/state/*")]

    result = jobs.visits_per_visitor(target)
    result.compact(spark)
    again = spark.createDataFrame([("vk", "cpc", visit[1].date(), "a", 1)], result.schema)
    result.batch_writer(spark)(again, 1)
    assert bag(jobs.daily_traffic(result.current(spark))) == got
    result.batch_writer(spark)(again, 2)
    assert bag(jobs.daily_traffic(result.current(spark))) == [("vk", "cpc", visit[1].date(), 5, 2)]
