"""Loaders, the CSV sink, empty inputs and the physical plans."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.operators import attribution as attr
from clicktrail.operators import leads as lead_reports
from clicktrail.operators import traffic
from clicktrail.operators.skew import ROWS_PER_TASK_SETTING
from clicktrail.plans import jobs, reports
from clicktrail.sources import schemas, sinks
from clicktrail.sources.sinks import export_csv, read_csv_report
from clicktrail.sources.tables import SchemaMismatch, Tables, read_typed, scan_sessions
from tests import edge_data


def test_loaders_keep_every_row(spark, tmp_path):
    location = edge_data.write_tables(spark, tmp_path / "in")
    sessions = jobs.load_sessions(spark, location, str(tmp_path / "out_sessions"))
    assert sessions.count() == len(edge_data.SESSIONS)
    assert sessions.schema == schemas.SESSIONS
    ads = jobs.load_ad_spend(spark, location, str(tmp_path / "out_ads"))
    assert ads.count() == len(edge_data.VK_ADS) + len(edge_data.YA_ADS)
    assert ads.groupBy().sum("daily_spent").first()[0] == 325


def test_missing_column_fails(spark, tmp_path):
    path = str(tmp_path / "leads")
    spark.createDataFrame([("L1", "a")], "lead_id string, visitor_id string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_typed(spark, path, schemas.LEADS, "leads")


def test_wrong_type_fails(spark, tmp_path):
    path = str(tmp_path / "sessions")
    spark.createDataFrame([(1, "x")], "visitor_id long, source string").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_typed(spark, path, schemas.SESSIONS, "sessions")


def _leads_with_amount(spark, path, amount):
    schema = "lead_id string, visitor_id string, amount double, created_at timestamp_ntz, closing_reason string, status_id long"
    spark.createDataFrame([("L1", "a", amount, datetime(2023, 6, 1), None, 142)], schema).write.parquet(path)


def test_whole_money_in_a_double_column_is_accepted(spark, tmp_path):
    path = str(tmp_path / "leads")
    _leads_with_amount(spark, path, 1500.0)
    assert read_typed(spark, path, schemas.LEADS, "leads").first()["amount"] == 1500


def test_fractional_money_fails(spark, tmp_path):
    path = str(tmp_path / "leads")
    _leads_with_amount(spark, path, 1500.5)
    with pytest.raises(PySparkException):
        read_typed(spark, path, schemas.LEADS, "leads").collect()


def test_spend_day_with_time_is_cut_to_the_date(spark, tmp_path):
    path = str(tmp_path / "ads")
    schema = schemas.ADS.fields[:5] + [
        T.StructField("campaign_date", T.TimestampNTZType()),
        T.StructField("daily_spent", T.LongType()),
    ]
    row = ("One", "vk", "cpc", "c1", "x", datetime(2023, 6, 2, 13, 5), 40)
    spark.createDataFrame([row], T.StructType(schema)).write.parquet(path)
    assert read_typed(spark, path, schemas.ADS, "vk_ads").first()["campaign_date"] == date(2023, 6, 2)


def test_csv_report_round_trip(spark, tmp_path):
    # Invented lead rows with white space and a NULL, as a saved report may hold.
    rows = [
        ("v1", datetime(2023, 6, 1, 10, 40, 28, 123000), " yandex", "cpc", None, "1", datetime(2023, 6, 15), 237990, "Успешная продажа ", 142),
        ("v2", datetime(2023, 6, 1, 14, 39), "vk", "cpc", "c", "2", None, None, None, 143),
    ]
    df = spark.createDataFrame(rows, jobs.ATTRIBUTED_SCHEMA)
    path = sinks.export_csv(df, str(tmp_path / "report"))
    back = sinks.read_csv_report(spark, path, jobs.ATTRIBUTED_SCHEMA)
    assert sorted(back.collect()) == sorted(df.collect())
    text = "".join(p.read_text(encoding="utf-8") for p in sorted((tmp_path / "report").glob("part-*.csv")))
    assert "2023-06-01 10:40:28.123" in text
    assert text.splitlines()[0].startswith("visitor_id,visit_date,utm_source")


def test_empty_inputs(spark):
    empty_sessions = spark.createDataFrame([], schemas.SESSIONS)
    empty_leads = spark.createDataFrame([], schemas.LEADS)
    assert traffic.total_visits(empty_sessions).first()[0] is None
    assert traffic.unique_visitors(empty_sessions).first()[0] == 0
    facts = lead_reports.lead_facts(empty_leads)
    assert lead_reports.total_leads(facts).first()[0] is None
    assert lead_reports.total_purchases(facts).first()[0] is None
    assert sorted(lead_reports.funnel(empty_sessions, empty_leads).collect()) == [
        ("Leads", 0),
        ("Positive Leads", 0),
        ("Visits", 0),
    ]


def test_tie_at_the_same_instant_is_resolved_the_same_way_every_time(spark):
    # Two invented paid clicks of one visitor logged at the same instant.
    sessions = [
        ("t", datetime(2023, 6, 1, 10), "vk", "cpc", "c1", "x"),
        ("t", datetime(2023, 6, 1, 10), "yandex", "cpc", "c2", "x"),
    ]
    frames = edge_data.frames(spark, sessions=sessions)
    for parts in (1, 4):
        got = attr.attribute_visitors(frames[0].repartition(parts), frames[1]).collect()
        assert len(got) == 1 and got[0]["utm_source"] == "yandex"


@pytest.mark.parametrize(
    "name",
    [
        "attribute_visitors",
        "attribute_converters",
        "attribute_drop_stale",
        "channel_mart",
        "channel_mart_range",
        "campaign_summary",
        "organic_vs_spend",
        "unmatched_spend",
        "traffic_by_day",
    ],
)
def test_plans_have_no_cartesian_product_or_python(spark, small_location, name):
    df = getattr(reports, name)(spark, small_location)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan


def test_paid_filter_and_pruning_reach_the_scan(spark, small_location):
    df = reports.attribute_visitors(spark, small_location)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(medium" in plan
    sessions_scan = [line for line in plan.splitlines() if "sessions.parquet" in line][0]
    assert "content" not in sessions_scan


def _final_session_scans(df):
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    return final, [line for line in final.splitlines() if "FileScan" in line and "sessions.parquet" in line]


@pytest.mark.parametrize("name", ["channel_mart", "attribute_visitors", "attribute_drop_stale"])
def test_sessions_are_scanned_once_per_attribution(spark, small_location, name):
    final, scans = _final_session_scans(getattr(reports, name)(spark, small_location))
    assert len(scans) == 1


def test_attribution_shuffles_each_side_once(spark, small_location):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        final, _ = _final_session_scans(reports.attribute_visitors(spark, small_location))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert final.count("Exchange hashpartitioning") == 2


def test_a_file_without_a_column_or_with_another_type_fails(spark, tmp_path):
    whole = edge_data.frames(spark)[0].coalesce(1)
    odd = {"missing": whole.drop("medium"), "type": whole.withColumn("medium", F.lit(1))}
    for name, other in odd.items():
        for first, second in ((whole, other), (other, whole)):
            path = str(tmp_path / f"{name}-{first is whole}")
            first.write.parquet(path)
            second.write.mode("append").parquet(path)
            with pytest.raises(SchemaMismatch):
                scan_sessions(spark, path)


@pytest.mark.parametrize("column", schemas.ADS.fieldNames())
def test_the_spend_loader_finds_one_file_without_a_column(spark, tmp_path, column):
    location = edge_data.write_tables(spark, tmp_path / "in")
    whole = edge_data.frames(spark)[3].coalesce(1)
    whole.drop(column).write.mode("append").parquet(f"{location}/ya_ads.parquet")
    with pytest.raises(SchemaMismatch):
        jobs.load_ad_spend(spark, location, str(tmp_path / "out"))


def test_reports_start_without_a_step_per_file(spark, tmp_path):
    edge_data.frames(spark)[0].repartition(10).write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "sessions.parquet"))
    tracker, group = spark.sparkContext.statusTracker(), "report-plan"
    spark.sparkContext.setJobGroup(group, "planning of one report")
    visits = reports.total_visits(spark, str(tmp_path))
    # One job reads one footer to learn the files' types.
    assert len(tracker.getJobIdsForGroup(group)) <= 1
    assert visits.first()[0] == len(edge_data.SESSIONS)


def test_csv_keeps_line_breaks_quotes_and_empty_texts(spark, tmp_path):
    # Invented texts that a careless CSV would break.
    texts = ["two\nlines", 'a "quoted" word', "", None, "back\\slash", "a,b", " padded "]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    path = export_csv(df, str(tmp_path / "csv"))
    assert {r["id"]: r["text"] for r in read_csv_report(spark, path, df.schema).collect()} == dict(enumerate(texts))


def test_dashboard_reports_equal_their_own_queries(spark, small_location, tmp_path):
    rows = jobs.dashboard_reports_from_saved_mart(spark, small_location, str(tmp_path / "dashboard"))
    assert rows.columns == list(jobs.DASHBOARD_COLUMNS)
    for name in ("attributed_totals", "cpu_by_medium", "roi_by_campaign", "weekly_visitors_by_source"):
        own = getattr(reports, name)(spark, small_location)
        saved = rows.filter(F.col("report") == name).select(*own.columns)
        assert sorted(map(repr, saved.collect())) == sorted(map(repr, own.collect()))


def test_converters_add_only_a_narrow_count_of_heavy_visitors(spark, small_location):
    # A small figure per task, so that the busiest visitors are split at this scale too.
    spark.conf.set(ROWS_PER_TASK_SETTING, "2")
    try:
        final, scans = _final_session_scans(reports.attribute_converters(spark, small_location))
    finally:
        spark.conf.unset(ROWS_PER_TASK_SETTING)
    assert len(scans) == 2
    narrow = [line for line in scans if "ReadSchema: struct<visitor_id:string,medium:string>" in line]
    assert len(narrow) == 1


def test_tables_reader_layout(spark, tmp_path):
    location = edge_data.write_tables(spark, tmp_path / "in")
    tables = Tables(spark, location)
    assert tables.sessions().count() == len(edge_data.SESSIONS)
    assert tables.leads().count() == len(edge_data.LEADS)
