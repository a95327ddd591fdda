"""The command line writes the same rows as the library calls."""

from clicktrail.__main__ import main
from clicktrail.plans import jobs, reports
from clicktrail.sources import sinks
from tests import edge_data


def test_report_and_dashboard_commands(spark, tmp_path):
    location = edge_data.write_tables(spark, tmp_path / "in")
    out = str(tmp_path / "mart_csv")
    assert main(["report", "channel_mart", "--input", location, "--output", out]) == 0
    saved = sinks.read_csv_report(spark, out, jobs.MART_SCHEMA)
    assert sorted(saved.collect()) == sorted(reports.channel_mart(spark, location).collect())

    root = str(tmp_path / "dashboard")
    assert main(["dashboard", "--input", location, "--output", root]) == 0
    assert sorted(jobs.read_mart(spark, f"{root}/channel_mart").collect()) == sorted(saved.collect())
