"""End-to-end jobs that read the input tables and save their results.

Each job takes ``(spark, location)`` plus an optional ``target``; without a
target it writes to a new folder below the shared checkpoint folder (see
:func:`~clicktrail.plans.runtime.output_path`). Every job writes with
``mode("overwrite")``, so running it twice on unchanged inputs leaves the same
files, and returns a DataFrame read back from what it wrote.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.operators import credit
from clicktrail.operators import economics as econ
from clicktrail.operators import journeys
from clicktrail.operators import marts
from clicktrail.operators import spend
from clicktrail.plans import reports
from clicktrail.plans.runtime import output_path
from clicktrail.sources import schemas, sinks
from clicktrail.sources.tables import Tables, read_typed

MART_SCHEMA = T.StructType(
    [
        T.StructField("visit_date", T.DateType()),
        T.StructField("visitors_count", T.LongType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_medium", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("total_cost", T.LongType()),
        T.StructField("leads_count", T.LongType()),
        T.StructField("purchases_count", T.LongType()),
        T.StructField("revenue", T.LongType()),
    ]
)

ATTRIBUTED_SCHEMA = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("visit_date", T.TimestampNTZType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_medium", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("lead_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("amount", T.LongType()),
        T.StructField("closing_reason", T.StringType()),
        T.StructField("status_id", T.LongType()),
    ]
)

RANGE_MART_SCHEMA = T.StructType(
    [T.StructField("visit_date", T.StringType())] + MART_SCHEMA.fields[1:]
)


def _target(spark: SparkSession, target: str | None, *parts: str) -> str:
    """``target``, or a new folder of this run below the shared checkpoint folder."""
    return target or output_path(spark, *parts, uuid.uuid4().hex)


# Loaders


def load_table(
    spark: SparkSession, source: str, target: str, schema: T.StructType, table: str
) -> DataFrame:
    """Read ``source`` with the declared ``schema`` (failing on any mismatch) and save it at ``target``."""
    read_typed(spark, source, schema, table).write.mode("overwrite").parquet(target)
    return spark.read.schema(schema).parquet(target)


def load_sessions(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Save the visit files as a typed visits table, every row as logged."""
    source = Tables(spark, location).path("sessions")
    return load_table(spark, source, _target(spark, target, "tables", "sessions"), schemas.SESSIONS, "sessions")


def load_leads(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Save the CRM lead files as a typed leads table; fractional money fails the job."""
    source = Tables(spark, location).path("leads")
    return load_table(spark, source, _target(spark, target, "tables", "leads"), schemas.LEADS, "leads")


def load_ad_spend(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Save both platforms' spend files stacked as one typed spend table.

    A time of day in ``campaign_date`` is cut to the date; fractional spend fails the job.
    """
    tables = Tables(spark, location, every_file=True)
    path = _target(spark, target, "tables", "ad_spend")
    spend.stack_ads(tables.vk_ads(), tables.ya_ads()).write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.ADS).parquet(path)


def lead_sources(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Save every lead with the paid click that brought it, for analysis by channel, campaign and ad."""
    tables = Tables(spark, location)
    path = _target(spark, target, "tables", "lead_sources")
    enriched = credit.lead_sources(tables.sessions(), tables.leads())
    enriched.write.mode("overwrite").parquet(path)
    return spark.read.schema(enriched.schema).parquet(path)


def crm_reconciliation(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Save every lead with what keeps it from a paid click, and return the totals per reason."""
    tables = Tables(spark, location)
    path = _target(spark, target, "tables", "lead_reasons")
    reasoned = journeys.lead_reasons(tables.sessions(), tables.leads())
    reasoned.write.mode("overwrite").parquet(path)
    return journeys.reconciliation(spark.read.schema(reasoned.schema).parquet(path))


# CSV reports


def last_paid_click_report(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Save the ten largest leads credited to the last paid click before them as CSV."""
    path = _target(spark, target, "reports", "last_paid_click")
    sinks.export_csv(reports.top_attributed_leads(spark, location), path)
    return sinks.read_csv_report(spark, path, ATTRIBUTED_SCHEMA)


def campaign_day_report(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Save the fifteen best day and campaign rows of the range-joined mart as CSV."""
    path = _target(spark, target, "reports", "campaign_days")
    sinks.export_csv(reports.top_campaign_days(spark, location), path)
    return sinks.read_csv_report(spark, path, RANGE_MART_SCHEMA)


def export_report_csv(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Save the whole day-by-campaign mart as CSV report files and read them back."""
    path = _target(spark, target, "reports", "channel_mart")
    sinks.export_csv(reports.channel_mart(spark, location), path)
    return sinks.read_csv_report(spark, path, MART_SCHEMA)


# The saved dashboard mart


# Upper bound of rows per mart file; a day with more rows is split over several files.
MART_ROWS_PER_FILE = 5_000_000


def by_day(mart: DataFrame) -> DataFrame:
    """Cluster mart rows by visit day, so each day folder gets few files.

    Adaptive execution splits a day that is too large for one task and merges small ones.
    """
    return mart.select(*marts.MART_COLUMNS).hint("rebalance", "visit_date")


def write_mart(mart: DataFrame, path: str) -> None:
    """Save a mart partitioned by visit day, replacing any earlier one."""
    (
        by_day(mart)
        .write.mode("overwrite")
        .option("maxRecordsPerFile", MART_ROWS_PER_FILE)
        .partitionBy("visit_date")
        .parquet(path)
    )


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """The saved mart. Rows with no visitor mark days emptied by a refresh and are skipped."""
    saved = spark.read.schema(MART_SCHEMA).parquet(path)
    return saved.filter(F.col("visitors_count") > 0).select(*marts.MART_COLUMNS)


def dashboard_mart_build(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Build the day-by-campaign mart once and save it for the dashboard reports."""
    path = _target(spark, target, "marts", "channel_mart")
    write_mart(reports.channel_mart(spark, location), path)
    return read_mart(spark, path)


DASHBOARD_REPORTS = {
    "attributed_totals": econ.attributed_totals,
    "weekly_visitors_by_source": econ.weekly_visitors_by_source,
    "conversion_rates": econ.conversion_rates,
    "attributed_cost_revenue": econ.attributed_cost_revenue,
    "unit_economics": econ.unit_economics,
    "unit_economics_by_source": econ.unit_economics_by_source,
    "cpu_by_medium": econ.cpu_by_medium,
    "cpl_by_medium": econ.cpl_by_medium,
    "cppu_by_medium": econ.cppu_by_medium,
    "roi_by_medium": econ.roi_by_medium,
    "cpu_by_campaign": econ.cpu_by_campaign,
    "cpl_by_campaign": econ.cpl_by_campaign,
    "cppu_by_campaign": econ.cppu_by_campaign,
    "roi_by_campaign": econ.roi_by_campaign,
    "cost_revenue_by_source": econ.cost_revenue_by_source,
}


DASHBOARD_COLUMNS = (
    "report",
    "week",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "visitors_count",
    "leads_count",
    "purchases_count",
    "count_utm_source",
    "conversion_leads",
    "conversion_paid",
    "total_cost",
    "revenue",
    "source_total_cost",
    "source_revenue",
    "cpu",
    "cpl",
    "cppu",
    "roi",
)


def dashboard_reports(spark: SparkSession, mart_path: str) -> dict[str, DataFrame]:
    """The fifteen mart reports, each reading the saved mart at ``mart_path``."""
    mart = read_mart(spark, mart_path)
    return {name: report(mart) for name, report in DASHBOARD_REPORTS.items()}


def run_dashboard(spark: SparkSession, location: str, target: str | None = None) -> dict[str, str]:
    """Build and save the mart, then save every mart report as CSV below ``target``.

    Returns the CSV folder of each report. The mart is computed once; the
    reports read the saved table, not the inputs.
    """
    root = _target(spark, target, "dashboard")
    mart_path = f"{root}/channel_mart"
    write_mart(reports.channel_mart(spark, location), mart_path)
    written = {}
    for name, df in dashboard_reports(spark, mart_path).items():
        written[name] = sinks.export_csv(df, f"{root}/{name}")
    return written


def dashboard_reports_from_saved_mart(spark: SparkSession, location: str, target: str | None = None) -> DataFrame:
    """Build the mart once, save every mart report as CSV and return all their rows as saved.

    ``report`` names the report of each row; columns that a report lacks are NULL.
    """
    root = _target(spark, target, "dashboard")
    written = run_dashboard(spark, location, root)
    schemas_by_report = {name: df.schema for name, df in dashboard_reports(spark, f"{root}/channel_mart").items()}
    saved = [
        sinks.read_csv_report(spark, path, schemas_by_report[name]).select(F.lit(name).alias("report"), "*")
        for name, path in written.items()
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), saved)
    return rows.select(*DASHBOARD_COLUMNS)
