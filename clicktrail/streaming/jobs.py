"""Structured Streaming versions of the reports that must stay current as rows arrive.

Each job reads new Parquet files from an input folder as a stream and keeps its
state, one row per key, in the saved result (:mod:`clicktrail.streaming.results`),
where late rows of any age are still folded in: there is no watermark, because no
late row may be dropped. A restart from the checkpoint neither loses nor
double-counts rows. :func:`compact_stream_results` keeps the saved results quick to read.

Jobs run with ``trigger(availableNow=True)``: they take in every file present
at start, in as many micro-batches as ``max_files_per_trigger`` allows, and
stop. Scheduling them again continues from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.functions.expressions import day
from clicktrail.functions.rules import PAID_MEDIUMS, UTM_KEY
from clicktrail.sources import schemas
from clicktrail.sources.tables import marking_absent, reject_absent
from clicktrail.streaming.results import SavedResult, largest, summed


def _stream(spark: SparkSession, source: str, table: str, max_files: int | None) -> DataFrame:
    """New files of ``source`` as they arrive; one that lacks a declared column fails its batch unwritten."""
    schema = schemas.BY_TABLE[table]
    reader = spark.readStream.schema(marking_absent(schema))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reject_absent(reader.parquet(source), schema, table)


def _run(rows: DataFrame, result: SavedResult) -> None:
    """Fold the new ``rows``, which have the columns of ``result``, into it."""
    query = (
        rows.writeStream.option("checkpointLocation", f"{result.root}/progress")
        .foreachBatch(result.batch_writer(rows.sparkSession))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


LAST_PAID_CLICK_SCHEMA = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("visit_date", T.TimestampNTZType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_medium", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
    ]
)


def last_paid_clicks(target: str) -> SavedResult:
    """The result that :func:`last_paid_click_stream` keeps below ``target``."""
    return SavedResult(target, LAST_PAID_CLICK_SCHEMA, largest("visitor_id"))


def last_paid_click_stream(
    spark: SparkSession,
    source: str,
    target: str,
    paid: Iterable[str] = PAID_MEDIUMS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep each visitor's latest paid session current as visit files arrive.

    State is one row per visitor; a late row replaces it only if its
    visit_date is later, whatever its arrival time. Sessions without a
    visitor_id or a visit_date are ignored. Writes below ``target``
    and returns the current table.
    """
    visits = _stream(spark, source, "sessions", max_files_per_trigger)
    paid_rows = visits.filter(
        F.col("medium").isin(list(paid)) & F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull()
    )
    clicks = paid_rows.select(
        "visitor_id",
        "visit_date",
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
    )
    result = last_paid_clicks(target)
    _run(clicks, result)
    return result.current(spark)


TRAFFIC_KEYS = ("source", "medium", "date")

TRAFFIC_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("visits", T.LongType()),
        T.StructField("visitors", T.LongType()),
    ]
)


VISITOR_SCHEMA = T.StructType(
    [*(TRAFFIC_SCHEMA[k] for k in TRAFFIC_KEYS), T.StructField("visitor_id", T.StringType()), TRAFFIC_SCHEMA["visits"]]
)


def visits_per_visitor(target: str) -> SavedResult:
    """The counts that :func:`daily_traffic_stream` keeps below ``target``."""
    return SavedResult(target, VISITOR_SCHEMA, summed(*TRAFFIC_KEYS, "visitor_id"))


def daily_traffic(counts: DataFrame) -> DataFrame:
    """Visits and distinct visitors per day, source and medium from counts per visitor."""
    return counts.groupBy(*TRAFFIC_KEYS).agg(F.sum("visits").alias("visits"), F.count("visitor_id").alias("visitors"))


def daily_traffic_stream(
    spark: SparkSession, source: str, target: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep visits and distinct visitors per day, source and medium current as visit files arrive.

    One stream keeps one count of visits per (day, source, medium, visitor), merged map-side, so a
    busy visitor never meets in one task row by row. Both numbers of the result come from these
    counts: a file is in both or in neither. Visits without a visitor_id keep their group present
    and count as none.
    """
    visits = _stream(spark, source, "sessions", max_files_per_trigger)
    counted = F.col("visitor_id").isNotNull().cast("long").alias("visits")
    result = visits_per_visitor(target)
    _run(visits.select("source", "medium", day(F.col("visit_date")).alias("date"), "visitor_id", counted), result)
    return daily_traffic(result.current(spark))


SPEND_SCHEMA = T.StructType(
    [
        T.StructField("visit_date", T.DateType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_medium", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("total_cost", T.LongType()),
    ]
)


def spend_totals(target: str) -> SavedResult:
    """The result that :func:`spend_by_day_stream` keeps below ``target``."""
    return SavedResult(target, SPEND_SCHEMA, summed("visit_date", *UTM_KEY))


def spend_by_day_stream(
    spark: SparkSession,
    vk_source: str,
    ya_source: str,
    target: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep total spend of both platforms per day and UTM key current as spend files arrive."""
    vk = _stream(spark, vk_source, "vk_ads", max_files_per_trigger)
    ya = _stream(spark, ya_source, "ya_ads", max_files_per_trigger)
    columns = (F.col("campaign_date").alias("visit_date"), *UTM_KEY, F.col("daily_spent").alias("total_cost"))
    result = spend_totals(target)
    _run(vk.select(*columns).unionByName(ya.select(*columns)), result)
    return result.current(spark)


def compact_stream_results(spark: SparkSession, clicks: str, traffic: str, spend: str) -> DataFrame:
    """Compact the results that the three streams keep below the given targets, and return their rows.

    ``stream`` tells whose row it is; columns that a result lacks are NULL. Run it between runs of the
    streams; they go on from their checkpoints.
    """
    paid = last_paid_clicks(clicks).compact(spark).withColumnRenamed("visit_date", "clicked_at")
    visits = daily_traffic(visits_per_visitor(traffic).compact(spark)).withColumnsRenamed(
        {"date": "day", "source": "utm_source", "medium": "utm_medium"}
    )
    costs = spend_totals(spend).compact(spark).withColumnRenamed("visit_date", "day")
    named = {"last_paid_click": paid, "daily_traffic": visits, "spend_by_day": costs}
    parts = [rows.select(F.lit(name).alias("stream"), "*") for name, rows in named.items()]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.select(
        "stream", "visitor_id", "clicked_at", "day", *UTM_KEY, "visits", "visitors", "total_cost"
    )
