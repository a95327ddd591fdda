"""Typed readers of the four input tables.

Files are checked where they enter: the loaders, the mart refresh and the ``scan_*`` functions fail when
any file lacks a declared column or holds another type, instead of turning it into NULLs. One pass of
tasks over the files' footers does that, whatever their number. Reports read tables that were checked
before (:class:`Tables`), so they start without it. Money columns accept integral types, and fractional
types only when every value is whole; a value with a fractional part fails the job when the scan meets
it. The readers select only the declared columns, so later projections prune the scan further.

How a missing column is found: Spark fills columns that a file lacks with the schema's default for
existing data. Here that default is a value no real row holds (:data:`ABSENT`), so a search for it is
answered by file statistics alone wherever the column is present.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicktrail.sources import schemas


class SchemaMismatch(ValueError):
    """Raised when a file's columns or types differ from the declared schema."""


# Per type, the SQL literal that stands for a column missing from a file.
ABSENT = {
    T.StringType: "'\u0001 no such column'",
    T.TimestampNTZType: "TIMESTAMP_NTZ'0001-01-01 00:00:01'",
    T.TimestampType: "TIMESTAMP'0001-01-01 00:00:01'",
    T.DateType: "DATE'0001-01-01'",
    T.ByteType: "-128Y",
    T.ShortType: "-32768S",
    T.IntegerType: "-2147483647",
    T.LongType: "-9223372036854775807L",
    T.FloatType: "-3.0E38F",
    T.DoubleType: "-1.7E308D",
    T.DecimalType: "-9",
}

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)
_TIMESTAMPS = (T.TimestampNTZType, T.TimestampType)


def _whole_money(column: Column, name: str, table: str) -> Column:
    message = F.concat(F.lit(f"{table}.{name} is not whole: "), column.cast("string"))
    return F.when(column.isNull() | (column == F.floor(column)), column.cast("long")).otherwise(
        F.raise_error(message)
    )


def _conform(field: T.StructField, actual: T.DataType, table: str) -> Column:
    column = F.col(field.name)
    wanted = field.dataType
    if actual == wanted:
        return column
    if field.name in schemas.MONEY_COLUMNS:
        if isinstance(actual, _INTEGRAL):
            return column.cast("long")
        if isinstance(actual, T.DecimalType) and actual.scale == 0:
            return column.cast("long")
        if isinstance(actual, _FRACTIONAL):
            return _whole_money(column, field.name, table)
    if field.name in schemas.DAY_COLUMNS and isinstance(actual, _TIMESTAMPS):
        return F.to_date(column)
    raise SchemaMismatch(
        f"{table}.{field.name}: files hold {actual.simpleString()}, "
        f"declared {wanted.simpleString()}"
    )


def marking_absent(schema: T.StructType) -> T.StructType:
    """``schema`` under which a Parquet scan fills columns that a file lacks with their :data:`ABSENT` value."""
    marked = []
    for field in schema.fields:
        default = {key: ABSENT[type(field.dataType)] for key in ("CURRENT_DEFAULT", "EXISTS_DEFAULT")}
        marked.append(T.StructField(field.name, field.dataType, True, default))
    return T.StructType(marked)


def absent_column(schema: T.StructType) -> Column:
    """Name of the first column of a row read with :func:`marking_absent` that its file lacks, or NULL."""
    return F.coalesce(*(F.when(F.col(f.name) == F.expr(ABSENT[type(f.dataType)]), F.lit(f.name)) for f in schema.fields))


def reject_absent(rows: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """``rows``, read with :func:`marking_absent`, failing at the first row whose file lacks a column."""
    absent = absent_column(schema)
    message = F.concat(F.lit(f"{table}: a file lacks column "), absent)
    return rows.filter(F.when(absent.isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))


def check_files(spark: SparkSession, paths: Sequence[str], scanned: T.StructType, table: str) -> None:
    """Fail unless every file at ``paths`` has the columns of ``scanned`` with the same types.

    Tasks read the footers, first to compare types, then to find missing columns.
    """
    try:
        spark.read.option("mergeSchema", True).parquet(*paths)
    except Exception as conflict:  # Spark raises no Python class of its own here
        if "CANNOT_MERGE" not in str(conflict):
            raise
        raise SchemaMismatch(f"{table}: files hold different types for one column") from conflict
    rows = spark.read.schema(marking_absent(scanned)).parquet(*paths)
    marks = [F.col(f.name) == F.expr(ABSENT[type(f.dataType)]) for f in scanned.fields]
    lacking = rows.filter(reduce(Column.__or__, marks)).select("_metadata.file_path", absent_column(scanned)).first()
    if lacking:
        raise SchemaMismatch(f"{table}: {lacking[0]} lacks column {lacking[1]}")


def read_typed(
    spark: SparkSession, location: str | Sequence[str], schema: T.StructType, table: str, every_file: bool = True
) -> DataFrame:
    """Read Parquet files at ``location`` (a path, or a list of files) as ``schema``.

    Fails on any mismatch between the files' schema and the declared one. Without ``every_file`` only one
    file's schema is compared, as suits tables that were checked when they were loaded.
    """
    paths = [location] if isinstance(location, str) else list(location)
    raw = spark.read.parquet(*paths)
    columns = _conforming(raw.schema, schema, table)
    if every_file:
        check_files(spark, paths, T.StructType([raw.schema[name] for name in schema.fieldNames()]), table)
    return raw.select(columns)


def _conforming(actual: T.StructType, schema: T.StructType, table: str) -> list[Column]:
    """The declared columns, each taken from a file of the ``actual`` schema."""
    types = {f.name: f.dataType for f in actual.fields}
    missing = [f.name for f in schema.fields if f.name not in types]
    if missing:
        raise SchemaMismatch(f"{table}: files lack columns {missing}")
    return [_conform(f, types[f.name], table).alias(f.name) for f in schema.fields]


def scan_sessions(spark: SparkSession, location: str, every_file: bool = True) -> DataFrame:
    """Site visits: visitor_id, visit_date, source, medium, campaign, content."""
    return read_typed(spark, location, schemas.SESSIONS, "sessions", every_file)


def scan_leads(spark: SparkSession, location: str, every_file: bool = True) -> DataFrame:
    """CRM leads: lead_id, visitor_id, amount, created_at, closing_reason, status_id."""
    return read_typed(spark, location, schemas.LEADS, "leads", every_file)


def scan_vk_ads(spark: SparkSession, location: str, every_file: bool = True) -> DataFrame:
    """Daily spend per ad of the first ad platform."""
    return read_typed(spark, location, schemas.ADS, "vk_ads", every_file)


def scan_ya_ads(spark: SparkSession, location: str, every_file: bool = True) -> DataFrame:
    """Daily spend per ad of the second ad platform."""
    return read_typed(spark, location, schemas.ADS, "ya_ads", every_file)


@dataclass(frozen=True)
class Tables:
    """The four inputs, read lazily from one folder.

    ``pattern`` maps a table name to its path below ``location``; the default
    expects ``sessions.parquet``, ``leads.parquet`` and so on, each a Parquet
    file or a folder of Parquet files. Set ``every_file`` for folders whose files
    were not checked by a loader.
    """

    spark: SparkSession
    location: str
    pattern: str = "{name}.parquet"
    every_file: bool = False

    def path(self, name: str) -> str:
        return f"{self.location.rstrip('/')}/{self.pattern.format(name=name)}"

    def sessions(self) -> DataFrame:
        return scan_sessions(self.spark, self.path("sessions"), self.every_file)

    def leads(self) -> DataFrame:
        return scan_leads(self.spark, self.path("leads"), self.every_file)

    def vk_ads(self) -> DataFrame:
        return scan_vk_ads(self.spark, self.path("vk_ads"), self.every_file)

    def ya_ads(self) -> DataFrame:
        return scan_ya_ads(self.spark, self.path("ya_ads"), self.every_file)
