"""Report sinks: CSV exports in the dashboard's saved format.

The saved reports are UTF-8 CSV with a header row, NULL as an empty field, an
empty text as ``""``, texts with line breaks in quotes and timestamps printed to the millisecond (``2023-06-01 10:40:28.000``). Spark's
CSV writer produces exactly this with the options below; NTZ timestamps take
their pattern from ``timestampNTZFormat`` (``timestampFormat`` only governs
zoned timestamps). Each task writes its own part file, so large reports are
written in parallel; a sorted top-k report arrives as one partition and is
written as one file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    # A quote inside a text is doubled, so backslashes stay as they are.
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "dateFormat": "yyyy-MM-dd",
    # Values such as " yandex" or "Успешная продажа " keep their white space.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = CSV_OPTIONS | {"nullValue": "", "emptyValue": '""'}
# Read back, an unquoted empty field becomes the null value, which no quoted text equals.
READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\x00", "emptyValue": "", "multiLine": "true", "mode": "FAILFAST"}


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as CSV report files under ``path``, replacing an earlier export there."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)
    return path


def read_csv_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a report written by :func:`export_csv` back with its declared ``schema``."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
