"""Tables that a job writes for itself, and small column helpers shared by the text operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.plans.runtime import output_path

# Words are runs of characters other than these: space, tab, line feed, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\x0b\f\r"
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder below the shared checkpoint folder and read back.

    Later stages then start from files that every executor can reach, so a lost executor
    costs only the tasks it ran, and row numbers taken before the write stay fixed.
    """
    spark: SparkSession = df.sparkSession
    path = output_path(spark, "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    bare = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(bare) > 0, F.split(bare, WHITE_SPACE_RUN)).otherwise(F.array().cast("array<string>"))
