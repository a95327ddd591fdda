"""Results that a stream saves batch by batch, and their compaction.

A stream reduces each micro-batch to one row per key and saves these rows in ``batches/batch_id=<n>``. Merging
the rows of all batches gives the current result, so a batch costs what its own rows cost, however much has
arrived before, and no state is held in memory. A replayed batch overwrites its own folder, so restarts neither
lose nor double rows. Reading takes longer with every batch, so :meth:`SavedResult.compact` now and then saves
the merged rows as a snapshot. From then on readers start at the snapshot, and later batches go to a folder of
their own, ``batches-<generation>``.

One small file appended to ``compactions`` switches over. It also names the last batch in the snapshot: if that
batch is replayed later, readers skip it. A compaction that stops before this file leaves a snapshot that nobody
reads, and the next one starts afresh.

Compact while the stream is not running. Batches and snapshots of earlier generations are never read
again; the library leaves it to the folder's owner to remove them.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import astuple, dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_if_present(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``, empty while nothing has been written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if "PATH_NOT_FOUND" in str(missing):
            # The limit lets Spark see that there are no rows, so it starts no tasks to look for them.
            return spark.createDataFrame([], schema).limit(0)
        raise


def largest(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Reduces rows to the largest of each key, their other columns compared from left to right."""

    def merged(rows: DataFrame) -> DataFrame:
        row = F.struct(*(name for name in rows.columns if name not in keys))
        return rows.groupBy(*keys).agg(F.max(row).alias("row")).select(*keys, "row.*")

    return merged


def summed(*keys: str) -> Callable[[DataFrame], DataFrame]:
    """Reduces rows to one per key with the sums of their other columns."""

    def merged(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*(F.sum(name).alias(name) for name in rows.columns if name not in keys))

    return merged


@dataclass(frozen=True)
class Compaction:
    """A finished compaction: its number, snapshot folder and the last batch in it."""

    generation: int = 0
    snapshot: str | None = None
    last_batch: int = -1


@dataclass(frozen=True)
class SavedResult:
    """The result kept below ``root``: rows of ``schema``, which ``merged`` reduces to one per key.

    It must not matter whether ``merged`` takes all rows at once or some of them merged before, as with
    :func:`largest` and :func:`summed`.
    """

    root: str
    schema: T.StructType
    merged: Callable[[DataFrame], DataFrame]

    def _compaction(self, spark: SparkSession) -> Compaction:
        """The last finished compaction."""
        done = read_if_present(spark, f"{self.root}/compactions", "generation long, snapshot string, last_batch long")
        last = done.orderBy(F.desc("generation"), "snapshot").first()
        return Compaction(*last) if last else Compaction()

    def _batches(self, generation: int) -> str:
        return f"{self.root}/batches" + (f"-{generation:06d}" if generation else "")

    def batch_writer(self, spark: SparkSession) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function saving the merged rows of each batch."""
        path = self._batches(self._compaction(spark).generation)

        def write(batch: DataFrame, batch_id: int) -> None:
            (
                self.merged(batch)
                .withColumn("batch_id", F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(path)
            )

        return write

    def _since(self, spark: SparkSession, last: Compaction) -> DataFrame:
        """Rows of the batches after a compaction, with their ``batch_id``."""
        dated = T.StructType([*self.schema.fields, T.StructField("batch_id", T.LongType())])
        return read_if_present(spark, self._batches(last.generation), dated).filter(F.col("batch_id") > last.last_batch)

    def _snapshot(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.schema(self.schema).parquet(f"{self.root}/snapshots/{name}")

    def _merged_since(self, spark: SparkSession, last: Compaction) -> DataFrame:
        rows = self._since(spark, last).drop("batch_id")
        if last.snapshot:
            rows = rows.unionByName(self._snapshot(spark, last.snapshot))
        return self.merged(rows).select(*self.schema.fieldNames())

    def current(self, spark: SparkSession) -> DataFrame:
        """The rows as of the last batch."""
        return self._merged_since(spark, self._compaction(spark))

    def compact(self, spark: SparkSession) -> DataFrame:
        """Replace the saved history by its current rows and return them."""
        last = self._compaction(spark)
        newest = self._since(spark, last).agg(F.max("batch_id")).first()[0]
        generation = last.generation + 1
        snapshot = f"{generation:06d}-{uuid.uuid4().hex}"
        self._merged_since(spark, last).write.parquet(f"{self.root}/snapshots/{snapshot}")
        self._switch(spark, Compaction(generation, snapshot, last.last_batch if newest is None else newest))
        return self._snapshot(spark, snapshot)

    def _switch(self, spark: SparkSession, done: Compaction) -> None:
        row = spark.createDataFrame([astuple(done)], "generation long, snapshot string, last_batch long")
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/compactions")
