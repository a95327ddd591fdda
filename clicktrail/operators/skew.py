"""Joins on a key where a few values may hold a large share of the rows.

One shared cookie can hold a third of all visits. A plain shuffle join on
visitor_id sends all of that cookie's rows to one task. :func:`skew_safe_join`
splits every key that is too large for one task instead:

* A grouped count (reduced map-side) finds the keys of the big side with more
  than ``rows_per_task`` rows, NULL included. At most ``k`` of them, the
  largest, are kept, so the table of heavy keys has at most ``k`` rows and can
  always be broadcast. Each gets ``ceil(rows / rows_per_task)`` buckets, so the
  number of buckets grows with the key: a cookie of a hundred billion rows is
  split a hundred thousand ways, and a key that fits one task is not split.
* Big-side rows of a heavy key get a bucket from a hash of their position in
  the input (0 for every other key), so even exact copies of one row spread.
* Small-side rows of a heavy key are copied into each of its buckets. There
  are at most ``rows / rows_per_task + 1`` copies per heavy key, a small
  fraction of the big side's rows.
* The join runs on (key, bucket) plus the caller's condition, so each pair
  still meets exactly once.

The position is ``monotonically_increasing_id``, fixed by the input split and
the row's place in it. Callers pass a big side read straight from files (scan,
filter, project), so a task recomputed after a lost executor reads the same
split in the same order and puts every row in the same bucket again. A hash of
row content would also be stable, but it sends every copy of a repeated row to
one bucket, and one repeated row can be a third of a table.

``rows_per_task`` comes from the session setting ``clicktrail.skew.rowsPerTask``
(default :data:`ROWS_PER_TASK`), so a deployment can size it to its executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of one key that one join task takes at most, unless the session sets its own figure.
ROWS_PER_TASK = 1_000_000
ROWS_PER_TASK_SETTING = "clicktrail.skew.rowsPerTask"


def rows_per_task(df: DataFrame) -> int:
    """The session's ``clicktrail.skew.rowsPerTask``, or :data:`ROWS_PER_TASK`."""
    return int(df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))


def heaviest_keys(df: DataFrame, key: str, per_task: int) -> DataFrame:
    """Keys of ``df`` (NULL included) with more than ``per_task`` rows.

    Returns ``heavy_key`` and ``heavy_buckets`` = ceil(rows / per_task).
    """
    return (
        df.groupBy(key)
        .count()
        .filter(F.col("count") > per_task)
        .select(
            F.col(key).alias("heavy_key"),
            F.ceil(F.col("count") / F.lit(per_task)).cast("int").alias("heavy_buckets"),
        )
    )


def spread_rows(big: DataFrame, key: str, heavy: DataFrame) -> DataFrame:
    """``big`` with a ``big_bucket`` column: a position-hash bucket of a heavy key, else 0."""
    positioned = big.withColumn("big_position", F.monotonically_increasing_id())
    marked = positioned.join(heavy, positioned[key].eqNullSafe(heavy["heavy_key"]), "left")
    bucket = F.pmod(F.xxhash64(F.col("big_position")), F.col("heavy_buckets").cast("long"))
    return marked.withColumn("big_bucket", F.coalesce(bucket.cast("int"), F.lit(0))).drop(
        "heavy_key", "heavy_buckets", "big_position"
    )


def skew_safe_join(
    big: DataFrame,
    small: DataFrame,
    big_key: str,
    small_key: str,
    how: str,
    condition: Column | None = None,
    per_task: int | None = None,
    hold_small: bool = False,
) -> DataFrame:
    """Join ``big`` to ``small`` on ``big_key == small_key`` (and ``condition``).

    ``how`` is ``inner`` or ``left``; ``big`` is the preserved side of a left
    join, and should be read straight from files (see the module notes).
    ``per_task`` overrides the session's rows per task. With ``hold_small`` each
    task keeps its part of ``small`` in memory instead of sorting both sides, so
    its memory does not grow with ``big``. The result has the columns of both
    sides, without the bucket columns.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how}")
    per_task = per_task or rows_per_task(big)
    heavy = F.broadcast(heaviest_keys(big, big_key, per_task))

    big_side = spread_rows(big, big_key, heavy)

    # Null-safe on both sides, so that both joins read the same count of heavy keys.
    copies = small.join(heavy, small[small_key].eqNullSafe(heavy["heavy_key"]), "left")
    each_bucket = F.sequence(F.lit(0), F.col("heavy_buckets") - 1)
    small_side = copies.withColumn(
        "small_bucket",
        F.explode(F.when(F.col("heavy_buckets").isNotNull(), each_bucket).otherwise(F.array(F.lit(0)))),
    ).drop("heavy_key", "heavy_buckets")

    if hold_small:
        small_side = small_side.hint("shuffle_hash")

    on = (big_side[big_key] == small_side[small_key]) & (
        big_side["big_bucket"] == small_side["small_bucket"]
    )
    if condition is not None:
        on = on & condition
    return big_side.join(small_side, on, how).drop("big_bucket", "small_bucket")
