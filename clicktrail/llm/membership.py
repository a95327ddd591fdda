"""A small filter that tells which rows cannot be in a set of hashes, so that their texts need no shuffle."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 8 MB, sent to every task. Beyond some ten million hashes the filter lets more and more other rows through.
BITS = 1 << 26


def maybe_among(value: Column, hashes: DataFrame) -> Column:
    """Whether the 64-bit hash ``value`` may be in the only column of ``hashes``; false only if it is not."""
    bit = F.pmod(hashes[hashes.columns[0]], F.lit(BITS))
    words = hashes.select(F.floor(bit / 64).alias("word"), (bit % 64).cast("int").alias("bit"))
    masks = words.distinct().groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit))").alias("mask")).toPandas()
    table = np.zeros(BITS // 64, dtype=np.int64)
    table[masks["word"].to_numpy(dtype=np.int64)] = masks["mask"].to_numpy(dtype=np.int64)
    shared = hashes.sparkSession.sparkContext.broadcast(table.view(np.uint64))

    @F.pandas_udf("boolean")
    def lookup(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for values in batches:
            at = values.to_numpy(dtype=np.int64) % BITS
            yield pd.Series((shared.value[at // 64] >> (at % 64).astype(np.uint64)) & np.uint64(1) == 1)

    return lookup(value)
