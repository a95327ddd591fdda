"""Cut a table into ordered shards of equal bytes by a histogram sort.

Rows are ordered by a whole-number key; rows with equal keys follow their place in the table, so a
key of any weight can be cut. Candidate boundaries are placed on this order, the exact bytes and
rows below each are counted in one grouped pass over the key and size columns, and boundaries that
miss their target are refined between their nearest neighbours. When all are within tolerance, one
exchange moves every row to its place: a range sort into parts of about ``PART_BYTES``, whose row counts per
shard then number the rows. The driver searches for the boundaries between shards only, so its work depends on
the number of shards, not on the size of the table.

Defined results: null texts weigh one byte, null keys come first, repeated rows are kept and may
part between shards, an empty table gives an empty result. Input columns named like the added ones
(``size``, ``shard``, ``slot``) are replaced.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.storage import saved

# Most a shard boundary may miss its target, as a share of one shard.
TOLERANCE = 0.001
# Bytes that one task of the exchange sorts on average; a larger shard is cut into several parts.
PART_BYTES = 32 << 20
# Candidate boundaries tried per target in one pass.
PROBES = 15


@dataclass(frozen=True, order=True)
class Boundary:
    """A place in the order (key, row) with the exact bytes and rows before it."""

    key: int
    row: int
    bytes_below: int
    rows_below: int


def places_passed(key: Column, row: Column, places: list[tuple[int, int]]) -> Column:
    """How many of the sorted ``places`` are at or before (key, row), by binary search."""
    if not places:
        return F.lit(0)
    keys, rows = (F.array(*(F.lit(v).cast("long") for v in values)) for values in zip(*places, strict=True))
    steps = [1 << b for b in reversed(range(len(places).bit_length()))]

    def advance(passed: Column, step: Column) -> Column:
        at = passed + step - 1
        k, r = F.get(keys, at), F.get(rows, at)
        return F.when((k < key) | ((k == key) & (r <= row)), passed + step).otherwise(passed)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), advance)


def find_boundaries(keyed: DataFrame, shards: int, tolerance: float) -> list[Boundary]:
    """The start of every shard but the first, refined until each misses its target by at most ``tolerance``.

    ``keyed`` has ``key``, ``row`` and ``size``. Shards are equal in bytes; ``tolerance`` is a share of one.
    """
    low, high, last_row, total, rows = keyed.agg(
        F.min("key"), F.max("key"), F.max("row"), F.sum("size"), F.count(F.lit(1))
    ).first()
    if not rows:
        return []
    width = last_row + 1  # places are numbered key by key, row by row
    known = {0: (0, 0), (high - low + 1) * width - 1: (total, rows)}
    allowed = total / shards * tolerance
    targets = [total * i / shards for i in range(1, shards)]
    while True:
        order = sorted(known)
        below = [known[p][0] for p in order]
        found, tries = [], set()
        for target in targets:
            after = min(bisect_right(below, target), len(order) - 1)
            left, right = order[after - 1], order[after]
            best = min(left, right, key=lambda p: abs(known[p][0] - target))
            found.append(best)
            one_row = known[right][1] - known[left][1] <= 1
            if abs(known[best][0] - target) > allowed and right - left > 1 and not one_row:
                count = PROBES * (1 + sum(below[after - 1] <= t < below[after] for t in targets))
                tries.update(left + (right - left) * i // (count + 1) for i in range(1, count + 1))
        tries -= known.keys()
        if not tries:
            return [Boundary(low + p // width, p % width, *known[p]) for p in found]
        tried = sorted(tries)
        places = [(low + p // width, p % width) for p in tried]
        counted = keyed.groupBy(places_passed(F.col("key"), F.col("row"), places).alias("passed")).agg(
            F.sum("size"), F.count(F.lit(1))
        )
        between = {passed: (size, count) for passed, size, count in counted.collect()}
        size = count = 0
        for i, p in enumerate(tried):
            more = between.get(i, (0, 0))
            size, count = size + more[0], count + more[1]
            known[p] = (size, count)


def shard_documents(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shards: int = 16,
    tolerance: float = TOLERANCE,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """``docs`` with ``size`` (UTF-8 bytes of the text plus 1), ``shard`` and ``slot``.

    Shards are consecutive ranges of the whole-number column ``key``; ``slot`` numbers the rows of
    a shard from 0 in that order. Rows are first saved with their place in the table, so that every
    pass sees the same order even if the input is computed or a task runs twice.
    """
    placed = saved(
        docs.select(
            F.struct(*[docs[c] for c in docs.columns]).alias("doc"),
            docs[key].cast("long").alias("key"),
            F.monotonically_increasing_id().alias("row"),
            (F.coalesce(F.octet_length(docs[text]), F.lit(0)) + 1).cast("long").alias("size"),
        ),
        "sharding",
    )
    total, low = placed.agg(F.sum("size"), F.min("key")).first()
    total, before_all = total or 0, max((low or 0) - 1, -(2**63))
    placed = placed.withColumn("key", F.coalesce("key", F.lit(before_all).cast("long")))
    starts = find_boundaries(placed.select("key", "row", "size"), shards, tolerance)

    # Row numbers that rise with (key, row): the part in the upper bits, the place within it below.
    parts = max(shards, -(-total // part_bytes))
    shard = places_passed(F.col("key"), F.col("row"), [(b.key, b.row) for b in starts]).cast("int")
    in_order = placed.withColumn("shard", shard).repartitionByRange(parts, "key", "row").sortWithinPartitions("key", "row")
    numbered = saved(in_order.withColumn("number", F.monotonically_increasing_id()), "shards")
    numbered = numbered.withColumn("part", F.shiftright("number", 33))
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        numbered.groupBy("shard", "part")
        .agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("rows"))
        .select("shard", "part", "first", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    )
    # One row per part and shard boundary: 3 million for 100 TB.
    joined = numbered.join(F.broadcast(firsts), ["shard", "part"])
    kept = [F.col("doc")[c].alias(c) for c in docs.columns if c not in ("size", "shard", "slot")]
    return joined.select(*kept, "size", "shard", (F.col("number") - F.col("first") + F.col("before")).alias("slot"))
