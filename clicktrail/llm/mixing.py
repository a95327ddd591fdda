"""A mix of sources in given proportions, dealt out to shards.

1. **Targets.** Each source gets a weighted share of the words wanted, at most ``most`` times its own size; what
   it cannot take is shared by the others.
2. **Blocks.** The words of a source, its documents in the order of a hash, are cut into blocks of equal length.
   A source gives as many blocks as its target needs, each of them again once all are used; the last one is
   cut, so that the mix holds exactly the target.
3. **Splitting tree.** The shards are halved again and again. At each fork a multivariate hypergeometric draw
   decides how many blocks of every source go left, as if all blocks had been shuffled together and cut in two.
   Every task repeats the draws on the way to its own shards from their fixed seeds, so shards need no common step.
4. **Permuted blocks.** A shard takes the next places of each source's permutation of blocks: no two shards take the
   same place. Inside a shard, ``place`` puts the pieces in random order.

Only one number per source is held by the driver and by every task, never anything per document or block.

Defined results: null and empty texts have size 0 and give no words; a null source is a source, listed last; rows
of equal ids are separate documents; an empty table gives an empty mix. Equal input gives an equal mix,
however it is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.storage import saved

SHARDS = 16
# About 100 kB of text. A draw counts at most a billion blocks, which then hold 100 TB.
BLOCK_WORDS = 16_384
ROWS_PER_CELL = 10_000


def share_out(sizes: Sequence[int], weights: Sequence[float], share: float, most: float) -> np.ndarray:
    """``share`` of all ``sizes`` by weight, each at most ``most`` times its size."""
    limits, weights = most * np.asarray(sizes, dtype=float), np.resize(np.asarray(weights, dtype=float), len(sizes))
    targets, full = np.zeros(len(sizes)), limits == 0
    while not full.all():
        left = share * sum(sizes) - limits[full].sum()
        targets = np.where(full, limits, left * weights / weights[~full].sum())
        if not (targets > limits)[~full].any():
            break
        full |= targets >= limits
    return np.minimum(targets, limits)


def fork(counts: tuple[int, ...], low: int, high: int, left: int, seed: int) -> np.ndarray:
    """How many of each source's ``counts`` blocks go to the left half of the shards from ``low`` to ``high``."""
    random = np.random.default_rng([seed, low, high])
    return random.multivariate_hypergeometric(counts, left, method="marginals")


def places_of(shard: int, counts: Sequence[int], shards: int, seed: int, draw=fork) -> tuple[np.ndarray, np.ndarray]:
    """First place and number of places that ``shard`` takes in each source's permutation."""
    total, low, high = int(sum(counts)), 0, shards
    first, here = np.zeros(len(counts), dtype=np.int64), np.asarray(counts, dtype=np.int64)
    while high - low > 1:
        middle = (low + high) // 2
        left = draw(tuple(here.tolist()), low, high, total * middle // shards - total * low // shards, seed)
        if shard < middle:
            here, high = left, middle
        else:
            first, here, low = first + left, here - left, middle
    return first, here


def permuted(places: np.ndarray, size: int, key: int | list[int]) -> np.ndarray:
    """The image of ``places`` under a random-looking permutation of 0 to ``size`` - 1, found without a table."""
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(key).integers(1, 2**62, size=4, dtype=np.uint64)

    def scrambled(x: np.ndarray) -> np.ndarray:
        high, low = x >> half, x & mask
        for k in keys:
            mixed = (low + k) * np.uint64(0x9E3779B97F4A7C15)
            high, low = low, high ^ ((mixed ^ (mixed >> np.uint64(29))) >> np.uint64(17)) & mask
        return (high << half) | low

    found = scrambled(places.astype(np.uint64))
    while (outside := found >= size).any():
        found[outside] = scrambled(found[outside])
    return found.astype(np.int64)


def drawn_blocks(source: int, first: int, count: int, size: int, target: int, block_words: int, seed: int) -> pd.DataFrame:
    """The blocks at ``count`` places of a source from ``first`` on, with their ``copy`` and the ``words`` taken of each."""
    blocks = -(-size // block_words)
    copy, place = np.divmod(np.arange(first, first + count), blocks)
    block = place.copy()
    for c in np.unique(copy):
        # The last block, which may be short, comes last, so that places before it hold full blocks.
        moved = (copy == c) & (place < blocks - 1)
        if moved.any():
            block[moved] = permuted(place[moved], blocks - 1, [seed, source, int(c)])
    words = np.clip(target - copy * size - place * block_words, 0, block_words)
    return pd.DataFrame({"source_rank": source, "block": block, "copy": copy, "words": words})


def blocks_by_shard(
    docs: DataFrame, sizes: Sequence[int], targets: Sequence[int], shards: int, block_words: int, seed: int
) -> DataFrame:
    """Every block drawn: ``source_rank``, ``block``, ``copy``, ``words`` (taken from its start) and ``shard``."""
    counts = []
    for size, target in zip(sizes, targets, strict=True):
        copies, rest = divmod(target, size) if size else (0, 0)
        counts.append(copies * -(-size // block_words) + -(-rest // block_words))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        draw = lru_cache(maxsize=64)(fork)
        for batch in batches:
            for shard in batch["id"]:
                first, here = places_of(int(shard), counts, shards, seed, draw)
                for source in np.flatnonzero(here):
                    drawn = drawn_blocks(
                        int(source), int(first[source]), int(here[source]), sizes[source], targets[source], block_words, seed
                    )
                    yield drawn.assign(shard=int(shard))

    columns = "source_rank int, block long, copy long, words long, shard int"
    return docs.sparkSession.range(shards).mapInPandas(deal, columns)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    share: float = 1.0,
    most: float = 2.0,
    shards: int = SHARDS,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
    block_words: int = BLOCK_WORDS,
    seed: int = 11,
) -> DataFrame:
    """The pieces of documents that make up the mix, and those left out.

    ``weights`` repeat over the sources in code-point order; ``share`` is the mix's size relative to all words.
    Each row is a piece of document ``doc``: ``length`` words from word ``start`` (0-based) on, in ``shard`` at a
    random ``place``. ``shard`` is NULL and ``length`` 0 for parts that the mix leaves out. ``row`` tells documents
    of equal ids apart; ``size``, ``source``, ``source_size`` and ``target`` describe the document and its source.
    """
    words = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = saved(
        docs.select(
            F.col(key).alias("doc"),
            F.col(source).cast("string").alias("source"),
            words.alias("size"),
            F.xxhash64(F.col(key), F.lit(seed)).alias("order"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "document-sizes",
    )
    sources = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows"))
    listed = sources.orderBy(F.asc_nulls_last("source")).collect()
    sizes = [row["size"] for row in listed]
    targets = share_out(sizes, weights, share, most)
    whole = [round(target) for target in targets.tolist()]
    described = docs.sparkSession.createDataFrame(
        [(row["source"], rank, row["size"], float(targets[rank])) for rank, row in enumerate(listed)],
        "name string, source_rank int, source_size long, target double",
    )

    # A hot source is summed up cell by cell: a window within each cell, and one over the cells' sums.
    cells = max(1, -(-sum(row["rows"] for row in listed) // ROWS_PER_CELL))
    known = sized.join(F.broadcast(described), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    placed = known.withColumn("cell", F.pmod("order", F.lit(cells)))
    before = Window.partitionBy("source_rank").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cell_starts = placed.groupBy("source_rank", "cell").agg(F.sum("size").alias("words")).select(
        "source_rank", "cell", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("cell_start")
    )
    within = Window.partitionBy("source_rank", "cell").orderBy("order", "doc", "size", "row").rowsBetween(Window.unboundedPreceding, 0)
    ends = placed.withColumn("end", F.sum("size").over(within)).join(cell_starts, ["source_rank", "cell"])
    spans = ends.withColumn("end", F.col("end") + F.col("cell_start")).withColumn("begin", F.col("end") - F.col("size"))

    def block_of(word):
        return F.floor(word / block_words)

    touched = F.when(F.col("size") > 0, F.sequence(block_of(F.col("begin")), block_of(F.col("end") - 1)))
    parts = spans.withColumn("block", F.explode_outer(touched))
    block_start = F.col("block") * block_words
    part_start = F.greatest("begin", block_start)
    part_end = F.least("end", block_start + F.col("words"))
    drawn = blocks_by_shard(docs, sizes, whole, shards, block_words, seed)
    taken = F.when(F.col("shard").isNotNull(), F.greatest(part_end - part_start, F.lit(0))).otherwise(0).cast("long")
    return (
        parts.join(drawn, ["source_rank", "block"], "left")
        .select(
            "doc",
            "row",
            "size",
            "source",
            "source_size",
            "target",
            F.coalesce(part_start - F.col("begin"), F.lit(0)).cast("long").alias("start"),
            taken.alias("length"),
            F.when(taken > 0, F.col("shard")).alias("shard"),
            F.when(taken > 0, F.xxhash64("doc", "block", "copy", F.lit(seed))).alias("place"),
        )
    )
