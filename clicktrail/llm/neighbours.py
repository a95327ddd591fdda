"""Nearest neighbours by a hierarchical k-means tree, searched best bin first.

A bounded sample of vectors (``SAMPLE_VECTORS``) fixes the tree: every node splits into
``BRANCHES`` clusters until a leaf holds few sampled vectors. All vectors are then sent down to their
leaf. A query walks the tree with a priority queue of centroid distances and collects leaves, nearest
first. How many leaves it visits is calibrated: a bounded set of probe vectors is searched exhaustively,
and the visits are widened until their recall reaches ``TARGET_RECALL``.

Leaves are kept in bins, the nodes ``BIN_DEPTH`` below the root. A query is sent once to each bin that holds
leaves of its walk, with the list of those leaves, so the rows sent per query don't grow with the tree. Queries meet
the vectors of a bin as blocks of at most ``BLOCK_VECTORS`` by ``BLOCK_QUERIES``, so a bin of any size
is spread over tasks; in a block each query is compared only to the leaves on its list. Of equal vectors only those with the smallest ids can be among the
nearest, so the rest of a large group of copies leaves the search early without changing a result.

Defined results: null and empty vectors, vectors of another length than most, those with null or
non-finite components and those of only zeros take no part; ties go to the smaller id; of
several rows of one id the smallest vector counts; fewer candidates than asked for are all returned.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.storage import saved

SAMPLE_VECTORS = 20_000
PROBE_VECTORS = 200
BRANCHES = 8
LEAF_VECTORS = 40
BIN_DEPTH = 2
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 512
TARGET_RECALL = 0.97


@dataclass
class Tree:
    """Centroids of each inner node and its children: an inner node's number, or ~leaf."""

    centroids: list[np.ndarray]
    children: list[list[int]]
    leaves: int

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector falls into."""
        leaf = np.zeros(len(vectors), dtype=np.int64)
        waiting = [(0, np.arange(len(vectors)))] if self.centroids else []
        while waiting:
            node, rows = waiting.pop()
            near = distances(vectors[rows], self.centroids[node]).argmin(axis=1)
            for i, child in enumerate(self.children[node]):
                below = rows[near == i]
                if child < 0:
                    leaf[below] = ~child
                elif len(below):
                    waiting.append((child, below))
        return leaf

    def bins(self) -> np.ndarray:
        """The bin of each leaf: the node ``BIN_DEPTH`` below the root that it lies under, or itself if higher."""
        found = np.zeros(self.leaves, dtype=np.int64)
        level = [0] if self.centroids else []
        for _ in range(BIN_DEPTH):
            level = [child for node in level for child in (self.children[node] if node >= 0 else [node])]
        for number, top in enumerate(level):
            below = [top]
            while below:
                node = below.pop()
                if node < 0:
                    found[~node] = number
                else:
                    below.extend(self.children[node])
        return found

    def best_leaves(self, vector: np.ndarray, visits: int) -> list[int]:
        """The first ``visits`` leaves of a best-bin-first walk."""
        if not self.centroids:
            return [0]
        found: list[int] = []
        queue = [(0.0, 0)]
        while queue and len(found) < visits:
            _, node = heapq.heappop(queue)
            if node < 0:
                found.append(~node)
                continue
            for distance, child in zip(distances(vector[None], self.centroids[node])[0], self.children[node], strict=True):
                heapq.heappush(queue, (float(distance), child))
        return found


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distances of the rows of ``a`` to those of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None] - 2 * a @ b.T, 0)


def fit_tree(sample: np.ndarray, branches: int = BRANCHES, leaf_vectors: int = LEAF_VECTORS, rounds: int = 8) -> Tree:
    """Split the sample by k-means, level by level, until leaves are small or hold equal vectors."""
    tree, random = Tree([], [], 0), np.random.default_rng(7)

    def split(vectors: np.ndarray) -> int:
        distinct = np.unique(vectors, axis=0) if len(vectors) > leaf_vectors else vectors[:1]
        if len(distinct) < 2:
            tree.leaves += 1
            return ~(tree.leaves - 1)
        centroids = distinct[random.choice(len(distinct), min(branches, len(distinct)), replace=False)]
        for _ in range(rounds):
            near = distances(vectors, centroids).argmin(axis=1)
            used = np.unique(near)
            centroids = np.stack([vectors[near == i].mean(axis=0) for i in used])
        near = distances(vectors, centroids).argmin(axis=1)
        used = np.unique(near)
        if len(used) < 2:
            tree.leaves += 1
            return ~(tree.leaves - 1)
        node = len(tree.centroids)
        tree.centroids.append(centroids[used])
        tree.children.append([])
        tree.children[node] = [split(vectors[near == i]) for i in used]
        return node

    split(sample)
    tree.leaves = max(tree.leaves, 1)
    return tree


def usable(vector: Column, length: int) -> Column:
    """Whether a vector has ``length`` finite components, not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == length) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64) if len(column) else np.zeros((0, 1))


def with_leaves(vectors: DataFrame, tree: Tree, visits: int | None = None) -> DataFrame:
    """``vectors`` (id, v) with the bin and leaf they lie in, or one row per bin with the ``leaves`` to search there.

    The second form is for queries; it covers the first ``visits`` leaves of each one's walk.
    """
    bin_of = tree.bins()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = tree.leaf_of(matrix(batch.column(1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(bin_of[leaves]), pa.array(leaves)], ["id", "v", "bin", "leaf"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, bins, lists = [], [], []
            for i, row in enumerate(matrix(batch.column(1))):
                leaves = np.array(tree.best_leaves(row, visits), dtype=np.int64)
                for b in np.unique(bin_of[leaves]):
                    of.append(i)
                    bins.append(b)
                    lists.append(leaves[bin_of[leaves] == b])
            sent = batch.take(pa.array(of, pa.int64()))
            columns = [*sent.columns, pa.array(bins, pa.int64()), pa.array(lists, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "v", "bin", "leaves"])

    pairs = vectors.select("id", "v")
    if visits is None:
        return pairs.mapInArrow(place, "id long, v array<double>, bin long, leaf long")
    return pairs.mapInArrow(walk, "id long, v array<double>, bin long, leaves array<long>")


def blocks(placed: DataFrame, rows_each: int, leaves: str) -> DataFrame:
    """Rows of a bin gathered into blocks of about ``rows_each``, with ``ids``, ``vectors`` and the column ``leaves``."""
    sizes = placed.groupBy("bin").agg(F.ceil(F.count(F.lit(1)) / rows_each).alias("parts"))
    spread = placed.join(sizes, "bin").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")))
    gathered = F.collect_list(F.struct("id", "v", leaves))
    return spread.groupBy("bin", "part").agg(gathered.alias("rows")).select(
        "bin", F.col("rows.id").alias("ids"), F.flatten("rows.v").alias("vectors"), F.col("rows")[leaves].alias(leaves)
    )


def nearest_in_block(
    query_ids: np.ndarray, wanted: np.ndarray, lists: pa.ListArray, ids: np.ndarray, vectors: np.ndarray, leaf: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query ids, ids and distances of each query's ``k`` nearest among the vectors of the leaves on its list."""
    order = np.argsort(leaf, kind="stable")
    ids, vectors, leaf = ids[order], vectors[order], leaf[order]
    asked = lists.flatten().to_numpy(zero_copy_only=False)
    asking = np.repeat(np.arange(len(query_ids)), lists.value_lengths().to_numpy(zero_copy_only=False))
    rough = np.full((len(query_ids), len(ids)), np.inf)
    starts = np.flatnonzero(np.r_[True, leaf[1:] != leaf[:-1]])
    for start, end in zip(starts, np.r_[starts[1:], len(leaf)], strict=True):
        rows = asking[asked == leaf[start]]
        if len(rows):
            rough[rows, start:end] = distances(wanted[rows], vectors[start:end])
    rough[query_ids[:, None] == ids[None]] = np.inf
    for i, near in enumerate(rough):
        chosen = np.flatnonzero(np.isfinite(near))
        if len(chosen) > k:
            # Rounding may reorder near ties, so a little beyond the k-th is measured too.
            kth = np.partition(near, k - 1)[k - 1]
            chosen = np.flatnonzero(near <= kth + 1e-9 * (1 + (wanted[i] ** 2).sum() + kth))
        exact = np.sqrt(((vectors[chosen] - wanted[i]) ** 2).sum(axis=1))
        first = np.lexsort((ids[chosen], exact))[:k]
        yield np.full(len(first), query_ids[i]), ids[chosen][first], exact[first]


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of ``index`` for each query, over the leaves on the query's lists.

    Both are placed by :func:`with_leaves`. Returns ``query_id``, ``rank``, ``id`` and ``score``.
    """
    left = blocks(queries, BLOCK_QUERIES, "leaves").select("bin", F.col("ids").alias("query_ids"), F.col("vectors").alias("wanted"), "leaves")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[np.ndarray, ...]] = []
            for row in range(batch.num_rows):
                query_ids, wanted, lists, ids, vectors, leaf = (batch.column(c)[row].values for c in range(6))
                query_ids, wanted, ids, vectors, leaf = (
                    values.to_numpy(zero_copy_only=False) for values in (query_ids, wanted, ids, vectors, leaf)
                )
                wanted, vectors = wanted.reshape(len(query_ids), -1), vectors.reshape(len(ids), -1)
                out.extend(nearest_in_block(query_ids, wanted, lists, ids, vectors, leaf, k))
            kinds = (np.int64, np.int64, np.float64)
            columns = [np.concatenate([o[c] for o in out]).astype(t) if out else np.zeros(0, t) for c, t in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "id", "score"])

    met = left.join(blocks(index, BLOCK_VECTORS, "leaf"), "bin").select("query_ids", "wanted", "leaves", "ids", "vectors", "leaf")
    near = met.mapInArrow(compare, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return near.withColumn("rank", rank).filter(F.col("rank") <= k)


def calibrated_visits(tree: Tree, index: DataFrame, probes: DataFrame, k: int, target: float) -> int:
    """Leaves to visit so that the probes find ``target`` of their true neighbours.

    The probes (at most ``PROBE_VECTORS``) are compared to every vector; the leaves of their true
    neighbours tell the recall of any number of visits.
    """
    one_bin = F.lit(0).cast("long")
    everywhere = probes.withColumns({"bin": one_bin, "leaves": F.array(one_bin)})
    truth = search(index.withColumns({"bin": one_bin, "leaf": one_bin}), everywhere, k).select("query_id", "id")
    placed = truth.join(index.select("id", "leaf"), "id").select("query_id", "leaf").toPandas()
    order = {r["id"]: tree.best_leaves(np.array(r["v"]), tree.leaves) for r in probes.select("id", "v").toLocalIterator()}
    needed = np.array([order[q].index(leaf) + 1 for q, leaf in zip(placed["query_id"], placed["leaf"], strict=True)])
    visits = 1
    while visits < tree.leaves and len(needed) and (needed <= visits).mean() < target:
        visits = min(tree.leaves, visits + max(1, visits // 8))
    return visits


def nearest(
    vectors: DataFrame, queries: Column, key: str = "vec_id", vector: str = "embedding", k: int = 10, target: float = TARGET_RECALL
) -> DataFrame:
    """``query_id``, ``rank``, ``id`` and ``score`` of the ``k`` nearest found for each query.

    ``queries`` selects the rows of ``vectors`` that are searched for; every row is a candidate for
    all queries but its own. ``score`` is the Euclidean distance of the original vectors.
    """
    lengths = vectors.filter(F.size(vector) > 0).groupBy(F.size(vector).alias("length")).count()
    most = lengths.orderBy(F.desc("count"), "length").first()
    length = most["length"] if most else 0
    asked = F.coalesce(queries, F.lit(False)).alias("asked")
    whole = vectors.filter(usable(F.col(vector), length) & F.col(key).isNotNull())
    whole = whole.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), asked)
    by_hash = F.xxhash64("id")
    sample = [r["v"] for r in whole.select("v", by_hash.alias("h")).orderBy("h").limit(SAMPLE_VECTORS).collect()]
    tree = fit_tree(np.array(sample, dtype=np.float64).reshape(len(sample), -1)) if sample else Tree([], [], 1)

    # Equal vectors tie, and ties go to the smaller id: k of them, and one for the query itself, suffice.
    copies = Window.partitionBy("v").orderBy("id")
    distinct = whole.groupBy("id").agg(F.min("v").alias("v"), F.max("asked").alias("asked"))
    candidates = distinct.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
    index = saved(with_leaves(candidates, tree), "vector-index")
    probes = saved(index.orderBy(F.xxhash64("id", F.lit(1))).limit(PROBE_VECTORS).select("id", "v"), "vector-probes")
    visits = calibrated_visits(tree, index, probes, k, target)
    wanted = distinct.filter("asked").select("id", "v")
    return search(index, with_leaves(wanted, tree, visits), k).select("query_id", "rank", "id", "score")
