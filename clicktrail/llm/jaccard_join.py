"""Link documents whose word shingles overlap, by prefix filters under several token orders.

Two sets with a Jaccard similarity of at least t share most of their tokens, so under any global
order of tokens they share some among the first few of each set. One order does not tell true pairs
from documents that happen to share a phrase; several orders do. The job:

1. Counts how many documents hold each token near the front of its set. Frequent tokens (common
   lines and passages) go last in every order, so they rarely bring documents together.
2. Writes per document the size of its shingle set, a digest of it, and its first tokens under each
   order. Documents with equal sets become one node, whatever their number.
3. Joins nodes on the tokens of the first order. A pair must share as many as its sizes demand, then
   a token under each further order, and is then verified on the words themselves.
4. Avoids all pairs in large groups of near copies: every node is first verified against the pivots
   of its tokens and linked nodes are contracted to components. Nodes of one pivot are then joined on
   their rarest differences from what most of them have in common; nodes of different pivots are
   joined on their tokens. No link between components is lost.

Words are runs of characters other than ASCII white space, with A-Z in lower case.

Defined results: a null, empty or blank text has an empty set and stands alone; a text with fewer
words than a shingle is one shingle of all its words; repeated rows are in one component; null ids
are kept. Columns other than the id and the text are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.membership import maybe_among
from clicktrail.llm.storage import saved

# A token is frequent when more documents than this hold it near the front.
FREQUENT_DOCUMENTS = 32
# Frequent tokens sent to every task; the limit above rises where more would pass, so they fit.
MOST_FREQUENT_TOKENS = 1 << 20
# Odd factors that reorder 64-bit tokens; the plain value is the first order.
FURTHER_ORDERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def shingle_set(text: str | None, words_each: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes."""
    words = text.encode().lower().split() if text else []
    if len(words) < words_each:
        whole = [xxhash.xxh3_64_intdigest(b" ".join(words), seed=1)] if words else []
        return np.array(whole, dtype=np.uint64)
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = hashed[: len(words) - words_each + 1]
    for i in range(1, words_each):
        shingles = (shingles ^ (shingles >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        shingles = shingles + hashed[i : len(words) - words_each + 1 + i]
    shingles = (shingles ^ (shingles >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return np.unique(shingles ^ (shingles >> np.uint64(29)))


def least_shared(size: int, percent: int) -> int:
    """Tokens that a set of ``size`` has in common with any set it links to."""
    return -(-percent * size // 100)


def demanded(size: int) -> int:
    """Prefix tokens that two linked sets of at least ``size`` must share in the first order."""
    return 1 + size // 20


def first_tokens(tokens: np.ndarray, frequent: np.ndarray, length: int, factor: int = 1) -> np.ndarray:
    """The ``length`` first tokens of a set: frequent ones last, otherwise by ``factor`` times the token."""
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)
        common = frequent[at] == tokens
    else:
        common = np.zeros(len(tokens), dtype=bool)
    if factor != 1:
        rank = tokens * np.uint64(factor)
        return tokens[np.lexsort((rank, common))[:length]]
    return np.concatenate([tokens[~common], tokens[common]])[:length]


def frequent_tokens(docs: DataFrame, text: str, words_each: int, percent: int) -> np.ndarray:
    """Tokens near the front of many documents, sorted; at most :data:`MOST_FREQUENT_TOKENS`."""

    def front(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column(0):
                tokens = shingle_set(value.as_py(), words_each)
                prefix = len(tokens) - least_shared(len(tokens), percent) + demanded(len(tokens))
                found.append(tokens[: prefix + prefix // 4 + 16])
            joined = np.concatenate(found) if found else np.array([], dtype=np.uint64)
            token, count = np.unique(joined, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(token.view(np.int64)), pa.array(count)], ["token", "n"])

    counted = docs.select(docs[text]).mapInArrow(front, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    common = saved(counted.filter(F.col("n") > FREQUENT_DOCUMENTS), "frequent-tokens")
    total = common.agg(F.sum("n")).first()[0] or 0
    rows = common.filter(F.col("n") >= total / MOST_FREQUENT_TOKENS).select("token").toPandas()
    return np.sort(rows["token"].to_numpy(dtype=np.int64).view(np.uint64))


def describe_sets(docs: DataFrame, key: str, text: str, words_each: int, percent: int) -> DataFrame:
    """Per document: id, content hash, set size, set digest and its first tokens under each order."""
    common = docs.sparkSession.sparkContext.broadcast(frequent_tokens(docs, text, words_each, percent))
    source = docs.select(docs[key].alias("doc"), F.xxhash64(docs[text]).alias("content"), docs[text].alias("text"))
    kind = source.schema["doc"].dataType.simpleString()
    schema = f"doc {kind}, content long, n long, digest binary, front array<long>, others array<array<int>>"

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = common.value
        for batch in batches:
            sizes, digests, fronts, others = [], [], [], []
            for value in batch.column(2):
                tokens = shingle_set(value.as_py(), words_each)
                n = len(tokens)
                prefix = n - least_shared(n, percent) + 1
                sizes.append(n)
                digests.append(hashlib.blake2b(tokens.tobytes(), digest_size=16).digest() if n else None)
                fronts.append(first_tokens(tokens, frequent, prefix + demanded(n) - 1).view(np.int64))
                others.append([first_tokens(tokens, frequent, prefix, f).astype(np.uint32).view(np.int32) for f in FURTHER_ORDERS])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    batch.column(1),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(fronts, pa.list_(pa.int64())),
                    pa.array(others, pa.list_(pa.list_(pa.int32()))),
                ],
                ["doc", "content", "n", "digest", "front", "others"],
            )

    return saved(source.mapInArrow(describe, schema).withColumn("row", F.monotonically_increasing_id()), "shingle-sets")


def compare_texts(pairs: DataFrame, texts: DataFrame, words_each: int, percent: int) -> DataFrame:
    """``pairs`` (a, b, ...) with ``linked``, judged on the words themselves, and ``apart``.

    ``apart`` holds the hashes of the shingles that only one of the two has.
    """

    columns = pairs.columns

    def shingles(text: str) -> frozenset:
        words = text.encode().lower().split()
        return frozenset(zip(*(words[i:] for i in range(words_each)), strict=False)) or frozenset([tuple(words)])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, frozenset()
        for batch in batches:
            linked, apart = [], []
            for a, one, other in zip(batch.column(0).to_pylist(), *batch.columns[-2:], strict=True):
                if a != last:
                    last, left = a, shingles(one.as_py())
                differ = left ^ (right := shingles(other.as_py()))
                size = len(left) + len(right)
                linked.append(100 * (size - len(differ)) >= percent * (size + len(differ)))
                apart.append(np.array([xxhash.xxh3_64_intdigest(b" ".join(s)) for s in differ], np.uint64).view(np.int64))
            found = [pa.array(linked, pa.bool_()), pa.array(apart, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *found], [*columns, "linked", "apart"])

    left = texts.select(F.col("row").alias("a"), F.col("text").alias("one"))
    right = texts.select(F.col("row").alias("b"), F.col("text").alias("other"))
    both = pairs.join(right, "b").join(left, "a").select(*columns, "one", "other")
    kinds = ", ".join(f"{name} {kind}" for name, kind in pairs.dtypes)
    return saved(both.mapInArrow(compare, f"{kinds}, linked boolean, apart array<long>"), "compared-texts")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (one of its nodes) for every node in ``links`` (a, b).

    Each round every component joins its smallest neighbour, and links are redrawn between the
    joined ones, so their number shrinks until none is left.
    """
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    member = saved(nodes.withColumn("component", F.col("node")), "components")
    links = links.select("a", "b")
    while not links.isEmpty():
        ends = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e"))
        joins = saved(ends.groupBy(F.col("e.a").alias("component")).agg(F.min("e.b").alias("near")), "component-joins")
        joins = joins.select("component", F.least("component", "near").alias("joined"))
        member = member.join(joins, "component", "left").select("node", F.coalesce("joined", "component").alias("component"))
        to_a = joins.select(F.col("component").alias("a"), F.col("joined").alias("new_a"))
        to_b = joins.select(F.col("component").alias("b"), F.col("joined").alias("new_b"))
        redrawn = links.join(to_a, "a").join(to_b, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
        links = saved(redrawn.filter("a != b").distinct(), "component-links")
        member = saved(member, "components")
    return member


def links_beside_pivots(placed: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between sets of one pivot that are in different components so far.

    ``placed`` has ``row``, ``n``, ``component``, ``pivot`` and ``apart``, the tokens in which a set
    differs from its pivot. Differences that most sets of a pivot share are the pivot's own, so all
    are first restated against a centre: the pivot with those tokens changed. Two linked sets without a
    common difference from the centre are both linked to the set nearest to it, which every other one
    is compared to. All other links share one of their rarest differences.
    """
    same, differ = 100 - percent, 100 + percent  # linked: differ * tokens apart <= same * both sizes
    members = placed.groupBy("pivot").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    grouped = placed.select("row", "n", "component", "pivot", "apart").join(members, "pivot")
    tokens = grouped.select("pivot", "members", F.explode("apart").alias("token"))
    counts = tokens.groupBy("pivot", "members", "token").agg(F.count(F.lit(1)).alias("holders"))
    counts = saved(counts.filter("holders > 1"), "difference-counts")
    usual = counts.filter("2 * holders > members").groupBy("pivot").agg(F.collect_list("token").alias("usual"))
    usual_or_none = F.coalesce("usual", F.array().cast("array<long>"))
    restated = F.concat(F.array_except("apart", usual_or_none), F.array_except(usual_or_none, "apart"))
    own = grouped.join(usual, "pivot", "left").select("row", "n", "component", "pivot", restated.alias("apart"))
    own = saved(own, "centred-nodes")

    distance = F.struct(differ * F.size("apart") - same * F.col("n"), "row")
    centres = own.groupBy("pivot").agg(F.min_by(F.struct("row", "n", "component", "apart"), distance).alias("centre"))
    from_centre = F.size(F.array_except("apart", "centre.apart")) + F.size(F.array_except("centre.apart", "apart"))
    linked = differ * from_centre <= same * (F.col("n") + F.col("centre.n"))
    compared = own.join(centres, "pivot").withColumns({"linked": linked, "other": F.col("component") != F.col("centre.component")})
    compared = saved(compared.select("row", "linked", "other", F.col("centre.row").alias("centre")), "centre-links")

    # Rarest differences first: the first common one of a linked pair has few others before it.
    rare = counts.select("pivot", "token", F.least("holders", F.col("members") - F.col("holders")).alias("holders"))
    ranked = own.select("row", "pivot", F.explode("apart").alias("token")).join(rare, ["pivot", "token"], "left")
    ranked = ranked.groupBy("row").agg(F.sort_array(F.collect_list(F.struct(F.coalesce("holders", F.lit(1)), "token"))).alias("ranked"))
    few = F.floor(F.col("n") * same / percent).cast("int") + 1
    near = compared.select("row", (F.col("linked") | ~F.col("other")).alias("near"))
    first = own.join(near, "row").join(ranked, "row").select(
        "row", "n", "component", "pivot", "near", F.size("apart").alias("own"), F.posexplode(F.slice("ranked.token", 1, few)).alias("at", "token")
    )
    a, b = first.alias("a"), first.alias("b")
    before = F.col("a.at") + F.col("b.at")
    after = F.abs(F.col("a.own") - F.col("a.at") - F.col("b.own") + F.col("b.at"))
    met = (
        (F.col("a.pivot") == F.col("b.pivot"))
        & (F.col("a.token") == F.col("b.token"))
        & (F.col("a.row") < F.col("b.row"))
        & (F.col("a.component") != F.col("b.component"))
        & ~(F.col("a.near") & F.col("b.near"))
        & (differ * (before + after) <= same * (F.col("a.n") + F.col("b.n")))
    )
    pairs = a.join(b, met).select(F.col("a.row").alias("a"), F.col("b.row").alias("b")).distinct()
    for end in ("a", "b"):
        pairs = pairs.join(own.select(F.col("row").alias(end), F.col("n").alias(f"n{end}"), F.col("apart").alias(f"apart_{end}")), end)
    apart = F.size("apart_a") + F.size("apart_b") - 2 * F.size(F.array_intersect("apart_a", "apart_b"))
    found = pairs.filter(differ * apart <= same * (F.col("na") + F.col("nb"))).select("a", "b")
    return found.union(compared.filter("linked and other").select("centre", "row"))


def similar_links(docs: DataFrame, sets: DataFrame, key: str, text: str, words_each: int, percent: int) -> DataFrame:
    """Components of the nodes of ``sets`` that have links: ``node`` and ``component``."""
    nodes = sets.filter("n > 0").groupBy("digest").agg(F.min("row").alias("row")).select("row")
    tokens = sets.join(nodes, "row").select("row", F.explode("front").alias("token"))
    shared = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("holders")).filter("holders > 1").select("token")
    # A set can only link to one that shares as many first tokens as the smaller of the two demands.
    least = F.floor(F.ceil(F.col("n") * percent / 100) / 20) + 1
    holding = tokens.join(shared, "token").groupBy("row").agg(F.collect_list("token").alias("front"))
    holding = holding.join(sets.select("row", "n", F.size("front").alias("length")), "row")
    holding = holding.withColumn("typical", F.size("front") / F.col("length"))
    holding = saved(holding.filter(F.size("front") >= least), "shared-tokens")
    wanted = sets.join(holding.select("row"), "row", "left_semi").select("row", "doc", "content", "others")
    own = docs.select(docs[key].alias("_doc"), F.xxhash64(docs[text]).alias("_content"), docs[text].alias("text"))
    own = own.filter(maybe_among(F.col("_content"), wanted.select("content")))
    # One hash places both sides, so that repeated documents are dropped where they were joined.
    own, wanted = own.withColumn("_place", F.xxhash64("_doc", "_content")), wanted.withColumn("place", F.xxhash64("doc", "content"))
    same = (F.col("place") == F.col("_place")) & F.col("doc").eqNullSafe(F.col("_doc")) & (F.col("content") == F.col("_content"))
    texts = own.join(wanted, same).dropDuplicates(["_place", "row"]).select("row", "text", "others")
    texts = saved(texts, "candidate-texts")
    tokens = holding.select("row", "n", "typical", F.explode("front").alias("token"))

    def candidates(pairs: DataFrame) -> DataFrame:
        """Pairs (a, b, na, nb, ...), given once per shared token, that pass the filters of every order."""
        small, large = F.least("na", "nb"), F.greatest("na", "nb")
        enough = pairs.filter(100 * small >= percent * large).groupBy(*pairs.columns).agg(F.count(F.lit(1)).alias("common"))
        enough = enough.filter(F.col("common") >= F.floor(small / 20) + 1).drop("common")
        orders = texts.select("row", "others")
        for end in ("a", "b"):
            enough = enough.join(orders.select(F.col("row").alias(end), F.col("others").alias(f"orders_{end}")), end)
        for i in range(len(FURTHER_ORDERS)):
            enough = enough.filter(F.arrays_overlap(F.col("orders_a")[i], F.col("orders_b")[i]))
        return enough.select(*pairs.columns)

    # The pivot of a token is the set with the fewest tokens of its own: of near copies, the original.
    typical = F.struct("typical", F.xxhash64("row"))
    pivots = saved(tokens.groupBy("token").agg(F.max_by(F.struct("row", "n", "typical"), typical).alias("pivot")), "pivots")
    stars = tokens.join(pivots, "token").filter("row != pivot.row").select(
        F.col("pivot.row").alias("a"),
        F.col("row").alias("b"),
        F.col("pivot.n").alias("na"),
        F.col("n").alias("nb"),
        F.col("pivot.typical").alias("typical"),
    )
    # A set is also compared to the pivot it shares most tokens with, linked or not, to join its group.
    shared_most = F.struct("common", "typical", F.xxhash64("a"))
    closest = stars.groupBy(*stars.columns).agg(F.count(F.lit(1)).alias("common")).groupBy("b")
    closest = closest.agg(F.max_by(F.struct("a", "b", "na", "nb", "typical"), shared_most).alias("star")).select("star.*")
    compared = compare_texts(candidates(stars).union(closest).distinct(), texts, words_each, percent)
    links = compared.filter("linked").select("a", "b")
    member = components(links)

    # Every node keeps one pivot that it was compared to, and what sets it apart from it.
    order = F.struct("typical", F.xxhash64("a"))
    nearest = compared.groupBy(F.col("b").alias("row")).agg(F.max_by(F.struct("a", "apart"), order).alias("near"))
    placed = holding.select("row", "n", "front").join(nearest, "row", "left").join(member, F.col("row") == F.col("node"), "left")
    placed = saved(
        placed.select(
            "row",
            "n",
            "front",
            F.coalesce("component", "row").alias("component"),
            F.coalesce("near.a", "row").alias("pivot"),
            F.coalesce("near.apart", F.array().cast("array<long>")).alias("apart"),
        ),
        "placed-nodes",
    )

    def ends(rows: DataFrame, end: str, *on: str) -> DataFrame:
        renamed = [F.col(c).alias(n + end) for c, n in (("row", ""), ("n", "n"), ("component", "c"), ("pivot", "p"))]
        return rows.select(*on, *renamed)

    beside = links_beside_pivots(placed, percent)

    # Different pivots: rows that do not follow the main pivot among a token's holders meet all others of it.
    held = placed.select("row", "n", "component", "pivot", F.explode("front").alias("token"))
    followers = held.groupBy("token", "pivot").agg(
        F.count(F.lit(1)).alias("rows"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    main = followers.groupBy("token").agg(
        F.max_by("pivot", F.struct("rows", "pivot")).alias("main"), F.min("low").alias("low"), F.max("high").alias("high")
    )
    main = main.filter("low != high").select("token", "main")
    held = saved(held.join(main, "token"), "open-tokens")
    crossing = ends(held.filter("pivot != main"), "a", "token").join(ends(held, "b", "token", "main"), "token")
    crossing = crossing.filter("pa != pb and ca != cb and (pb = main or a < b)")
    # The main pivot differs by token; one direction per pair keeps its common tokens in one count.
    crossing = crossing.selectExpr("least(a, b) a", "greatest(a, b) b", "if(a < b, na, nb) na", "if(a < b, nb, na) nb")
    across = compare_texts(candidates(crossing), texts, words_each, percent).filter("linked")
    more = saved(beside.union(across.select("a", "b")), "further-links")
    return member if more.isEmpty() else components(links.union(more))


def group_similar(
    docs: DataFrame, key: str = "doc_id", text: str = "text", words_each: int = 5, percent: int = 80
) -> DataFrame:
    """Per document: ``doc`` (its id), ``content`` (hash of its text), ``n_shingles`` and ``group``.

    Documents are in one group when links lead from one to the other. A link stands between two
    documents with ``100 * intersection >= percent * union`` over shingles of ``words_each`` words.
    """
    sets = describe_sets(docs, key, text, words_each, percent)
    member = similar_links(docs, sets, key, text, words_each, percent)
    nodes = sets.filter("n > 0").groupBy("digest").agg(F.min("row").alias("node"))
    groups = nodes.join(member, "node", "left").select("digest", F.coalesce("component", "node").alias("group"))
    return sets.join(groups, "digest", "left").select(
        "doc", "content", F.col("n").alias("n_shingles"), F.coalesce("group", "row").alias("group"), "row"
    )


def smallest_in_group(groups: DataFrame) -> DataFrame:
    """``groups`` with ``component_id``, the smallest document id of each group."""
    smallest = groups.groupBy("group").agg(F.min("doc").alias("component_id"))
    return groups.join(smallest, "group")


def one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text", words_each: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document left of each group of similar ones, that with the smallest id."""
    groups = saved(group_similar(docs, key, text, words_each, percent).select("group", "doc", "content"), "groups")
    first = groups.groupBy("group").agg(F.min(F.struct("doc", "content")).alias("first"), F.count(F.lit(1)).alias("members"))

    # Most documents are alone in their group and stay as they are; only the others are shuffled.
    grouped = maybe_among(F.xxhash64(docs[text]), groups.join(first.filter("members > 1"), "group", "left_semi").select("content"))
    alone, others = docs.filter(~grouped), docs.filter(grouped)
    firsts = first.select(F.col("first.doc").alias("doc"), F.col("first.content").alias("content")).distinct()
    packed = others.select(F.struct(*docs.columns).alias("row"), docs[key].alias("own_doc"), F.xxhash64(docs[text]).alias("own_content"))
    same = F.col("own_doc").eqNullSafe(F.col("doc")) & (F.col("own_content") == F.col("content"))
    packed, firsts = packed.withColumn("own_place", F.xxhash64("own_doc", "own_content")), firsts.withColumn("place", F.xxhash64("doc", "content"))
    kept = packed.join(firsts, (F.col("own_place") == F.col("place")) & same, "left_semi")
    kept = kept.dropDuplicates(["own_place", "own_doc", "own_content"])
    return alone.union(kept.select("row.*"))
