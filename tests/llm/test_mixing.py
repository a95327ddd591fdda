"""The mix of sources: exact targets, disjoint blocks and fair draws."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktrail.llm import mixing


def reshared(sizes, weights, share, most):
    """Targets by sharing the excess again and again."""
    targets = [0.0] * len(sizes)
    left, open_ = share * sum(sizes), set(range(len(sizes)))
    while left > 1e-9 and open_:
        total = sum(weights[i % len(weights)] for i in open_)
        for i in open_:
            targets[i] += left * weights[i % len(weights)] / total
        left = sum(max(0.0, targets[i] - most * sizes[i]) for i in open_)
        for i in list(open_):
            if targets[i] >= most * sizes[i]:
                targets[i] = most * sizes[i]
                open_.discard(i)
    return targets


@pytest.mark.parametrize("sizes", [[10, 10, 10], [1, 1000, 50, 7], [5, 0, 900, 30, 2, 2], [0, 0], [4]])
def test_targets_equal_repeated_sharing(sizes):
    got = mixing.share_out(sizes, [5, 2, 1], 1.5, 2.0)
    assert got == pytest.approx(reshared(sizes, [5, 2, 1], 1.5, 2.0))


def test_shards_take_all_places_once():
    counts, shards = [7, 0, 40, 13], 6
    taken = [mixing.places_of(s, counts, shards, seed=3) for s in range(shards)]
    for source, count in enumerate(counts):
        places = [p for first, here in taken for p in range(first[source], first[source] + here[source])]
        assert sorted(places) == list(range(count))
    assert {int(here.sum()) for _, here in taken} == {10}


def test_draws_are_those_of_one_shuffled_pool():
    # Of 30 and 10 blocks, a quarter of the shards gets 10: on average 7.5 and 2.5, with hypergeometric variance.
    got = np.array([mixing.places_of(2, [30, 10], 4, seed)[1][0] for seed in range(3000)])
    assert got.mean() == pytest.approx(7.5, abs=0.1)
    assert got.var() == pytest.approx(10 * 0.75 * 0.25 * 30 / 39, rel=0.12)


@pytest.mark.parametrize("size", [1, 2, 3, 17, 64, 1000])
def test_permutations(size):
    first, second = (mixing.permuted(np.arange(size), size, key) for key in (1, 2))
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 17 or (first != second).any()


def documents(spark):
    # Invented texts: one source with half of the words, one very long text, empty and null ones, a null source.
    rows = [(i, "w " * (i % 37), "big" if i % 2 else f"s{i % 5}") for i in range(400)]
    rows += [(1000, "long\t" * 5000, "s1"), (1001, None, "s1"), (1002, "", None), (1003, "a b\nc", None), (1003, "a b\nc", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("row", F.lit("clash"))


def test_a_mix_meets_its_targets_word_by_word(spark):
    docs = documents(spark)
    pieces = mixing.mix_sources(docs, [5, 2, 1], share=1.5, shards=5, block_words=50).collect()
    sizes, by_source = {}, defaultdict(int)
    for p in pieces:
        sizes[p["row"]] = p["size"]
        by_source[p["source"]] += p["length"]
        assert (p["shard"] is None) == (p["length"] == 0)
        assert p["start"] + p["length"] <= max(p["size"], p["start"])
    assert len(sizes) == 405 and sum(sizes.values()) == sum({p["source"]: p["source_size"] for p in pieces}.values())
    for p in pieces:
        assert by_source[p["source"]] == round(p["target"])
    copies = Counter((p["row"], w) for p in pieces for w in range(p["start"], p["start"] + p["length"]))
    assert max(copies.values()) == 2
    loads = Counter()
    for p in pieces:
        loads[p["shard"]] += p["length"]
    del loads[None]
    assert len(loads) == 5 and max(loads.values()) - min(loads.values()) <= 8 * 50

    def seen(rows):
        return Counter((r["doc"], r["start"], r["length"], r["shard"], r["place"]) for r in rows)

    again = mixing.mix_sources(docs.repartition(7), [5, 2, 1], share=1.5, shards=5, block_words=50).collect()
    assert seen(again) == seen(pieces)


def test_an_empty_table_and_a_table_without_words(spark):
    docs = documents(spark)
    assert mixing.mix_sources(docs.limit(0), [1]).isEmpty()
    blank = mixing.mix_sources(docs.filter("text = '' OR text IS NULL"), [1]).collect()
    assert blank and all(p["length"] == 0 and p["shard"] is None for p in blank)
