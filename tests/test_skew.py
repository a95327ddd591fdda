"""Spreading heavy keys over buckets gives exactly the rows of a plain join."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicktrail.operators.skew import (
    ROWS_PER_TASK,
    ROWS_PER_TASK_SETTING,
    heaviest_keys,
    rows_per_task,
    skew_safe_join,
    spread_rows,
)


@pytest.fixture(scope="module")
def sides(spark):
    # Invented rows: one key holds most of the big side, some keys are NULL, repeats included.
    big = spark.range(3000).select(
        F.when(F.col("id") % 3 != 0, F.lit("hot"))
        .when(F.col("id") % 7 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 40).cast("string")))
        .alias("key"),
        (F.col("id") % 500).alias("t"),
        (F.col("id") % 11).alias("payload"),
    )
    small = spark.createDataFrame(
        [("hot", 100), ("hot", 400), ("k3", 10), ("k9", 300), (None, 5), ("absent", 1)],
        "s_key string, limit long",
    )
    return big, small


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("per_task", [1, 60, 300, 10_000])
def test_same_rows_as_a_plain_join(sides, how, per_task):
    big, small = sides
    condition = F.col("t") <= F.col("limit")
    plain = big.join(small, (big["key"] == small["s_key"]) & condition, how)
    spread = skew_safe_join(big, small, "key", "s_key", how, condition, per_task=per_task)
    assert spread.columns == plain.columns
    assert bag(spread) == bag(plain)


def test_every_heavy_key_is_split_by_its_size(sides):
    big, _ = sides
    counts = {r["key"]: r["count"] for r in big.groupBy("key").count().collect()}
    rows = heaviest_keys(big, "key", per_task=10).collect()
    assert {r["heavy_key"] for r in rows} == {key for key, count in counts.items() if count > 10}
    for r in rows:
        assert counts[r["heavy_key"]] > 10
        assert r["heavy_buckets"] == -(-counts[r["heavy_key"]] // 10)
    # Keys that fit one task are not split.
    assert heaviest_keys(big, "key", per_task=10_000).count() == 0


def test_a_heavy_null_key_is_spread(spark):
    # Invented rows: most keys are NULL, which never match but must all be kept by a left join.
    big = spark.range(900).select(F.when(F.col("id") % 9 == 0, F.lit("a")).alias("key"))
    heavy = F.broadcast(heaviest_keys(big, "key", per_task=100))
    buckets = spread_rows(big, "key", heavy).filter(F.col("key").isNull()).select("big_bucket").distinct()
    assert buckets.count() == 8
    small = spark.createDataFrame([("a", 1)], "s_key string, v long")
    joined = skew_safe_join(big, small, "key", "s_key", "left", per_task=100)
    assert joined.count() == 900
    assert joined.filter(F.col("v") == 1).count() == 100


def test_copies_of_one_row_spread_over_buckets(spark):
    # Invented rows: one key whose 4000 rows are all the same row, beside a few light keys.
    copies = spark.range(4000).select(F.lit("hot").alias("key"), F.lit(7).alias("t"))
    light = spark.createDataFrame([("a", 1), ("b", 2)], "key string, t long")
    big = copies.unionByName(light).repartition(4)
    heavy = F.broadcast(heaviest_keys(big, "key", per_task=500))
    spread = spread_rows(big, "key", heavy)
    sizes = {
        r["big_bucket"]: r["count"]
        for r in spread.filter(F.col("key") == "hot").groupBy("big_bucket").count().collect()
    }
    assert len(sizes) == 8
    assert max(sizes.values()) < 1000
    assert {r[0] for r in spread.filter(F.col("key") != "hot").select("big_bucket").collect()} == {0}


def test_copies_join_like_a_plain_join(spark):
    # Invented rows: repeated rows of a hot key, matched against a two-row small side.
    big = spark.range(600).select(F.lit("hot").alias("key"), (F.col("id") % 2).alias("t"))
    small = spark.createDataFrame([("hot", 0), ("hot", 1)], "s_key string, limit long")
    condition = F.col("t") <= F.col("limit")
    plain = big.join(small, (big["key"] == small["s_key"]) & condition, "inner")
    spread = skew_safe_join(big, small, "key", "s_key", "inner", condition, per_task=100)
    assert bag(spread) == bag(plain)


def test_rows_per_task_comes_from_the_session(spark):
    big = spark.range(10).select(F.lit("a").alias("key"))
    spark.conf.set(ROWS_PER_TASK_SETTING, "3")
    try:
        assert rows_per_task(big) == 3
    finally:
        spark.conf.unset(ROWS_PER_TASK_SETTING)
    assert rows_per_task(big) == ROWS_PER_TASK


# Random small sides: few key values so some are hot, NULL keys, and repeated rows.
_keys = st.one_of(st.none(), st.sampled_from(["a", "b", "c", "d"]))
_big_rows = st.lists(st.tuples(_keys, st.integers(0, 5)), max_size=60)
_small_rows = st.lists(st.tuples(_keys, st.integers(0, 5)), max_size=8)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    big_rows=_big_rows,
    small_rows=_small_rows,
    how=st.sampled_from(["inner", "left"]),
    per_task=st.integers(1, 8),
)
def test_random_sides_join_like_a_plain_join(spark, big_rows, small_rows, how, per_task):
    big = spark.createDataFrame(big_rows, "key string, t long")
    small = spark.createDataFrame(small_rows, "s_key string, limit long")
    condition = F.col("t") <= F.col("limit")
    plain = big.join(small, (big["key"] == small["s_key"]) & condition, how)
    spread = skew_safe_join(big, small, "key", "s_key", how, condition, per_task=per_task)
    assert bag(spread) == bag(plain)
