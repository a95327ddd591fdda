"""Spelling variants: each word with the far more frequent word that it differs from by one character.

The search is a permuterm index. A word gets a terminator and is rotated in every way; words that differ
by one character share a rotation up to its last character, the edited one. A rotation is therefore listed
under itself and under its prefix without the last character. Sorted by that, a group holds

* ``edited`` members: words that differ from each other by replacing the skipped character, and
* at most one ``whole`` member: the word that results from deleting it.

Members of a group differ in one letter only, so a group is never larger than the alphabet. One scan over the
sorted groups gives each member the number of its neighbours there and the most frequent one; neighbours are
not written out in pairs.

Defined results: null and empty texts have no words; equal frequencies go to the smaller word in code-point
order; an empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktrail.llm.storage import saved

TERMINATOR = "$"
LETTERS = "A-Za-zÀ-ÿ"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words_in(docs: DataFrame, key: str = "doc_id", text: str = "text", letters: str = LETTERS) -> DataFrame:
    """One row per run of ``letters`` in the texts, with A-Z in lower case: ``doc`` and ``word``."""
    lowered = F.translate(F.col(text), CAPITALS, CAPITALS.lower())
    return docs.select(F.col(key).alias("doc"), F.explode(F.regexp_extract_all(lowered, F.lit(f"[{letters}]+"), F.lit(0))).alias("word"))


def frequent_words(words: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """``word`` and its number of rows ``n``, for words of ``shortest`` characters that occur ``least`` times."""
    long_enough = words.filter(F.length("word") >= shortest)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)


def rotations(counted: DataFrame) -> DataFrame:
    """Each rotation of each word under itself, and under its prefix without the last character.

    ``edited`` marks the second kind. ``fresh`` is false if the skipped character repeats the one before it:
    deleting either gives the same word, which must count once.
    """
    marked = F.concat("word", F.lit(TERMINATOR))
    turned = counted.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("turn")).withColumn(
        "rotation", F.concat(F.substring(marked, F.col("turn") + 1, F.length(marked)), F.substring(marked, F.lit(1), F.col("turn")))
    )
    skipped, before = F.substring("word", F.col("turn"), F.lit(1)), F.substring("word", F.col("turn") - 1, F.lit(1))
    whole = F.struct(F.col("rotation").alias("key"), F.lit(False).alias("edited"), F.lit(False).alias("fresh"))
    edited = F.struct(
        F.substring("rotation", F.lit(1), F.length("word")).alias("key"),
        F.lit(True).alias("edited"),
        ((F.col("turn") == 1) | (skipped != before)).alias("fresh"),
    )
    # The rotation that ends in the terminator has no character to edit.
    members = F.when(F.col("turn") == 0, F.array(whole)).otherwise(F.array(whole, edited))
    return turned.select("word", "n", F.inline(members))


def nearest_words(counted: DataFrame) -> DataFrame:
    """Number ``n_near`` and most frequent one ``best`` of the words one edit away, for words that have any."""
    group = Window.partitionBy("key").orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    edited, fresh = F.col("edited"), F.col("fresh")

    # The most frequent word is the least of these structs, the smaller word among equals.
    this = F.struct((-F.col("n")).alias("rarity"), "word")

    def times(condition: Column) -> Column:
        return F.count(F.when(condition, 1)).over(group)

    replaced = F.when(edited, this)
    scanned = rotations(counted).select(
        "word",
        "edited",
        "fresh",
        this.alias("this"),
        times(edited).alias("edits"),
        times(fresh).alias("longer"),
        F.first(replaced, ignorenulls=True).over(group).alias("top"),
        F.nth_value(replaced, 2, ignoreNulls=True).over(group).alias("second"),
        F.first(F.when(fresh, this), ignorenulls=True).over(group).alias("top_longer"),
        F.first(F.when(~edited, this), ignorenulls=True).over(group).alias("shorter"),
    )
    other = F.when(F.col("top") == F.col("this"), F.col("second")).otherwise(F.col("top"))
    shorter = F.when(fresh, F.col("shorter"))
    near = F.when(edited, F.col("edits") - 1 + shorter.isNotNull().cast("long")).otherwise(F.col("longer"))
    best = F.when(edited, F.least(other, shorter)).otherwise(F.col("top_longer"))
    found = scanned.select("word", near.alias("near"), best.alias("best")).filter("near > 0")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min("best").alias("best"))


def last_forms(forms: DataFrame, longest: int) -> DataFrame:
    """``word`` and the ``root`` that its chain of forms ends in; ``forms`` are chains of at most ``longest`` steps.

    Every join doubles the steps taken.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "word-roots")
    for _ in range(math.ceil(math.log2(max(longest, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = saved(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots")
    return roots


def group_variants(words: DataFrame, shortest: int = 5, least: int = 3, ratio: int = 2) -> DataFrame:
    """Variants among the rows of ``words``: one row per frequent ``word``.

    ``n`` counts its rows, ``n_near`` the words one inserted, deleted or replaced character away. ``form`` is the
    most frequent of these if it occurs at least ``ratio`` times as often, with ``form_n``; ``root`` is where
    following the forms ends, the word itself if it has none.
    """
    counted = saved(frequent_words(words, shortest, least), "word-counts")
    near = nearest_words(counted)
    often = -F.col("best.rarity") >= ratio * F.col("n")
    judged = saved(
        counted.join(near, "word", "left").select(
            "word",
            F.when(often, F.col("best.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(often, -F.col("best.rarity")).alias("form_n"),
        ),
        "word-forms",
    )
    # Frequencies grow by ``ratio`` with every form, which bounds the chains.
    most = judged.agg(F.max("n")).first()[0] or 1
    roots = last_forms(judged.filter(F.col("form").isNotNull()), math.ceil(math.log(most, ratio)) + 1)
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
