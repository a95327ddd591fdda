"""Visits whose campaign tags were typed differently from the ads' tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.rules import UTM_KEY
from clicktrail.operators.spend import stack_ads

SESSION_TAGS = ("source", "medium", "campaign")


def plain_tag(tag: Column) -> Column:
    """``tag`` in lower case without leading and trailing spaces; inner spaces stay."""
    return F.lower(F.trim(tag))


def mistagged_visits(sessions: DataFrame, vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """Visits that match no ad exactly, but do once letter case and outer spaces are ignored.

    One row per logged triple of tags and ad triple that it then equals, with the logged triple's
    ``visits`` and distinct ``visitors``. A NULL tag matches nothing.

    The few mistagged triples are found from the distinct ones first, so only their visits are shuffled
    to count visitors.
    """
    ads = stack_ads(vk_ads, ya_ads).select(*UTM_KEY).distinct()
    exact = ads.toDF(*SESSION_TAGS)
    logged = sessions.select(*SESSION_TAGS).distinct().join(exact, list(SESSION_TAGS), "left_anti")
    same = [plain_tag(F.col(tag)) == plain_tag(F.col(utm)) for tag, utm in zip(SESSION_TAGS, UTM_KEY, strict=True)]
    pairs = logged.join(ads, same)
    counts = (
        sessions.join(pairs.select(*SESSION_TAGS).distinct(), list(SESSION_TAGS), "left_semi")
        .groupBy(*SESSION_TAGS, "visitor_id")
        .count()
        .groupBy(*SESSION_TAGS)
        .agg(F.sum("count").alias("visits"), F.count("visitor_id").alias("visitors"))
    )
    return pairs.join(counts, list(SESSION_TAGS)).select(*SESSION_TAGS, *UTM_KEY, "visits", "visitors")
