"""Ad spend of the two platforms: daily tables and spend totals.

Spend rows have no unique key and repeat now and then, so spend is always
summed, never looked up. Sums run as two-phase hash aggregates: each map task
reduces its rows per key before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.expressions import day_string
from clicktrail.functions.rules import ORGANIC_MEDIUM, UTM_KEY

AD_COLUMNS = (
    "campaign_name",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "utm_content",
    "campaign_date",
    "daily_spent",
)


def stack_ads(vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """All spend rows of both platforms as one bag; repeated rows stay."""
    return vk_ads.select(*AD_COLUMNS).unionByName(ya_ads.select(*AD_COLUMNS))


def _daily_per_key(ads: DataFrame) -> DataFrame:
    return ads.groupBy("campaign_date", *UTM_KEY).agg(F.sum("daily_spent").alias("daily_spent"))


def spend_by_platform_day(vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """Spend per day and UTM key, summed per platform and then stacked.

    A key and day present on both platforms gives two rows: the platforms are
    not re-summed, which is what the same-day mart joins against.
    """
    columns = ("campaign_date", "daily_spent", *UTM_KEY)
    return _daily_per_key(vk_ads).select(*columns).unionByName(_daily_per_key(ya_ads).select(*columns))


def spend_non_organic(
    vk_ads: DataFrame, ya_ads: DataFrame, organic: str = ORGANIC_MEDIUM
) -> DataFrame:
    """Per-platform spend per day and UTM key without organic or untagged mediums.

    The day becomes a ``yyyy-MM-dd`` string; platforms are stacked, not re-summed.
    """

    def one(ads: DataFrame) -> DataFrame:
        kept = ads.filter(F.col("utm_medium") != organic)
        summed = kept.groupBy(*UTM_KEY, "campaign_date").agg(
            F.sum("daily_spent").alias("total_cost")
        )
        return summed.select(
            *UTM_KEY, "total_cost", day_string(F.col("campaign_date")).alias("campaign_date")
        )

    return one(vk_ads).unionByName(one(ya_ads))


def spend_by_day(vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """Total spend of both platforms per day and UTM key, one row per key."""
    summed = stack_ads(vk_ads, ya_ads).groupBy("campaign_date", *UTM_KEY).agg(
        F.sum("daily_spent").alias("total_cost")
    )
    return summed.select(F.col("campaign_date").alias("visit_date"), *UTM_KEY, "total_cost")


def spend_detail(vk_ads: DataFrame, ya_ads: DataFrame) -> DataFrame:
    """Spend per campaign name, UTM key, ad (utm_content) and day."""
    keys = ("campaign_name", *UTM_KEY, "utm_content", "campaign_date")
    return stack_ads(vk_ads, ya_ads).groupBy(*keys).agg(
        F.sum("daily_spent").alias("total_daily_spent")
    )


def total_spend(ads: DataFrame) -> DataFrame:
    """One row: ``consumption``, all spend of the stacked ad rows."""
    return ads.agg(F.sum("daily_spent").alias("consumption"))


def spend_of_source(ads: DataFrame, source: str, name: str) -> DataFrame:
    """One row: spend of rows whose utm_source is exactly ``source``; NULL if none."""
    return ads.filter(F.col("utm_source") == source).agg(F.sum("daily_spent").alias(name))


def spend_yandex(ads: DataFrame) -> DataFrame:
    """One row: ``consumption_ya``, spend tagged ``yandex`` in either table."""
    return spend_of_source(ads, "yandex", "consumption_ya")


def spend_vk(ads: DataFrame) -> DataFrame:
    """One row: ``consumption_vk``, spend tagged ``vk`` in either table."""
    return spend_of_source(ads, "vk", "consumption_vk")


def spend_by_source(ads: DataFrame) -> DataFrame:
    """Spend per utm_source (NULL its own group), largest first."""
    return (
        ads.groupBy("utm_source")
        .agg(F.sum("daily_spent").alias("consumption_utm_source"))
        .orderBy(F.desc("consumption_utm_source"), F.asc_nulls_last("utm_source"))
    )
