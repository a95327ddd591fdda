"""How far a campaign's return on ad spend could differ by chance.

A Poisson bootstrap: in each of ``DRAWS`` imagined histories every won lead counts k times, with k drawn
from the Poisson distribution with mean 1. Leads of one campaign and value are drawn together, since
the sum of n such numbers is a Poisson number with mean n.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.rules import PAID_MEDIUMS, UTM_KEY, WON_STATUS
from clicktrail.operators.credit import last_click_of_deals, tagged_clicks, traceable, won_deals
from clicktrail.operators.spend import stack_ads
from clicktrail.plans.runtime import computed_once

# The middle 95 % of 4,000 draws leaves out 2.5 % on each side, give or take 0.25 %.
DRAWS = 4000
OUTSIDE = 0.025
# Tasks among which the values of one campaign are spread.
SPREAD = 16


def credited_values(
    sessions: DataFrame, leads: DataFrame, paid: Iterable[str] = PAID_MEDIUMS, won_status: int = WON_STATUS
) -> DataFrame:
    """Number of won ``leads`` per campaign and ``value``, the money that each brings the campaign.

    A lead belongs to its latest paid click; campaigns whose clicks tie for latest share its amount.
    """
    deals = won_deals(leads, won_status)
    tagged = tagged_clicks(sessions, deals, paid)
    last = last_click_of_deals(tagged, deals).select("visitor_id", F.col("at").alias("created_at"), "last")
    amounts = (
        traceable(leads)
        .filter((F.col("status_id") == won_status) & (F.col("amount") != 0))
        .groupBy("visitor_id", "created_at", "amount")
        .agg(F.count(F.lit(1)).alias("leads"))
    )
    by_click = amounts.join(last, ["visitor_id", "created_at"]).select("visitor_id", "last.at", "last.clicks", "amount", "leads")
    value = F.col("amount") * F.col("tagged") / F.col("clicks")
    return (
        by_click.join(tagged, ["visitor_id", "at"])
        .groupBy(*UTM_KEY, value.alias("value"))
        .agg(F.sum("leads").alias("leads"))
    )


def _drawn_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each campaign's revenue in every draw, summed over the rows of a task, where its rows follow each other."""
    current, drawn = None, np.zeros(DRAWS)

    def row() -> pd.DataFrame:
        return pd.DataFrame([(*current, drawn)], columns=[*UTM_KEY, "drawn"])

    for batch in batches:
        for *campaign, value, leads, seed in batch.itertuples(index=False):
            if campaign != current:
                if current:
                    yield row()
                current, drawn = campaign, np.zeros(DRAWS)
            drawn += value * np.random.default_rng(seed % 2**64).poisson(leads, DRAWS)
    if current:
        yield row()


def revenue_draws(values: DataFrame) -> DataFrame:
    """``drawn``, the revenue in every draw, for the rows of :func:`credited_values`.

    A campaign has up to ``SPREAD`` rows, whose sum is its revenue. Each value's draws are seeded by its
    content, so that a repeated task gives the same result. Drawing takes long for few bytes, so every core
    gets a task, which holds one campaign at a time, however many there are.
    """
    tasks = values.sparkSession.sparkContext.defaultParallelism
    seeded = values.select(*UTM_KEY, "value", "leads", F.xxhash64(*UTM_KEY, "value").alias("seed"))
    spread = seeded.repartition(tasks, *UTM_KEY, F.pmod("seed", F.lit(SPREAD))).sortWithinPartitions(*UTM_KEY, "value")
    return spread.mapInPandas(_drawn_sums, ", ".join(f"{c} string" for c in UTM_KEY) + ", drawn array<double>")


def _middle(parts: pd.DataFrame) -> pd.DataFrame:
    """The bounds of the middle 95 % of one campaign's draws."""
    # Sorted first, so that the order in which the parts arrive does not touch the sums.
    drawn = np.sort(np.sort(np.stack(parts["drawn"]), axis=0).sum(axis=0))
    beyond = int(DRAWS * OUTSIDE)
    return parts[list(UTM_KEY)].head(1).assign(low=drawn[beyond - 1], high=drawn[DRAWS - beyond])


def campaign_roi_intervals(
    sessions: DataFrame,
    leads: DataFrame,
    vk_ads: DataFrame,
    ya_ads: DataFrame,
    paid: Iterable[str] = PAID_MEDIUMS,
    won_status: int = WON_STATUS,
) -> DataFrame:
    """Return on spend in percent for every campaign with cost, with the bounds of its middle 95 % under chance.

    Campaigns that no lead is credited to, such as those with a NULL tag, have -100 in all three columns.
    """
    cost = stack_ads(vk_ads, ya_ads).groupBy(*UTM_KEY).agg(F.sum("daily_spent").alias("total_cost")).filter("total_cost > 0")
    key = list(UTM_KEY)
    values = computed_once(credited_values(sessions, leads, paid, won_status).join(cost, key, "left_semi"))
    earned = values.groupBy(*UTM_KEY).agg(F.sum(F.col("value") * F.col("leads")).alias("revenue"))
    schema = ", ".join(f"{c} string" for c in UTM_KEY) + ", low double, high double"
    bounds = revenue_draws(values).groupBy(*UTM_KEY).applyInPandas(_middle, schema)
    both = cost.join(earned, key, "left").join(bounds, key, "left").fillna(0.0, ["revenue", "low", "high"])

    def roi(revenue: str) -> Column:
        return (F.col(revenue) - F.col("total_cost")) * 100 / F.col("total_cost")

    return both.select(
        *UTM_KEY, "total_cost", "revenue", roi("revenue").alias("roi"), roi("low").alias("roi_low"), roi("high").alias("roi_high")
    )
