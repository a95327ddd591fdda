"""Day-by-campaign marts: attributed outcomes beside spend.

Plan shape. Each mart groups by the spend join key plus possibly the cost
value, so the attributed rows are first reduced per (day, UTM key) with a
two-phase aggregate, and only that small table is joined to spend. Counts and
sums are additive, so regrouping the joined rows gives exactly what joining
row by row and then grouping gives, while the join never sees the raw visitor
rows and a popular campaign cannot skew it. NULL tags never match in a join
(plain ``=``), but form their own groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.expressions import day
from clicktrail.functions.rules import COMPLETED_REASON, SALE_REASON, UTM_KEY, WON_STATUS

MART_COLUMNS = (
    "visit_date",
    "visitors_count",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "total_cost",
    "leads_count",
    "purchases_count",
    "revenue",
)

_COUNTS = ("visitors_count", "leads_count", "purchases_count")


def _spend_side(spend: DataFrame, cost: str) -> DataFrame:
    return spend.select(
        F.col("campaign_date").alias("s_day"),
        F.col(cost).alias("total_cost"),
        *[F.col(k).alias(f"s_{k}") for k in UTM_KEY],
    )


def _same_key(left: DataFrame, right: DataFrame):
    condition = None
    for k in UTM_KEY:
        term = left[k] == right[f"s_{k}"]
        condition = term if condition is None else condition & term
    return condition


def _regroup(joined: DataFrame, revenue_default_zero: bool) -> DataFrame:
    revenue = F.sum("revenue")
    if revenue_default_zero:
        revenue = F.coalesce(revenue, F.lit(0).cast("long"))
    return joined.groupBy("visit_date", *UTM_KEY, "total_cost").agg(
        *[F.sum(c).alias(c) for c in _COUNTS], revenue.alias("revenue")
    )


def channel_mart(
    visitors: DataFrame, spend: DataFrame, won_status: int = WON_STATUS
) -> DataFrame:
    """Visitors, leads, won purchases and revenue per day and UTM key, beside that day's spend.

    ``visitors`` are :func:`~clicktrail.operators.attribution.attribute_visitors`
    rows and ``spend`` :func:`~clicktrail.operators.spend.spend_by_platform_day`
    rows. A visitor row matches every spend row of its UTM key on its visit
    day; unmatched rows keep a NULL cost. One row per day, UTM key and
    total_cost: a key with spend on both platforms gives two rows (or one with
    doubled counts when the two costs are equal). Purchases are leads of
    status ``won_status``; revenue sums their amounts, 0 if none.
    """
    won = F.col("status_id") == won_status
    per_key = (
        visitors.withColumn("visit_date", day(F.col("visit_date")))
        .groupBy("visit_date", *UTM_KEY)
        .agg(
            F.count(F.lit(1)).alias("visitors_count"),
            F.count("lead_id").alias("leads_count"),
            F.count_if(won).alias("purchases_count"),
            F.sum(F.when(won, F.col("amount"))).alias("revenue"),
        )
    )
    costs = _spend_side(spend, "daily_spent")
    joined = per_key.join(
        costs, _same_key(per_key, costs) & (per_key["visit_date"] == costs["s_day"]), "left"
    )
    return _regroup(joined, revenue_default_zero=True).select(*MART_COLUMNS)


def channel_mart_range(
    visitors: DataFrame,
    spend: DataFrame,
    won_status: int = WON_STATUS,
    completed_reason: str = COMPLETED_REASON,
) -> DataFrame:
    """Outcomes per visit day and UTM key against every spend value up to that day.

    ``visitors`` are :func:`~clicktrail.operators.attribution.attribute_non_organic`
    rows and ``spend`` :func:`~clicktrail.operators.spend.spend_non_organic` rows.
    A visitor row matches every spend row of its UTM key dated on or before
    its visit day, and rows are grouped by day, key and the matched cost value.
    This is not cumulative spend: n earlier days of equal cost multiply the
    counts by n. A purchase is a lead of status ``won_status`` or closed as
    ``completed_reason``; revenue sums amounts of won leads only (NULL only if
    every row is won with a NULL amount). Days stay ``yyyy-MM-dd`` strings.
    """
    won = F.col("status_id") == won_status
    purchase = (F.col("closing_reason") == completed_reason) | won
    per_key = visitors.groupBy("visit_date", *UTM_KEY).agg(
        F.count("visitor_id").alias("visitors_count"),
        F.count("lead_id").alias("leads_count"),
        F.count_if(purchase).alias("purchases_count"),
        F.sum(F.when(won, F.col("amount")).otherwise(F.lit(0).cast("long"))).alias("revenue"),
    )
    costs = _spend_side(spend, "total_cost")
    joined = per_key.join(
        costs, _same_key(per_key, costs) & (costs["s_day"] <= per_key["visit_date"]), "left"
    )
    return _regroup(joined, revenue_default_zero=False).select(*MART_COLUMNS)


def daily_outcomes(
    attributed: DataFrame,
    won_status: int = WON_STATUS,
    sale_reason: str = SALE_REASON,
) -> DataFrame:
    """Visitors, leads, purchases and all-status revenue per day and UTM key.

    ``attributed`` are :func:`~clicktrail.operators.attribution.attribute_drop_stale`
    rows. A purchase is a lead of status ``won_status`` or closed exactly as
    ``sale_reason``; revenue sums every amount, missing ones as 0.
    """
    purchase = (F.col("closing_reason") == sale_reason) | (F.col("status_id") == won_status)
    return attributed.groupBy("visit_date", *UTM_KEY).agg(
        F.count("visitor_id").alias("visitors_count"),
        F.count("lead_id").alias("leads_count"),
        F.count_if(purchase).alias("purchases_count"),
        F.sum("amount").alias("revenue"),
    )


def campaign_ledger(spend_by_day: DataFrame, outcomes: DataFrame) -> DataFrame:
    """All-time totals per UTM key, keeping spend-only and traffic-only campaigns.

    Stacks :func:`~clicktrail.operators.spend.spend_by_day` rows and
    :func:`daily_outcomes` rows and sums per key; NULL tags group together
    here, and a missing side counts 0, so no column is NULL.
    """
    metrics = ("visitors_count", "total_cost", "leads_count", "purchases_count", "revenue")
    cost = spend_by_day.select(*UTM_KEY, "total_cost")
    traffic = outcomes.select(*UTM_KEY, "visitors_count", "leads_count", "purchases_count", "revenue")
    both = cost.unionByName(traffic, allowMissingColumns=True)
    return both.groupBy(*UTM_KEY).agg(
        *[F.sum(F.coalesce(F.col(m), F.lit(0).cast("long"))).alias(m) for m in metrics]
    )


def unmatched_spend(visitors: DataFrame, spend: DataFrame) -> DataFrame:
    """Stacked per-platform spend rows that no attributed visitor matched on key and day.

    The gap between all spend and the mart's cost. Keys of the attributed
    visitors are de-duplicated map-side before the anti join.
    """
    keys = (
        visitors.select(
            day(F.col("visit_date")).alias("k_day"), *[F.col(k).alias(f"k_{k}") for k in UTM_KEY]
        )
        .dropna()
        .distinct()
    )
    condition = spend["campaign_date"] == keys["k_day"]
    for k in UTM_KEY:
        condition = condition & (spend[k] == keys[f"k_{k}"])
    return spend.join(keys, condition, "left_anti").select(
        "campaign_date", "daily_spent", *UTM_KEY
    )


AD_REPORT_COLUMNS = (
    "campaign_name",
    *UTM_KEY,
    "utm_content",
    "campaign_date",
    "total_daily_spent",
    "visitors_count",
    "leads_count",
    "purchases_count",
    "revenue",
)


def ad_day_report(visitors_by_ad: DataFrame, detail: DataFrame, won_status: int = WON_STATUS) -> DataFrame:
    """Spend per campaign name, ad and day beside what that ad's clicks brought that day.

    ``visitors_by_ad`` are
    :func:`~clicktrail.operators.attribution.attribute_visitors_by_ad` rows and
    ``detail`` :func:`~clicktrail.operators.spend.spend_detail` rows. One row
    per ``detail`` row: the visitors credited to a session with the same UTM
    key and content (exact text; NULL never matches) on that day, how many of
    them have a lead, how many a lead of status ``won_status``, and the
    revenue of those won leads. Ads without such visitors show 0. Two campaign
    names sharing a key and content each show the same visitors.

    The visitor rows are first reduced per (day, key, content), so the join
    meets one row per ad and day, never the raw visitors.
    """
    won = F.col("status_id") == won_status
    ad_key = (*UTM_KEY, "utm_content")
    per_ad = visitors_by_ad.groupBy(
        day(F.col("visit_date")).alias("a_day"), *[F.col(k).alias(f"a_{k}") for k in ad_key]
    ).agg(
        F.count(F.lit(1)).alias("visitors_count"),
        F.count("lead_id").alias("leads_count"),
        F.count_if(won).alias("purchases_count"),
        F.sum(F.when(won, F.col("amount"))).alias("revenue"),
    )
    condition = detail["campaign_date"] == per_ad["a_day"]
    for k in ad_key:
        condition = condition & (detail[k] == per_ad[f"a_{k}"])
    zero = F.lit(0).cast("long")
    return detail.join(per_ad, condition, "left").select(
        "campaign_name",
        *ad_key,
        "campaign_date",
        "total_daily_spent",
        *[F.coalesce(F.col(c), zero).alias(c) for c in (*_COUNTS, "revenue")],
    )
