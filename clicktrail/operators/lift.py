"""Whether organic visits rise with a campaign's ad spend, at once or some days later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.expressions import day
from clicktrail.functions.rules import ORGANIC_MEDIUM, UTM_KEY
from clicktrail.operators.spend import stack_ads

EXACT = "decimal(38,0)"


def organic_lift_by_campaign(
    sessions: DataFrame, vk_ads: DataFrame, ya_ads: DataFrame, max_lag: int = 7, organic: str = ORGANIC_MEDIUM
) -> DataFrame:
    """Pearson correlation of each campaign's daily spend with the organic visits ``lag`` days later.

    It runs over the days with any ad whose later day has organic visits; a campaign spends 0 on days without its
    rows. NULL for fewer than two days and for constant series.

    Days on which a campaign spends nothing add nothing to its sums, so only its own days are read. The sums are
    whole numbers, so a constant series is told exactly.
    """
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag")
    spent = stack_ads(vk_ads, ya_ads).groupBy(*UTM_KEY, F.col("campaign_date").alias("day")).agg(F.sum("daily_spent").alias("x"))
    visits = (
        sessions.filter((F.col("medium") == organic) & F.col("visit_date").isNotNull())
        .groupBy(day(F.col("visit_date")).alias("later"))
        .agg(F.count(F.lit(1)).alias("y"))
    )

    def with_visits(days: DataFrame) -> DataFrame:
        return days.select("*", lags).withColumn("later", F.date_add("day", F.col("lag"))).join(visits, "later")

    def total(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value.cast(EXACT)), F.lit(0)).cast(EXACT).alias(name)

    x, y = F.col("x").cast(EXACT), F.col("y").cast(EXACT)
    all_days = with_visits(spent.select("day").distinct()).groupBy("lag").agg(
        F.count(F.lit(1)).alias("days"), total(y, "sum_y"), total(y * y, "sum_yy")
    )
    own_days = with_visits(spent).select(*UTM_KEY, "lag", "x", "y")
    every = spent.select(*UTM_KEY).distinct().select(*UTM_KEY, lags)
    sums = own_days.unionByName(every, allowMissingColumns=True).groupBy(*UTM_KEY, "lag").agg(
        total(x, "sum_x"), total(x * x, "sum_xx"), total(x * y, "sum_xy")
    )

    def spread(one: str, other: str, product: str) -> Column:
        return F.col("days") * F.col(product) - F.col(one) * F.col(other)

    x_spread, y_spread = spread("sum_x", "sum_x", "sum_xx"), spread("sum_y", "sum_y", "sum_yy")
    root = F.sqrt(x_spread.cast("double")) * F.sqrt(y_spread.cast("double"))
    both = spread("sum_x", "sum_y", "sum_xy").cast("double")
    return sums.join(all_days, "lag", "left").select(
        *UTM_KEY,
        F.col("lag").cast("long").alias("lag"),
        F.coalesce("days", F.lit(0)).cast("long").alias("days"),
        F.when((F.col("days") > 1) & (x_spread > 0) & (y_spread > 0), both / root).alias("correlation"),
    )
