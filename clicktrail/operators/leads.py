"""Lead reports: CRM totals and attributed-lead timing.

The unattributed reports read :func:`lead_facts` rows, where a "purchase" is
any lead with money (``amount > 0``) whatever its status; the attributed ones
read attribution rows and count leads of any status.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.expressions import day, day_string, truncated_percent


def lead_facts(leads: DataFrame) -> DataFrame:
    """One fact row per lead: ``leed`` 1, amount, closing_reason, a 0/1 ``leed_amount``
    flag for ``amount > 0`` (NULL gives 0), and the creation day as ``yyyy-MM-dd``."""
    return leads.select(
        F.lit(1).alias("leed"),
        "amount",
        "closing_reason",
        F.when(F.col("amount") > 0, F.lit(1)).otherwise(F.lit(0)).alias("leed_amount"),
        day_string(F.col("created_at")).alias("date"),
    )


def total_leads(facts: DataFrame) -> DataFrame:
    """One row: number of leads; NULL when there are none."""
    return facts.agg(F.sum("leed").alias("leads_count"))


def total_purchases(facts: DataFrame) -> DataFrame:
    """One row: number of leads with money; NULL when there are no leads."""
    return facts.agg(F.sum("leed_amount").alias("purchases_count"))


def lead_purchase_rate(facts: DataFrame) -> DataFrame:
    """One row: percent of leads with money, truncated to a whole number (66.9 gives 66)."""
    return facts.agg(
        truncated_percent(F.sum("leed_amount"), F.sum("leed")).alias("Purchases_count/leads_count")
    )


def total_revenue(facts: DataFrame) -> DataFrame:
    """One row: sum of all amounts, whatever the status; NULL if no amount is present."""
    return facts.agg(F.sum("amount").alias("revenue"))


def average_order_value(facts: DataFrame) -> DataFrame:
    """One row: unrounded mean of the positive amounts; NULL if there are none."""
    return facts.filter(F.col("amount") > 0).agg(F.avg("amount").alias("avg_chek"))


def revenue_by_day(facts: DataFrame) -> DataFrame:
    """Amounts per lead creation day (``yyyy-MM-dd``), in date order, NULL day last."""
    return (
        facts.groupBy("date")
        .agg(F.sum("amount").alias("revenue"))
        .orderBy(F.asc_nulls_last("date"))
    )


def funnel(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Three rows of raw counts: ``Visits`` (session rows), ``Leads`` and ``Positive Leads``
    (leads with ``amount > 0``). Each count is 0, not absent, on empty input.

    Both lead counts come from one aggregate, so each table is read once.
    """
    visits = sessions.agg(F.count(F.lit(1)).alias("sm_cn")).select(
        F.lit("Visits").alias("metric"), "sm_cn"
    )
    counts = leads.agg(
        F.count(F.lit(1)).alias("leads"), F.count_if(F.col("amount") > 0).alias("positive")
    )
    lead_rows = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("Leads").alias("metric"), F.col("leads").alias("sm_cn")),
                F.struct(F.lit("Positive Leads").alias("metric"), F.col("positive").alias("sm_cn")),
            )
        ).alias("row")
    ).select("row.metric", "row.sm_cn")
    return visits.unionByName(lead_rows)


def top_attributed_leads(converters: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest attributed leads.

    Ordered by amount descending (NULLs last), then visit_date and the UTM tags
    ascending (NULLs last), with visitor_id as the last tie-break.
    """
    return converters.orderBy(
        F.desc_nulls_last("amount"),
        F.asc_nulls_last("visit_date"),
        F.asc_nulls_last("utm_source"),
        F.asc_nulls_last("utm_medium"),
        F.asc_nulls_last("utm_campaign"),
        F.asc_nulls_last("visitor_id"),
    ).limit(n)


def leads_by_close_date(visitors: DataFrame) -> DataFrame:
    """Attributed leads (any status) per calendar day of creation, in date order."""
    return (
        visitors.filter(F.col("lead_id").isNotNull())
        .groupBy(day(F.col("created_at")).alias("date_close"))
        .agg(F.count(F.lit(1)).alias("leads_count"))
        .orderBy(F.asc_nulls_last("date_close"))
    )


def days_to_close(visitors: DataFrame) -> DataFrame:
    """Histogram of calendar days from the last paid click to the attributed lead.

    Days are whole calendar days between the two dates, so 23:59 to 00:01 the
    next day is 1.
    """
    days = F.datediff(day(F.col("created_at")), day(F.col("visit_date"))).cast("long")
    return (
        visitors.filter(F.col("lead_id").isNotNull())
        .groupBy(days.alias("days_close"))
        .agg(F.count(F.lit(1)).alias("leads_count"))
        .orderBy(F.asc_nulls_last("days_close"))
    )
