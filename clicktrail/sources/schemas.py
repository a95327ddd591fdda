"""Declared schemas of the four input tables.

Every column is nullable: the tracker, the CRM and the ad cabinets all leave
gaps, and operators treat NULL as "unknown", never as zero.
"""

from pyspark.sql import types as T

SESSIONS = T.StructType(
    [
        T.StructField("visitor_id", T.StringType()),
        T.StructField("visit_date", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("medium", T.StringType()),
        T.StructField("campaign", T.StringType()),
        T.StructField("content", T.StringType()),
    ]
)

LEADS = T.StructType(
    [
        T.StructField("lead_id", T.StringType()),
        T.StructField("visitor_id", T.StringType()),
        T.StructField("amount", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("closing_reason", T.StringType()),
        T.StructField("status_id", T.LongType()),
    ]
)

ADS = T.StructType(
    [
        T.StructField("campaign_name", T.StringType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_medium", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("utm_content", T.StringType()),
        T.StructField("campaign_date", T.DateType()),
        T.StructField("daily_spent", T.LongType()),
    ]
)

# Columns holding whole roubles: a fractional value in any of them is rejected.
MONEY_COLUMNS = frozenset({"amount", "daily_spent"})

# Columns holding a calendar day: a time of day, if a file carries one, is cut off.
DAY_COLUMNS = frozenset({"campaign_date"})

BY_TABLE = {
    "sessions": SESSIONS,
    "leads": LEADS,
    "vk_ads": ADS,
    "ya_ads": ADS,
}
