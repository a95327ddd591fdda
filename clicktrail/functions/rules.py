"""Business rules shared by the attribution and reporting operators.

Operators take these as parameters with the values below as defaults, so a
team with another paid-medium list or another CRM can pass its own.
"""

from datetime import date

# UTM mediums that count as a paid click in last-paid-click attribution.
PAID_MEDIUMS = ("cpc", "cpm", "cpa", "youtube", "cpp", "tg", "social")

# The medium of unpaid search traffic.
ORGANIC_MEDIUM = "organic"

# CRM status of a won deal (143 is a lost one; other codes are open stages).
WON_STATUS = 142

# CRM closing reasons that mark a finished deal: "successful sale" and
# "successfully completed". They are matched exactly, with no trimming or case folding.
SALE_REASON = "Успешная продажа"
COMPLETED_REASON = "Успешно реализовано"

# Week buckets of the June 2023 reporting period: label, first day, last day (inclusive).
JUNE_2023_WEEKS = (
    ("1_week", date(2023, 6, 1), date(2023, 6, 4)),
    ("2_week", date(2023, 6, 5), date(2023, 6, 11)),
    ("3_week", date(2023, 6, 12), date(2023, 6, 18)),
    ("4_week", date(2023, 6, 19), date(2023, 6, 25)),
    ("5_week", date(2023, 6, 26), date(2023, 6, 30)),
)

# The three UTM tags that identify a campaign, as named in the attributed tables.
UTM_KEY = ("utm_source", "utm_medium", "utm_campaign")
