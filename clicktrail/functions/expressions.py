"""Column expressions: calendar labels and exact business ratios.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def day(ts: Column) -> Column:
    """Calendar day of a timestamp, as a date."""
    return F.to_date(ts)


def day_string(ts: Column) -> Column:
    """Calendar day of a timestamp or date as ``yyyy-MM-dd`` text; NULL stays NULL."""
    return F.date_format(ts, "yyyy-MM-dd")


def monday_of(ts: Column) -> Column:
    """The Monday on or before the day of ``ts``, as a date."""
    return F.trunc(F.to_date(ts), "week")


def iso_weekday_label(ts: Column) -> Column:
    """ISO day number, a dot and the English day name padded to nine characters.

    Monday is 1 and Sunday 7, e.g. ``1.Monday   `` and ``3.Wednesday``.
    ``concat`` keeps the label NULL when the timestamp is NULL.
    """
    number = (F.weekday(ts) + 1).cast("string")
    name = F.rpad(F.date_format(ts, "EEEE"), 9, " ")
    return F.concat(number, F.lit("."), name)


def rounded_ratio(numerator: Column, denominator: Column, percent: bool = False) -> Column:
    """``numerator / denominator`` (times 100 if ``percent``) rounded to 2 decimals.

    The quotient is computed exactly on integers, then rounded half away from
    zero, so 201/200 gives 1.01 and 23/160 in percent gives 14.38; binary
    floating point gets both wrong. NULL when the denominator is 0 or NULL.
    Both inputs must be whole numbers, as counts and rouble sums are.
    """
    scale = Decimal(10000 if percent else 100)
    n = numerator.cast(_EXACT) * F.lit(scale)
    d = denominator.cast(_EXACT)
    twice = F.abs(n) * 2 + F.abs(d)
    step = F.abs(d) * 2
    hundredths = ((twice - F.pmod(twice, step)) / step).cast("long")
    signed = F.when((n < 0) != (d < 0), -hundredths).otherwise(hundredths)
    return F.when(d != 0, signed.cast("double") / 100)


def truncated_percent(numerator: Column, denominator: Column) -> Column:
    """``numerator * 100 / denominator`` as a whole number truncated toward zero.

    NULL when the denominator is 0 or NULL.
    """
    n = numerator.cast(_EXACT) * F.lit(Decimal(100))
    d = denominator.cast(_EXACT)
    magnitude = F.abs(n) - F.pmod(F.abs(n), F.abs(d))
    whole = (magnitude / F.abs(d)).cast("long")
    signed = F.when((n < 0) != (d < 0), -whole).otherwise(whole)
    return F.when(d != 0, signed)


def plain_ratio(numerator: Column, denominator: Column) -> Column:
    """Unrounded ``numerator / denominator`` as a double, NULL when the denominator is 0."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def latest_first(ts: Column) -> Column:
    """Sort key under which a NULL timestamp counts as the latest one.

    Used as the first field of a struct whose maximum picks the latest row.
    """
    return ts.isNull()
