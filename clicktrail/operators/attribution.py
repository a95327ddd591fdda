"""Last-click attribution of visitors and leads.

Four attribution rules are in use, and they give different answers on purpose:

* :func:`attribute_visitors`   latest paid session per visitor, plus a lead created at or after it
* :func:`attribute_converters` per lead visitor, the latest paid session at or before a lead
* :func:`attribute_non_organic` as the first, with any tagged non-organic medium counting
* :func:`attribute_drop_stale` latest paid session with any lead, dropping stale pairs

Plan shape. The latest session and the latest lead of each visitor are grouped
``max`` values over structs, not windows: a shared fallback cookie that holds a
tenth or more of all visits becomes one row per map task before the shuffle. If a
visitor's latest lead does not follow the click, no lead does, so one lead per
visitor decides, and both sides of the join have one row per visitor. Only the
converters' rule joins raw sessions; it spreads the heaviest visitors over
several tasks (:mod:`clicktrail.operators.skew`).

Among several qualifying leads the latest is taken (then the largest lead_id);
among sessions at the same latest instant the largest (source, medium, campaign)
wins. Both choices are deterministic, so reruns and repartitioning agree.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.expressions import day, day_string, latest_first
from clicktrail.functions.rules import ORGANIC_MEDIUM, PAID_MEDIUMS
from clicktrail.operators.skew import skew_safe_join

LEAD_FIELDS = ("lead_id", "created_at", "amount", "closing_reason", "status_id")
_OTHER_LEAD_FIELDS = ("lead_id", "amount", "closing_reason", "status_id")

ATTRIBUTED_COLUMNS = (
    "visitor_id",
    "visit_date",
    "utm_source",
    "utm_medium",
    "utm_campaign",
    "lead_id",
    "created_at",
    "amount",
    "closing_reason",
    "status_id",
)


def paid_sessions(sessions: DataFrame, paid: Iterable[str] = PAID_MEDIUMS) -> DataFrame:
    """Sessions whose medium is exactly one of ``paid`` (an IN list that reaches the scan)."""
    return sessions.filter(F.col("medium").isin(list(paid)))


def _session_struct(*extra: Column) -> Column:
    """Orders sessions by recency: a NULL visit_date first (latest), then time, then tags."""
    return F.struct(
        latest_first(F.col("visit_date")).alias("undated"),
        F.col("visit_date"),
        F.col("source"),
        F.col("medium"),
        F.col("campaign"),
        *extra,
    )


def _session_fields(struct_name: str) -> list[Column]:
    return [F.col(f"{struct_name}.{name}").alias(name) for name in ("visit_date", "source", "medium", "campaign")]


def latest_session(sessions: DataFrame, **extra: Column) -> DataFrame:
    """One row per visitor_id (all NULL ids form one group): the latest of ``sessions``.

    Returns visitor_id, visit_date, source, medium, campaign, and the aggregates
    ``extra`` by their names. A NULL visit_date counts as the latest; repeated rows
    change nothing.
    """
    last = F.max(_session_struct()).alias("last")
    named = (value.alias(name) for name, value in extra.items())
    return sessions.groupBy("visitor_id").agg(last, *named).select("visitor_id", *_session_fields("last"), *extra)


def latest_lead(leads: DataFrame) -> DataFrame:
    """One row per visitor_id that has dated leads: ``visitor_id`` and its latest ``lead`` as a struct."""
    dated = leads.filter(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull())
    return dated.groupBy("visitor_id").agg(F.max(F.struct("created_at", *_OTHER_LEAD_FIELDS)).alias("lead"))


def _lead_fields(lead: Column) -> list[Column]:
    return [lead[name].alias(name) for name in LEAD_FIELDS]


def _with_lead(visits: DataFrame, leads: DataFrame, *extra: Column) -> DataFrame:
    """Each visitor's session with their latest lead, or NULL lead fields where it came before the session."""
    joined = visits.join(latest_lead(leads), "visitor_id", "left")
    after_click = F.when(F.col("lead.created_at") >= F.col("visit_date"), F.col("lead"))
    return joined.withColumn("lead", after_click).select(
        "visitor_id",
        "visit_date",
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
        *extra,
        *_lead_fields(F.col("lead")),
    )


def credit_leads(visits: DataFrame, leads: DataFrame) -> DataFrame:
    """Attach to each :func:`latest_session` row the visitor's latest lead created at or after it.

    Returns the attributed columns (visitor_id, visit_date, utm_*, lead fields);
    lead fields are NULL where no such lead exists.
    """
    return _with_lead(visits, leads).select(*ATTRIBUTED_COLUMNS)


def attribute_visitors(
    sessions: DataFrame, leads: DataFrame, paid: Iterable[str] = PAID_MEDIUMS
) -> DataFrame:
    """Credit each visitor to their latest paid session and a lead created at or after it.

    One row per distinct visitor_id among paid sessions, plus one row for all
    paid sessions without a visitor_id. Lead columns are NULL when no lead of
    the visitor is created at or after the click. Later unpaid visits are ignored.
    """
    return credit_leads(latest_session(paid_sessions(sessions, paid)), leads)


def attribute_visitors_by_ad(
    sessions: DataFrame, leads: DataFrame, paid: Iterable[str] = PAID_MEDIUMS
) -> DataFrame:
    """As :func:`attribute_visitors`, plus the ad (``utm_content``) of the credited session.

    The same session is credited; among sessions tied on time, source, medium
    and campaign, the largest content (NULL smallest) is taken. The visits are
    reduced to one per visitor before leads are matched, as in
    :func:`attribute_visitors`.
    """
    last = F.max(_session_struct(F.col("content"))).alias("last")
    visits = (
        paid_sessions(sessions, paid)
        .groupBy("visitor_id")
        .agg(last)
        .select("visitor_id", *_session_fields("last"), F.col("last.content").alias("content"))
    )
    return _with_lead(visits, leads, F.col("content").alias("utm_content"))


def attribute_non_organic(
    sessions: DataFrame, leads: DataFrame, organic: str = ORGANIC_MEDIUM
) -> DataFrame:
    """As :func:`attribute_visitors`, but every tagged medium other than ``organic`` counts.

    The source is lower-cased (white space kept) and both timestamps become
    ``yyyy-MM-dd`` day strings. NULL mediums do not qualify.
    """
    qualifying = sessions.filter(F.col("medium") != organic)
    return _with_lead(latest_session(qualifying), leads).select(
        "visitor_id",
        day_string(F.col("visit_date")).alias("visit_date"),
        F.lower(F.col("utm_source")).alias("utm_source"),
        "utm_medium",
        "utm_campaign",
        "lead_id",
        day_string(F.col("created_at")).alias("created_at"),
        "amount",
        "closing_reason",
        "status_id",
    )


def attribute_converters(
    sessions: DataFrame, leads: DataFrame, paid: Iterable[str] = PAID_MEDIUMS
) -> DataFrame:
    """Credit each converting visitor to the latest paid session at or before one of their leads.

    A paid session pairs with a lead of the same (non-NULL) visitor created at
    or after it. Per lead visitor the pair with the latest session is kept, so a
    click after the visitor's last lead is never credited. All unpaired sessions
    collapse into at most one extra row with NULL visitor_id and NULL lead
    columns: the latest of them (a NULL visit_date counts as latest).

    Instead of pairing every session with every lead, each session is compared
    with its visitor's latest lead time only: a session pairs with some lead
    exactly when it is at or before that maximum.
    """
    bound = latest_lead(leads).select(F.col("visitor_id").alias("b_visitor"), "lead")
    marked = skew_safe_join(
        paid_sessions(sessions, paid).select("visitor_id", "visit_date", "source", "medium", "campaign"),
        bound,
        "visitor_id",
        "b_visitor",
        how="left",
    )
    pairs_with_lead = F.coalesce(F.col("visit_date") <= F.col("lead.created_at"), F.lit(False))

    # One aggregate gives each visitor's latest paired and latest unpaired session. Both uses below
    # test the flag inside the struct, not the grouping key, so their filters stay above the
    # aggregate and its shuffle is computed once.
    flagged = marked.withColumn("paired", pairs_with_lead)
    per_visitor = flagged.groupBy("visitor_id", "paired").agg(
        F.max(_session_struct(F.col("visitor_id"), F.col("paired"), F.col("lead"))).alias("last")
    )
    converters = per_visitor.filter(F.col("last.paired")).select(
        "last.visitor_id",
        "last.visit_date",
        F.col("last.source").alias("utm_source"),
        F.col("last.medium").alias("utm_medium"),
        F.col("last.campaign").alias("utm_campaign"),
        *_lead_fields(F.col("last.lead")),
    )

    unpaired = per_visitor.filter(~F.col("last.paired"))
    last = unpaired.agg(F.max("last").alias("last")).filter(F.col("last").isNotNull())
    fallback = last.select(
        F.lit(None).cast("string").alias("visitor_id"),
        F.col("last.visit_date").alias("visit_date"),
        F.col("last.source").alias("utm_source"),
        F.col("last.medium").alias("utm_medium"),
        F.col("last.campaign").alias("utm_campaign"),
        F.lit(None).cast("string").alias("lead_id"),
        F.lit(None).cast("timestamp_ntz").alias("created_at"),
        F.lit(None).cast("long").alias("amount"),
        F.lit(None).cast("string").alias("closing_reason"),
        F.lit(None).cast("long").alias("status_id"),
    )
    return converters.select(*ATTRIBUTED_COLUMNS).unionByName(fallback)


def attribute_drop_stale(
    sessions: DataFrame, leads: DataFrame, paid: Iterable[str] = PAID_MEDIUMS
) -> DataFrame:
    """Credit each visitor's latest paid session to one of their leads; drop stale credits.

    Per visitor_id (NULL ids one group) the latest paid session is paired with
    one of the visitor's leads of any date. The visitor is dropped when that
    lead was created before the session. The latest lead is taken, an undated one
    before all others, so a visitor is dropped exactly when all of their leads
    predate the click; visitors without leads are kept. NULL or missing amounts become 0 and
    visit_date is cut to the day.
    """
    visits = latest_session(paid_sessions(sessions, paid))
    undated = F.col("created_at").isNull().alias("undated")
    last_lead = F.max(F.struct(undated, "created_at", *_OTHER_LEAD_FIELDS)).alias("lead")
    choice = leads.filter(F.col("visitor_id").isNotNull()).groupBy("visitor_id").agg(last_lead)
    stale = F.coalesce(F.col("lead.created_at") < F.col("visit_date"), F.lit(False))
    kept = visits.join(choice, "visitor_id", "left").filter(~stale)
    return kept.select(
        "visitor_id",
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
        F.col("lead.created_at").alias("created_at"),
        F.coalesce(F.col("lead.amount"), F.lit(0).cast("long")).alias("amount"),
        F.col("lead.closing_reason").alias("closing_reason"),
        F.col("lead.status_id").alias("status_id"),
        day(F.col("visit_date")).alias("visit_date"),
        F.col("lead.lead_id").alias("lead_id"),
    )
