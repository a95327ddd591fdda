"""Incremental refresh of the saved day-by-campaign mart.

New visits, leads and spend arrive as new Parquet files in the input folders.
A :class:`MartStore` keeps, beside the mart, what it was built from:

* ``state/visits``       the latest paid session of every visitor (one row each), in hash buckets of
  visitors: ``version=<N>/bucket=<B>`` holds bucket B as of version N
* ``state/buckets``      which buckets each version wrote
* ``state/files``        the input files each version has taken in, with their
  sizes and times (new ones only, or all of them for a build)
* ``state/touched``      the days each version set out to replace

A refresh reads only the files it has not seen. The latest paid session is a
maximum, so merging the saved maxima with the new sessions gives the new
maxima without reading old sessions again. Only the buckets of visitors with
new sessions are merged and rewritten; the others keep their files. It replaces the old and new click
days of every visitor whose last click moved, the click days of visitors with
a new lead, and every day of new spend; all other days keep their saved files.
Each rewritten day also holds one marker row with ``visitors_count = 0``, which
:func:`~clicktrail.plans.jobs.read_mart` skips, so a day left without any
visitor is still replaced.

Recovery. The touched days are recorded before the mart is changed and the file
list after it, as the commit point. A run that stopped in between leaves days
of an uncommitted version; the next run replaces them too, whatever else has
arrived. A second refresh with no new files changes nothing. If a known input
file was changed or removed, or a build was stopped, the store rebuilds.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.functions.expressions import day
from clicktrail.operators import attribution as attr
from clicktrail.operators import marts
from clicktrail.operators import spend
from clicktrail.plans import jobs
from clicktrail.sources import schemas
from clicktrail.sources.tables import Tables, read_typed
from clicktrail.streaming.results import read_if_present

INPUTS = ("sessions", "leads", "vk_ads", "ya_ads")
FILES = "table string, file string, size long, modified timestamp"
SESSION_COLUMNS = ("visitor_id", "visit_date", "source", "medium", "campaign")
LATEST = "visitor_id string, visit_date timestamp_ntz, source string, medium string, campaign string"
MERGED = f"{LATEST}, before struct<{LATEST.replace(' ', ':').replace(',:', ',')}>, moved boolean"


@dataclass
class MartStore:
    """A saved channel mart at ``root`` together with the state needed to refresh it.

    ``buckets`` divides the visitors; more of them make each smaller to rewrite. A store that was built
    with another number is rebuilt.
    """

    spark: SparkSession
    root: str
    buckets: int = 64

    def _path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def mart_path(self) -> str:
        return self._path("mart")

    def mart(self) -> DataFrame:
        return jobs.read_mart(self.spark, self.mart_path)

    # State

    def _saved(self, name: str, schema: str) -> DataFrame:
        """A state table, empty before its first row is saved."""
        return read_if_present(self.spark, self._path("state", name), schema)

    def _files(self) -> DataFrame:
        return self._saved("files", f"version long, base boolean, {FILES}")

    def _touched(self) -> DataFrame:
        return self._saved("touched", "version long, build boolean, day date")

    def _version(self) -> int:
        """The last committed version (0: nothing yet)."""
        return self._files().agg(F.max("version")).first()[0] or 0

    def _next_version(self) -> int:
        """A number above every earlier run's, finished or stopped."""
        return max(self._version(), self._touched().agg(F.max("version")).first()[0] or 0) + 1

    def _commit(self, version: int, files: DataFrame, base: bool) -> None:
        """Record a version: all input files after a build (``base``), else only the new ones."""
        rows = files.select(F.lit(version).cast("long").alias("version"), F.lit(base).alias("base"), "table", "file", "size", "modified")
        rows.write.mode("append").parquet(self._path("state", "files"))

    def _begin(self, version: int, days: DataFrame, build: bool = False) -> None:
        rows = days.select(F.lit(version).cast("long").alias("version"), F.lit(build).alias("build"), "day")
        rows.write.mode("append").parquet(self._path("state", "touched"))

    def _current_files(self, tables: Tables) -> DataFrame:
        """The input files as :data:`FILES`, listed without reading them."""
        parts = [
            self.spark.read.format("binaryFile")
            .load(tables.path(t))
            .select(F.lit(t), "path", "length", "modificationTime")
            for t in INPUTS
        ]
        return reduce(DataFrame.union, parts).toDF("table", "file", "size", "modified")

    # Visitors' latest sessions

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("visitor_id"), F.lit(self.buckets)).cast("int")

    def _buckets_of(self, rows: DataFrame) -> set[int]:
        """The buckets that the visitors of ``rows`` fall into, at most :attr:`buckets`."""
        return {row[0] for row in rows.select(self._bucket()).distinct().collect()}

    def _newest(self, base: int) -> dict[int, int]:
        """The committed version that holds each bucket's rows since the build ``base``.

        Empty if that build did not divide the visitors into :attr:`buckets`.
        """
        committed = self._files().filter(F.col("version") >= base).select("version").distinct()
        written = self._saved("buckets", "version long, bucket int, buckets int").join(committed, "version", "left_semi")
        newest = written.groupBy("bucket").agg(F.max("version").alias("version"), F.min("buckets").alias("buckets")).collect()
        return {row["bucket"]: row["version"] for row in newest} if {row["buckets"] for row in newest} == {self.buckets} else {}

    def _visits(self, newest: dict[int, int], chosen: set[int] | None = None) -> DataFrame:
        """Latest sessions of all visitors, or of those in the ``chosen`` buckets."""
        folders = [
            self._path("state", "visits", f"version={version}", f"bucket={bucket}")
            for bucket, version in newest.items()
            if chosen is None or bucket in chosen
        ]
        return self.spark.read.schema(MERGED).parquet(*folders) if folders else self.spark.createDataFrame([], MERGED)

    def _save_visits(self, visits: DataFrame, version: int) -> set[int]:
        """Save the buckets that ``visits`` fills, as part of ``version``; returns them."""
        path = self._path("state", "visits", f"version={version}")
        bucketed = visits.withColumn("bucket", self._bucket()).hint("rebalance", "bucket")
        bucketed.write.mode("overwrite").partitionBy("bucket").parquet(path)
        filled = read_if_present(self.spark, path, f"{MERGED}, bucket int").select("bucket").distinct()
        rows = filled.select(F.lit(version).cast("long").alias("version"), "bucket", F.lit(self.buckets).alias("buckets"))
        rows.coalesce(1).write.mode("append").parquet(self._path("state", "buckets"))
        return {row["bucket"] for row in filled.collect()}

    # Jobs

    def build(self, tables: Tables) -> DataFrame:
        """Build the mart and its state from the whole input tables."""
        version = self._next_version()
        files = self._listed(tables, version)
        self._begin(version, self.spark.createDataFrame([(None,)], "day date"), build=True)
        written = self._save_visits(attr.latest_session(attr.paid_sessions(tables.sessions())), version)
        saved = self._visits(dict.fromkeys(written, version)).select(*SESSION_COLUMNS)
        visitors = attr.credit_leads(saved, tables.leads())
        by_platform = spend.spend_by_platform_day(tables.vk_ads(), tables.ya_ads())
        jobs.write_mart(marts.channel_mart(visitors, by_platform), self.mart_path)
        self._commit(version, files, base=True)
        return self.mart()

    def refresh(self, tables: Tables) -> DataFrame:
        """Bring the mart up to date with the input files added since the last build or refresh."""
        committed = self._version()
        version = self._next_version()
        pending = self._touched().filter(F.col("version") > committed)
        if not committed or not pending.filter("build").isEmpty():
            return self.build(tables)
        current = self._listed(tables, version)
        seen = self._files()
        base = seen.filter("base").agg(F.max("version")).first()[0]
        newest = self._newest(base)
        seen = seen.filter(F.col("version") >= base).select("table", "file", "size", "modified")
        if not newest or not seen.join(current, ["table", "file", "size", "modified"], "left_anti").isEmpty():
            return self.build(tables)
        new = current.join(seen, ["table", "file"], "left_anti")
        arrived = {t: [] for t in INPUTS}
        for row in new.select("table", "file").toLocalIterator():
            arrived[row["table"]].append(row["file"])
        if not any(arrived.values()) and pending.isEmpty():
            return self.mart()

        sessions = self._read(arrived["sessions"], schemas.SESSIONS, "sessions")
        leads = self._read(arrived["leads"], schemas.LEADS, "leads")
        ads = [self._read(arrived[t], schemas.ADS, t) for t in ("vk_ads", "ya_ads")]
        rewritten = self._merge_visits(newest, version, sessions)
        newest |= dict.fromkeys(rewritten, version)
        merged = self._visits(newest, rewritten)
        with_new_leads = self._visits(newest, self._buckets_of(leads)).join(leads, "visitor_id", "left_semi")
        self._begin(version, self._touched_days(merged.filter("moved"), with_new_leads, ads))
        days = self._touched().filter(F.col("version") > committed).select("day").distinct()

        def in_days(rows: DataFrame, column) -> DataFrame:
            return rows.join(days, column.eqNullSafe(days["day"]), "left_semi")

        visitors = attr.credit_leads(in_days(self._visits(newest).select(*SESSION_COLUMNS), day(F.col("visit_date"))), tables.leads())
        by_platform = spend.spend_by_platform_day(
            *(in_days(rows, F.col("campaign_date")) for rows in (tables.vk_ads(), tables.ya_ads()))
        )
        self._replace_days(marts.channel_mart(visitors, by_platform), days)
        self._commit(version, new, base=False)
        return self.mart()

    # Steps

    def _listed(self, tables: Tables, version: int) -> DataFrame:
        """The input files as they are now, saved so that files arriving later are left to the next run."""
        path = self._path("state", "listings", f"v{version:06d}")
        self._current_files(tables).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(FILES).parquet(path)

    def _read(self, files: list[str], schema, table: str) -> DataFrame:
        if files:
            return read_typed(self.spark, files, schema, table)
        return self.spark.createDataFrame([], schema)

    def _merge_visits(self, newest: dict[int, int], version: int, sessions: DataFrame) -> set[int]:
        """Rewrite the buckets of visitors with new paid sessions, and return these buckets.

        Each row tells whether the visitor's latest session ``moved``, and the one ``before``.
        """
        new = attr.paid_sessions(sessions).select(*SESSION_COLUMNS)
        old = self._visits(newest, self._buckets_of(new)).select(*SESSION_COLUMNS)
        session = F.struct(*SESSION_COLUMNS)
        both = old.withColumn("known", session).unionByName(new, allowMissingColumns=True)
        # A visitor has at most one saved session, so the largest is that one.
        merged = attr.latest_session(both, before=F.max("known"))
        return self._save_visits(merged.withColumn("moved", ~session.eqNullSafe(F.col("before"))), version)

    @staticmethod
    def _touched_days(moved: DataFrame, with_new_leads: DataFrame, ads: list[DataFrame]) -> DataFrame:
        """Days that lose or gain a visitor's last click, whose visitors have new leads, or with new spend."""
        now = day(F.col("visit_date")).alias("day")
        parts = [
            moved.select(now),
            moved.filter(F.col("before").isNotNull()).select(day(F.col("before.visit_date")).alias("day")),
            with_new_leads.select(now),
            *(rows.select(F.col("campaign_date").alias("day")) for rows in ads),
        ]
        return reduce(DataFrame.unionByName, parts).distinct()

    def _replace_days(self, rebuilt: DataFrame, days: DataFrame) -> None:
        """Overwrite the partitions of ``days`` with their rebuilt rows.

        Every touched day also gets one marker row, so a day whose visitors all
        moved away is still overwritten (and then reads as empty).
        """
        counts = ("visitors_count", "leads_count", "purchases_count", "revenue")
        markers = days.select(F.col("day").alias("visit_date"), *(F.lit(0).cast("long").alias(c) for c in counts))
        rows = jobs.by_day(rebuilt.select(*marts.MART_COLUMNS).unionByName(markers, allowMissingColumns=True))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("maxRecordsPerFile", jobs.MART_ROWS_PER_FILE)
            .partitionBy("visit_date")
            .parquet(self.mart_path)
        )


def refresh_mart(spark: SparkSession, location: str, store: str, pattern: str = "{name}") -> DataFrame:
    """Refresh (or first build) the mart saved at ``store`` from the input folders at ``location``."""
    return MartStore(spark, store).refresh(Tables(spark, location, pattern))
