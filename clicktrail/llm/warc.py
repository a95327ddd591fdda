"""A content-addressed archive of WARC records.

Each page becomes one WARC record. Payload bytes are stored once under their SHA-256, and the exact
header of every record is kept in a table of its own. Among records with equal payloads the one with
the largest page id is the ``response``; the others are ``revisit`` records that refer to it. Reading
joins headers to payloads by digest, checks the digest of every payload, and gives back each original
record. The shared payload of a large group of copies is stored and digested once, and the join may
split the group's headers over tasks.

Defined results: a null html is an empty payload; null ids sort first; repeated rows are one record
each, and exactly one record of a payload is its response; an empty table makes an empty archive.
Columns other than the id, the address and the html are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.storage import saved

CRLF = "\r\n"
HEX_DIGITS, BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of the payload in upper-case base32, as WARC headers write it."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.concat(*groups), HEX_DIGITS, BASE32_DIGITS)


def record_header(date: str) -> Column:
    """The WARC header of an indexed page, up to and with the empty line before its block."""
    revisit = F.col("response_row") != F.col("row")

    def name(row: Column) -> Column:
        return F.concat(F.lit("<urn:clicktrail:record:"), row.cast("string"), F.lit(">"))

    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("row"))),
        F.lit(f"WARC-Date: {date}"),
        # A line break inside an address would end the header field.
        F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name(F.col("response_row")))),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("length")).cast("string")),
    ]
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF + CRLF))


def write_archive(
    pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", date: str = "1970-01-01T00:00:00Z"
) -> tuple[DataFrame, DataFrame]:
    """Save ``pages`` as an archive and return its two tables, ``records`` and ``payloads``.

    ``records`` has one row per page: its id, the exact ``header``, the ``digest`` of the payload and
    the id of the page it refers to. ``payloads`` has one row per distinct payload.
    """
    payload = F.coalesce(pages[html], F.lit("")).cast("binary")
    index = saved(
        pages.select(
            pages[key].alias("page"),
            pages[url].cast("string").alias("url"),
            F.monotonically_increasing_id().alias("row"),
            F.sha2(payload, 256).alias("digest"),
            base32_sha1(payload).alias("sha1"),
            F.octet_length(payload).cast("long").alias("length"),
        ),
        "warc-index",
    )
    responses = index.groupBy("digest").agg(F.max(F.struct("page", "row")).alias("response")).select(
        "digest", F.col("response.page").alias("response_page"), F.col("response.row").alias("response_row")
    )
    refers_to = F.when(F.col("response_row") != F.col("row"), F.col("response_page"))
    records = index.join(responses, "digest").select(
        "page", record_header(date).alias("header"), "digest", refers_to.alias("refers_to")
    )
    payloads = pages.select(F.sha2(payload, 256).alias("digest"), payload.alias("payload")).groupBy("digest").agg(
        F.first("payload").alias("payload")
    )
    return saved(records, "warc-records"), saved(payloads, "warc-payloads")


def read_archive(records: DataFrame, payloads: DataFrame) -> DataFrame:
    """Every record with its ``header``, full ``payload``, ``record_type`` and ``refers_to``.

    Fails when stored bytes no longer match their digest or a payload is missing.
    """
    intact = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload"))
    checked = payloads.select(
        "digest",
        F.coalesce(intact, F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary")).alias("payload"),
        base32_sha1(F.col("payload")).alias("payload_digest"),
    )
    return records.join(checked, "digest", "left").select(
        "page",
        "header",
        F.coalesce("payload", F.raise_error(F.lit("missing payload")).cast("binary")).alias("payload"),
        "payload_digest",
        F.regexp_extract("header", r"\r\nWARC-Type: (\w+)\r\n", 1).alias("record_type"),
        "refers_to",
    )
