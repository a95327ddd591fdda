"""Find credentials in whole texts by pattern and by how badly they compress.

Three patterns give the base spans: assignments to a secret-like name, cloud access keys and long
hexadecimal strings. Further candidates are unbroken strings near a sensitive word. Each is measured
by zstandard primed with a dictionary of common identifiers: the bytes it adds to the compressed text
around it, per character. Names, paths and repeated values cost little; random strings cost most of
their length and are reported as ``novel``, wherever they stand in the text. Copies of a string are
blanked in its surroundings before it is measured, since beside a copy any string compresses well.

Defined results: null and empty texts have no spans; repeated rows are scanned alike; spans are code
points with an exclusive end, ordered by start and then by kind as listed in ``KINDS``.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_ASSIGNED, LEAST_ACCESS = 6, 20

LEAST_CANDIDATE = 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_CANDIDATE},}}")
SENSITIVE = ("passw", "secret", "token", "apikey", "api_key", "credential", "private_key", "bearer", "authorization")
# Characters around a candidate that are searched for a sensitive word and primed for compression.
SURROUNDING = 200
# Compressed bytes per character from which a string counts as random.
LEAST_NOVELTY = 0.7
# Common parts of identifiers in code and configuration files.
IDENTIFIERS = """
access account action address admin application argument array attribute authentication authorization base
boolean buffer cache callback certificate character class client code column command component config
configuration connection constant content context controller count create credential current database date
default delete description destination device directory document domain element email encoding endpoint
environment error event exception execute expected factory field file filter format function generate global
handler header history host identifier image implementation import index information initialize input instance
integer interface internal invalid iterator keyboard language length library license listener local location
manager maximum memory message method minimum module name namespace network node notification number object
operation option output package page parameter parent password path pattern pointer position previous private
process production profile project property protocol provider public query random reference register release
remote request resource response result return schedule schema script search secret section select sequence
server service session setting source standard start state static status storage string structure subject
system table target template temporary test thread timeout timestamp token transaction type undefined update
upload username utility validation value variable version visible window http https www com org html json xml
ABCDEFGHIJKLMNOPQRSTUVWXYZ abcdefghijklmnopqrstuvwxyz 0123456789 0123456789abcdef
"""


@lru_cache(maxsize=1)
def compressor() -> zstandard.ZstdCompressor:
    """A compressor that already knows the common identifiers."""
    known = zstandard.ZstdCompressionDict(IDENTIFIERS.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=9, dict_data=known, write_content_size=False, write_checksum=False)


def novelty(text: str, start: int, end: int) -> float:
    """Bytes that ``text[start:end]`` adds to its compressed surroundings, per character."""
    own, reach = text[start:end], SURROUNDING + end - start
    # Read far enough to see copies whole that the surroundings cut.
    before = text[max(0, start - reach) : start].replace(own, " " * len(own))[-SURROUNDING:]
    after = text[end : end + reach].replace(own, " " * len(own))[:SURROUNDING]
    around = before + after + "\n"
    compress = compressor().compress
    added = len(compress((around + own).encode())) - len(compress(around.encode()))
    return added / (end - start)


def copies(text: str, random: dict[str, float], covered: bytearray) -> Iterator[tuple[str, int, int, float]]:
    """Every place of the ``random`` strings outside what is ``covered``, longer strings first.

    Copies lie within runs of candidate characters. One pass over these looks up the next characters among the
    beginnings of all strings, so the time does not grow with their number.
    """
    beginnings = defaultdict(list)
    for order, own in enumerate(sorted(random, key=len, reverse=True)):
        beginnings[own[:LEAST_CANDIDATE]].append((order, own))
    found = []
    for run in CANDIDATE.finditer(text) if random else ():
        for start in range(run.start(), run.end() - LEAST_CANDIDATE + 1):
            for order, own in beginnings.get(text[start : start + LEAST_CANDIDATE], ()):
                if text.startswith(own, start):
                    found.append((order, start, own))
    for _, start, own in sorted(found):
        end = start + len(own)
        if 1 not in covered[start:end]:
            covered[start:end] = b"\1" * len(own)
            yield "novel", start, end, random[own]


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """All spans of a text as (kind, start, end, novelty)."""
    if not text:
        return []
    lowered = text.lower()
    spans = []
    sensitive = any(word in lowered for word in SENSITIVE)
    if sensitive:
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    found = [(kind, start, end, novelty(text, start, end)) for kind, start, end in spans]
    if sensitive:
        random: dict[str, float] = {}
        covered = bytearray(len(text))
        for _, start, end in spans:
            covered[start:end] = b"\1" * (end - start)
        for m in CANDIDATE.finditer(text):
            start, end = m.span()
            near = text[max(0, start - SURROUNDING) : end + SURROUNDING].lower()
            if 1 in covered[start:end] or not any(word in near for word in SENSITIVE):
                continue
            if m[0] not in random and (new := novelty(text, start, end)) >= LEAST_NOVELTY:
                random[m[0]] = new
        found += copies(text, random, covered)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column) -> Column:
    """The spans of a text column as an array of (kind, start, end, novelty)."""

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,novelty:double>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            named = ([dict(zip(("kind", "start", "end", "novelty"), s, strict=True)) for s in find_spans(t)] for t in texts)
            yield pd.Series(list(named), dtype=object)

    return scan(text)


def find_secrets(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """``docs`` with the spans of ``text`` in the column ``spans`` (replaced if present)."""
    return docs.withColumn(spans, secret_spans(F.col(text)))


def mask_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every span of ``text`` replaced by ``mark``; overlapping spans become one mark."""

    def masked(value: str | None) -> str | None:
        out, at = [], 0
        for _, start, end, _ in find_spans(value):
            if start >= at:
                out += [value[at:start], mark]
            at = max(at, end)
        return "".join([*out, value[at:]]) if out else value

    @F.pandas_udf("string")
    def mask(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([masked(t) for t in texts], dtype=object)

    return docs.withColumn(text, mask(F.col(text)))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
