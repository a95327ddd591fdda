"""Byte-pair encoding and decoding of whole texts with a published vocabulary file.

A text is cut into pieces by the vocabulary's split pattern. Each piece starts as a doubly
linked list of byte symbols; a priority queue holds the rank of every adjacent pair that the
vocabulary merges. The lowest rank is merged first, leftmost on ties, and queue entries whose
symbols have changed since are skipped. Decoding concatenates the vocabulary strings of the ids.

Ids travel as packed little-endian unsigned 32-bit integers in a binary column, four bytes a
token, so a text of any length is one compact value.

Defined results: a null or empty text has no tokens and decodes to the empty text; the strings
of special tokens inside a text become their own ids; equal texts get equal ids.
"""

from __future__ import annotations

import heapq
import json
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.json"

# Contractions, letters, digits, other symbols (each with one leading space), white space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Encoded words kept for reuse by one Python worker, about 30 MB; the store is emptied when it is full.
CACHED_WORDS = 150_000
CACHED_WORD_CHARS = 80


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


class _Words(dict):
    """Encoded words by text; a missing word is encoded on first use."""

    def __init__(self, encode):
        super().__init__()
        self._encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(word) <= CACHED_WORD_CHARS:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class Codec:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocabulary = spec["model"]["vocab"]
        symbols = byte_symbols()
        as_byte = {s: b for b, s in enumerate(symbols)}
        self.byte_ids = [vocabulary[s] for s in symbols]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[vocabulary[left], vocabulary[right]] = (rank, vocabulary[left + right])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.strings = {i: bytes(as_byte[c] for c in s) for s, i in vocabulary.items()}
        self.strings |= {i: s.encode() for s, i in self.special.items()}
        self._pieces = regex.compile(SPLIT_PATTERN)
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        # Where white space runs on, a single space does not always start a piece.
        self._run = regex.compile(r" \s|\s \Z")
        self._lone_space = regex.compile(r"(?<=\S) (?=\S)")
        self._first = _Words(self._encode_chunk)
        self._spaced = _Words(lambda word: self._encode_chunk(" " + word))

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        ids = [self.byte_ids[b] for b in piece]
        last = len(ids) - 1
        after = list(range(1, last + 2))
        before = list(range(-1, last))
        merges = self.merges
        queue = [(m[0], i) for i in range(last) if (m := merges.get((ids[i], ids[i + 1])))]
        heapq.heapify(queue)
        while queue:
            rank, i = heapq.heappop(queue)
            j = after[i]
            found = merges.get((ids[i], ids[j])) if j <= last else None
            if found is None or found[0] != rank:
                continue  # one of the two symbols was merged meanwhile
            ids[i], ids[j] = found[1], -1
            k = after[i] = after[j]
            if k <= last:
                before[k] = i
                if m := merges.get((ids[i], ids[k])):
                    heapq.heappush(queue, (m[0], i))
            h = before[i]
            if h >= 0 and (m := merges.get((ids[h], ids[i]))):
                heapq.heappush(queue, (m[0], h))
        return [i for i in ids if i >= 0]

    def _encode_chunk(self, chunk: str) -> bytes:
        out = array("I")
        for piece in self._pieces.findall(chunk):
            out.extend(self.merge(piece.encode()))
        return out.tobytes()

    def _encode_plain(self, text: str) -> bytes:
        """Encode a text without special tokens, word by word: a lone space starts a new piece."""
        words = self._lone_space.split(text) if self._run.search(text) else text.split(" ")
        return self._first[words[0]] + b"".join(map(self._spaced.__getitem__, words[1:]))

    def encode(self, text: str | None) -> bytes:
        """Packed ids of the whole text."""
        if not text:
            return b""
        if not self._special.search(text):
            return self._encode_plain(text)
        parts = self._special.split(text)
        return b"".join(
            self.special[p].to_bytes(4, "little") if p in self.special else self._encode_plain(p) for p in parts if p
        )

    def decode(self, ids: bytes | None) -> str:
        """The text of packed ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self.strings.__getitem__, array("I", ids or b""))).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """The codec of a vocabulary file, loaded once in each Python process."""
    return Codec(path)


def encode_column(text: Column, path: str) -> Column:
    """Packed token ids of a text column."""

    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(path)
        for texts in batches:
            yield pd.Series([own.encode(t) for t in texts], dtype=object)

    return encode(text)


def decode_column(ids: Column, path: str) -> Column:
    """The text of a column of packed token ids."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(path)
        for packed in batches:
            yield pd.Series([own.decode(i) for i in packed], dtype=object)

    return decode(ids)


def encode_documents(docs: DataFrame, path: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """``docs`` with the packed token ids of ``text`` in the column ``ids`` (replaced if present)."""
    return docs.withColumn(ids, encode_column(F.col(text), path))


def decode_documents(docs: DataFrame, path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text of the packed ids in the column ``text`` (replaced if present)."""
    return docs.withColumn(text, decode_column(F.col(ids), path))


def encode_and_decode_documents(
    docs: DataFrame, path: str, text: str = "text", ids: str = "ids", decoded: str = "decoded"
) -> DataFrame:
    """``docs`` with the packed ids of ``text`` and the text they decode to, both found by one Python worker."""

    @F.pandas_udf("ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(path)
        for texts in batches:
            packed = [own.encode(t) for t in texts]
            yield pd.DataFrame({"ids": packed, "decoded": [own.decode(i) for i in packed]}, dtype=object)

    found = docs.withColumn("_found", both(F.col(text)))
    return found.withColumns({ids: F.col("_found.ids"), decoded: F.col("_found.decoded")}).drop("_found")
