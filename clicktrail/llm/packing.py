"""Pack documents into training sequences of several context sizes with almost no padding.

Every document becomes its token ids plus one end id. Whole windows of the longest context are
cut off long documents first. What remains is routed to the shortest context tier that holds it.
Tiers are then packed from the longest down: a document opens a window, pieces from shorter tiers
fill its gap, and the last piece is cut to fit, so windows close exactly full. Only the last
window of each task can need padding.

Sequences of one context size are grouped into steps of an equal number of tokens, so a training
step never mixes sizes and every step costs the same; the last step of a task may be smaller.

Each task packs the documents of its own input split as they stream by. Nothing is shuffled, no
key decides where a row goes, and a lost task packs the same split again.

Defined results: null and empty texts are one end id; repeated rows are packed once each; an
empty table gives no pieces; columns other than the id and the text are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from clicktrail.llm.tokens import packed_encoder

CONTEXTS = (1024, 512, 256, 128)
STEP_TOKENS = 65_536
END_ID = 0
# Tokens held back before the tiers are packed: enough pieces to fill gaps, small in memory.
BUFFERED_TOKENS = 2_000_000
# A task numbers its sequences and steps below this many bits; its partition number stands above.
LOCAL_BITS = 40

PIECE_FIELDS = [
    ("start", T.LongType()),
    ("length", T.LongType()),
    ("ids", T.BinaryType()),
    ("doc_tokens", T.LongType()),
    ("sequence_id", T.LongType()),
    ("offset", T.LongType()),
    ("context", T.IntegerType()),
    ("step_id", T.LongType()),
]


class Packer:
    """Packs pieces ``(document, start, packed ids, document tokens)`` into closed windows."""

    def __init__(self, contexts: tuple[int, ...] = CONTEXTS, step_tokens: int = STEP_TOKENS, first_id: int = 0):
        self.contexts = sorted(contexts, reverse=True)
        self.step_tokens = step_tokens
        self.waiting: dict[int, list[tuple]] = {c: [] for c in self.contexts}
        self.held = 0
        self.next_sequence = self.next_step = first_id
        self.open_steps: dict[int, tuple[int, int]] = {}
        self.closed: list[tuple] = []

    def add(self, doc, ids: bytes) -> None:
        """Cut full windows off a document and keep the rest for packing."""
        tokens, longest = len(ids) // 4, self.contexts[0]
        full = tokens - tokens % longest
        for start in range(0, full, longest):
            self._close(longest, [(doc, start, ids[4 * start : 4 * (start + longest)], tokens)])
        if tokens > full:
            self._wait((doc, full, ids[4 * full :], tokens))

    def _wait(self, piece: tuple) -> None:
        length = len(piece[2]) // 4
        self.held += length
        self.waiting[min(c for c in self.contexts if c >= length)].append(piece)

    def _take(self, context: int, room: int) -> tuple:
        """The next piece of a tier, cut to ``room`` tokens; what is cut off waits again."""
        doc, start, ids, tokens = self.waiting[context].pop()
        self.held -= len(ids) // 4
        if len(ids) > 4 * room:
            self._wait((doc, start + room, ids[4 * room :], tokens))
            ids = ids[: 4 * room]
        return doc, start, ids, tokens

    def pack(self, last: bool = False) -> None:
        """Close full windows, longest context first; with ``last`` also the one that stays short."""
        for n, context in enumerate(self.contexts):
            while self.waiting[context]:
                window, room = [], context
                fillers = [context, *self.contexts[n + 1 :], context]
                for tier in fillers:
                    while room and self.waiting[tier]:
                        piece = self._take(tier, room)
                        window.append(piece)
                        room -= len(piece[2]) // 4
                        if tier == context and len(window) == 1:
                            break  # shorter tiers fill the gap before this tier's own pieces do
                if room and not last:
                    for piece in window:
                        self._wait(piece)
                    return
                self._close(context, window)

    def _close(self, context: int, window: list[tuple]) -> None:
        step, left = self.open_steps.get(context, (0, 0))
        if left < context:
            step, left = self.next_step, self.step_tokens
            self.next_step += 1
        self.open_steps[context] = (step, left - context)
        offset = 0
        for doc, start, ids, tokens in window:
            length = len(ids) // 4
            self.closed.append((doc, start, length, ids, tokens, self.next_sequence, offset, context, step))
            offset += length
        self.next_sequence += 1

    def drain(self) -> list[tuple]:
        """Pieces of the windows closed since the last call."""
        closed, self.closed = self.closed, []
        return closed


def pack_documents(
    docs: DataFrame,
    path: str,
    key: str = "doc_id",
    text: str = "text",
    contexts: tuple[int, ...] = CONTEXTS,
    step_tokens: int = STEP_TOKENS,
) -> DataFrame:
    """One row per piece: the document's ``key`` and the columns of :data:`PIECE_FIELDS`.

    ``path`` is the vocabulary file. ``start`` counts the document's ids before the piece,
    ``offset`` those before it in its sequence; ``ids`` are packed 32-bit integers.
    """
    source = docs.select(docs[key], docs[text])
    schema = T.StructType([T.StructField("doc", source.schema[0].dataType), *(T.StructField(*f) for f in PIECE_FIELDS)])
    end = END_ID.to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = packed_encoder(path)
        packer = Packer(contexts, step_tokens, TaskContext.get().partitionId() << LOCAL_BITS)
        types: pa.Schema | None = None

        def rows() -> pa.RecordBatch:
            pieces = packer.drain()
            columns = zip(*pieces, strict=True) if pieces else [[]] * len(types)
            return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(columns, types, strict=True)], schema=types)

        for batch in batches:
            if types is None:
                kinds = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                fields = [(name, kind) for (name, _), kind in zip(PIECE_FIELDS, kinds, strict=True)]
                types = pa.schema([("doc", batch.schema.field(0).type), *fields])
            waiting = 0
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encode(value.as_py()) + end
                packer.add(doc, ids)
                waiting += len(ids) // 4
                if packer.held >= BUFFERED_TOKENS:
                    packer.pack()
                if waiting >= BUFFERED_TOKENS:
                    waiting = 0
                    yield rows()
            yield rows()
        if types is not None:
            packer.pack(last=True)
            yield rows()

    return source.mapInArrow(pack, schema).withColumnRenamed("doc", key)
