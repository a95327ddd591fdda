"""Score whole texts with a small causal self-attention model trained on the corpus itself.

Texts become subword ids of a published vocabulary. One attention head reads the ids before a place, each
by a vector of its own, and predicts the id there, again by a vector of each id. Scoring all ids at every
place would cost too much, so the prediction takes two steps: ids are laid out in ``CLASSES`` branches of
about equal weight, and the head first chooses a branch, then an id among those of the branch. Both steps
start from counts over every training document, and the probabilities of all texts add up to one.

The vectors and the head are trained in numpy: in each round every task continues from the shared weights
on all windows of its own documents, and Spark averages the results, each vector by how often its id
occurred, so no task or driver ever holds the corpus and training grows with it.

For scoring, long texts are cut into windows of ``WINDOW`` ids that overlap by a few; the overlap
only gives context, so every id is scored exactly once. Windows of many documents are scored together
under one causal mask.

A plain word model is scored beside it: add-0.1 smoothed frequencies of lower-case words and text
ends. All tasks know the most frequent words; the others are joined to their counts.

Defined results: a null or empty text is only its end; repeated rows are scored alike and each counts
as training text; without training documents all words are unknown and all ids equally likely.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.bpe import codec
from clicktrail.llm.storage import saved
from clicktrail.llm.tokens import packed_encoder

CLASSES = 64
WIDTH = 16
WINDOW = 32
STRIDE = 26
ROUNDS = 2
WINDOWS_AT_ONCE = 256
LEARNING_RATE = 0.01
SMOOTHING = 0.1
# Learning rate of the vectors of ids.
VECTOR_RATE = 0.05
# Most numbers in one table of predictions within a branch.
TABLE_SIZE = 2**22
# Words that every task knows, and their greatest length in bytes.
COMMON_WORDS = 50_000
COMMON_LENGTH = 64
# Most words that a task counts before it passes them on.
COUNTED_WORDS = 300_000


def held_out(key: Column, parts: int = 10) -> Column:
    """Whether a document is kept out of training: one in ``parts``, by the checksum of its id."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == 0, F.lit(False))


# Word model


def words_in(text: str | None) -> list[bytes]:
    """Lower-case words of a text and its end, which no word can equal."""
    return [*(text.encode().lower().split() if text else []), b""]


def count_words(docs: DataFrame) -> DataFrame:
    """How often each ``word`` occurs in all ``docs`` (``n``) and in those for training (``c``)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        train, held = Counter(), Counter()

        def rows() -> Iterator[pa.RecordBatch]:
            for words, share in ((train, 1), (held, 0)):
                n = np.fromiter(words.values(), np.int64, len(words))
                yield pa.RecordBatch.from_arrays([pa.array(list(words), pa.binary()), pa.array(n), pa.array(n * share)], ["word", "n", "c"])
                words.clear()

        for batch in batches:
            for text, out in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                (held if out else train).update(words_in(text.as_py()))
                if len(train) + len(held) > COUNTED_WORDS:
                    yield from rows()
        yield from rows()

    counts = docs.select("text", "held_out").mapInArrow(counted, "word binary, n long, c long")
    return counts.groupBy("word").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))


def word_scores(docs: DataFrame) -> DataFrame:
    """``row``, ``n_known`` and ``base_score`` for ``docs`` (row, text, held_out), with ``train_tokens``."""
    counts = saved(count_words(docs), "word-counts")
    total, distinct = counts.filter("c > 0").agg(F.sum("c"), F.count(F.lit(1))).first()
    total, distinct = total or 0, distinct or 0
    norm = float(np.log10(total + SMOOTHING * (distinct + 1)))
    frequent = counts.filter(F.length("word") <= COMMON_LENGTH).orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    logs = np.log10(frequent["c"].to_numpy() + SMOOTHING) - norm
    common = docs.sparkSession.sparkContext.broadcast(dict(zip(frequent["word"].to_pylist(), logs.tolist(), strict=True)))
    unknown = float(np.log10(SMOOTHING) - norm)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = common.value
        for batch in batches:
            sums, seen, others = [], [], []
            for text in batch.column(1):
                words = words_in(text.as_py())
                found = [known[w] for w in words if w in known]
                sums.append(sum(found))
                seen.append(len(found) - found.count(unknown))
                others.append([w for w in words if w not in known] if len(found) < len(words) else [])
            columns = [batch.column(0), pa.array(sums, pa.float64()), pa.array(seen, pa.int64()), pa.array(others, pa.list_(pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "score", "known", "others"])

    parts = saved(docs.select("row", "text").mapInArrow(summed, "row long, score double, known long, others array<binary>"), "word-scores")
    c = F.coalesce("c", F.lit(0))
    rare = (
        parts.select("row", F.explode("others").alias("word"))
        .join(counts.select("word", "c"), "word", "left")
        .groupBy("row")
        .agg(F.sum(F.log10(c + SMOOTHING) - norm).alias("rare_score"), F.count_if(c > 0).alias("rare_known"))
    )
    return parts.join(rare, "row", "left").select(
        "row",
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
    )


# Attention model


@dataclass
class Classes:
    """The branches of the prediction and what counts alone tell about them.

    ``of`` is the branch of each id and ``place`` its place when ids are laid out branch by branch, which begin
    at ``starts``. ``share`` has the log share of the id at each place within its branch, and ``after`` the log
    probability of each branch, both by the branch before.
    """

    of: np.ndarray
    place: np.ndarray
    starts: np.ndarray
    share: np.ndarray
    after: np.ndarray


def group_ids(counts: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """Branches of about equal weight: ids by falling count, each branch filled before the next."""
    order = np.argsort(-counts, kind="stable")
    weight = np.sqrt(counts[order] + SMOOTHING)
    of = np.empty(len(counts), dtype=np.int64)
    of[order] = np.minimum((np.cumsum(weight) - weight) * classes // weight.sum(), classes - 1).astype(np.int64)
    return of


def initial_weights(vocabulary: int = 2**16) -> dict[str, np.ndarray]:
    """Small random weights; ``out`` and ``own``, the vectors of predicted branches and ids, start at zero, as plain counts.

    ``embed`` has the vectors of the ids that are read and last that of the begin mark.
    """
    random = np.random.default_rng(3)

    def draw(*shape: int) -> np.ndarray:
        return (random.standard_normal(shape) / np.sqrt(shape[-1])).astype(np.float32)

    return {
        "place": draw(WINDOW, WIDTH) * np.float32(0.3),
        "query": draw(WIDTH, WIDTH),
        "key": draw(WIDTH, WIDTH),
        "value": draw(WIDTH, WIDTH),
        "out": np.zeros((WIDTH, CLASSES), dtype=np.float32),
        "embed": draw(vocabulary + 1, WIDTH),
        "own": np.zeros((vocabulary, WIDTH), dtype=np.float32),
    }


HEAD = ("place", "query", "key", "value", "out")
CAUSAL = np.triu(np.full((WINDOW, WINDOW), -1e9, dtype=np.float32), 1)


def forward(w: dict[str, np.ndarray], seen: np.ndarray) -> tuple[np.ndarray, ...]:
    """Attention output for windows of ids, with what the backward pass needs."""
    inward = np.concatenate([w["query"] * np.float32(WIDTH**-0.5), w["key"], w["value"]], axis=1)
    both = (w["embed"][seen] + w["place"]).reshape(-1, WIDTH) @ inward
    q, k, v = both.reshape(len(seen), WINDOW, 3, WIDTH).transpose(2, 0, 1, 3)
    a = q @ k.transpose(0, 2, 1)
    a += CAUSAL
    np.exp(np.minimum(a, 60, out=a), out=a)
    a /= a.sum(axis=2, keepdims=True)
    return a @ v, q, k, v, a


def predict(w: dict[str, np.ndarray], after: np.ndarray, heard: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Scores of the next branch from attention outputs and the branch before."""
    logits = heard @ w["out"]
    logits += after[last]
    return logits


def within_branches(
    w: dict[str, np.ndarray], classes: Classes, heard: np.ndarray, last: np.ndarray, following: np.ndarray
) -> Iterator[tuple[np.ndarray, slice, np.ndarray, np.ndarray]]:
    """Scores of all ids of the right branch at each place, branch by branch.

    Yields the places, where the ids of their branch lie, the scores and which of them is that of the right id.
    """
    of = classes.of[following]
    order = np.argsort(of.astype(np.uint8), kind="stable")
    ends = np.append(0, np.cumsum(np.bincount(of, minlength=CLASSES)))
    for c in np.flatnonzero((np.diff(ends) > 0) & (np.diff(classes.starts) > 1)).tolist():
        ids = slice(classes.starts[c], classes.starts[c + 1])
        share, own = classes.share[:, ids], w["own"][ids].T
        rows = max(1, TABLE_SIZE // own.shape[1])
        for i in range(ends[c], ends[c + 1], rows):
            places = order[i : min(i + rows, ends[c + 1])]
            logits = heard[places] @ own
            logits += share[last[places]]
            yield places, ids, logits, classes.place[following[places]] - ids.start


def windows(tokens: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all windows over documents laid end to end, and which of them are scored there.

    Places beyond a document repeat its last one and are not scored.
    """
    count = np.maximum(1, -(-(lengths - (WINDOW - STRIDE)) // STRIDE))
    begin = np.cumsum(lengths) - lengths
    of = np.repeat(np.arange(len(lengths)), count)
    turn = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
    at = turn[:, None] * STRIDE + np.arange(WINDOW)
    scored = (at < lengths[of][:, None]) & ((turn[:, None] == 0) | (np.arange(WINDOW) >= WINDOW - STRIDE))
    return begin[of][:, None] + np.minimum(at, lengths[of][:, None] - 1), scored


def softmax_error(logits: np.ndarray, right: np.ndarray, total: int) -> np.ndarray:
    """Gradient of the log loss, one ``total``-th of it per row, by the scores."""
    logits -= logits.max(axis=1, keepdims=True)
    p = np.exp(logits, out=logits)
    p /= p.sum(axis=1, keepdims=True)
    p[np.arange(len(p)), right] -= 1
    p /= total
    return p


def gradients(
    w: dict[str, np.ndarray], classes: Classes, seen: np.ndarray, last: np.ndarray, following: np.ndarray, scored: np.ndarray
) -> tuple[dict, np.ndarray, list]:
    """Gradients of the mean log loss over the scored places: of the head, of each id read and of the ids of each branch."""
    heard, q, k, v, a = forward(w, seen)
    used, last, following = heard[scored], last[scored], following[scored]
    p = softmax_error(predict(w, classes.after, used, last), classes.of[following], len(used))
    d_used, d_own = p @ w["out"].T, []
    for places, ids, logits, right in within_branches(w, classes, used, last, following):
        error = softmax_error(logits, right, len(used))
        d_used[places] += error @ w["own"][ids]
        d_own.append((ids, error.T @ used[places]))
    d_heard = np.zeros_like(heard)
    d_heard[scored] = d_used
    d_a = d_heard @ v.transpose(0, 2, 1)
    d_s = a * (d_a - (d_a * a).sum(axis=2, keepdims=True))
    d_q, d_k, d_v = d_s @ k, d_s.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ d_heard
    scale = np.float32(WIDTH**-0.5)
    flat = (w["embed"][seen] + w["place"]).reshape(-1, WIDTH)
    d_q, d_k, d_v = (d.reshape(-1, WIDTH) for d in (d_q * scale, d_k, d_v))
    d_x = d_q @ w["query"].T + d_k @ w["key"].T + d_v @ w["value"].T
    head = {
        "place": d_x.reshape(-1, WINDOW, WIDTH).sum(axis=0),
        "query": flat.T @ d_q,
        "key": flat.T @ d_k,
        "value": flat.T @ d_v,
        "out": used.T @ p,
    }
    return head, d_x, d_own


class Vectors:
    """Steps on the vectors of ids, each shorter the more its vector has moved (Adagrad)."""

    def __init__(self, values: np.ndarray):
        self.values = values.copy()
        self.moved = np.full(len(values), 1e-12, dtype=np.float32)

    def step(self, at: slice | np.ndarray, slopes: np.ndarray) -> None:
        self.moved[at] += np.einsum("ij,ij->i", slopes, slopes) / WIDTH
        self.values[at] -= VECTOR_RATE * slopes / np.sqrt(self.moved[at])[:, None]

    def step_each(self, ids: np.ndarray, slopes: np.ndarray) -> None:
        """A step for every different id, by the sum of its slopes."""
        order = np.argsort(ids, kind="stable")
        starts = np.flatnonzero(np.diff(ids[order], prepend=-1))
        self.step(ids[order][starts], np.add.reduceat(slopes[order], starts))


class Adam:
    """Adam steps on a set of weights."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = {n: v.copy() for n, v in weights.items()}
        self.mean = {n: np.zeros_like(v) for n, v in weights.items()}
        self.square = {n: np.zeros_like(v) for n, v in weights.items()}
        self.steps = 0

    def step(self, slopes: dict[str, np.ndarray]) -> None:
        self.steps += 1
        for n, g in slopes.items():
            self.mean[n] = 0.9 * self.mean[n] + 0.1 * g
            self.square[n] = 0.99 * self.square[n] + 0.01 * g * g
            mean, square = self.mean[n] / (1 - 0.9**self.steps), self.square[n] / (1 - 0.99**self.steps)
            self.weights[n] -= (LEARNING_RATE * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)


def unpacked(batch: pa.RecordBatch, column: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a batch laid end to end, and the number of ids of each document."""
    values = batch.column(column)
    ends = np.frombuffer(values.buffers()[1], np.int32)[values.offset : values.offset + len(values) + 1]
    ids = np.frombuffer(values.buffers()[2], np.uint16)[ends[0] // 2 : ends[-1] // 2]
    return ids, np.diff(ends) // 2


def begun(values: np.ndarray, lengths: np.ndarray, mark: int) -> np.ndarray:
    """The value before each one; the first of a document follows the begin ``mark``."""
    before = np.append(mark, values[:-1].astype(np.int64))
    before[np.cumsum(lengths) - lengths] = mark
    return before


def count_classes(encoded: DataFrame, vocabulary: int) -> Classes:
    """Branches of ids, with shares and pair probabilities from all training documents."""

    def total(rows: DataFrame, counted, size: int) -> np.ndarray:
        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(size, dtype=np.int64)
            for batch in batches:
                if batch.num_rows:
                    sums += np.bincount(counted(*unpacked(batch, 0)), minlength=size)
            used = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums[used])], ["at", "n"])

        summed = rows.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
        out = np.zeros(size)
        out[summed["at"].to_numpy(np.int64)] = summed["n"]
        return out

    train = encoded.filter("not held_out").select("ids")
    counts = total(train, lambda ids, lengths: ids, vocabulary)
    of = group_ids(counts)
    weight = counts + SMOOTHING

    def followed(ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return begun(of[ids], lengths, CLASSES) * vocabulary + ids

    pairs = total(train, followed, (CLASSES + 1) * vocabulary).reshape(CLASSES + 1, vocabulary)
    within = np.stack([np.bincount(of, row, CLASSES) for row in pairs])
    plain = np.bincount(of, weight, CLASSES)
    share = np.log((pairs + 5 * weight / plain[of]) / (within[:, of] + 5)).astype(np.float32)
    after = within + 5 * plain / weight.sum()
    order = np.argsort(of, kind="stable")
    starts = np.append(0, np.cumsum(np.bincount(of, minlength=CLASSES)))
    after = np.log(after / after.sum(axis=1, keepdims=True)).astype(np.float32)
    return Classes(of, np.argsort(order), starts, np.ascontiguousarray(share[:, order]), after)


def train_attention(encoded: DataFrame, classes: Classes) -> dict[str, np.ndarray]:
    """Weights averaged over the tasks that each trained on their own documents, round by round."""
    vocabulary = len(classes.of)
    weights = initial_weights(vocabulary)
    shapes = {n: v.shape for n, v in weights.items()}
    # All weights are rows of the same width; Spark sums each row over the tasks.
    columns = [f"w{i}" for i in range(WIDTH)]
    context = encoded.sparkSession.sparkContext
    for turn in range(ROUNDS):
        shared = context.broadcast((weights, classes))

        def learn(batches: Iterator[pa.RecordBatch], turn: int = turn, shared=shared) -> Iterator[pa.RecordBatch]:
            start, classes = shared.value
            head, used = Adam({n: start[n] for n in HEAD}), 0
            read, own = Vectors(start["embed"]), Vectors(start["own"])
            counts = np.zeros(vocabulary + 1, dtype=np.int64)
            random = np.random.default_rng([turn, TaskContext.get().partitionId()])
            for batch in batches:
                if not batch.num_rows:
                    continue
                ids, lengths = unpacked(batch, 0)
                seen, last = begun(ids, lengths, vocabulary), begun(classes.of[ids], lengths, CLASSES)
                counts[:-1] += np.bincount(ids, minlength=vocabulary)
                counts[-1] += len(lengths)
                at, scored = windows(ids, lengths)
                chosen = random.permutation(len(at))
                for i in range(0, len(chosen), WINDOWS_AT_ONCE):
                    some = chosen[i : i + WINDOWS_AT_ONCE]
                    places = at[some]
                    model = {**head.weights, "embed": read.values, "own": own.values}
                    slopes, d_read, d_own = gradients(model, classes, seen[places], last[places], ids[places], scored[some])
                    head.step(slopes)
                    read.step_each(seen[places].ravel(), d_read)
                    for branch, slope in d_own:
                        own.step(branch, slope)
                    used += len(some)
            rows = np.concatenate([v.reshape(-1, WIDTH) for v in (*head.weights.values(), read.values, own.values)])
            laid_out = np.zeros(vocabulary, dtype=np.int64)
            laid_out[classes.place] = counts[:-1]
            times = np.concatenate([np.full(len(rows) - len(counts) - vocabulary, used), counts, laid_out])
            trained = np.flatnonzero(times)
            sums = rows[trained].astype(np.float64) * times[trained, None]
            yield pa.RecordBatch.from_arrays([pa.array(trained), pa.array(times[trained]), *map(pa.array, sums.T.copy())], ["at", "times", *columns])

        schema = "at long, times long, " + ", ".join(f"{c} double" for c in columns)
        trained = encoded.filter("not held_out").select("ids").mapInArrow(learn, schema)
        summed = trained.groupBy("at").agg(*(F.sum(c).alias(c) for c in ("times", *columns))).toArrow()
        rows = np.concatenate([v.reshape(-1, WIDTH) for v in weights.values()])
        times = summed["times"].to_numpy()
        rows[summed["at"].to_numpy()] = np.stack([summed[c].to_numpy() for c in columns], axis=1) / times[:, None]
        ends = np.cumsum([np.prod(shape) // WIDTH for shape in shapes.values()])
        weights = {n: part.reshape(shapes[n]) for n, part in zip(shapes, np.split(rows, ends[:-1]), strict=True)}
    return weights


def log_sums(logits: np.ndarray) -> np.ndarray:
    """Logs of the sums over each row of what the ``logits``, which are lost, are logs of."""
    return np.log(np.exp(np.minimum(logits, 80, out=logits), out=logits).sum(axis=1))


def attention_scores(weights: dict[str, np.ndarray], classes: Classes, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The log10 probability of each document's ids."""
    seen, last = begun(ids, lengths, len(weights["embed"]) - 1), begun(classes.of[ids], lengths, CLASSES)
    logs = np.zeros(len(ids))
    at, scored = windows(ids, lengths)
    for i in range(0, len(at), WINDOWS_AT_ONCE):
        places, use = at[i : i + WINDOWS_AT_ONCE], scored[i : i + WINDOWS_AT_ONCE]
        heard, own = forward(weights, seen[places])[0][use], places[use]
        logits = predict(weights, classes.after, heard, last[own])
        chosen = logits[np.arange(len(own)), classes.of[ids[own]]]
        logs[own] = chosen - log_sums(logits)
        for some, _, logits, right in within_branches(weights, classes, heard, last[own], ids[own]):
            chosen = logits[np.arange(len(some)), right]
            logs[own[some]] += chosen - log_sums(logits)
    return np.add.reduceat(logs, np.cumsum(lengths) - lengths) / np.log(10)


def score_documents(docs: DataFrame, path: str, key: str = "doc_id", text: str = "text", parts: int = 10) -> DataFrame:
    """Scores of every document under the attention model and the word model.

    Returns ``doc`` (the id), ``held_out``, ``n_tokens`` (words and the end), ``n_known``,
    ``train_tokens``, ``base_score``, ``score`` (both log10 probabilities) and ``n_subwords``.
    ``path`` is the vocabulary file; one document in ``parts`` is held out from training.
    """
    vocabulary = len(codec(path).strings)
    end = np.uint16(max(codec(path).special.values())).tobytes()
    source = docs.select(docs[key].alias("doc"), docs[text].alias("text"), held_out(docs[key], parts).alias("held_out"))
    source = source.withColumn("row", F.monotonically_increasing_id())
    kind = source.schema["doc"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = packed_encoder(path)
        for batch in batches:
            ids = [np.frombuffer(packed(t.as_py()), np.uint32).astype(np.uint16).tobytes() + end for t in batch.column(1)]
            tokens = [len(words_in(t.as_py())) for t in batch.column(1)]
            columns = [batch.column(0), batch.column(1), batch.column(2), batch.column(3), pa.array(ids, pa.binary()), pa.array(tokens, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc", "text", "held_out", "row", "ids", "n_tokens"])

    schema = f"doc {kind}, text string, held_out boolean, row long, ids binary, n_tokens long"
    encoded = saved(source.mapInArrow(encode, schema), "encoded-texts")
    classes = count_classes(encoded, vocabulary)
    context = docs.sparkSession.sparkContext
    model = context.broadcast((train_attention(encoded, classes), classes))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                ids, lengths = unpacked(batch, 4)
                scores = [pa.array(attention_scores(*model.value, ids, lengths)), pa.array(lengths.astype(np.int64))]
                yield pa.RecordBatch.from_arrays([*batch.columns[:4], *scores], ["doc", "held_out", "row", "n_tokens", "score", "n_subwords"])

    schema = f"doc {kind}, held_out boolean, row long, n_tokens long, score double, n_subwords long"
    scored = encoded.select("doc", "held_out", "row", "n_tokens", "ids").mapInArrow(score, schema)
    return scored.join(word_scores(encoded.select("row", "text", "held_out")), "row").drop("row")
