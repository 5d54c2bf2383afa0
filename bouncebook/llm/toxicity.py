"""Toxic texts by a support vector machine over a gap-tolerant subsequence kernel.

The kernel compares passages of a few letters by the four-letter subsequences they share, each
weighted by DECAY for every letter skipped. Spaces, punctuation and other symbols are no letters and
cost nothing to skip, so "i.d.i.o.t", "i d i o t" and "id--iot" hold the subsequences of the plain
word, and "idxiot" most of them. Subsequences that begin with a word count once more as such, which
tells the stem of an insult from the same letters inside a harmless word. Nystroem landmarks turn the kernel into a short vector; as the
machine is linear there, its weights fold back into one number per subsequence, and scoring a
passage is a few table look-ups however many landmarks there are. A text is judged by its worst
passage and, as some insults are harmless words elsewhere, by how much else in it is toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECAY = 0.6
#: Places of a subsequence's other three letters, counted from its first.
SPANS = list(combinations(range(1, 6), 3))
#: A passage holds the subsequences that begin at this many letters in a row.
STARTS = 6
#: Labelled texts that the machine is trained on: this many of each class at most, none longer than this.
TRAINING_TEXTS, TRAINING_BYTES = 2_500, 10_000
LANDMARKS = 400
ROUNDS = 3
#: Share of clean texts whose worst passage is milder than what counts as suspicious in a toxic text.
USUAL = 0.8
BLOCK_BYTES = 256 << 10

#: Code of each byte: a to z are 1 to 26, bytes of other letters share 27 to 31, all else is 0.
_CODES = np.zeros(256, np.int32)
_CODES[97:123] = _CODES[65:91] = np.arange(1, 27)
_CODES[128:] = 27 + np.arange(128) % 5
#: Symbols that stand for a letter when they touch one.
_LOOKALIKES = np.zeros(256, np.int32)
for _symbol, _letter in zip(b"013457@$", b"oieastas"):
    _LOOKALIKES[_symbol] = _letter - 96
#: Added to the code of a letter that begins a word, and to that of a subsequence that does.
WORD, AT_WORD = 32, 32**4
TABLE = 2 * AT_WORD
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each text is toxic.

    docs needs doc_id and text, labels (doc_id, label) with labels 0 and 1. Returns a row per row
    of docs: doc_id and score. Null and empty texts, like all without four letters, score as
    harmless. If labels of one class or both are missing, all texts score alike: near that class, or 0.5.
    """
    texts = docs.select("doc_id", "text")
    known = texts.join(F.broadcast(labels) if labels.count() <= 500_000 else labels, "doc_id")
    weights = _fit(*(_training_texts(known.where(F.col("label") == label)) for label in (1, 0)))
    slope, offset = _calibrate(known.select("label", "text").mapInArrow(_loads(weights, "label"), "label long, load double"))
    return texts.mapInArrow(_loads(weights, "doc_id"), "doc_id long, load double").select("doc_id", (1 / (1 + F.exp(-(F.col("load") * slope + offset)))).alias("score"))


def _training_texts(known: DataFrame) -> pa.Array:
    """Different texts in the order of their hashes, which is as good as random."""
    digest = F.xxhash64("text")
    short = known.where(F.octet_length("text").between(1, TRAINING_BYTES))
    chosen = short.select(digest.alias("digest")).distinct().orderBy("digest").limit(TRAINING_TEXTS)
    rows = short.withColumn("digest", digest).join(F.broadcast(chosen), "digest").groupBy("digest").agg(F.first("text").alias("text"))
    return pa.array([r["text"] for r in rows.orderBy("digest").collect()], pa.string())


def _calibrate(rows: DataFrame) -> tuple[float, float]:
    """Slope and offset that turn loads into log odds, by logistic regression on their histogram."""
    bins = rows.groupBy(F.round("load", 1).alias("load"), "label").count().collect()
    x = np.array([[r["load"], 1.0] for r in bins]).reshape(-1, 2)
    y, n = np.array([r["label"] for r in bins]), np.array([r["count"] for r in bins])
    w = np.zeros(2)
    for _ in range(30):  # Newton steps; the small penalty keeps separable classes finite
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x.T * (n * p * (1 - p))) @ x + 0.1 * np.eye(2), x.T @ (n * (y - p)) - 0.1 * w)
    return float(w[0]), float(w[1])


def _fit(toxic: pa.Array, clean: pa.Array) -> np.ndarray:
    """Weight of every subsequence, and last the offset.

    A label belongs to a whole text, of which one insult may be the only toxic passage. So the
    machine is trained in rounds, on the passages of toxic texts that the last one found suspicious
    and on the worst passage of each clean text, which are the hardest to tell apart. The first
    round goes by how much oftener each subsequence occurs in toxic texts.
    """
    weights = np.zeros(TABLE + 1, np.float32)
    if not len(toxic) or not len(clean):
        return weights
    bad, good = list(_streams(toxic)), list(_streams(clean))
    share = lambda streams, n: (sum(_texts_with(s) for s in streams) + 0.5) / (n + 1)
    p, q = share(bad, len(toxic)), share(good, len(clean))
    weights[:-1] = np.maximum((p - q) / np.sqrt(p * (1 - p) / len(toxic) + q * (1 - q) / len(clean)), 0)
    against = []
    for _ in range(ROUNDS):
        margins, passages = _worst_passages(good, weights)
        against.append(passages)
        margins, passages = _worst_passages(bad, weights, above=np.quantile(margins, USUAL))
        if not len(passages):
            break
        weights = _machine(passages, np.unique(np.concatenate(against), axis=0))
    return weights


def _machine(bad: np.ndarray, good: np.ndarray) -> np.ndarray:
    """Train on passages in the space of the landmarks and fold the result into subsequence weights."""
    step = lambda rows, n: rows[:: -(-len(rows) // n)]
    landmarks = np.concatenate([step(bad, LANDMARKS // 2), step(good, LANDMARKS // 2)])
    columns, at = np.unique(landmarks, return_inverse=True)
    marks = np.zeros((len(landmarks), len(columns)), np.float32)
    np.add.at(marks, (np.arange(len(landmarks))[:, None], at.reshape(landmarks.shape)), _AMOUNTS)
    marks[:, columns % AT_WORD == 0] = 0  # places without a subsequence
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    keep = values > 1e-5 * values[-1]
    project = np.zeros((len(columns) + 1, keep.sum()), np.float32)
    np.matmul(marks.T, (vectors[:, keep] / np.sqrt(values[keep])).astype(np.float32), out=project[:-1])
    del marks

    def features(rows: np.ndarray) -> np.ndarray:
        found = np.zeros((len(rows), project.shape[1]), np.float32)
        for i in range(0, len(rows), 1000):
            some = rows[i : i + 1000]
            place = np.minimum(np.searchsorted(columns, some), len(columns) - 1)
            place = np.where(columns[place] == some, place, len(columns))
            for j, amount in enumerate(_AMOUNTS.astype(np.float32)):
                found[i : i + 1000] += amount * project[place[:, j]]
        return found

    w, offset = _hinge(features(bad), features(good))
    weights = np.zeros(TABLE + 1, np.float32)
    weights[columns] = project[:-1] @ w
    weights[-1] = offset
    return weights


def _hinge(bad: np.ndarray, good: np.ndarray, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Linear machine of least squared hinge loss, both classes weighing the same, by Newton steps."""
    classes = [(bad, 1.0), (good, -1.0)]
    penalty = decay * np.eye(bad.shape[1] + 1)
    penalty[-1, -1] = 1e-9
    w, before = np.zeros(len(penalty)), None
    for _ in range(30):
        square, target, inside = penalty.copy(), np.zeros(len(w)), []
        for rows, y in classes:
            for i in range(0, len(rows), 1000):
                x = np.pad(rows[i : i + 1000].astype(np.float64), ((0, 0), (0, 1)), constant_values=1)
                inside.append(y * (x @ w) < 1)
                x = x[inside[-1]]
                square += x.T @ x * (0.5 / len(rows))
                target += x.sum(0) * (y * 0.5 / len(rows))
        inside = np.concatenate(inside)
        if before is not None and (before == inside).all():
            break
        w, before = np.linalg.solve(square, target), inside
    return w[:-1], float(w[-1])


def _streams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Letter codes of some texts in a row, and where each text begins and ends among them.

    Every text is followed by as many zeros as keep its subsequences apart from the next one's.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + BLOCK_BYTES, "right")) - 1)
        part, bounds = data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo]
        codes = _CODES[part]
        letter = np.concatenate([[False], codes > 0, [False]])
        codes = np.where((codes == 0) & (letter[:-2] | letter[2:]), _LOOKALIKES[part], codes)
        kept = codes > 0
        ends = np.concatenate([[0], np.cumsum(kept)])[bounds]
        gap = STARTS + SPANS[-1][-1]
        bounds = ends + gap * np.arange(len(ends))
        stream = np.zeros(bounds[-1], np.int32)
        text = np.repeat(np.arange(hi - lo), np.diff(ends))
        word = np.cumsum(_SPACE[part])[kept] + text
        stream[np.arange(ends[-1]) + gap * text] = codes[kept] + WORD * (np.diff(word, prepend=-1) > 0)
        yield stream, bounds
        lo = hi


def _subsequences(letters) -> Iterator[tuple[np.ndarray, float]]:
    """For each span, the codes of the subsequences (0 where the text ends too early) and their weight.

    letters(k) gives the letters k places after the first ones.
    """
    for a, b, c in SPANS:
        last = letters(c) & 31
        yield np.where(last > 0, (letters(0) & 31) << 15 | (letters(a) & 31) << 10 | (letters(b) & 31) << 5 | last, 0), DECAY ** (c - 3)


#: Weights of a passage's subsequences in the order of `_passages`; a whole passage has unit length.
_AMOUNTS = np.tile([DECAY ** (c - 3) for _, _, c in SPANS], 2 * STARTS)
_UNIT = 1 / np.sqrt((_AMOUNTS**2).sum())
_AMOUNTS = _AMOUNTS * _UNIT


def _passages(stream: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Subsequences of the passages that begin at some letters: a row each."""
    rows = np.pad(stream, (0, STARTS + SPANS[-1][-1]))[at[:, None] + np.arange(STARTS + SPANS[-1][-1])]
    found = []
    for j in range(STARTS):
        codes = np.stack([codes for codes, _ in _subsequences(lambda k: rows[:, j + k])], 1)
        found += [codes, np.where(rows[:, j : j + 1] >= WORD, codes + AT_WORD, 0)]
    return np.concatenate(found, 1)


def _texts_with(piece: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """In how many of the texts each subsequence occurs."""
    stream, bounds = piece
    count = np.zeros(TABLE)
    for a, b in zip(bounds[:-1], bounds[1:]):
        seen = np.sort(_passages(stream[a:b], np.arange(0, b - a, STARTS)), axis=None)
        count[seen[np.diff(seen, prepend=-1) > 0]] += 1
    count[::AT_WORD] = 0
    return count


def _margins(stream: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Signed distance from the boundary of the passage that begins at each letter."""
    single = np.zeros(len(stream) + STARTS, np.float32)
    n = max(len(stream) - SPANS[-1][-1], 0)
    begins = np.flatnonzero(stream[:n] >= WORD)
    for codes, amount in _subsequences(lambda k: stream[k : k + n]):
        amount = np.float32(amount * _UNIT)
        single[:n] += amount * weights[codes]
        single[begins] += amount * weights[codes[begins] + AT_WORD]
    return sum(single[j : j + len(stream)] for j in range(STARTS)) + weights[-1]


def _worst_passages(streams: list, weights: np.ndarray, above: float | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Margins and subsequences of the worst passage of each text, or of all that are worse than `above` and their surroundings."""
    found = []
    for stream, bounds in streams:
        margins = _margins(stream, weights)
        if above is None:
            top = np.array([a + np.argmax(margins[a:b]) for a, b in zip(bounds[:-1], bounds[1:])])
        else:
            around = np.lib.stride_tricks.sliding_window_view(np.pad(margins, STARTS, constant_values=-np.inf), 2 * STARTS + 1)
            top = np.flatnonzero((margins > above) & (margins == around.max(1)))
        found.append((margins[top], _passages(stream, top)))
    margins, passages = zip(*found)
    return np.concatenate(margins), np.concatenate(passages)


def _loads(weights: np.ndarray, key: str):
    """Margin of the worst passage of each text, plus the logarithm of all that lie on the toxic side."""

    def load(stream: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        margins = _margins(stream, weights)
        return np.maximum.reduceat(margins, bounds[:-1]) + np.log1p(np.add.reduceat(np.clip(margins, 0, 1), bounds[:-1], dtype=np.float64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            loads = [load(*piece) for piece in _streams(batch.column("text"))]
            if loads:
                yield pa.record_batch({key: batch.column(key).cast(pa.int64()), "load": np.concatenate(loads)})

    return run
