"""Texts scored by a hidden Markov language model trained on the whole corpus.

The SYMBOLS commonest words are emitted by latent states; all others share one symbol and
divide its probability by their own add-one frequencies, so the model has the full vocabulary
but a bounded table of parameters. Baum-Welch counts are summed over all partitions by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bouncebook.llm.tables import stored
from bouncebook.llm.words import Block, blocks, sums

STATES, SYMBOLS = 8, 8192
#: Commonest words whose counts every task holds; the counts of all others are joined.
KNOWN_WORDS = 1 << 17
#: Training ends when a pass over all texts adds less than this to the log-likelihood of a token.
SETTLED = 1e-4
#: Tokens that training works on at a time.
CHUNK = 1 << 17
#: Training cuts texts into runs of this many words, so that runs are processed side by side.
RUN = 64
END = 0x5BD1E995  # stands for the hash of the end token


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """log10 probability of every text under the model, and under a plain unigram model.

    docs needs doc_id and text; `training` marks the rows to learn from. Tokens are words, A-Z
    in lower case, and one end after each text; null and empty texts are the end alone. Returns a row
    per row of docs: doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (unigrams with add-one smoothing and one unknown word) and score. Repeated rows
    are scored and counted each on their own.
    """
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("text", F.lit("")).alias("text"))
    learned = docs.where(training).select(F.coalesce("text", F.lit("")).alias("text"))
    counts = stored(learned.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total = counts.agg(F.sum("n"), F.count("*")).first()
    n_tokens, n_words = total[0] or 0, total[1]
    top = counts.orderBy(F.desc("n"), "word").limit(KNOWN_WORDS).toArrow()
    words = _Words(top["word"].to_numpy().view(np.uint64), top["n"].to_numpy())
    inner = words.n[: SYMBOLS - 1].sum()
    rare_total = int(n_tokens - inner + max(0, n_words - SYMBOLS + 1) + 1)  # of add-one counts of words without a symbol
    model = _train(learned, words, n_tokens)
    scored = stored(texts.mapInArrow(_scores(words, model, rare_total), "doc_id long, text_key long, tokens long, known long, base double, score double"))
    rare = texts.mapInArrow(_rare_words(words), "doc_id long, text_key long, word long, times long").join(counts, "word")
    rare = rare.groupBy("doc_id", "text_key").agg(F.sum("times").alias("rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("gain"))
    copies = scored.groupBy("doc_id", "text_key").agg(F.count("*").alias("copies"))
    same = lambda left, right: left["doc_id"].eqNullSafe(right["id"]) & (left["text_key"] == right["key"])
    rare = rare.toDF("id", "key", "rare", "gain")
    rare = copies.join(rare, same(copies, rare)).select("id", "key", (F.col("rare") / F.col("copies")).cast("long").alias("rare"), (F.col("gain") / F.col("copies")).alias("gain"))
    gain = F.coalesce("gain", F.lit(0.0))
    return scored.join(rare, same(scored, rare), "left").select(
        "doc_id", F.col("tokens").alias("n_tokens"), (F.col("known") + F.coalesce("rare", F.lit(0))).alias("n_known"), F.lit(int(n_tokens)).cast("long").alias("train_tokens"),
        (F.col("base") + gain - F.col("tokens") * float(np.log10(n_tokens + n_words + 1))).alias("base_score"), (F.col("score") + gain).alias("score"),
    )


class _Words:
    """The commonest words by falling count, found by the low bits of their hashes."""

    def __init__(self, hashes: np.ndarray, n: np.ndarray):
        self.hashes, self.n = np.append(hashes, np.uint64(0)), np.append(n, 0)
        bits = 22
        self.mask, self.slots = np.uint64((1 << bits) - 1), np.full(1 << bits, len(hashes), np.int32)
        place = (hashes & self.mask).astype(np.int64)
        self.slots[place[::-1]] = np.arange(len(hashes), dtype=np.int32)[::-1]
        late = np.flatnonzero(self.slots[place] != np.arange(len(hashes)))  # words whose slot a commoner one has
        self.late = late[np.argsort(hashes[late])]

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """Rank of each word; len(n) - 1 for words that aren't held."""
        none = len(self.n) - 1
        rank = self.slots[(hashes & self.mask).astype(np.int64)].astype(np.int64)
        miss = np.flatnonzero(self.hashes[rank] != hashes)
        rank[miss] = none
        if len(self.late) and len(miss):
            keys = self.hashes[self.late]
            at = np.minimum(np.searchsorted(keys, hashes[miss]), len(keys) - 1)
            hit = keys[at] == hashes[miss]
            rank[miss[hit]] = self.late[at[hit]]
        return rank


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, with the end after each text, and where each text begins."""
    first = block.first + np.arange(len(block.first))
    hashes = np.insert(block.hash, block.first[1:], np.uint64(END))
    return hashes, first


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the words of each stretch of some millions of tokens."""
    held, size = [], 0
    for batch in batches:
        for block in blocks(batch.column("text"), lower=True):
            held.append(_tokens(block)[0])
            size += len(held[-1])
            if size > 4_000_000:
                yield _counted(held)
                held, size = [], 0
    if held:
        yield _counted(held)


def _counted(held: list[np.ndarray]) -> pa.RecordBatch:
    words, n = np.unique(np.concatenate(held), return_counts=True)
    return pa.record_batch({"word": words.view(np.int64), "n": n.astype(np.int64)})


def _rare_words(words: _Words):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column("doc_id"), batch.column("text_key")
            for block in blocks(batch.column("text"), lower=True):
                rare = np.flatnonzero(words.ranks(block.hash) == len(words.n) - 1)
                text, hashes = block.text_of()[rare], block.hash[rare]
                order = np.lexsort((hashes, text))
                text, hashes = text[order], hashes[order]
                new = np.flatnonzero(np.concatenate([[True], (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])])) if len(text) else np.zeros(0, np.int64)
                rows = pa.array(block.rows.start + text[new])
                yield pa.record_batch({"doc_id": ids.take(rows), "text_key": keys.take(rows), "word": hashes[new].view(np.int64), "times": np.diff(np.append(new, len(text))).astype(np.int64)})

    return run


def _train(learned: DataFrame, words: _Words, n_tokens: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, transition and emission probabilities."""
    share = np.append(n_tokens - words.n[: SYMBOLS - 1].sum(), words.n[: SYMBOLS - 1]) + 0.5
    share = np.pad(share, (0, SYMBOLS - len(share)), constant_values=0.5)
    random = np.random.default_rng(7)
    emit = share * random.gamma(2.0, size=(STATES, SYMBOLS))
    model = (np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.1 / (STATES - 1)) + np.eye(STATES) * (0.9 - 0.1 / (STATES - 1)), emit / emit.sum(1, keepdims=True))
    encoded = stored(learned.mapInArrow(_encoded(words), "symbols binary"))
    before, now = -np.inf, -np.inf
    while n_tokens and (before == -np.inf or now - before >= SETTLED * n_tokens):
        rows = encoded.mapInArrow(_expectations(model), "state int, part int, n array<double>")
        rows = rows.select("state", "part", F.posexplode("n").alias("at", "n")).groupBy("state", "part", "at").agg(F.sum("n").alias("n")).toArrow()
        whole = np.zeros((STATES, 2, max(SYMBOLS, STATES + 2)))
        whole[rows["state"].to_numpy(), rows["part"].to_numpy(), rows["at"].to_numpy()] = rows["n"].to_numpy()
        model = _reestimated([whole[:, 0, STATES], whole[:, 0, :STATES], whole[:, 1, :SYMBOLS]], share)
        before, now = now, whole[0, 0, STATES + 1]
    return model


def _reestimated(counts: list[np.ndarray], share: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    start, move, emit = counts[0] + 0.1, counts[1] + 0.1, counts[2] + 20 * share / share.sum()
    return start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True)


def _symbols(ranks: np.ndarray) -> np.ndarray:
    """Symbol 0 stands for all words but the SYMBOLS - 1 commonest."""
    return np.where(ranks < SYMBOLS - 1, ranks + 1, 0)


def _encoded(words: _Words):
    """The symbols of each text, as 16-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), lower=True):
                hashes, first = _tokens(block)
                symbols = _symbols(words.ranks(hashes)).astype(np.int16)
                yield pa.record_batch({"symbols": pa.Array.from_buffers(pa.binary(), len(first) - 1, [None, pa.py_buffer((first * 2).astype(np.int32)), pa.py_buffer(symbols)])})

    return run


def _expected(symbols: np.ndarray, model: tuple) -> list[np.ndarray]:
    """Expected starts, moves and emissions by state, over runs of RUN tokens, and their log-likelihood."""
    start, move, emit = (m.astype(np.float32) for m in model)
    rest = len(symbols) % RUN
    symbols = np.ascontiguousarray(np.pad(symbols, (0, -len(symbols) % RUN)).reshape(-1, RUN).T)
    likely = np.stack([emit.take(now, 1) for now in symbols])  # time, state, run
    if rest:
        likely[rest:, :, -1] = 1  # padding says nothing
    ahead, scale = np.empty_like(likely), np.empty(symbols.shape, np.float32)
    now = start[:, None] * likely[0]
    for t in range(RUN):
        if t:
            now = (move.T @ ahead[t - 1]) * likely[t]
        scale[t] = now.sum(0)
        np.divide(now, scale[t], out=ahead[t])
    moves, back = np.zeros(move.shape), np.ones(likely.shape[1:], np.float32)
    for t in range(RUN - 1, 0, -1):
        after = likely[t] * back / scale[t]
        np.multiply(ahead[t], back, out=likely[t])  # from here on the probability of each state
        whole = -1 if rest and t >= rest else None  # the padded run has ended
        moves += ahead[t - 1, :, :whole] @ after[:, :whole].T
        back = move @ after
    likely[0] = ahead[0] * back
    if rest:
        likely[rest:, :, -1] = 0
    flat = symbols.ravel()
    return [likely[0].sum(1), moves * move, np.stack([np.bincount(flat, likely[:, s].ravel(), SYMBOLS) for s in range(len(start))]), np.log(scale).sum(dtype=np.float64)]


def _expectations(model: tuple):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            texts = batch.column("symbols").cast(pa.large_binary())
            lo, hi = np.frombuffer(texts.buffers()[1], np.int64)[[texts.offset, texts.offset + len(texts)]] // 2
            symbols = np.frombuffer(texts.buffers()[2] or b"", np.int16)[lo:hi]
            for at in range(0, len(symbols), CHUNK):
                found = _expected(symbols[at : at + CHUNK], model)
                total = found if total is None else [a + b for a, b in zip(total, found)]
        if total is not None:
            start, move, emit, likelihood = total
            parts = [np.append(m, [s, likelihood]) for m, s in zip(move, start)] + list(emit)
            yield pa.record_batch({"state": pa.array([*range(STATES)] * 2, pa.int32()), "part": pa.array([0] * STATES + [1] * STATES, pa.int32()), "n": pa.array(parts, pa.list_(pa.float64()))})

    return run


def _scores(words: _Words, model: tuple, rare_total: int):
    """Both scores of every text but for the counts of the words that `words` lacks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = len(words.n) - 1
        gain = np.log10(words.n + 1)
        for batch in batches:
            ranks, lengths = [], []
            for block in blocks(batch.column("text"), lower=True):
                hashes, first = _tokens(block)
                ranks.append(words.ranks(hashes).astype(np.int32))
                lengths.append(np.diff(first))
            if not ranks:
                continue
            ranks, lengths = np.concatenate(ranks), np.concatenate(lengths)
            first = np.concatenate([[0], np.cumsum(lengths)])
            rare = ranks >= SYMBOLS - 1
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"), "tokens": lengths.astype(np.int64),
                "known": sums(ranks != none, first).astype(np.int64), "base": sums(gain[ranks], first),
                "score": _forward(_symbols(ranks), first, model) + sums(np.where(rare, gain[ranks] - np.log10(rare_total), 0), first),
            })

    return run


def _forward(symbols: np.ndarray, first: np.ndarray, model: tuple) -> np.ndarray:
    """log10 likelihood of each text by the scaled forward recursion, all texts side by side."""
    start, move, emit = model
    by_symbol = np.ascontiguousarray(emit.T)
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    begin, lengths = first[:-1][order], lengths[order]
    alive = np.searchsorted(-lengths, -np.arange(lengths[0]), "left")  # texts longer than t
    score, now = np.zeros(len(lengths)), np.broadcast_to(start, (len(lengths), len(start)))
    for t in range(lengths[0]):
        n = alive[t]
        now = (now[:n] @ move if t else now[:n]) * by_symbol[symbols[begin[:n] + t]]
        scale = now.sum(1)
        now /= scale[:, None]
        score[:n] += np.log10(scale)
    result = np.empty(len(lengths))
    result[order] = score
    return result
