"""Text quality by regularised quadratic discriminant analysis of document statistics.

Spark sums the statistics and their products for each class; the two Gaussians are fitted from
those few sums, so labels of any number train in one aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bouncebook.llm.tables import stored
from bouncebook.llm.words import Block, blocks, sums

STATISTICS = ["words", "word_bytes", "distinct", "repeats", "capitals", "digits", "symbols", "marks", "lines", "short_words"]


def score_quality(docs: DataFrame, labels: DataFrame, to_pool: float = 0.2, to_sphere: float = 0.02) -> DataFrame:
    """Probability that each text is of good quality.

    docs needs doc_id and text, labels (doc_id, label) with labels 0 and 1. Each
    class covariance is shrunk by `to_pool` to the pooled one, then by `to_sphere` to its mean
    variance. Returns a row per row of docs: doc_id and score. Null and empty texts are scored by
    their statistics, all zero; with repeated doc_ids each row is scored by its own text. Without
    labels of both classes nothing can be learned, and every text scores 0.5.
    """
    found = stored(docs.select("doc_id", "text").mapInArrow(_statistics, "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS)))
    model = _fit(found.join(labels, "doc_id"), to_pool, to_sphere)
    return found.mapInArrow(_scores(*model), "doc_id long, score double") if model else found.select("doc_id", F.lit(0.5).alias("score"))


def _fit(rows: DataFrame, to_pool: float, to_sphere: float) -> tuple | None:
    """For each class: log prior less half the log determinant, mean, inverse Cholesky factor."""
    pairs = list(combinations_with_replacement(STATISTICS, 2))
    totals = rows.groupBy("label").agg(F.count("*").alias("n"), *(F.sum(s).alias(s) for s in STATISTICS), *(F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in pairs)).orderBy("label").collect()
    if [r["label"] for r in totals] != [0, 1]:
        return None
    means, spreads = [], []
    for r in totals:
        mean, square = np.array([r[s] for s in STATISTICS]) / r["n"], np.zeros((len(STATISTICS),) * 2)
        for a, b in pairs:
            i, j = STATISTICS.index(a), STATISTICS.index(b)
            square[i, j] = square[j, i] = r[f"{a}*{b}"] / r["n"]
        means.append(mean)
        spreads.append(square - np.outer(mean, mean))
    n = np.array([r["n"] for r in totals])
    pooled = np.tensordot(n / n.sum(), spreads, 1)
    scale = np.sqrt(np.diag(pooled) + 1e-9)  # the sphere is one in standardised statistics
    model = []
    for mean, spread, share in zip(means, spreads, n / n.sum()):
        shrunk = ((1 - to_pool) * spread + to_pool * pooled) / np.outer(scale, scale)
        shrunk = (1 - to_sphere) * shrunk + to_sphere * np.trace(shrunk) / len(scale) * np.eye(len(scale))
        factor = np.linalg.cholesky(shrunk)
        model.append((np.log(share) - np.log(np.diag(factor)).sum(), mean / scale, np.linalg.inv(factor)))
    return scale, model


def _scores(scale: np.ndarray, model: list):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([batch.column(s).to_numpy() for s in STATISTICS], 1) / scale
            low, high = (base - 0.5 * (((x - mean) @ inverse.T) ** 2).sum(1) for base, mean, inverse in model)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "score": 1 / (1 + np.exp(np.clip(low - high, -500, 500)))})

    return run


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column("text"), lower=False):
            yield pa.record_batch({"doc_id": batch.column("doc_id").slice(block.rows.start, len(block.rows)), **_measure(block)})


def _measure(block: Block) -> dict[str, np.ndarray]:
    """The statistics as logarithms or square roots of shares, which are closer to normal."""
    data, text = block.data, block.text_of()
    words, size = np.diff(block.first), np.maximum(np.diff(block.bounds), 1)
    some = np.maximum(words, 1)
    share = lambda where: np.sqrt(sums(where, block.bounds) / size)
    order = np.lexsort((block.hash, text))
    h, t = block.hash[order], text[order]
    new, again = np.ones(len(h), bool), np.zeros(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (t[1:] != t[:-1])
    again[1:] = (block.hash[1:] == block.hash[:-1]) & (text[1:] == text[:-1])
    length = block.end - block.start
    letter = ((data | 32) >= 97) & ((data | 32) <= 122)
    return {
        "words": np.log1p(words),
        "word_bytes": np.log1p(sums(length, block.first) / some),
        "distinct": np.log1p(sums(new, block.first)) - np.log1p(words),
        "repeats": np.sqrt(sums(again, block.first) / some),
        "capitals": share((data >= 65) & (data <= 90)),
        "digits": share((data >= 48) & (data <= 57)),
        "symbols": share((data > 32) & (data < 128) & ~letter & ~np.isin(data, np.frombuffer(b"0123456789.,;:!?()-'" + b'"', np.uint8))),
        "marks": share(np.isin(data, np.frombuffer(b"!?", np.uint8))),
        "lines": np.log1p(sums(data == 10, block.bounds)),
        "short_words": np.sqrt(sums(length <= 2, block.first) / some),
    }
