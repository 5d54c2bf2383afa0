"""Removal of passages that repeat an earlier document, found through difference-cover anchors.

Hashing every 50-word window of a corpus would move as many rows as it has words. Positions
whose remainder modulo PERIOD lies in a difference cover are enough: for any two positions some
shift below PERIOD puts both on the cover, so two equal 50-word windows always share an equal,
aligned run of `window - PERIOD + 1` words there. Only those anchors are shuffled first; windows
are compared in full only where an anchor repeats in another document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bouncebook.llm.words import Block, blocks

PERIOD = 31
#: Every difference modulo 31 occurs between two of these.
COVER = [0, 1, 3, 8, 12, 18]


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Drop every word covered by a `window`-word run that also starts in a document with a smaller doc_id.

    docs needs doc_id (long) and text. Returns one row per input row: doc_id, n_words, n_removed and
    kept, the remaining words joined by single spaces. Runs are judged on the input, so the
    order of removal plays no part. Null and blank texts have no words. Rows with a null doc_id
    are returned unchanged and remove nothing elsewhere; rows that share a doc_id never remove
    words from each other.
    """
    return _with_repeats(docs, window, _kept, "doc_id long, n_words long, n_removed long, kept string")


def repeat_digests(docs: DataFrame, window: int = 50) -> DataFrame:
    """As remove_repeats, with kept_sha256, the SHA-256 of the kept text, in place of the text."""
    return _with_repeats(docs, window, _digests, "doc_id long, n_words long, n_removed long, kept_sha256 string")


def _with_repeats(docs: DataFrame, window: int, finish, schema: str) -> DataFrame:
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    texts = docs.select("doc_id", "text")
    named = texts.where("doc_id is not null")
    dealt = named.repartition("doc_id")
    anchored = dealt.join(_marks(named.mapInArrow(_anchors(window), "doc_id long, h long"), "true"), "doc_id")
    repeated = _marks(anchored.mapInArrow(_runs(window), "doc_id long, h long"), "doc_id > first")
    unnamed = texts.where("doc_id is null").withColumn("marks", F.lit(None).cast("array<long>"))
    return dealt.join(repeated, "doc_id", "left").union(unnamed).mapInArrow(finish(window), schema)


def _marks(hashes: DataFrame, condition: str) -> DataFrame:
    """Per document, its hashes that occur in several documents and meet a condition on the first of them."""
    same = Window.partitionBy("h")
    seen = hashes.withColumns({"first": F.min("doc_id").over(same), "last": F.max("doc_id").over(same)})
    return seen.where("first < last").where(condition).groupBy("doc_id").agg(F.collect_list("h").alias("marks"))


def _distinct(block: Block, ids: np.ndarray, at: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
    """One row for each document and hash, from hashes at word positions."""
    text = block.text_of()[at]
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    return pa.record_batch({"doc_id": ids[block.rows.start + text[new]], "h": hashes[new].view(np.int64)})


def _starts(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Position in its text of every word, and whether `size` words of the text begin there."""
    lengths = np.diff(block.first)
    at = np.arange(len(block.hash)) - np.repeat(block.first[:-1], lengths)
    return at, at + size <= np.repeat(lengths, lengths)


def _anchor_places(block: Block, window: int) -> tuple[np.ndarray, np.ndarray]:
    at, fits = _starts(block, window - PERIOD + 1)
    fits &= np.repeat(np.diff(block.first) >= window, np.diff(block.first))
    places = np.flatnonzero(fits & np.isin(np.arange(PERIOD), COVER)[at % PERIOD])
    return places, block.windows(window - PERIOD + 1)[places] if len(places) else np.zeros(0, np.uint64)


def _anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for block in blocks(batch.column("text"), lower=False):
                yield _distinct(block, ids, *_anchor_places(block, window))

    return run


def _marked(block: Block, marks: pa.ListArray, at: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the places carry a hash that is in the marks of their own text."""
    own = marks.slice(block.rows.start, len(block.rows))
    flat = own.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    if not len(flat) or not len(at):
        return np.zeros(len(at), bool)
    sizes = own.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    salt = np.arange(len(block.rows), dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)  # makes hashes of different texts differ
    return np.isin(hashes ^ salt[block.text_of()[at]], flat ^ np.repeat(salt, sizes))


def _runs(window: int):
    """Hashes of the windows that hold a repeated anchor at a cover position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for block in blocks(batch.column("text"), lower=False):
                places, hashes = _anchor_places(block, window)
                hits = places[_marked(block, batch.column("marks"), places, hashes)]
                # A window starting at i holds the anchors at i to i + PERIOD - 1.
                change = np.zeros(len(block.hash) + 1, np.int64)
                np.add.at(change, np.maximum(hits - PERIOD + 1, block.first[:-1][block.text_of()[hits]]), 1)
                np.add.at(change, hits + 1, -1)
                starts = np.flatnonzero((np.cumsum(change[:-1]) > 0) & _starts(block, window)[1])
                yield _distinct(block, ids, starts, block.windows(window)[starts] if len(starts) else np.zeros(0, np.uint64))

    return run


def _removed(block: Block, marks: pa.ListArray, window: int) -> np.ndarray:
    """Whether each word lies in a window that an earlier document has too."""
    starts = np.flatnonzero(_starts(block, window)[1])
    starts = starts[_marked(block, marks, starts, block.windows(window)[starts] if len(starts) else np.zeros(0, np.uint64))]
    change = np.zeros(len(block.hash) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + window, -1)
    return np.cumsum(change[:-1]) > 0


def _finished(window: int, column: str, value):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), lower=False):
                removed = _removed(block, batch.column("marks"), window)
                counts = np.concatenate([[0], np.cumsum(removed)])[block.first]
                data, kept = block.data.tobytes(), []
                for i in range(len(block.rows)):
                    lo, hi = block.first[i], block.first[i + 1]
                    if counts[i + 1] == counts[i]:
                        words = data[block.start[lo] : block.end[hi - 1]].split() if hi > lo else []
                    else:
                        left = lo + np.flatnonzero(~removed[lo:hi])
                        words = [data[a:b] for a, b in zip(block.start[left].tolist(), block.end[left].tolist())]
                    kept.append(value(b" ".join(words)))
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(block.rows.start, len(block.rows)),
                    "n_words": np.diff(block.first).astype(np.int64),
                    "n_removed": np.diff(counts).astype(np.int64),
                    column: pa.array(kept, pa.string()),
                })

    return run


def _kept(window: int):
    return _finished(window, "kept", bytes.decode)


def _digests(window: int):
    return _finished(window, "kept_sha256", lambda kept: hashlib.sha256(kept).hexdigest())
