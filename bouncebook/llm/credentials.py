"""Secrets in texts: certain ones by their form, weak candidates by the parts of a login near them."""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bouncebook.llm.tables import broadcast_if_small, stored

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_IDENTIFIER = re.compile(r"""(?:user_?(?:name|id)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@+_.-]{3,})""", re.ASCII | re.IGNORECASE)
_ENDPOINT = re.compile(r"""(?:https?|ssh|ftp|jdbc:\w+|postgres|mysql|redis|mongodb)://[^\s"'<>]+""")
_LONG_VALUE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9a-z+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}={0,2}")
#: In the order in which spans with one start are listed. The first three are reported wherever they occur.
KINDS = ["assign", "access", "hex", "weak", "identifier", "endpoint"]
_PART = "array<struct<start: long, kind: int, end: long>>"


def find_secrets(docs: DataFrame, scope: int = 200) -> DataFrame:
    """Spans of secrets in every text, in code points with exclusive ends.

    docs needs doc_id and text. Certain secrets are assigned values of 12 or more characters,
    access key ids of 18 or more, and runs of 16 or more hexadecimal digits. Shorter assigned
    values and long mixed-case values are weak: they are reported, with the identifiers and
    endpoints around them, only if an identifier (a user, account or access key id) starts within
    `scope` characters of them and an endpoint or a second such identifier does too. Returns a row
    per row of docs: doc_id, text_key (a hash of the text), certain and linked, both arrays of (start, kind, end) in order, with
    kind an index of KINDS. Null and empty texts have no spans.
    """
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    with_parts = rows.mapInArrow(_parts, f"doc_id long, text_key long, certain {_PART}, parts {_PART}").transform(stored)
    parts = with_parts.where(F.size("parts") > 0).distinct().select("doc_id", "text_key", F.explode("parts").alias("part")).select("doc_id", "text_key", "part", F.col("part.start").alias("start"), F.col("part.kind").alias("kind")).withColumn("cell", F.floor(F.col("start") / scope))
    weak, support = parts.where(F.col("kind") == KINDS.index("weak")), parts.where(F.col("kind") != KINDS.index("weak"))
    linked = _near(_near(weak, support.where(F.col("kind") != KINDS.index("endpoint")), scope, 1), support, scope, 2)
    linked = linked.union(_near(support.where(F.col("kind") != KINDS.index("access")), linked, scope, 1))
    linked = linked.groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("part")).alias("linked")).withColumnsRenamed({"doc_id": "linked_id", "text_key": "linked_key"})
    found = with_parts.join(linked, F.col("doc_id").eqNullSafe(F.col("linked_id")) & F.col("text_key").eqNullSafe(F.col("linked_key")), "left")
    return found.select("doc_id", "text_key", "certain", F.coalesce("linked", F.array().cast(_PART)).alias("linked"))


def redact(docs: DataFrame, mark: str = "[removed]") -> DataFrame:
    """docs with every secret found in its texts replaced by `mark`; all other columns stay as they are.

    Spans that overlap or touch become one mark.
    """
    found = find_secrets(docs).where("size(certain) + size(linked) > 0").select(F.col("doc_id").alias("__id"), "text_key", F.array_union("certain", "linked").alias("__spans"))
    found = broadcast_if_small(stored(found.dropDuplicates(["__id", "text_key"])))
    marked = docs.join(found, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64(docs["text"]) == found["text_key"]), "left").select(*(docs[c] for c in docs.columns), "__spans")
    return marked.mapInArrow(_redacted(mark), docs.schema)


def _redacted(mark: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, columns = batch.column("__spans"), {n: batch.column(n) for n in batch.schema.names if n != "__spans"}
            texts = columns["text"].to_pylist()
            for row in np.flatnonzero(spans.is_valid().to_numpy(zero_copy_only=False)).tolist():
                text, kept, end = texts[row], [], 0
                for span in sorted(spans[row].as_py(), key=lambda s: s["start"]):
                    if span["start"] > end or not kept:
                        kept += [text[end : span["start"]], mark]
                    end = max(end, span["end"])
                texts[row] = "".join(kept) + text[end:]
            columns["text"] = pa.array(texts, columns["text"].type)
            yield pa.record_batch(columns)

    return run


def listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _near(parts: DataFrame, others: DataFrame, scope: int, times: int) -> DataFrame:
    """The parts with at least `times` others (1 or 2) starting within scope of them.

    Starts are joined by cells of `scope` characters. Of a neighbouring cell, the side next to the part
    is in scope, so the first two and last two starts of each cell tell whether there are two; no pairs
    of parts are formed however many a text holds.
    """
    cells = others.groupBy("doc_id", "text_key", "cell").agg(F.array_sort(F.collect_set("start")).alias("all"))
    outer = F.array_union(F.slice("all", 1, 2), F.slice("all", -2, 2)).alias("starts")
    cells = cells.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key"), outer, F.explode(F.array(F.col("cell") - 1, F.col("cell"), F.col("cell") + 1)).alias("near"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")) & (F.col("cell") == F.col("near"))
    hits = F.size(F.filter("starts", lambda s: F.abs(s - F.col("start")) <= scope))
    return parts.join(cells, same).groupBy(*parts.columns).agg(F.sum(hits).alias("hits")).where(F.col("hits") >= times).select(parts.columns)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())])
    for batch in batches:
        certain, parts = [], []
        for text in batch.column("text"):
            sure, maybe = _spans(text.as_py() or "")
            certain.append(sure)
            parts.append(maybe)
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"), "certain": pa.array(certain, pa.list_(kind)), "parts": pa.array(parts, pa.list_(kind))})


def _spans(text: str) -> tuple[list, list]:
    """Certain secrets, and the parts that may make up a login, each as (start, kind, end)."""
    assigned = list(_ASSIGN.finditer(text)) if ":" in text or "=" in text else []
    access = [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 18]
    sure = sorted([(m.start(), 0, m.end()) for m in assigned if len(m[2]) >= 12] + access + [(m.start(), 2, m.end()) for m in _HEX.finditer(text)])
    names = [(m.start(), 4, m.end()) for m in _IDENTIFIER.finditer(text)] if ":" in text or "=" in text else []
    if not names and not access:
        return sure, []
    weak = [(m.start(), 3, m.end()) for m in assigned if len(m[2]) < 12]
    taken = sorted((a, b) for a, _, b in sure + names + weak)
    for m in _LONG_VALUE.finditer(text):
        at = bisect(taken, (m.end(),))
        if not at or max(b for _, b in taken[max(0, at - 3) : at]) <= m.start():
            weak.append((m.start(), 3, m.end()))
    if not weak:
        return sure, []
    return sure, sorted(weak + names + access + [(m.start(), 5, m.end()) for m in _ENDPOINT.finditer(text)])
