"""Language identification that weighs the text against what its markup, address and host suggest.

The text's likelihood under each language comes from byte trigrams. How far declared languages
and address suffixes can be trusted, and which languages a host publishes, is learned from all
rows by grouped aggregation, with hosts smoothed towards their domain and domains towards the corpus.
A background of mixed-up bytes competes with the languages, so that text in none of them is noticed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bouncebook.llm.tables import stored
from bouncebook.llm.words import mix, sums

TRIGRAMS = 1 << 16
#: Texts are read in blocks of about this size, so memory stays flat; a longer text is one block.
BLOCK_BYTES = 512 << 10
#: Neighbouring trigrams overlap, so their log-likelihoods count this much only, and no more than MOST in all.
TEMPER, MOST = 0.3, 200.0
#: Rows of the wider group that count as much as a host's own.
PRIOR_ROWS = 20.0


def identify(rows: DataFrame, samples: DataFrame) -> DataFrame:
    """Most probable language of every row.

    rows needs id, text, declared (language named by the markup), suffix (end of the address),
    host and domain, any of them null; samples (text, lang) teach the trigrams of every
    language they name. Returns id, text_key (a hash that tells apart rows sharing an id),
    language, probability (against the other languages and none of them) and n_letters (bytes of letters), with a
    row per input row. A row without letters is judged by the other evidence; without any evidence it gets the
    corpus's commonest language. Without any samples, language and probability are null.
    """
    named = samples.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    names = sorted(r["lang"] for r in named.select("lang").distinct().collect())
    if not names:
        letters = F.octet_length(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x00-@\[-`{-\x7f]", "")).cast("long")
        return rows.select("id", F.xxhash64("text").alias("text_key"), F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"), letters.alias("n_letters"))
    counts = named.mapInArrow(_trigram_counts(names), "lang int, code int, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toArrow()
    table = np.full((TRIGRAMS, len(names)), 0.5)
    table[counts["code"].to_numpy(), counts["lang"].to_numpy()] += counts["n"].to_numpy()
    table = table / table.sum(0)
    table = np.log(np.column_stack([table, _background(table)])).astype(np.float32)
    evidence = ["declared", "suffix", "host", "domain"]
    clean = lambda c: F.lower(F.trim(F.coalesce(F.col(c).cast("string"), F.lit("")))).alias(c)
    likely = stored(rows.select("id", F.xxhash64("text").alias("text_key"), *map(clean, evidence), "text").mapInArrow(_likelihoods(table), "id long, text_key long, declared string, suffix string, host string, domain string, n_letters long, foreign double, likelihood array<double>, guess array<double>"))
    guesses = likely.where("n_letters > 0 and foreign < 0").select(*evidence, F.posexplode("guess").alias("at", "p"))
    whole = np.ones(len(names))
    for row in guesses.groupBy("at").agg(F.sum("p").alias("p")).collect():
        whole[row["at"]] += row["p"]
    corpus = F.array(*map(F.lit, (whole / whole.sum()).tolist()))

    def smoothed(level: str, wider: DataFrame | None) -> DataFrame:
        """Share of each language in each group of a level, as an array."""
        keys = [level] if wider is None else ["domain", level]
        groups = guesses.groupBy(*keys, "at").agg(F.sum("p").alias("p")).groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("at", "p"))).alias("own"), F.sum("p").alias("n"))
        groups = groups if wider is None else groups.join(wider, "domain")
        share = F.zip_with("own", corpus if wider is None else F.col("domain_share"), lambda s, up: (s["p"] + PRIOR_ROWS * up) / (F.col("n") + PRIOR_ROWS))
        return groups.select(*keys, share.alias(f"{level}_share"))

    judged = likely.join(smoothed("host", smoothed("domain", None)), ["domain", "host"], "left").join(smoothed("declared", None), "declared", "left").join(smoothed("suffix", None), "suffix", "left")
    scores = F.zip_with("likelihood", corpus, lambda s, c: s + F.log(c))
    for level in ("host", "declared", "suffix"):
        # A group's share over the corpus's share is the likelihood ratio that its mark contributes.
        ratio = F.when(F.col(level) != "", F.zip_with(f"{level}_share", corpus, lambda s, c: F.log(s / c)))
        scores = F.zip_with(scores, F.coalesce(ratio, F.array_repeat(F.lit(0.0), len(names))), lambda s, more: s + more)
    judged = judged.select("id", "text_key", "n_letters", "foreign", scores.alias("scores"))
    best = F.array_max(F.zip_with("scores", F.array(*map(F.lit, names)), lambda s, name: F.struct(s.alias("score"), name.alias("language"))))
    total = F.aggregate("scores", F.lit(0.0), lambda sum, s: sum + F.exp(s))
    judged = judged.select("id", "text_key", "n_letters", "foreign", best.alias("best"), total.alias("total"))
    return judged.select("id", "text_key", F.col("best.language").alias("language"), (F.exp("best.score") / F.col("total") / (1 + F.exp("foreign"))).alias("probability"), "n_letters")


def _background(table: np.ndarray) -> np.ndarray:
    """Probability of every trigram in text of no language.

    Half of it is even over all trigrams, half has bytes in random order: letters from a to z, spaces
    as often as five of them, and now and then a byte of a non-ASCII letter. Spaces alone say nothing for or
    against a language.
    """
    share = np.zeros(256)
    share[97:123], share[32], share[128:] = 0.85 / 31, 0.85 * 5 / 31, 0.15 / 128
    used = np.flatnonzero(share)
    first, second, third = (c[used] for c in _CODES)
    found = np.bincount((first[:, None, None] ^ second[:, None] ^ third).ravel(), np.einsum("i,j,k->ijk", *[share[used]] * 3).ravel(), TRIGRAMS)
    found = found / 2 + 0.5 / TRIGRAMS
    blank = _CODES[0][32] ^ _CODES[1][32] ^ _CODES[2][32]
    found[blank] = table[blank].max()
    return found


def _trigrams(texts: pa.Array) -> Iterator[tuple[range, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, trigram codes, where each row's codes begin, and its letters; A-Z in lower case, other ASCII than letters as spaces."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + BLOCK_BYTES, "right")) - 1)
        part = _FOLD[data[offsets[lo] : offsets[hi]]]
        codes = np.zeros(len(part), np.int32)
        if len(part) > 2:
            codes[:-2] = _CODES[0][part[:-2]] ^ _CODES[1][part[1:-1]] ^ _CODES[2][part[2:]]
        bounds = offsets[lo : hi + 1] - offsets[lo]
        yield range(lo, hi), codes, bounds, sums(part != 32, bounds).astype(np.int64)
        lo = hi


_FOLD = np.array([b | 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)
_CODES = (mix(np.arange(1, 769, dtype=np.uint64)) & np.uint64(TRIGRAMS - 1)).astype(np.int32).reshape(3, 256)


def _trigram_counts(names: list[str]):
    number = {name: i for i, name in enumerate(names)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(names), TRIGRAMS), np.int64)
        for batch in batches:
            langs = np.array([number.get(x, -1) for x in batch.column("lang").to_pylist()])
            for rows, codes, bounds, _ in _trigrams(batch.column("text")):
                which = np.repeat(langs[rows.start : rows.stop], np.diff(bounds))
                for lang in np.unique(which[which >= 0]):
                    found[lang] += np.bincount(codes[which == lang], minlength=TRIGRAMS)
        lang, code = np.nonzero(found)
        yield pa.record_batch({"lang": lang.astype(np.int32), "code": code.astype(np.int32), "n": found[lang, code]})

    return run


def _likelihoods(table: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, codes, bounds, letters in _trigrams(batch.column("text")):
                scores = np.stack([sums(table[:, i][codes], bounds) for i in range(table.shape[1])], 1) * TEMPER
                scores, none = scores[:, :-1], scores[:, -1]
                best = scores.max(1)
                foreign = np.where(letters > 0, np.clip(none - best, -MOST, MOST), -MOST)
                scores = np.maximum(scores - best[:, None], -MOST)
                part = batch.slice(rows.start, len(rows)).drop_columns(["text"])
                guess = np.exp(scores)
                guess /= guess.sum(1, keepdims=True)
                lists = [pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * scores.shape[1], x.ravel()) for x in (scores, guess)]
                yield pa.record_batch([*part.columns, pa.array(letters), pa.array(foreign), *lists], [*part.schema.names, "n_letters", "foreign", "likelihood", "guess"])

    return run
