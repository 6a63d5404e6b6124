"""Language identification with one Bloom filter for all languages.

Every slot of the filter holds one bit per language.  The slots that an
n-gram hashes to, combined with AND, are the set of languages whose filter
contains it, so two look-ups answer for all languages at once.  A text's
votes per language are the popcounts of these sets over its n-grams, less
those expected from false positives.  N-grams without a letter tell nothing
and are left out.

Training counts n-grams over a bounded random sample of labelled texts; an
n-gram enters a language's filter when it is not rare there and is at least
`contrast` times as frequent as in the language where it is most frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemark.llm.text import buffer_of, map_texts, slices, sums_between

UNDETERMINED = "und"
GRAM = 4
#: The n-gram without a letter.
BLANK = 0x20202020
#: Least share of a text's n-grams that its language knows.  Held-out texts had 0.76 or more in their language,
#: and single texts in five other languages 0.14 or less.
LEAST_FIT = 0.4
#: N-grams with a letter that a text needs before its fit can speak against every known language.
ENOUGH = 32
HASHES = (0x9E3779B1, 0x85EBCA77)

#: Each byte as n-grams see it: a-z for A-Z, letters and non-ASCII bytes as they are, a space for the rest.
FOLDED = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


@dataclass(frozen=True)
class LanguageFilter:
    """Slots by word of 64 languages, each language's false-positive rate, and
    the language to assume when no n-gram tells."""

    languages: list[str]
    slots: np.ndarray
    false_positives: np.ndarray
    usual: int


def grams(raw: np.ndarray) -> np.ndarray:
    """The code of the four bytes that start at each position but the last three."""
    b = FOLDED[raw]
    return b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24 if len(b) >= GRAM else np.zeros(0, np.uint32)


def places(codes: np.ndarray, bits: int) -> list[np.ndarray]:
    return [(codes * np.uint32(h)) >> np.uint32(32 - bits) for h in HASHES]


def _padded(text: str) -> Column:
    """The text with a separator at each end, so that short words have n-grams too."""
    return F.concat(F.lit("\n"), F.coalesce(F.col(text), F.lit("")), F.lit("\n")).cast("binary")


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        raw, offsets = buffer_of(batch.column("text"))
        codes = grams(raw)
        langs = np.array(batch.column("lang").to_pylist(), dtype=object)
        row = np.repeat(np.arange(len(langs)), np.diff(offsets))[: len(codes)]
        inside = (np.arange(len(codes)) + GRAM <= offsets[1:][row]) & (codes != BLANK)
        for lang in sorted(set(langs)):
            found, counts = np.unique(codes[inside & (langs == lang)[row]], return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(counts)],
                ["lang", "gram", "n"])


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
          docs_per_language: int = 3000, min_rate: float = 1e-5, contrast: float = 0.4,
          bits: int = 18) -> LanguageFilter:
    """Learn the filter from rows with a label.

    About `docs_per_language` rows of each language are used, drawn by a hash
    of `key`.  `min_rate` bounds what reaches the driver: a language has at
    most 1 / min_rate n-grams that frequent.  Null labels and texts are
    skipped; without any labelled row the filter knows no language."""
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.filter("lang is not null and text is not null")
    sizes = rows.groupBy("lang").count()
    draw = F.pmod(F.xxhash64("key", "text"), F.lit(1_000_003)) / 1_000_003
    sample = (rows.join(F.broadcast(sizes), "lang").filter(draw < docs_per_language / F.col("count"))
              .select("lang", _padded("text").alias("text")))
    counted = (map_texts(sample, _count_grams, "lang string, gram long, n long")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counted.groupBy("lang").agg(F.sum("n").alias("total"))
    rates = counted.join(totals, "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("rate"))
    rates = rates.filter(F.col("rate") >= min_rate)
    tops = rates.groupBy("gram").agg(F.max("rate").alias("top"))
    kept = rates.join(tops, "gram").filter(F.col("rate") >= contrast * F.col("top")).select("lang", "gram").toPandas()
    usual = sizes.orderBy(F.desc("count"), "lang").limit(1).collect()

    languages = sorted(set(kept.lang) | {r.lang for r in usual})
    slots = np.zeros((max(1, -(-len(languages) // 64)), 1 << bits), np.uint64)
    rate = np.zeros(len(languages))
    for i, name in enumerate(languages):
        codes = kept.gram[kept.lang == name].to_numpy().astype(np.uint32)
        for at in places(codes, bits):
            slots[i // 64, at] |= np.uint64(1 << i % 64)
        rate[i] = np.mean(slots[i // 64] >> np.uint64(i % 64) & np.uint64(1)) ** len(HASHES)
    return LanguageFilter(languages, slots, rate, languages.index(usual[0].lang) if usual else -1)


def lettered_grams(codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's number of n-grams with a letter, and where its n-grams start and stop."""
    starts = np.minimum(offsets[:-1], len(codes))
    stops = np.clip(offsets[1:] - GRAM + 1, starts, len(codes))
    return sums_between(codes != BLANK, starts, stops), starts, stops


def votes(model: LanguageFilter, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per row and language, its n-grams that the language's filter contains,
    corrected for false positives."""
    codes = grams(raw)
    n, starts, stops = lettered_grams(codes, offsets)
    out = np.zeros((len(starts), len(model.languages)))
    at = places(codes, int(model.slots.shape[1]).bit_length() - 1)
    for word, slots in enumerate(model.slots):
        found = np.where(codes != BLANK, slots[at[0]] & slots[at[1]], np.uint64(0))
        for i in range(word * 64, min(len(model.languages), word * 64 + 64)):
            hits = sums_between((found >> np.uint64(i % 64)).astype(np.uint8) & 1, starts, stops)
            out[:, i] = np.maximum(0, (hits - n * model.false_positives[i]) / max(1e-9, 1 - model.false_positives[i]))
    return out


def identify(docs: DataFrame, model: LanguageFilter, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """lang_pred, score, fit and n_grams for every row of `docs`, beside `row`, which holds the columns in `keep`.

    score is the winner's share of all votes, and fit its votes as a share of
    the text's `n_grams` that have a letter: low when no known language fits.  A null text, or one without a
    letter, is `und` with score 0, and so is everything when the model knows
    no language; a text without a known n-gram gets the usual language with
    score 0.  Ties go to the first language in code-point order."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 19):
            raw, offsets = buffer_of(batch.column("text"))
            n = lettered_grams(grams(raw), offsets)[0]
            lettered = batch.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
            names, score = np.full(len(lettered), UNDETERMINED, object), np.zeros(len(lettered))
            fit = np.zeros(len(lettered))
            if model.languages:
                found = votes(model, raw, offsets)
                total = found.sum(axis=1)
                best = np.where(total > 0, found.argmax(axis=1), model.usual)
                names[lettered] = np.array(model.languages, object)[best[lettered]]
                score = np.where(lettered & (total > 0), found.max(axis=1) / np.maximum(total, 1e-9), 0.0)
                fit = np.where(lettered, found.max(axis=1) / np.maximum(n, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(names, pa.string()), pa.array(score), pa.array(fit), pa.array(n.astype(np.int64))],
                ["row", "lang_pred", "score", "fit", "n_grams"])

    rows = docs.select(F.struct(*keep).alias("row"), _padded(text).alias("text"),
                       F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    schema = rows.select("row", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("fit"),
                         F.lit(0).cast("long").alias("n_grams")).schema
    return map_texts(rows, predict, schema)
