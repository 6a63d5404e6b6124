"""Quality rules, and an isolation forest over what the rules measure.

The fixed rules catch texts that are too short or mostly repeat themselves.
For the rest, a forest of random splits is grown on the statistics of a sample
of texts: one that few splits set apart from the others is unlike them.  The
score from which a text counts as bad comes from labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemark.llm.text import buffer_of, map_texts, slices, sums_between, utf8

#: Words in a window that must not recur.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
SYMBOLS = b"#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_upper", "n_punctuation", "n_echoes"]
#: What the forest compares: a count, and what it is counted in.
SHARES = [("word_chars", "n_words"), ("n_symbols", "n_words"), ("n_upper", "word_chars"),
          ("n_punctuation", "n_words"), ("n_echoes", "n_words")]
#: Words or characters of an ordinary text that are added to each text, so that short ones don't stand out by chance.
PRIOR = 100


def _bytes_in(members: bytes) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(members)] = 1
    return table


SPACE = _bytes_in(b" \t\n\v\f\r")
TABLES = {"n_symbols": _bytes_in(SYMBOLS), "n_upper": _bytes_in(bytes(range(65, 91))),
          "n_punctuation": _bytes_in(b"!\"'(),-./:;?@[\\]^_`{}~+=")}


def repeated_words(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a window found twice or more in it.
    `words` are hashes of all texts' words, `ends` where each text's words end."""
    starts = np.concatenate([[0], ends[:-1]])
    text = np.repeat(np.arange(len(ends)), ends - starts)
    n = len(words) - WINDOW + 1
    if n < 1:
        return np.zeros(len(ends), np.int64)
    key = text[:n].astype(np.uint64)
    for i in range(WINDOW):
        key = key * np.uint64(0x9E3779B97F4A7C15) + words[i: i + n]
        key ^= key >> np.uint64(29)
    whole = np.flatnonzero(text[:n] == text[WINDOW - 1:])
    whole = whole[np.argsort(key[whole])]
    same = key[whole][1:] == key[whole][:-1]
    again = whole[np.append(same, False) | np.insert(same, 0, False)] if len(whole) else whole
    cover = np.zeros(len(words) + 1, np.int32)
    cover[again] += 1
    cover[again + WINDOW] -= 1
    return sums_between(np.cumsum(cover)[:-1] > 0, starts, ends)


def measure(raw: np.ndarray, offsets: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """COUNTS for each text."""
    starts, stops = offsets[:-1], offsets[1:]
    count = lambda table: sums_between(table[raw], starts, stops)
    words = [t.split() for t in texts]
    ends = np.cumsum([len(w) for w in words])
    hashes = np.fromiter((hash(w) for text in words for w in text), np.int64, int(ends[-1])).view(np.uint64)
    first = np.concatenate([[0], ends[:-1]])
    echo = np.append(hashes[1:] == hashes[:-1], False)
    lines = [[line for line in t.split(b"\n") if line.strip()] for t in texts]
    found = {
        "n_words": ends - first,
        "word_chars": sums_between((raw & 0xC0) != 0x80, starts, stops) - count(SPACE),
        "n_repeat_words": repeated_words(hashes, ends),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines]),
        "n_echoes": sums_between(echo, first, np.maximum(ends - 1, first)),
    } | {name: count(table) for name, table in TABLES.items()}
    return np.stack([found[name] for name in COUNTS], axis=1)


def rule_statistics(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """`key`, the counts that rules use, and base_failed: too few words, or too
    many in repeated windows.  Null and empty texts have no words and fail."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts = measure(*buffer_of(batch.column("text")), batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(key), *map(pa.array, counts.astype(np.int64).T)], [key, *COUNTS])

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in COUNTS)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return map_texts(docs.select(key, utf8(text).alias("text")), run, schema).withColumn("base_failed", failed)


def shares(counts: np.ndarray) -> np.ndarray:
    """SHARES of each text, such as symbols for each word."""
    c = dict(zip(COUNTS, counts.T.astype(float)))
    return np.stack([c[part] / np.maximum(c[whole], 1) for part, whole in SHARES], axis=1)


def departures(counts: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """What the forest sees of a text: how far each share is from the usual one, as a logarithm."""
    c = dict(zip(COUNTS, counts.T.astype(float)))
    return np.stack([np.log((c[part] + PRIOR * u + 1) / (c[whole] * u + PRIOR * u + 1))
                     for (part, whole), u in zip(SHARES, usual)], axis=1)


@dataclass(frozen=True)
class Forest:
    """Trees as arrays: per node the feature and value it splits at, its first
    child (the second follows), and the path length that a leaf stands for."""

    feature: np.ndarray
    split: np.ndarray
    child: np.ndarray
    length: np.ndarray
    path: float
    usual: np.ndarray | None = None
    threshold: float = 1.0

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; the shorter the paths that isolate a row, the higher."""
        total = np.zeros(len(rows))
        for feature, split, child, length in zip(self.feature, self.split, self.child, self.length):
            at = np.zeros(len(rows), np.int64)
            while (inner := child[at] > 0).any():
                right = rows[np.arange(len(rows)), feature[at]] > split[at]
                at = np.where(inner, child[at] + right, at)
            total += length[at]
        return 2.0 ** (-total / max(1, len(self.feature)) / self.path)


def _path(n: int) -> float:
    """Mean path length of an unsuccessful search among n rows."""
    return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else 1.0


def grow(rows: np.ndarray, trees: int = 100, sample: int = 256, seed: int = 3) -> Forest:
    """An isolation forest over `rows`."""
    rng = np.random.default_rng(seed)
    sample = min(sample, len(rows))
    size = 4 * max(1, sample)
    feature, child = np.zeros((trees, size), np.int64), np.zeros((trees, size), np.int64)
    split, length = np.zeros((trees, size)), np.zeros((trees, size))
    for t in range(trees):
        todo, used = [(0, rows[rng.choice(len(rows), sample, replace=False)], 0)], 1
        while todo:
            node, here, depth = todo.pop()
            low, high = here.min(axis=0), here.max(axis=0)
            varied = np.flatnonzero(high > low)
            if len(here) < 2 or depth >= np.log2(sample) or not len(varied):
                length[t, node] = depth + _path(len(here))
                continue
            f = rng.choice(varied)
            feature[t, node], split[t, node], child[t, node] = f, rng.uniform(low[f], high[f]), used
            right = here[:, f] > split[t, node]
            todo += [(used, here[~right], depth + 1), (used + 1, here[right], depth + 1)]
            used += 2
    return Forest(feature, split, child, length, max(1.0, _path(sample)))


def train(statistics: DataFrame, labels: DataFrame, key: str = "doc_id", quality: str = "quality",
          rows: int = 20_000) -> Forest | None:
    """Grow a forest on labelled rows and set the threshold that best tells good from bad.

    About `rows` labelled rows are used, drawn by a hash of the key, among
    those that pass the fixed rules.  Null labels are skipped.  Without good
    rows there is no forest, and without bad ones it finds nothing bad."""
    labelled = statistics.filter("not base_failed").join(labels.filter(F.col(quality).isNotNull()).select(key, quality), key)
    total = labelled.count()
    share = F.pmod(F.xxhash64(key), F.lit(1_000_003)) / 1_000_003
    drawn = labelled.filter(share < rows / max(1, total)).select(*COUNTS, quality, key).toPandas().sort_values(key)
    counts, good = drawn[COUNTS].to_numpy(), drawn[quality].to_numpy() > 0
    if not good.any():
        return None
    usual = np.median(shares(counts[good]), axis=0)
    seen = departures(counts, usual)
    forest = grow(seen)
    score = forest.score(seen)
    order = np.argsort(score)
    # Keeping the rows up to each place in the order: good ones kept less bad ones kept, as shares.
    gain = np.cumsum(np.where(good[order], 1 / good.sum(), -1 / max(1, (~good).sum())))
    best = int(np.argmax(gain))
    above = score[order[best + 1]] if best + 1 < len(order) else 1.0
    return replace(forest, usual=usual, threshold=float(score[order[best]] + above) / 2)


def judge(statistics: DataFrame, forest: Forest | None) -> DataFrame:
    """`statistics` with anomaly (0 to 1) and kept: false if the fixed rules
    failed the text, or its anomaly is above the forest's threshold.  Without
    a forest only the fixed rules decide."""
    columns = [c for c in statistics.columns if c not in ("anomaly", "kept")]
    schema = statistics.select(*columns, F.lit(0.0).alias("anomaly")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in COUNTS], axis=1)
            score = forest.score(departures(counts, forest.usual)) if forest and len(counts) else np.zeros(len(counts))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(score)], [*columns, "anomaly"])

    limit = forest.threshold if forest else 1.0
    return statistics.select(*columns).mapInArrow(run, schema).withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") <= limit))
