"""Ranked search for the texts that share the most telling terms with a query.

The index is a table with a row for each block of texts: its terms in sorted
order, and for each term the texts that hold it and how often.  A text's score
is the sum of its impacts for the query's terms, in integers, so that every
run ranks alike.

Before a set of queries runs, each block gets bounds for them over ranges of a
few texts: the highest impact of each term, and for pairs of terms a list of
the ranges in which some text holds both, with their highest joint impact.
Rare terms seldom meet, so the highest of the joint and the two single impacts
lies far below the sum of the single ones.  The sum of these bounds over a
query's pairs rules out ranges, and then single texts, that can't reach the
k-th best score found so far.  What is ruled out scores strictly lower, so the
result is that of scoring everything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemark.llm.text import map_texts, slices, utf8
from pulsemark.session import run_folder

#: Bytes that stand between terms become a space; upper-case letters become lower-case ones.
FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
#: Texts for which one bound is kept.
RANGE = 32
#: Bytes of text in a block of the index, and queries that are searched at once.
BLOCK, QUERIES = 8 << 20, 1000
NO_KEY = np.iinfo(np.int64).max
#: Files hold each block by itself.  Writers and readers keep whole row groups in memory, and by
#: default a writer looks at their size only after 100 rows, which here are megabytes each.
BY_BLOCK = {"compression": "zstd", "parquet.block.row.count.limit": "1"}

POSTING = np.dtype([("term", "<i4"), ("doc", "<i4"), ("times", "<i4")])
#: The highest impact of a term or pair in a range.
BOUND = np.dtype([("of", "<i4"), ("range", "<i4"), ("impact", "<i8")])


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(FOLDED).split()


def build_index(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """A row for each block of texts: keys, lengths (terms of each text, with
    repeats), terms, in_texts (how many texts hold each term) and postings.

    `key` is an integer; rows without one are indexed like the others.  A null
    text has no terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", BLOCK):
            numbers: dict[bytes, int] = {}
            found = []
            for t in batch.column("text").to_pylist():
                found.append([numbers.setdefault(w, len(numbers)) for w in terms_of(t)])
            lengths = np.array(list(map(len, found)), np.int64)
            terms = sorted(numbers)
            place = np.empty(len(terms), np.int64)
            place[[numbers[t] for t in terms]] = np.arange(len(terms))
            occurrences = place[np.fromiter((w for words in found for w in words), np.int64, lengths.sum())] << 32
            code, times = np.unique(occurrences | np.repeat(np.arange(len(lengths)), lengths), return_counts=True)
            postings = np.empty(len(code), POSTING)
            postings["term"], postings["doc"], postings["times"] = code >> 32, code & 0xFFFFFFFF, times
            in_texts = np.bincount(postings["term"], minlength=len(terms))
            one = [batch.column("key").cast(pa.int64()).to_pylist(), lengths.tolist(), terms, in_texts.tolist(), postings.tobytes()]
            yield pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(one, shape)], schema=shape)

    shape = pa.schema([("keys", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("terms", pa.list_(pa.binary())),
                       ("in_texts", pa.list_(pa.int64())), ("postings", pa.binary())])
    return map_texts(docs.select(F.col(key).alias("key"), utf8(text).alias("text")), run,
                     "keys array<long>, lengths array<long>, terms array<binary>, in_texts array<long>, postings binary",
                     batch_rows=8000, batch_bytes=BLOCK)


class Workload:
    """A set of queries as numbers: distinct terms by weight, how often each
    query has them, and the pairs whose joint impacts are worth keeping.

    A query's terms are paired in the order of their weights: the rarest with
    the next, and so on."""

    def __init__(self, queries: list[list[bytes]], in_texts: dict[bytes, int], texts: int, length: int):
        self.texts, self.length = texts, length
        known = sorted(in_texts)
        self.numbers = {t: i for i, t in enumerate(known)}
        ratio = np.array([(2 * texts + 2) / (2 * in_texts[t] + 1) for t in known])
        self.weights = np.floor(1000 * np.log(ratio)).astype(np.int64)
        of, first, second, times = [], [], [], []
        for number, terms in enumerate(queries):
            distinct, counts = np.unique([self.numbers[t] for t in terms if t in self.numbers], return_counts=True)
            order = np.argsort(-self.weights[distinct.astype(int)], kind="stable")
            distinct, counts = distinct.astype(int)[order].tolist(), counts[order].tolist()
            for at in range(0, len(distinct), 2):
                pair = distinct[at: at + 2]
                of.append(number)
                first.append(pair[0])
                second.append(pair[-1])  # a term left over is paired with itself, zero times
                times.append((counts[at], counts[at + 1] if len(pair) == 2 else 0))
        self.of, self.times = np.array(of, np.int64), np.array(times, np.int64).reshape(-1, 2)
        ends = np.stack([first, second], axis=1).astype(np.int64) if of else np.zeros((0, 2), np.int64)
        self.pairs, self.pair = np.unique(ends, axis=0, return_inverse=True)

    def impacts(self, terms: np.ndarray, times: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        norm = 75 + 25 * lengths * self.texts // max(self.length, 1)
        return self.weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * norm))


def _highest(of: np.ndarray, docs: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """The highest impact for each number and range; the rows come sorted."""
    bounds = np.zeros(0, BOUND)
    if len(of):
        code = of.astype(np.int64) << 32 | docs // RANGE
        starts = np.flatnonzero(np.diff(code, prepend=-1))
        bounds = np.empty(len(starts), BOUND)
        bounds["of"], bounds["range"] = code[starts] >> 32, code[starts] & 0xFFFFFFFF
        bounds["impact"] = np.maximum.reduceat(impacts, starts)
    return bounds


def add_bounds(index: DataFrame, work: Workload) -> DataFrame:
    """For each block, the postings of the workload's terms with their impacts,
    the highest impacts of the terms, and the lists of its pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            number = np.array([work.numbers.get(t, -1) for t in row["terms"]], np.int64)
            found = np.frombuffer(row["postings"], POSTING)
            terms = number[found["term"]]
            terms, found = terms[terms >= 0], found[terms >= 0]  # both vocabularies are sorted, so these are too
            docs, lengths = found["doc"].astype(np.int64), np.array(row["lengths"], np.int64)
            impacts = work.impacts(terms, found["times"].astype(np.int64), lengths[docs])
            code = terms * len(lengths) + docs
            starts = np.searchsorted(terms, np.arange(len(work.weights) + 1))
            sizes = np.diff(starts)
            rare = np.where(sizes[work.pairs[:, 0]] <= sizes[work.pairs[:, 1]], work.pairs.T, work.pairs.T[::-1])
            n = sizes[rare[0]]
            one = np.arange(n.sum()) + np.repeat(starts[rare[0]] - np.cumsum(n) + n, n)
            sought = np.repeat(rare[1], n) * len(lengths) + docs[one]
            other = np.minimum(np.searchsorted(code, sought), max(len(code) - 1, 0))
            met = code[other] == sought if len(code) else np.zeros(0, bool)
            pair = np.repeat(np.arange(len(n)), n)[met]
            columns = [[row["keys"]], [code.tobytes()], [impacts.tobytes()], [_highest(terms, docs, impacts).tobytes()],
                       [_highest(pair, docs[one[met]], impacts[one[met]] + impacts[other[met]]).tobytes()]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.list_(pa.int64())), *[pa.array(c, pa.binary()) for c in columns[1:]]],
                ["keys", "postings", "impacts", "singles", "pairs"])

    return map_texts(index, run, "keys array<long>, postings binary, impacts binary, singles binary, pairs binary",
                     batch_bytes=BLOCK)


class Best:
    """The k best texts of each query so far, the smaller key first among equals."""

    def __init__(self, queries: int, k: int):
        self.k, self.scores, self.keys = k, [np.zeros(0, np.int64)] * queries, [np.zeros(0, np.int64)] * queries
        self.least = np.ones(queries, np.int64)

    def add(self, query: int, scores: np.ndarray, keys: np.ndarray) -> None:
        scores, keys = np.append(self.scores[query], scores), np.append(self.keys[query], keys)
        best = np.lexsort((keys, -scores))[: self.k]
        self.scores[query], self.keys[query] = scores[best], keys[best]
        if len(best) == self.k:
            self.least[query] = max(1, scores[best[-1]])


def search_block(row: dict, work: Workload, best: Best) -> int:
    """Add a block's texts to the best ones; returns how many were scored in full."""
    keys = np.array([NO_KEY if k is None else k for k in row["keys"]], np.int64)
    code, impacts = np.frombuffer(row["postings"], np.int64), np.frombuffer(row["impacts"], np.int64)
    n, ranges = len(keys), -(-len(keys) // RANGE)
    tables = []
    for name, size in (("singles", len(work.weights)), ("pairs", len(work.pairs))):
        table, bounds = np.zeros((size, ranges), np.int64), np.frombuffer(row[name], BOUND)
        table[bounds["of"], bounds["range"]] = bounds["impact"]
        tables.append(table)
    ends = work.pairs[work.pair]
    (one, two), joint, (q, r) = (tables[0][ends[:, 0]], tables[0][ends[:, 1]]), tables[1][work.pair], work.times.T[:, :, None]
    shared = np.minimum(q, r)
    both = np.where((joint > 0) & (r > 0), shared * joint + (q - shared) * one + (r - shared) * two, 0)
    bound = np.maximum(np.maximum(q * one, r * two), both)
    starts = np.flatnonzero(np.diff(work.of, prepend=-1))
    total = np.add.reduceat(bound, starts, axis=0) if len(starts) else np.zeros((0, ranges), np.int64)
    span, scored = np.arange(n) // RANGE, 0
    for at in np.flatnonzero((total >= best.least[work.of[starts]][:, None]).any(axis=1)):
        query = work.of[starts[at]]
        units = np.arange(starts[at], starts[at + 1] if at + 1 < len(starts) else len(work.of))
        units = units[np.argsort(-bound[units].max(axis=1), kind="stable")]
        rest, score, left = total[at].copy(), np.zeros(n, np.int64), None
        for unit in units:
            if left is None and rest.max() < best.least[query]:  # a text without any term so far can't get there
                left = np.flatnonzero(score)
            if left is not None:
                left = left[score[left] + rest[span[left]] >= best.least[query]]
                if not len(left):
                    break
            for term, times in zip(ends[unit], work.times[unit]):
                if not times:
                    continue
                if left is None:
                    a, b = np.searchsorted(code, (term * n, (term + 1) * n))
                    score[code[a:b] - term * n] += times * impacts[a:b]
                else:
                    sought = term * n + left
                    there = np.minimum(np.searchsorted(code, sought), len(code) - 1)
                    score[left] += np.where(code[there] == sought, times * impacts[there], 0)
            rest -= bound[unit]
        left = np.flatnonzero(score) if left is None else left
        scored += len(left)
        left = left[score[left] >= best.least[query]]
        if len(left):
            best.add(query, score[left], keys[left])
    return scored


def _search(indexed: DataFrame, work: Workload, queries: int, k: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(queries, k)
        for batch in batches:
            for row in batch.to_pylist():
                search_block(row, work, best)
        found = [np.repeat(np.arange(queries), list(map(len, best.keys))), np.concatenate(best.keys), np.concatenate(best.scores)]
        part = TaskContext.get().partitionId() if TaskContext.get() else 0
        yield pa.RecordBatch.from_arrays([*map(pa.array, found), pa.array(np.full(len(found[0]), part))],
                                         ["query", "key", "score", "part"])

    rows = map_texts(indexed, run, "query long, key long, score long, part long", batch_bytes=BLOCK)
    order = (F.desc("score"), F.asc("key"))
    some = Window.partitionBy("query", F.col("part") % 64).orderBy(*order)
    rows = rows.withColumn("rank", F.row_number().over(some)).filter(F.col("rank") <= k)
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).filter(F.col("rank") <= k)


def search(docs: DataFrame, queries: DataFrame, k: int = 20, text: str = "text", key: str = "doc_id",
           query_text: str = "text", query_key: str = "item_id") -> DataFrame:
    """For each row of `queries` its `k` best texts: `query_key`, rank, `key`
    and score; fewer if fewer score above zero, equal scores by rising `key`.

    Queries are searched in sets of up to 1,000, each over the whole index.
    Texts without a key rank after equals with one.  Repeated queries and
    repeated texts count each for itself; null ones match nothing."""
    spark = docs.sparkSession
    folder = run_folder(spark, "search")
    build_index(docs, text, key).write.options(**BY_BLOCK).parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    length = F.expr("aggregate(lengths, 0L, (a, x) -> a + x)")
    texts, total = index.agg(F.sum(F.size(F.filter("lengths", lambda x: x > 0))), F.sum(length)).first()
    found, block, number = None, [], 0
    asked = queries.select(F.col(query_key).alias("id"), utf8(query_text).alias("text"))
    for row in _and_end(asked.toLocalIterator()):
        if row is not None:
            block.append((row["id"], terms_of(bytes(row["text"]))))
        if block and (row is None or len(block) == QUERIES):
            work = Workload([t for _, t in block], _in_texts(index, {t for _, terms in block for t in terms}), texts or 0, total or 0)
            add_bounds(index, work).write.options(**BY_BLOCK).parquet(f"{folder}/bounds-{number}")
            ids = spark.createDataFrame([(n, i) for n, (i, _) in enumerate(block)],
                                        f"query long, id {asked.schema['id'].dataType.simpleString()}")
            best = _search(spark.read.parquet(f"{folder}/bounds-{number}"), work, len(block), k).join(F.broadcast(ids), "query")
            found, block, number = best if found is None else found.union(best), [], number + 1
    if found is None:
        found = asked.select("id", F.lit(0).alias("rank"), F.lit(0).alias("key"), F.lit(0).alias("score")).limit(0)
    return found.select(F.col("id").alias(query_key), F.col("rank").cast("int").alias("rank"),
                        F.when(F.col("key") != int(NO_KEY), F.col("key")).cast(docs.schema[key].dataType).alias(key),
                        F.col("score").cast("long").alias("score"))


def _and_end(rows: Iterator) -> Iterator:
    yield from rows
    yield None


def _in_texts(index: DataFrame, terms: set[bytes]) -> dict[bytes, int]:
    """In how many texts each of a block of queries' terms is; absent terms are left out."""
    spark = index.sparkSession
    asked = spark.createDataFrame([(bytearray(t),) for t in terms], "term binary")
    held = index.select(F.explode(F.arrays_zip("terms", "in_texts")).alias("x")).select("x.terms", "x.in_texts")
    rows = held.join(F.broadcast(asked), held.terms == asked.term).groupBy("term").agg(F.sum("in_texts").alias("n"))
    return {bytes(r["term"]): r["n"] for r in rows.toLocalIterator()}
