"""How two tokenizers cut the same texts.

Both tokenizers' tokens cover the same bytes.  Two tokens are linked where
their byte ranges overlap, and a cut is a place where tokens of both end; the
tokens between two cuts form a group that stands for the same bytes in either
vocabulary.

All texts of a slice are merged in lockstep.  Each text is a lane with one
pointer into either token list.  A step links what every lane's pointers stand
on, notes a cut where both tokens end, and moves the pointers whose token ends
first; finished lanes drop out.  A long text would leave its lane running
alone, so texts are dealt out over lanes of a few hundred tokens, which start
at cuts.

How often a pair of ids is linked in the whole corpus is counted over slices:
a slice sends each of its pairs once, however many of its texts hold it, so a
pair that every text holds is no hot key.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemark.llm import byte_pairs
from pulsemark.llm.text import map_texts, slices

RANKS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"
#: A space that no token of either tokenizer reaches across from the left.
CUT = re.compile(r"(?<=\S) ")
#: Words whose ids a worker remembers.
WORDS = 600_000
#: Tokens of the first tokenizer after which a new lane starts at the next cut.
LANE = 256

RESULT = "n_a long, n_b long, n_groups long, n_links long, groups string, slice long, pairs binary, dictionary binary"
ENTRY = np.dtype([("a", "<i4"), ("b", "<i4"), ("texts", "<i4")])


def read_pieces(folder: str | None = None, name: str = PIECES) -> bytes:
    """A sentencepiece model of `folder`, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def piece_coder(model: bytes) -> tuple[sentencepiece.SentencePieceProcessor, list[bytes]]:
    """A model's coder and the bytes that each of its ids stands for."""
    coder = sentencepiece.SentencePieceProcessor(model_proto=model)

    def content(i: int) -> bytes:
        piece = coder.id_to_piece(i)
        if coder.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        return b"" if coder.is_control(i) or coder.is_unknown(i) else piece.replace("▁", " ").encode()

    return coder, [content(i) for i in range(coder.get_piece_size())]


class Words:
    """The ids of words with their leading space under both tokenizers.

    Neither tokenizer has a token that goes on from a character into a space
    after it, so the ids of a text are those of its words, and each tokenizer
    has to encode a word once only."""

    def __init__(self, ranks: bytes, pieces: bytes):
        self.coder, (self.piece, self.content) = byte_pairs.encoding(ranks), piece_coder(pieces)
        self.widths = (np.array([len(self.coder.decode_single_token_bytes(i)) for i in range(self.coder.n_vocab)]),
                       np.array(list(map(len, self.content))))
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, int] = {}
        self.ids = [np.zeros(0, np.int64), np.zeros(0, np.int64)]
        self.ends = [np.zeros(1, np.int64), np.zeros(1, np.int64)]

    def encode(self, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Parts of all ids on either side with the number of each word's.
        A word that the sentencepiece model would change has none."""
        text = " ".join(words)
        b = self.piece.encode(text, num_threads=1) if text else [self.piece.piece_to_id("▁")]
        if b"".join(map(self.content.__getitem__, b)) == b" " + text.encode():
            found = byte_pairs.ids_of(" " + text, self.coder).astype(np.int64), np.array(b)
            stops = np.cumsum([1 + len(w.encode()) for w in words])
            yield *found, *[np.diff(np.searchsorted(np.cumsum(width[ids]), stops) + 1, prepend=0)
                            for ids, width in zip(found, self.widths)]
        elif len(words) == 1:
            yield np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(1, np.int64)
        else:
            yield from self.encode(words[: len(words) // 2])
            yield from self.encode(words[len(words) // 2:])

    def learn(self, words: set[str]) -> None:
        whole = [w for w in words if w and not w[-1].isspace()]
        parts = [part for some in ([whole] if whole else []) for part in self.encode(some)]
        last = [w for w in words if not w or w[-1].isspace()]  # a text's end: it can't stand before another word
        parts += [part for w in last for part in self.encode([w])]
        self.numbers.update(zip(whole + last, range(len(self.numbers), len(self.numbers) + len(words))))
        for side in (0, 1):
            self.ids[side] = np.concatenate([self.ids[side], *[p[side] for p in parts]])
            self.ends[side] = np.concatenate([self.ends[side], self.ends[side][-1] + np.cumsum(np.concatenate([p[side + 2] for p in parts]))])

    def of(self, texts: list[str | None]) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Which texts have tokens, then for either side their ids end to end
        and the number of each text's."""
        if len(self.numbers) > WORDS:
            self.clear()
        split = [CUT.split(t) if t else [] for t in texts]
        if new := {w for words in split for w in words} - self.numbers.keys():
            self.learn(new)
        flat = np.array([self.numbers[w] for words in split for w in words], np.int64)
        lengths = [np.diff(ends)[flat] for ends in self.ends]
        bounds = np.cumsum([0, *map(len, split)])
        changed = np.add.reduceat(np.append(lengths[1] == 0, False), bounds[:-1]) > 0
        used = np.diff(bounds).astype(bool) & ~changed
        kept = np.repeat(used, np.diff(bounds))
        ids, counts = [], []
        for side in (0, 1):
            n, starts = lengths[side][kept], self.ends[side][flat[kept]]
            skipped = np.cumsum(n) - n
            ids.append(self.ids[side][np.arange(n.sum()) + np.repeat(starts - skipped, n)])
            total = np.concatenate([[0], np.cumsum(lengths[side])])
            counts.append((total[bounds[1:]] - total[bounds[:-1]])[used])
        return np.flatnonzero(used), ids, counts


@lru_cache(maxsize=1)
def words_of(ranks: bytes, pieces: bytes) -> Words:
    return Words(ranks, pieces)


def lanes(ends_a: np.ndarray, ends_b: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First tokens of either side and the last one of the first side for each
    lane.  `last` has the last token of each text on the first side."""
    at = np.arange(len(ends_a))
    near = at[at % LANE < 16]
    shared = near[ends_b[np.searchsorted(ends_b, ends_a[near])] == ends_a[near]]
    _, first = np.unique(shared // LANE, return_index=True)
    stops = np.union1d(last, shared[first])
    a = np.concatenate([[0], stops[:-1] + 1])
    return a, np.concatenate([[0], np.searchsorted(ends_b, ends_a[stops[:-1]]) + 1]), stops


def merge(ends_a: np.ndarray, ends_b: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Links as positions in `ends_a` and `ends_b`, then the tokens of either
    side that end at cuts.

    The ends are rising byte offsets over all texts, and both sides end
    together at the end of each text."""
    a, b, stop = lanes(ends_a, ends_b, last)
    links_a, links_b, cuts_a, cuts_b = [], [], [], []
    while len(a):
        links_a.append(a)
        links_b.append(b)
        end_a, end_b = ends_a[a], ends_b[b]
        cut = end_a == end_b
        cuts_a.append(a[cut])
        cuts_b.append(b[cut])
        going = ~cut | (a != stop)
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return tuple(map(np.concatenate, (links_a, links_b, cuts_a, cuts_b)))


@lru_cache(maxsize=1)
def _digits(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of all ids below `size`, right-aligned, and how many there are."""
    width = len(str(size))
    ids = np.arange(size)
    digits = np.stack([ids // 10 ** k % 10 for k in range(width - 1, -1, -1)], axis=1).astype(np.uint8) + 48
    return digits, np.maximum(1, np.ceil(np.log10(np.maximum(ids, 1) + 0.5))).astype(np.int64)


def groups_text(ids_a: np.ndarray, ids_b: np.ndarray, cuts_a: np.ndarray, cuts_b: np.ndarray,
                last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts' groups as `a1,a2|b1;a3|b2,b3` end to end, as bytes, and where
    each text's part ends.  `cuts_a` and `cuts_b` rise."""
    sizes_a, sizes_b = np.diff(cuts_a, prepend=-1), np.diff(cuts_b, prepend=-1)
    group_a, group_b = np.repeat(np.arange(len(cuts_a)), sizes_a), np.repeat(np.arange(len(cuts_b)), sizes_b)
    place_a = np.arange(len(ids_a)) + np.concatenate([[0], cuts_b + 1])[group_a]
    place_b = np.arange(len(ids_b)) + cuts_a[group_b] + 1
    n = len(ids_a) + len(ids_b)
    ids, mark = np.empty(n, np.int64), np.full(n, ord(","), np.uint8)
    ids[place_a], ids[place_b] = ids_a, ids_b
    mark[place_a[cuts_a]] = ord("|")
    mark[place_b[cuts_b]] = ord(";")
    digits, lengths = _digits(1 << 17)
    width = digits.shape[1]
    wide = np.empty((n, width + 1), np.uint8)
    wide[:, :width], wide[:, width] = digits[ids], mark
    length = lengths[ids]
    used = np.arange(width + 1) >= (width - length)[:, None]
    ends_of_texts = place_b[cuts_b[np.searchsorted(cuts_a, last)]]
    used[ends_of_texts, width] = False
    return wide[used], np.cumsum(used.sum(axis=1))[ends_of_texts]


def _pairs(texts: np.ndarray, a: np.ndarray, b: np.ndarray, n: int) -> tuple[list[bytes], bytes]:
    """For each of `n` texts its distinct linked pairs, as steps between their
    numbers in the slice's dictionary followed by how often each is linked;
    and the dictionary."""
    code, times = np.unique(texts.astype(np.int64) << 34 | a.astype(np.int64) << 17 | b, return_counts=True)
    pair = code & (1 << 34) - 1
    known, number, in_texts = np.unique(pair, return_inverse=True, return_counts=True)
    entries = np.empty(len(known), ENTRY)
    entries["a"], entries["b"], entries["texts"] = known >> 17, known & (1 << 17) - 1, in_texts
    bounds = np.searchsorted(code >> 34, np.arange(n + 1))
    packed = [np.concatenate([np.diff(number[x:y], prepend=0), times[x:y]]).astype("<u4").tobytes()
              for x, y in zip(bounds[:-1], bounds[1:])]
    return packed, entries.tobytes()


def align(docs: DataFrame, ranks: bytes, pieces: bytes, text: str = "text",
          keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """`row`, the columns in `keep`, and for each text:

    * n_a, n_b: its tokens under the byte-level ranks and the sentencepiece
      model; both read it with a leading space
    * n_groups, n_links: groups between cuts, and linked pairs of tokens
    * groups: the groups as text, `a1,a2|b1;a3|b2,b3`
    * slice, pairs, dictionary: what `count_links` reads

    A null or empty text, and one that the sentencepiece model does not keep
    byte for byte, has no tokens: counts of zero and empty groups.  Repeated
    rows come back as often as they came.  Each slice of texts adds a row that
    has its `dictionary` and nothing else; `count_links` drops these."""
    rows = docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, {RESULT}"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = words_of(ranks, pieces)
        serial = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 32
        for batch in slices(batches, "text", 2 << 20):
            serial += 1
            size = batch.num_rows
            texts, (a, b), tokens = known.of(batch.column("text").to_pylist())
            counts = np.zeros((4, size), np.int64)
            groups, ends = np.zeros(0, np.uint8), np.zeros(size, np.int64)
            packed, dictionary = [b""] * size, b""
            if len(texts):
                counts[:2, texts] = tokens
                last, of_a = np.cumsum(counts[0, texts]) - 1, np.repeat(texts, counts[0, texts])
                links_a, links_b, cuts_a, cuts_b = merge(*[np.cumsum(w[x]) for w, x in zip(known.widths, (a, b))], last)
                counts[2], counts[3] = np.bincount(of_a[cuts_a], minlength=size), np.bincount(of_a[links_a], minlength=size)
                groups, stops = groups_text(a, b, np.sort(cuts_a), np.sort(cuts_b), last)
                ends[texts] = np.diff(stops, prepend=0)
                packed, dictionary = _pairs(of_a[links_a], a[links_a], b[links_b], size)
            offsets = np.concatenate([[0], np.cumsum(ends)]).astype(np.int32)
            shown = pa.StringArray.from_buffers(size, pa.py_buffer(offsets), pa.py_buffer(groups))
            found = [*map(pa.array, counts), shown, pa.array(np.full(size, serial)), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *found, pa.nulls(size, pa.binary())], names)
            if dictionary:
                empty = [pa.nulls(1, x.type) for x in (batch.column("row"), *found)]
                empty[6] = pa.array([serial])
                yield pa.RecordBatch.from_arrays([*empty, pa.array([dictionary], pa.binary())], names)

    names = ["row", *[c.split()[0] for c in RESULT.split(", ")]]
    return map_texts(rows, run, schema)


def _entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, content in zip(batch.column("slice").to_pylist(), batch.column("dictionary").to_pylist()):
            known = np.frombuffer(content, ENTRY)
            columns = [np.full(len(known), at), np.arange(len(known), dtype=np.int32), *[known[c] for c in ENTRY.names]]
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns],
                                             ["slice", "number", *ENTRY.names])


def count_links(aligned: DataFrame) -> DataFrame:
    """The rows of `aligned` without slice, pairs and dictionary, and for each
    text:

    * n_best: its links whose pair of ids is in no fewer texts than any other
      pair with the same first id
    * count_sum: over its links, in how many texts the pair is linked

    `aligned` is a written table of what `align` returns: it is read twice,
    and the slices have to be the same.  Further columns stay as they are."""
    entries = (aligned.filter("dictionary is not null").select("slice", "dictionary")
               .mapInArrow(_entries, "slice long, number int, a int, b int, texts int"))
    counts = entries.groupBy("a", "b").agg(F.sum("texts").alias("count"))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))  # one row for each id of a vocabulary
    counts = counts.join(F.broadcast(highest), "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    weighed = entries.join(counts, ["a", "b"]).select("slice", "number", "count", "best")
    texts = aligned.filter("dictionary is null").drop("dictionary")
    kept = [c for c in texts.columns if c not in ("slice", "pairs")]
    schema = texts.select(*kept, F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum")).schema

    def run(texts: pa.Table, weighed: pa.Table) -> pa.Table:
        count, best = np.zeros(len(weighed), np.int64), np.zeros(len(weighed), np.int64)
        number = weighed.column("number").to_numpy()
        count[number], best[number] = weighed.column("count").to_numpy(), weighed.column("best").to_numpy()
        sums = np.zeros((2, len(texts)), np.int64)
        for at, packed in enumerate(texts.column("pairs").to_pylist()):
            steps, times = np.frombuffer(packed, "<u4").astype(np.int64).reshape(2, -1)
            pairs = np.cumsum(steps)
            sums[:, at] = best[pairs] @ times, count[pairs] @ times
        return texts.select(kept).append_column("n_best", pa.array(sums[0])).append_column("count_sum", pa.array(sums[1]))

    return texts.groupBy("slice").cogroup(weighed.groupBy("slice")).applyInArrow(run, schema)
