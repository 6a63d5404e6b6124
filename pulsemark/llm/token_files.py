"""Files of token ids that give single documents without decompressing the rest.

A file is a series of zstandard frames, one for each document, with a
checksum each, holding its ids as little-endian unsigned 32-bit integers.  A
seek table follows in a skippable frame, so any zstandard tool still unpacks
the whole file:

    keys     n signed 64-bit integers, ascending
    sizes    n unsigned 32-bit integers, bytes of each compressed frame
    counts   n unsigned 32-bit integers, ids of each document
    footer   n, ids in the file, first key (64 bits each) and 8 bytes "seekids1"

Spark's own text writer puts the frames down, one a row, so files reach any
storage it knows and a lost executor leaves no half-written file.  The row
separator it insists on is an empty skippable frame.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulsemark.llm.text import map_texts, slices, utf8

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
SEPARATOR = struct.pack("<II", 0x184D2A50, 0)
TABLE = 0x184D2A5E
FOOTER = "<QQq8s"
FOOTER_SIZE = struct.calcsize(FOOTER)
MAGIC = b"seekids1"
#: Stands for a null key in a file.
NO_KEY = -(1 << 63)


def read_tokenizer(folder: str | None = None, name: str = VOCABULARY) -> str:
    """A tokenizer file of `folder`, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Codes(dict):
    """Numbers words in the order they come, and lists the ones that are new."""

    def __init__(self):
        super().__init__()
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        self.new.append(word)
        return code


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white
    space, remembering the ids of words it has met.

    At most `remembered` words are kept; beyond that it starts afresh."""

    def __init__(self, definition: str, remembered: int = 700_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        seen = self.tokenizer.normalizer.normalize_str if self.tokenizer.normalizer else str
        self.folds_case = seen("AZ") == "az"
        # Whether "word.," is merged as "word" and ".,", so that common words need no normalizing.
        self.parts_words = [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(seen("az.,"))] == ["az", ".,"]
        self.remembered = remembered
        self.clear()

    def clear(self) -> None:
        self.codes = Codes()
        self.tails: dict[bytes, list[int]] = {b"": []}
        self.ids, self.ends = np.zeros(1 << 20, np.uint32), np.zeros(1 << 18, np.int64)

    def _merge(self, piece: bytes) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(piece.decode())]

    def _core(self, core: bytes, first: int, new: list[list[int]]) -> list[int]:
        """The ids of a word without its tail, from the word's own entry if it has
        one: `new` has the ids of the words from number `first` on."""
        code = self.codes.get(core)
        if code is None or code >= first + len(new):
            return self._merge(core)
        return new[code - first] if code >= first else self.ids[self.ends[code]: self.ends[code + 1]].tolist()

    def _learn(self, words: list[bytes]) -> None:
        """Append the ids of new words, which are numbered last."""
        ids: list[list[int]] = []
        other = []
        n = len(self.codes) - len(words)
        for word in words:
            core = word.rstrip(b".,")
            if self.parts_words and core.isalpha() and (self.folds_case or core.islower()):
                tail = word[len(core):]
                if tail not in self.tails:
                    self.tails[tail] = self._merge(tail)
                ids.append(self._core(core, n, ids) + self.tails[tail])
            else:
                other.append(len(ids))
                ids.append([])
        found = self.tokenizer.encode_batch_fast([words[i].decode() for i in other], add_special_tokens=False)
        for i, encoded in zip(other, found):
            ids[i] = encoded.ids
        first = self.ends[n]
        ends = first + np.cumsum([len(i) for i in ids])
        while len(self.ends) <= n + len(words):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        while len(self.ids) < ends[-1]:
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ends[n + 1: n + 1 + len(words)] = ends
        self.ids[first: ends[-1]] = np.fromiter(chain.from_iterable(ids), np.uint32, int(ends[-1] - first))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text's ids end."""
        if len(self.codes) > self.remembered:
            self.clear()
        words = [(t.lower() if self.folds_case else t).split() for t in texts]
        lengths = [len(w) for w in words]
        codes = np.fromiter(map(self.codes.__getitem__, chain.from_iterable(words)), np.int64, sum(lengths))
        if self.codes.new:
            self._learn(self.codes.new)
            self.codes.new = []
        sizes = self.ends[codes + 1] - self.ends[codes]
        stops = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.ends[codes] - stops + sizes, sizes) + np.arange(stops[-1] if len(stops) else 0)]
        return ids, np.concatenate([[0], stops])[np.cumsum(lengths)]


@lru_cache(maxsize=1)
def encoder(definition: str) -> WordEncoder:
    """One encoder for each Python worker, kept from task to task."""
    return WordEncoder(definition)


def _frames(definition: str, end_id: int, level: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, pack = encoder(definition), zstandard.ZstdCompressor(level=level, write_checksum=True)
        keys, sizes, counts = [], [], []
        for batch in slices(batches, "text"):
            ids, stops = coder.encode(batch.column("text").to_pylist())
            starts = np.concatenate([[0], stops[:-1]])
            ends = np.array([end_id], "<u4").tobytes()
            frames = [pack.compress(ids[a:b].astype("<u4").tobytes() + ends) for a, b in zip(starts, stops)]
            keys.append(batch.column("key").fill_null(NO_KEY).to_numpy(zero_copy_only=False))
            sizes.append(np.array([len(f) for f in frames], "<u4"))
            counts.append((stops - starts + 1).astype("<u4"))
            yield pa.RecordBatch.from_arrays([pa.array(frames, pa.binary())], ["frame"])
        if keys:
            key, count = np.concatenate(keys).astype("<i8"), np.concatenate(counts)
            table = key.tobytes() + np.concatenate(sizes).tobytes() + count.tobytes()
            table += struct.pack(FOOTER, len(key), int(count.sum()), int(key[0]), MAGIC)
            yield pa.RecordBatch.from_arrays([pa.array([struct.pack("<II", TABLE, len(table)) + table])], ["frame"])

    return run


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = END_ID, text: str = "text",
                      key: str = "doc_id", level: int = 3) -> None:
    """Encode every text of `docs`, add `end_id` to each, and write them to new
    files in `path` in ascending order of `key`, an integer; null keys come first.

    A null text is empty and consists of its end id.  Repeated rows are
    written as often as they come.  Other columns are left out."""
    rows = docs.select(F.col(key).cast("long").alias("key"), utf8(text).alias("text"))
    rows = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    (map_texts(rows, _frames(definition, end_id, level), "frame binary").select(F.col("frame").cast("string"))
     .write.mode("errorifexists").option("lineSep", SEPARATOR.decode("ascii")).text(path))


def seek_table(content: memoryview) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, counts and frame bounds (start, stop) of a file's documents."""
    end = len(content) - len(SEPARATOR) - FOOTER_SIZE
    n, _, _, magic = struct.unpack_from(FOOTER, content, end)
    if magic != MAGIC:
        raise ValueError("not a token file: its footer is missing")
    keys = np.frombuffer(content, "<i8", n, end - 16 * n)
    sizes = np.frombuffer(content, "<u4", n, end - 8 * n).astype(np.int64)
    stops = np.cumsum(sizes + len(SEPARATOR)) - len(SEPARATOR)
    return keys, np.frombuffer(content, "<u4", n, end - 4 * n).astype(np.int64), np.stack([stops - sizes, stops], 1)


def _documents(wanted: frozenset[int] | None) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content")):
                data = memoryview(content.as_buffer())
                keys, counts, bounds = seek_table(data)
                starts = np.cumsum(counts) - counts
                asked = np.arange(len(keys)) if wanted is None else np.flatnonzero(np.isin(keys, list(wanted)))
                for at in range(0, len(asked), 1000):
                    some = asked[at: at + 1000]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([path] * len(some)), pa.array(keys[some], mask=keys[some] == NO_KEY),
                        pa.array(starts[some]), pa.array(counts[some]),
                        pa.array([unpack.decompress(data[a:b]) for a, b in bounds[some]], pa.binary()),
                    ], ["path", "key", "start", "n_tokens", "ids"])

    return run


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id", only: list[int] | None = None) -> DataFrame:
    """`key`, start (ids of all documents before it), n_tokens and ids of the
    documents in `path`, or of those in `only`; other frames stay compressed.
    A damaged frame fails its checksum and the read."""
    files = spark.read.format("binaryFile").load(path).filter("length > 0")
    footer = F.hex(F.substring("content", -FOOTER_SIZE - len(SEPARATOR), FOOTER_SIZE))
    word = lambda i: F.conv(F.concat(*[F.substring(footer, 16 * i + 15 - 2 * b, 2) for b in range(8)]), 16, -10).cast("long")
    before = Window.orderBy("first", "path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("path", word(1).alias("n"), word(2).alias("first")).select(
        "path", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    found = files.select("path", "content").mapInArrow(
        _documents(None if only is None else frozenset(only)),
        "path string, key long, start long, n_tokens long, ids binary")
    # A path and a number for each file are small beside the files; the ids stay where they are.
    return found.join(F.broadcast(offsets), "path").select(
        F.col("key").alias(key), (F.col("offset") + F.col("start")).alias("start"), "n_tokens", "ids")
