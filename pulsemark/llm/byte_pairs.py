"""Byte-level BPE encoding and decoding with the tiktoken library.

Long texts are encoded in parts.  They are cut only between a non-space
character and a space or line break: the split pattern never matches across
such a place and never looks behind it, so the ids are those of the whole text.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemark.llm.text import map_texts, slices

#: How the rank files expect a text to be split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SAFE = re.compile(r"\S(?=[ \n])")
RANKS = "byte_bpe_multi_50k.tiktoken"


def read_ranks(folder: str | None = None, name: str = RANKS) -> bytes:
    """A rank file of `folder`, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The encoding of a rank file's content; each Python worker builds it once."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def parts(text: str, size: int = 1 << 16) -> Iterator[str]:
    """`text` in parts of about `size` characters, cut at safe places only."""
    start = 0
    while len(text) - start > size and (cut := SAFE.search(text, start + size)):
        yield text[start: cut.end()]
        start = cut.end()
    yield text[start:]


def ids_of(text: str, coder: tiktoken.Encoding) -> np.ndarray:
    return np.concatenate([coder.encode_to_numpy(part, disallowed_special=()) for part in parts(text)])


def encode(docs: DataFrame, ranks: bytes, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns in `keep` and `ids`, the token ids as little-endian unsigned
    32-bit integers; a kept column named ids is replaced.

    A null or empty text has no ids.  Repeated rows come back as often as they came."""
    rows = docs.select(F.struct(*keep).alias("row"), F.col(text).alias("text"))
    schema = rows.select("row", F.lit(b"").alias("ids")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(ranks)
        for batch in slices(batches, "text"):
            ids = [ids_of(t, coder).astype("<u4").tobytes() if t else b"" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(ids, pa.binary())], ["row", "ids"])

    encoded = map_texts(rows, run, schema)
    return encoded.select(*[F.col("row")[c].alias(c) for c in keep if c != "ids"], "ids")


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """All columns of `encoded` and `decoded`, the bytes that its `ids` stand
    for.  They are raw bytes: ids cut out of a text may split a character."""
    schema = encoded.drop("decoded").withColumn("decoded", F.lit(b"")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoding(ranks)
        for batch in slices(batches, "ids"):
            decoded = [None if i is None else coder.decode_bytes(np.frombuffer(i, "<u4").tolist())
                       for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], schema.names)

    return map_texts(encoded.drop("decoded"), run, schema)
