"""Shared helpers for operators that walk over texts in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: A word, as a Java regular expression; the same runs that bytes.split() returns.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def utf8(column: str = "text") -> Column:
    """A text as its UTF-8 bytes; null becomes empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def fold(key: Column, folds: int) -> Column:
    """A row's fold: crc32 of its key written as text, modulo `folds`; a null
    key is in fold 0."""
    return F.coalesce(F.crc32(key.cast("string")) % folds, F.lit(0))


def map_texts(rows: DataFrame, run: Callable, schema: StructType | str, batch_rows: int = 1000,
              batch_bytes: int = 2 << 20) -> DataFrame:
    """`rows.mapInArrow(run, schema)` with batches small enough for rows that
    hold texts: Spark keeps a whole batch in memory on both sides.  The batch
    sizes are settings of the session and stay as set here."""
    conf = rows.sparkSession.conf
    conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(batch_bytes))
    return rows.mapInArrow(run, schema)


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each slice holds about `size` bytes of `column`.

    A text is never cut: one longer than `size` comes alone.  This bounds the
    working memory of an operator by the longest text, not by the batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        ends = np.cumsum(lengths.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < len(ends):
            limit = (ends[start - 1] if start else 0) + size
            stop = max(start + 1, int(np.searchsorted(ends, limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def buffer_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column end to end, and the offset of each row's
    start with the last row's end."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[offsets[0]: offsets[-1]], offsets - offsets[0]


def sums_between(values: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Sum of `values[start:stop]` for each pair; an empty range sums to zero."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[np.maximum(stops, starts)] - total[starts]
