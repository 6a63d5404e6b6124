"""Near-duplicate groups by SimHash fingerprints.

A fingerprint has a bit set where over half of the text's shingle hashes have
it set.  Fingerprints within `max_bits` differing bits are linked, and a
group is everything reachable over links.

To find the links without comparing everything, a fingerprint is embedded as
the number of set bits in each of its 32 two-bit segments.  The Manhattan
distance of two embeddings never exceeds the number of differing bits, so
linked fingerprints lie within `max_bits` there, and in one half of the
segments within half of that.  Each half is a grid: two points of it at a
distance up to 2 have a grid point within 1 of both, so every fingerprint is
filed under its own grid point and the neighbours of it, and only those that
meet in a cell are compared bit by bit.

Within a cell only a spanning forest of the links is kept, found by a search
that leaves out what it has already reached, so a cloud of near copies costs
about its size, not its square.  A crowded cell is dealt out as pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsemark.llm.components import smallest_reachable
from pulsemark.llm.text import map_texts, slices, utf8

SEED = 42
MAX_BITS = 4
SHINGLE = 4
#: Fingerprints of a grid cell that one comparison takes at most, before the cell is dealt out in blocks.
CELL_ROWS = 4096


def fingerprint_of(text: bytes, shingle: int = SHINGLE) -> np.uint64:
    """The fingerprint of one text, given as UTF-8."""
    words = text.lower().split()
    if not words:
        return np.uint64(0)
    joined = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    n = max(1, len(words) - shingle + 1)
    starts = [0, *(gaps[: n - 1] + 1).tolist()]
    stops = [*gaps[shingle - 1:].tolist(), len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], np.uint64)
    total = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        total += np.unpackbits(hashes[at: at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
            axis=0, dtype=np.int64)
    return np.packbits(2 * total > n, bitorder="little").view(np.uint64)[0]


def fingerprints(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = SHINGLE) -> DataFrame:
    """`key` and its fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = np.array([fingerprint_of(t, shingle) for t in batch.column("text").to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(found.view(np.int64))], [key, "fp"])

    rows = docs.select(key, utf8(text).alias("text"))
    return map_texts(rows, run, f"`{key}` {docs.schema[key].dataType.simpleString()}, fp long")


def grid_points(fp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each fingerprint, its grid point in either half and the neighbours
    of these: positions in `fp`, and cells.  Counts 0 to 2 take two bits each."""
    low = np.uint64(0x5555555555555555)
    counts = (fp & low) + (fp >> np.uint64(1) & low)
    rows, cells = [], []
    everyone = np.arange(len(fp))
    for half in (0, 1):
        own = (counts >> np.uint64(32 * half) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        base = own | half << 32
        rows.append(everyone)
        cells.append(base)
        for segment in range(16):
            count = own >> 2 * segment & 3
            for step, can in ((1, count < 2), (-1, count > 0)):
                rows.append(everyone[can])
                cells.append(base[can] + step * (1 << 2 * segment))
    return np.concatenate(rows), np.concatenate(cells)


def _file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fp = batch.column("fp").to_numpy(zero_copy_only=False)
        for at in range(0, len(fp), 20_000):
            part = fp[at: at + 20_000]
            rows, cells = grid_points(part.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(part[rows])], ["cell", "fp"])


def forest(fp: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the same fingerprints as all links between them do."""
    left, links = fp.view(np.uint64), []
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            here = reached.pop()
            near = np.bitwise_count(left ^ here) <= max_bits
            if near.any():
                links.extend((int(here), int(x)) for x in left[near])
                reached.extend(left[near])
                left = left[~near]
    return links


def _compare(max_bits: int):
    """Links among the rows of each cell; the rows come sorted by cell."""

    def links(cells: np.ndarray, fp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bounds = np.flatnonzero(np.diff(cells, prepend=cells[0] - 1))
        sizes = np.diff(bounds, append=len(cells))
        a, b = [], []
        crowded = sizes > 16
        for start, size in zip(bounds[crowded], sizes[crowded]):
            for x, y in forest(np.unique(fp[start: start + size]), max_bits):
                a.append([x]), b.append([y])
        small = np.repeat(~crowded, sizes)
        for lag in range(1, min(17, len(fp))):
            meet = np.flatnonzero(small[lag:] & (cells[lag:] == cells[:-lag]))
            if not len(meet):
                break
            near = meet[np.bitwise_count(fp[meet + lag].view(np.uint64) ^ fp[meet].view(np.uint64)) <= max_bits]
            a.append(fp[near].view(np.uint64)), b.append(fp[near + lag].view(np.uint64))
        join = lambda x: np.concatenate([np.asarray(p, np.uint64) for p in x]) if x else np.zeros(0, np.uint64)
        return join(a).view(np.int64), join(b).view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, fp = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            cells = np.concatenate([cells, batch.column("cell").to_numpy(zero_copy_only=False)])
            fp = np.concatenate([fp, batch.column("fp").to_numpy(zero_copy_only=False)])
            whole = int(np.searchsorted(-(cells != cells[-1]).astype(np.int8), 0)) if len(cells) else 0
            if whole:
                yield edges(*links(cells[:whole], fp[:whole]))
                cells, fp = cells[whole:], fp[whole:]
        if len(cells):
            yield edges(*links(cells, fp))

    def edges(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])

    return run


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints of `prints.fp` within
    `max_bits` of each other, directly or over others.  `prints.fp` is distinct."""
    if not 0 <= max_bits <= 5:
        raise ValueError("the grid finds links of up to 5 differing bits")
    filed = prints.select("fp").mapInArrow(_file, "cell long, fp long")
    crowded = (filed.groupBy("cell").count().filter(F.col("count") > CELL_ROWS)
               .select("cell", F.ceil(F.col("count") * 2 / CELL_ROWS).alias("blocks")))
    own = F.pmod(F.xxhash64("fp"), "blocks")
    meetings = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                           lambda other: F.xxhash64("cell", F.least(own, other), F.greatest(own, other)))
    dealt = filed.join(crowded, "cell", "left").select(
        F.explode(F.when(F.col("blocks").isNull(), F.array("cell")).otherwise(meetings)).alias("cell"), "fp")
    return (dealt.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(_compare(max_bits), "a long, b long").distinct())


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = SHINGLE,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """`key`, fingerprint (16 hex digits) and component_id, the smallest key of
    the row's group, for every row of `docs`; other columns are left out.

    Null and wordless texts have fingerprint zero and are linked like any
    other.  Repeated rows come back as often as they came."""
    prints = fingerprints(docs, text, key, shingle).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min(key).alias("least"))
    roots = smallest_reachable(near_links(distinct.select("fp"), max_bits))
    member = distinct.join(roots, distinct.fp == roots.node, "left").select(
        "fp", "least", F.coalesce("root", "fp").alias("root"))
    groups = member.groupBy("root").agg(F.min("least").alias("component_id"))
    of = member.join(groups, "root").select("fp", "component_id")
    return prints.join(of, "fp").select(
        key, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
