"""Near-duplicate groups by HyperMinHash sketches, confirmed on whole sets.

A text is the set of its word shingles.  Each shingle is hashed into one of 256
buckets, and a bucket keeps its smallest hash as a number of leading zeros and
the ten bits that follow: two bytes instead of eight.  Buckets that stay empty
are filled by hashing the set again, so the share of equal buckets estimates
the similarity of short texts too.

Texts meet where a band of seven buckets is equal.  Their similarity is first
estimated from the sketches, less the equal buckets that chance would give,
and those that come near the threshold are compared on their whole sets.

A crowded band is not compared pair by pair.  One member, the hub, is compared
with all others, and what links to it joins its group; then up to four more
hubs take their turn.  After that, near copies of one text are a single group
and done with.  Where a band still holds several groups, members of different
ones are compared in blocks of bounded size, so no link that would join two
groups is missed.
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
from pulsemark.session import run_folder

SHINGLE = 3
#: A link needs 100 * intersection >= LEAST * union.
LEAST = 85
BUCKETS, BAND, MANTISSA = 256, 7, 10
#: Standard errors of the estimate below the threshold that are still compared in full.
MARGIN = 4.5
WORDS = 500_000
#: Rounds of hubs, and bytes of whole sets in a block of the comparison after them.
ROUNDS, BLOCK = 2, 4 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit numbers."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class WordHashes(dict):
    """Hashes of words, remembered up to a bound."""

    def __missing__(self, word: bytes) -> int:
        found = xxhash.xxh64_intdigest(word)
        if len(self) < WORDS:
            self[word] = found
        return found


def shingles(text: bytes, known: WordHashes, size: int = SHINGLE) -> np.ndarray:
    """The distinct shingles of a text as sorted hashes.  Fewer words than
    `size` are one shingle; no words, none."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for at in range(size):
        total = mixed(total ^ hashes[at: at + len(total)]) + np.uint64(at)
    return np.unique(total)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """A row of 256 registers for each set; those of an empty set are zero."""
    sizes = np.array(list(map(len, sets)), np.int64)
    rows, values = np.repeat(np.arange(len(sets)), sizes), np.concatenate([*sets, np.zeros(0, np.uint64)])
    least = np.full((len(sets), BUCKETS), np.iinfo(np.uint64).max)
    for turn in range(4):
        hashed = mixed(values + np.uint64(turn))
        found = np.full_like(least, least.max() if least.size else 0)
        np.minimum.at(found.reshape(-1), rows * BUCKETS + (hashed >> np.uint64(56)).astype(np.int64), hashed << np.uint64(8))
        least = np.where(least == np.iinfo(np.uint64).max, found, least)
        open_rows = (least == np.iinfo(np.uint64).max).any(axis=1)
        values, rows = values[open_rows[rows]], rows[open_rows[rows]]
    for row in np.flatnonzero((least == np.iinfo(np.uint64).max).any(axis=1) & (sizes > 0)):
        empty = np.flatnonzero(least[row] == np.iinfo(np.uint64).max)
        every = mixed(sets[row][None, :] ^ mixed(empty.astype(np.uint64) + np.uint64(BUCKETS))[:, None])
        least[row, empty] = every.min(axis=1)
    share, exponent = np.frexp(np.maximum(least, np.uint64(1)).astype(np.float64))
    zeros = np.clip(64 - exponent, 0, 63).astype(np.uint16)
    registers = zeros << MANTISSA | np.minimum((share * 2 - 1) * (1 << MANTISSA), (1 << MANTISSA) - 1).astype(np.uint16)
    registers[sizes == 0] = 0
    return registers


def chance(sizes: np.ndarray) -> np.ndarray:
    """The chance that a bucket of two unlike sets of about these sizes is equal."""
    zeros = np.arange(64)
    rate = np.maximum(sizes / BUCKETS, 1.0)[:, None]
    of_zeros = np.exp(-rate * 2.0 ** -(zeros + 1)) - np.exp(-rate * 2.0 ** -zeros)
    return (of_zeros ** 2).sum(axis=1) / (1 << MANTISSA)


def likeness(a: np.ndarray, b: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The estimated similarity of the sets behind two tables of registers."""
    by_chance = chance(sizes)
    return np.maximum(0.0, ((a == b).mean(axis=1) - by_chance) / (1 - by_chance))


def _bands(registers: np.ndarray) -> np.ndarray:
    """A hash for each band of each row."""
    bands = BUCKETS // BAND
    grouped = registers[:, : bands * BAND].reshape(len(registers), bands, BAND).astype(np.uint64)
    total = np.arange(bands, dtype=np.uint64)[None, :].repeat(len(registers), axis=0)
    for at in range(BAND):
        total = mixed(total ^ grouped[:, :, at] + np.uint64(0x9E3779B97F4A7C15))
    return total.view(np.int64)


def sketch_texts(docs: DataFrame, text: str, key: str, shingle: int = SHINGLE) -> DataFrame:
    """key, content (a hash of the text), n_shingles, node (a hash of the set;
    null if it is empty), registers and bands of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in slices(batches, "text", 1 << 20):
            sets = [shingles(t, known, shingle) for t in batch.column("text").to_pylist()]
            registers = sketches(sets)
            nodes = pa.array([xxhash.xxh64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets], pa.int64())
            bands = _bands(registers)
            offsets = pa.array(np.arange(0, bands.size + 1, bands.shape[1]), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("content"), pa.array(list(map(len, sets)), pa.int64()), nodes,
                 pa.array([r.tobytes() for r in registers], pa.binary()), pa.ListArray.from_arrays(offsets, pa.array(bands.reshape(-1)))],
                ["key", "content", "n_shingles", "node", "registers", "bands"])

    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("content"), utf8(text).alias("text"))
    return map_texts(rows, run, f"key {docs.schema[key].dataType.simpleString()}, content long, n_shingles long, node long, "
                                "registers binary, bands array<long>")


def _whole_sets(docs: DataFrame, sketched: DataFrame, nodes: DataFrame, text: str, key: str, shingle: int) -> DataFrame:
    """node, registers and shingles of each of `nodes`, from one text of each."""
    known = sketched.join(nodes, "node").groupBy("node").agg(F.min(F.struct("key", "content")).alias("one"))
    known = known.select(F.col("one.key").alias("_key"), F.col("one.content").alias("_content"))
    rows = docs.select(F.col(key).alias("_key"), F.xxhash64(text).alias("_content"), utf8(text).alias("text"))
    texts = rows.join(known, rows["_key"].eqNullSafe(known["_key"]) & (rows["_content"] == known["_content"])).select("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in slices(batches, "text", 1 << 20):
            sets = [shingles(t, hashes, shingle) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([xxhash.xxh64_intdigest(s.tobytes()) - (1 << 63) for s in sets], pa.int64()),
                 pa.array([r.tobytes() for r in sketches(sets)], pa.binary()), pa.array([s.tobytes() for s in sets], pa.binary())],
                ["node", "registers", "shingles"])

    return map_texts(texts, run, "node long, registers binary, shingles binary").dropDuplicates(["node"])


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, BUCKETS)


def _alike(least: int):
    """Keeps the pairs whose sketches come near the threshold."""
    lowest = least / 100 - MARGIN * np.sqrt(least / 100 * (1 - least / 100) / BUCKETS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.minimum(*[batch.column(c).to_numpy() for c in ("n_a", "n_b")])
            near = likeness(_matrix(batch.column("of_a")), _matrix(batch.column("of_b")), sizes) >= lowest
            yield batch.select(["a", "b"]).filter(pa.array(near))

    return run


def _enough(a: np.ndarray, b: np.ndarray, least: int) -> bool:
    union = len(np.union1d(a, b))
    return 100 * (len(a) + len(b) - union) >= least * union


def _linked(least: int):
    """Keeps the pairs whose whole sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for a, b in zip(batch.column("of_a").to_pylist(), batch.column("of_b").to_pylist()):
                near.append(_enough(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), least))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, least: int) -> DataFrame:
    """The pairs (a, b) that are links."""
    def beside(pairs: DataFrame, column: str) -> DataFrame:
        for side in ("a", "b"):
            of = sets.select(F.col("node").alias(side), F.col(column).alias(f"of_{side}"),
                             (F.octet_length("shingles") / 8).cast("long").alias(f"n_{side}"))
            pairs = pairs.join(of, side)
        return pairs

    # A pair whose sizes are too far apart can't reach the threshold.
    near = beside(pairs, "registers").filter(100 * F.least("n_a", "n_b") >= least * F.greatest("n_a", "n_b"))
    near = map_texts(near, _alike(least), "a long, b long")
    return map_texts(beside(near, "shingles"), _linked(least), "a long, b long")


def _between_groups(least: int):
    """Links between members of different groups in one block of a band."""
    lowest = least / 100 - MARGIN * np.sqrt(least / 100 * (1 - least / 100) / BUCKETS)

    def run(members: pa.Table) -> pa.Table:
        members = members.combine_chunks()
        registers, (band, node, group) = _matrix(members.column("registers")), [members.column(c).to_numpy() for c in ("band", "node", "group")]
        bands, sets = _bands(registers), [np.frombuffer(s, np.uint64) for s in members.column("shingles").to_pylist()]
        own, sizes, found = int(np.argmax(bands[0] == band[0])), np.array(list(map(len, sets))), []
        for at in range(len(node) - 1):
            others = np.flatnonzero(group[at + 1:] != group[at]) + at + 1
            others = others[100 * np.minimum(sizes[others], sizes[at]) >= least * np.maximum(sizes[others], sizes[at])]
            others = others[likeness(registers[others], registers[at], np.minimum(sizes[others], sizes[at])) >= lowest]
            # Members that share an earlier band as well meet there.
            for other in others[~(bands[others, :own] == bands[at, :own]).any(axis=1)]:
                if _enough(sets[at], sets[other], least):
                    found.append((node[at], node[other]))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    return run


def _in_blocks(members: DataFrame, sets: DataFrame) -> DataFrame:
    """The members with their sets; a band that is too large for one block is
    dealt out so that any two of its members meet in a block."""
    sized = members.join(sets, "node")
    blocks = members.join(sets.select("node", F.octet_length("shingles").alias("bytes")), "node").groupBy("band").agg(
        F.ceil(2 * F.sum("bytes") / BLOCK).alias("blocks")).filter("blocks > 2")
    own = F.pmod(F.xxhash64("node"), "blocks")
    meetings = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.xxhash64("band", F.least(own, x), F.greatest(own, x)))
    return sized.join(blocks, "band", "left").withColumn(
        "block", F.explode(F.when(F.col("blocks").isNull(), F.array("band")).otherwise(meetings))).drop("blocks")


def groups(docs: DataFrame, sketched: DataFrame, text: str, key: str, shingle: int = SHINGLE, least: int = LEAST) -> DataFrame:
    """node and its group, for every node that shares a band with another one."""
    folder = run_folder(docs.sparkSession, "near-copies")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return docs.sparkSession.read.parquet(f"{folder}/{name}")

    bands = sketched.filter("node is not null").select("node", F.explode("bands").alias("band"))
    shared = bands.groupBy("band").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first <> last")
    members = written(bands.join(shared.select("band"), "band").distinct().withColumn("group", F.col("node")), "members")
    sets = written(_whole_sets(docs, sketched, members.select("node").distinct(), text, key, shingle), "sets")
    group = sets.select("node", F.col("node").alias("group"))
    turn_of = F.xxhash64("node")
    for turn in range(ROUNDS + 1):
        if turn < ROUNDS:
            hubs = members.groupBy("band", F.pmod(turn_of, F.lit(4 ** turn)).alias("part")).agg(
                F.min(F.struct(turn_of.alias("turn"), "node", "group")).alias("hub"))
            hubs = hubs.select("band", F.col("hub.node").alias("hub"), F.col("hub.group").alias("of_hub"))
            pairs = members.join(hubs, "band").filter("group <> of_hub").select(
                F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
            links = written(_confirmed(pairs, sets, least), f"links-{turn}")
            members = members.join(hubs.select("band", F.col("hub").alias("node")), ["band", "node"], "left_anti")
        else:
            links = written(_in_blocks(members, sets).groupBy("block").applyInArrow(_between_groups(least), "a long, b long"), f"links-{turn}")
        of = lambda side, name: group.select(F.col("node").alias(side), F.col("group").alias(name))
        between = links.join(of("a", "x"), "a").join(of("b", "y"), "b").select(F.col("x").alias("a"), F.col("y").alias("b"))
        moved = smallest_reachable(between).select(F.col("node").alias("group"), "root")
        moved_to = F.coalesce("root", "group").alias("group")
        group = written(group.join(moved, "group", "left").select("node", moved_to), f"groups-{turn}")
        if turn < ROUNDS:
            members = members.join(moved, "group", "left").select("band", "node", moved_to)
            several = members.groupBy("band").agg(F.min("group").alias("first"), F.max("group").alias("last")).filter("first <> last")
            members = written(members.join(several.select("band"), "band"), f"members-{turn}")
    return group


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = SHINGLE,
                    least: int = LEAST) -> DataFrame:
    """`key`, n_shingles, component_id (the smallest key of the row's group)
    and kept (it is the row's own key), for every row of `docs`.

    Texts with equal sets are in one group.  A null or wordless text has an
    empty set and stays alone.  A row without a key is in the group of its
    text, but never names it; a group without any key has no component_id and
    keeps its rows.  Repeated rows come back as often as they came."""
    folder = run_folder(docs.sparkSession, "sketches")
    sketch_texts(docs, text, key, shingle).write.parquet(f"{folder}/texts")
    sketched = docs.sparkSession.read.parquet(f"{folder}/texts")
    of = groups(docs, sketched, text, key, shingle, least)
    firsts = sketched.filter("node is not null").groupBy("node").agg(F.min("key").alias("first"))
    firsts = firsts.join(of, "node", "left").withColumn("group", F.coalesce("group", "node"))
    least_of = firsts.groupBy("group").agg(F.min("first").alias("component_id"))
    known = firsts.join(least_of, "group").select("node", "component_id")
    found = sketched.select("key", "n_shingles", "node").join(known, "node", "left")
    component = F.when(F.col("node").isNull(), F.col("key")).otherwise(F.col("component_id"))
    return found.select(F.col("key").alias(key), "n_shingles", component.alias("component_id"),
                        F.col("key").eqNullSafe(component).alias("kept"))
