"""A uniform shuffle of rows into shards of exact sizes.

How many rows of each block go to each shard is drawn first, all at once, as
in a uniform shuffle: a table with the blocks' sizes as row sums and the
shards' sizes as column sums, whose entries are hypergeometric.  Each block
then permutes its rows and deals them out by these counts, and each shard
permutes what it receives.  No task needs to see more than a block.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsemark.llm.running import hash_bucket, running_total

BLOCK_BITS = 10


def hypergeometric(good: int, bad: int, draws: int, rng: np.random.Generator) -> int:
    """How many of `draws` rows, taken from good + bad without replacement, are
    good.  By inversion of the exact distribution, so any number of rows works."""
    low, high = max(0, draws - bad), min(good, draws)
    if low == high:
        return low
    total = good + bad
    mode = min(high, max(low, (draws + 1) * (good + 1) // (total + 2)))
    spread = 12 * (draws * good / total * bad / total) ** 0.5 + 40
    low, high = max(low, int(mode - spread)), min(high, int(mode + spread))
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log(good - k) + np.log(draws - k) - np.log(k + 1) - np.log(bad - draws + k + 1)
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    weight = np.cumsum(np.exp(weight - weight.max()))
    return low + int(np.searchsorted(weight, rng.random() * weight[-1], side="right"))


def communication_matrix(blocks: list[int], shards: list[int], seed: int) -> np.ndarray:
    """Rows that each block sends to each shard, drawn as a uniform shuffle would."""
    if sum(blocks) != sum(shards):
        raise ValueError("blocks and shards must hold as many rows")
    rng, left = np.random.default_rng(seed), list(shards)
    sent = np.zeros((len(blocks), len(shards)), np.int64)
    for b, rows in enumerate(blocks):
        for s, room in enumerate(left):
            sent[b, s] = hypergeometric(room, sum(left[s + 1:]), rows, rng)
            rows -= sent[b, s]
        left = [room - int(n) for room, n in zip(left, sent[b])]
    return sent


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 11) -> DataFrame:
    """`rows` with `shard` and `slot`, the row's place in it, gapless from 0.

    Shard sizes differ by one row at most.  Input columns named shard or slot
    are replaced; every column must be hashable.  Equal rows are dealt out one by
    one.  The same rows and seed give the same shards; with no rows the result is
    empty.  `rows` is read three times: pass narrow rows, or a written table."""
    rows = rows.drop("shard", "slot")
    columns = rows.columns
    mixed = rows.select("*", F.xxhash64(F.lit(seed), *columns).alias("_local"),
                        F.xxhash64(F.lit(seed + 1), *columns).alias("_final"))
    # Equal rows have equal hashes: their number within the group moves them apart.
    twin = Window.partitionBy("_local", "_final").orderBy(*columns)
    mixed = mixed.withColumn("_twin", F.row_number().over(twin))
    for name in ("_local", "_final"):
        mixed = mixed.withColumn(name, F.xxhash64(name, "_twin"))
    mixed = mixed.withColumn("_block", hash_bucket("_local", BLOCK_BITS))
    sizes = sorted(mixed.groupBy("_block").count().collect())
    total = sum(n for _, n in sizes)
    sent = communication_matrix([n for _, n in sizes], [total // shards + (s < total % shards) for s in range(shards)], seed)
    deals = rows.sparkSession.createDataFrame(
        [(b, np.cumsum(row).tolist()) for (b, _), row in zip(sizes, sent)], "_block long, _ends array<long>")
    place = F.row_number().over(Window.partitionBy("_block").orderBy("_local", "_final"))
    dealt = (mixed.withColumn("_place", place).join(F.broadcast(deals), "_block")
             .withColumn("shard", F.size(F.filter("_ends", lambda end: end < F.col("_place")))).withColumn("_one", F.lit(1)))
    placed = running_total(dealt, "_one", "slot", ["shard"], hash_bucket("_final", BLOCK_BITS), ["_final", "_local"])
    return placed.select(*columns, "shard", (F.col("slot") - 1).alias("slot"))
