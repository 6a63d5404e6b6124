"""Mixing sources to target weights by weighted fair queueing.

Each source is a queue of its documents in random order, walked through once
for every time a document may be taken.  A document's virtual finish time is
the number of words its queue has given up to its end, over the source's
target.  Taking documents in the order of their finish times until the budget
is spent serves every source in proportion to its target at any moment, so a
prefix of the mix has the same proportions.

Everything here is a DataFrame expression; sums within a large source are
spread over tasks by `running_total`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsemark.llm.running import hash_bucket, running_total
from pulsemark.llm.text import WORD

WEIGHTS = (5, 2, 1)
SHARE = 1.5
REPEATS = 2
#: Steps of virtual time that are summed apart.
TICKS = 4096


def words(text: str = "text") -> Column:
    """The number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source: str) -> Column:
    """A source as a value that is never null; a missing source sorts last."""
    return F.struct(F.col(source).isNull().alias("missing"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("name"))


def targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
            repeats: int = REPEATS) -> DataFrame:
    """`sizes(queue, source_size)` with each source's target.

    `weights` repeat over the sources in order.  `share` times all sizes is
    divided by weight; no target exceeds `repeats` times its source's size,
    and what one source cannot take goes to the others by weight.  That is,
    target = min(cap, level * weight) for the level that spends the budget.
    With the sources in order of cap / weight, supposing that exactly the
    first i are at their cap gives a level for each i; the highest is right."""
    if not 0 < share <= repeats:
        raise ValueError("the mix can't be larger than all documents repeated")
    every = Window.partitionBy()
    rank = F.row_number().over(every.orderBy("queue")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (rank % len(weights) + 1).cast("int"))
    capped = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(repeats)))
    order = every.orderBy(F.col("cap") / F.col("weight"), "queue")
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = capped.withColumn("level", (share * F.sum("source_size").over(every) - before) / rest)
    return levels.withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(every))).select(
        "queue", "source_size", "target")


def mix(sized: DataFrame, key: str = "doc_id", source: str = "source", size: str = "size",
        weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS, seed: int = 7) -> DataFrame:
    """For each `key` and `queue` (see `source_key`) how often the mix takes it
    (`copies`, 0 to `repeats`), with the source's source_size and target.

    Rows with equal key and source are one document of their joint size.
    Sources without words have target 0 and give nothing.  The same rows and
    seed give the same mix, whatever their order.  An empty table gives none."""
    docs = (sized.groupBy(F.col(key).alias("key"), source_key(source).alias("queue"))
            .agg(F.sum(size).alias("size")).withColumn("shuffled", F.xxhash64(F.lit(seed), "key", "queue")))
    goals = targets(docs.groupBy("queue").agg(F.sum("size").alias("source_size")), weights, share, repeats)
    queued = running_total(docs, "size", "given", ["queue"], hash_bucket("shuffled"), ["shuffled", "key"])
    queued = queued.join(goals, "queue").withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    given = F.col("given") + F.col("turn") * F.col("source_size")
    # What starts after its queue has reached its target can't be served before the budget is spent.
    ready = queued.filter((F.col("target") > 0) & (given - F.col("size") < F.col("target"))).select(
        "key", "queue", "turn", "size", "shuffled", (given / F.col("target")).alias("finish"))
    tick = F.least(F.floor(F.col("finish") * TICKS), F.lit(TICKS))
    served = running_total(ready, "size", "spent", [], tick, ["finish", "shuffled", "key", "turn"])
    budget = goals.agg(F.sum("target").alias("budget"))
    taken = (served.join(F.broadcast(budget), F.col("spent") <= F.round("budget")).groupBy("key", "queue")
             .agg(F.count("*").alias("copies")))
    every = docs.select("key", "queue", "size").join(goals, "queue")
    same = every.key.eqNullSafe(taken.key) & (every.queue == taken.queue)
    return every.join(taken, same, "left").select(
        every.key.alias(key), every.queue, "source_size", "target", F.coalesce("copies", F.lit(0)).alias("copies"))
