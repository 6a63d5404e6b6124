"""Each row beside the next one in the order of its key, at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next(rows: DataFrame, key: str, columns: dict[str, str], blocks: int | None = None) -> DataFrame:
    """`rows` with columns of the next row in descending order of `key`, an
    integer without nulls or repeats; the first row follows the last.
    `columns` maps new names to columns.

    The key's range is cut into blocks, by default eight for each shuffle
    partition.  Each block borrows the first row of the block after it, so
    every row moves once and no task orders more than a block."""
    blocks = blocks or 8 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    low, high = rows.agg(F.min(key), F.max(key)).first()
    if low is None:
        return rows.select("*", *[F.col(c).alias(name) for name, c in columns.items()])
    block = F.floor((F.col(key) - low) / max(1.0, (high - low + 1) / blocks))
    heads = rows.groupBy(block.alias("block")).agg(F.max(key).alias(key))
    before = F.lag("block").over(Window.orderBy(F.desc("block")))
    last = F.min("block").over(Window.partitionBy())
    heads = heads.select(key, F.coalesce(before, last).alias("_lender"))
    placed = rows.join(F.broadcast(heads), key, "left").withColumn("_own", block)
    spots = F.array_compact(F.array(F.struct(F.lit(0).alias("lent"), F.col("_own").alias("block")),
                                    F.when(F.col("_lender").isNotNull(), F.struct(F.lit(1).alias("lent"), F.col("_lender").alias("block")))))
    placed = placed.withColumn("_spot", F.explode(spots))
    order = Window.partitionBy("_spot.block").orderBy("_spot.lent", F.desc(key))
    return (placed.select("*", *[F.lead(c).over(order).alias(name) for name, c in columns.items()])
            .filter("_spot.lent = 0").drop("_spot", "_own", "_lender"))
