"""Running totals over an order that is too long for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(rows: DataFrame, value: str, name: str, groups: list[str], bucket: Column,
                  order: list[Column | str]) -> DataFrame:
    """`rows` with `name`, the sum of `value` up to and including each row, per
    `groups` and in the order of `bucket`, then `order`.

    `bucket` is a rising function of the order with a bounded number of
    values.  Only the sums of the buckets are added up in one place for each
    group; within a bucket a window does it, so the rows of a large group are
    spread over as many tasks as it has buckets.  `order` should tell
    different rows apart, so that a recomputed task sees the same order."""
    rows = rows.withColumn("_bucket", bucket)
    keys = [*groups, "_bucket"]
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys).agg(F.sum(value).alias("_sum"))
    sums = sums.select(*keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.withColumn(name, F.sum(value).over(within)).join(sums, keys)
            .withColumn(name, F.col(name) + F.col("_before")).drop("_bucket", "_before"))


def hash_bucket(hashed: str, bits: int = 10) -> Column:
    """The leading bits of a 64-bit hash, rising with the hash as a signed number."""
    return F.shiftright(hashed, 64 - bits)
