"""Column statistics of the stored tables.

One aggregate pass per table gives row, NULL and exact distinct counts; the
distinct counts share one Expand-based aggregation with map-side
de-duplication.  Planner statistics are stored separately with ANALYZE
TABLE, which Spark computes with its own sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def column_stats(df: DataFrame, table_name: str) -> DataFrame:
    """table_name, column_name, row_count, null_count, distinct_count per column."""
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}"), F.count_distinct(c).alias(f"_d{i}")]
    wide = df.agg(*aggs)
    per_column = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"),
                 F.col(f"_d{i}").alias("distinct_count")) for i, c in enumerate(cols)]))
    return wide.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("row_count"),
                       per_column.alias("c")).select(
        "table_name", "c.column_name", "row_count", "c.null_count", "c.distinct_count")


def analyze_for_planner(spark: SparkSession, table: str) -> None:
    """Store table and column statistics in the catalog for the cost-based optimizer."""
    spark.sql(f"ANALYZE TABLE {table} COMPUTE STATISTICS FOR ALL COLUMNS")
