"""Writing the stored tables.

Parquet offers no MERGE or DELETE, so tables are partitioned by day:

* metrics and anomalies by the date of window_start, summaries by the date of
  created_at;
* an upsert of metrics appends its windows to a table of changes, each with a
  version; readers merge them (pulsemark.operators.merge), and `compact`
  moves them into the metric table;
* appends add files;
* retention, corrections and compaction rewrite only the days concerned, with
  dynamic partition overwrite (one writer per table).

A rewritten day is written to the table before its changes are emptied.  If a
run stops between the two, readers merge changes that are already in the
table, which gives the same rows, and the next run repeats the rest.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemark.operators.merge import as_rows
from pulsemark.sources.tables import (ANOMALY_LOG, COLUMNS, LIVE_ANOMALIES, METRIC_CHANGES, METRIC_HISTORY, NEW_ANOMALIES, PARTITION_COLUMN,
                                      RECORD_KEY, RECOVERED, REJECTED, SCHEMAS, STORED_TABLES, SUMMARY_LOG, exists, read_parts, read_table, table_path)

PARTITION_SOURCE = {METRIC_HISTORY: "window_start", ANOMALY_LOG: "window_start", SUMMARY_LOG: "created_at",
                    LIVE_ANOMALIES: "window_start", NEW_ANOMALIES: "window_start"}
#: Rows for which a compacted day gets a file.
FILE_ROWS = 2_000_000


def _with_day(name: str, df: DataFrame) -> DataFrame:
    return df.select(*COLUMNS[name], F.to_date(F.col(PARTITION_SOURCE[name])).alias(PARTITION_COLUMN))


def create(name: str, df: DataFrame, folder: str) -> None:
    """Write `df` as a new stored table `name` of a store folder; an existing
    table is never replaced."""
    (_with_day(name, df).write.mode("errorifexists")
     .partitionBy(PARTITION_COLUMN).parquet(table_path(folder, name)))


def create_missing(spark: SparkSession, folder: str, names: tuple[str, ...]) -> None:
    """Create those of the stored tables `names` that a store folder lacks, empty."""
    for name in names:
        if not exists(spark, table_path(folder, name)):
            create(name, spark.createDataFrame([], SCHEMAS[name]), folder)


def read(spark: SparkSession, folder: str, name: str, days: list | None = None) -> DataFrame:
    """Read a stored table, or only `days` of it."""
    return read_table(spark, folder, name, days)


def append(name: str, df: DataFrame, folder: str) -> None:
    """Append rows to stored table `name`.

    Anomalies go to the feed of new ones first: a run that stops between the
    two and is repeated may put them there twice, but leaves none out."""
    for target in (NEW_ANOMALIES, name) if name == ANOMALY_LOG else (name,):
        _with_day(target, df).write.mode("append").partitionBy(PARTITION_COLUMN).parquet(table_path(folder, target))


def fill_feed(spark: SparkSession, folder: str) -> None:
    """Put stored anomalies into the feed of new ones where it lacks them."""
    create_missing(spark, folder, (NEW_ANOMALIES,))
    known = read(spark, folder, NEW_ANOMALIES).select("id")
    missing = read(spark, folder, ANOMALY_LOG).join(known, "id", "left_anti").checkpoint()
    _with_day(NEW_ANOMALIES, missing).write.mode("append").partitionBy(PARTITION_COLUMN).parquet(table_path(folder, NEW_ANOMALIES))


def trim_feed(spark: SparkSession, folder: str, before: Column) -> None:
    """Empty the days of the feed of new anomalies that lie before the day of `before`."""
    if exists(spark, table_path(folder, NEW_ANOMALIES)):
        old = read_parts(spark, folder, NEW_ANOMALIES).filter(F.col(PARTITION_COLUMN) < F.to_date(before))
        _empty(spark, folder, NEW_ANOMALIES, {r[0] for r in old.select(PARTITION_COLUMN).distinct().collect()})


def upsert_metrics(spark: SparkSession, folder: str, new: DataFrame, created_at: Column) -> int:
    """Upsert new metric windows by writing them, and nothing else, as the
    latest versions of their keys.  Returns the number of days they lie in (0
    for an empty batch, which writes nothing)."""
    days = [r[0] for r in new.select(F.to_date("window_start").alias("d")).distinct().collect()]
    if not days:
        return 0
    path, version = table_path(folder, METRIC_CHANGES), 0
    if exists(spark, path):
        version = read_parts(spark, folder, METRIC_CHANGES, days).agg(F.max("version")).first()[0] or 0
    rows = _with_day(METRIC_HISTORY, as_rows(new, created_at)).withColumn("version", F.lit(version + 1).cast("long"))
    rows.hint("rebalance", PARTITION_COLUMN).write.mode("append").partitionBy(PARTITION_COLUMN).parquet(path)
    return len(days)


def days_of(name: str, rows: DataFrame) -> list:
    """The days of a stored table that `rows` lie in."""
    return [r[0] for r in _with_day(name, rows).select(PARTITION_COLUMN).distinct().collect()]


def rewrite_days(spark: SparkSession, folder: str, name: str, rows: DataFrame, days: list) -> None:
    """Make those of `rows` that lie in `days` the whole content of these days;
    other days stay untouched.

    The rows may be read from the same days: they are checkpointed first, so
    that the overwrite never races its own input."""
    if not days:
        return
    day = F.col(PARTITION_COLUMN)
    wanted = day.isin([d for d in days if d is not None])
    kept = _with_day(name, rows).filter(wanted | day.isNull() if None in days else wanted).checkpoint(eager=True)
    counts = {r[0]: r[1] for r in kept.groupBy(PARTITION_COLUMN).count().collect()}
    # As many files for a day as it has parts at most: a part goes to one task.
    parts = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for d, n in counts.items() if d for x in (d, -(-n // FILE_ROWS))]), day), F.lit(1)) if any(
        n > FILE_ROWS for n in counts.values()) else F.lit(1)
    spread = kept.repartition(PARTITION_COLUMN, F.pmod(F.xxhash64("id"), parts))
    spread.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PARTITION_COLUMN).parquet(table_path(folder, name))
    _empty(spark, folder, name, set(days) - set(counts))
    if name == METRIC_HISTORY and exists(spark, table_path(folder, METRIC_CHANGES)):
        changed = read_parts(spark, folder, METRIC_CHANGES, days).select(PARTITION_COLUMN).distinct().collect()
        _empty(spark, folder, METRIC_CHANGES, {r[0] for r in changed})


def _empty(spark: SparkSession, folder: str, name: str, days: set) -> None:
    """Leave no row in `days` of a table."""
    if not days:
        return
    schema = read_parts(spark, folder, name).drop(PARTITION_COLUMN).schema
    nothing = spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]).coalesce(1)

    def overwrite(day) -> None:
        nothing.write.mode("overwrite").parquet(
            f"{table_path(folder, name)}/{PARTITION_COLUMN}={day or '__HIVE_DEFAULT_PARTITION__'}")

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(overwrite, days))


def files(spark: SparkSession, folder: str) -> DataFrame:
    """table_name, day and files: how many data files hold rows of each day of
    the stored tables, changes included."""
    found = None
    for name in (*STORED_TABLES, METRIC_CHANGES):
        if exists(spark, table_path(folder, name)):
            held = read_parts(spark, folder, name).select(
                F.lit(METRIC_HISTORY if name == METRIC_CHANGES else name).alias("table_name"), PARTITION_COLUMN,
                F.col("_metadata.file_path").alias("file")).distinct()
            found = held if found is None else found.unionByName(held)
    return found.groupBy("table_name", PARTITION_COLUMN).agg(F.count("*").alias("files"))


def compact(spark: SparkSession, folder: str) -> None:
    """Give each day of the stored tables few files, and move upserted metrics
    into the metric table.  Readers see the same rows before and after."""
    many = {name: set() for name in STORED_TABLES}
    for row in files(spark, folder).filter("files > 1").collect():
        many[row["table_name"]].add(row[PARTITION_COLUMN])
    if exists(spark, table_path(folder, METRIC_CHANGES)):
        many[METRIC_HISTORY] |= {r[0] for r in read_parts(spark, folder, METRIC_CHANGES).select(PARTITION_COLUMN).distinct().collect()}
    for name, days in many.items():
        rewrite_days(spark, folder, name, read(spark, folder, name, list(days)), list(days))


def keep_rows(spark: SparkSession, folder: str, name: str, survivors: DataFrame) -> tuple[int, int]:
    """Reduce a stored table to `survivors`, some of its rows, rewriting only the
    days that lose any.  Returns the table's rows before and after."""
    before = _with_day(name, read(spark, folder, name)).groupBy(PARTITION_COLUMN).agg(F.count("*").alias("before"))
    after = _with_day(name, survivors).groupBy(F.col(PARTITION_COLUMN).alias("kept_day")).agg(F.count("*").alias("after"))
    same = F.col(PARTITION_COLUMN).eqNullSafe(F.col("kept_day"))
    counts = before.join(after, same, "left").select(PARTITION_COLUMN, "before", F.coalesce("after", F.lit(0)).alias("after")).collect()
    rewrite_days(spark, folder, name, survivors, [r[0] for r in counts if r["before"] > r["after"]])
    return sum(r["before"] for r in counts), sum(r["after"] for r in counts)


def read_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The store's refused records, each once, without those recovered since."""
    rejects = spark.read.parquet(table_path(folder, REJECTED)).dropDuplicates(RECORD_KEY)
    if not exists(spark, table_path(folder, RECOVERED)):
        return rejects
    return rejects.join(spark.read.parquet(table_path(folder, RECOVERED)), RECORD_KEY, "left_anti").select(rejects.columns)


def set_aside(spark: SparkSession, folder: str, rejects: DataFrame) -> None:
    """Append refused records to the store's quarantine, where the store doesn't
    have them yet, in quarantine or recovered."""
    for name in (REJECTED, RECOVERED):
        if exists(spark, table_path(folder, name)):
            rejects = rejects.join(spark.read.parquet(table_path(folder, name)), RECORD_KEY, "left_anti").select(rejects.columns)
    rejects.write.mode("append").parquet(table_path(folder, REJECTED))
