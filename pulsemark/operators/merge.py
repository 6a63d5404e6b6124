"""Upserting freshly computed metric windows into the stored metrics.

Old rows whose (window_start, service) key is not recomputed stay exactly as
found, duplicates and NULL services included.  For a recomputed key all old
rows collapse into one that keeps the id, window_end and created_at of the
earliest-created old row (ties: smallest id) and takes the seven measures
from the new row.  A new key gets created_at = the run's instant and an id
that is a pure function of the key.  Merging the same new rows twice gives
the same table.

A store keeps upserts as versions beside the table and merges them when it is
read, so an upsert writes its own windows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsemark.functions.ids import metric_id
from pulsemark.operators.metrics import MEASURES
from pulsemark.schemas import METRIC

METRIC_COLUMNS = METRIC.fieldNames()
KEY = ["window_start", "service"]


def as_rows(new: DataFrame, created_at: Column) -> DataFrame:
    """New metric windows as rows of the metric table."""
    return new.withColumns({"id": metric_id("service", "window_start"), "created_at": created_at}).select(*METRIC_COLUMNS)


def latest_versions(changes: DataFrame) -> DataFrame:
    """One metric row for each key of `changes`, rows with a version: the
    measures of the last version under the identity of the first."""
    merged = changes.groupBy(*KEY).agg(
        F.min(F.struct("version", "created_at", "id", "window_end")).alias("first"),
        F.max(F.struct("version", *MEASURES)).alias("last"))
    return merged.select("first.id", "first.window_end", "first.created_at", *KEY, *[f"last.{m}" for m in MEASURES]).select(*METRIC_COLUMNS)


def merge_metrics(old: DataFrame, new: DataFrame, created_at: Column | None = None) -> DataFrame:
    """The merged metric table (old rows with NULL service never match).  With
    `created_at`, `new` has no ids and instants of its own."""
    if created_at is not None:
        new = as_rows(new, created_at)
    old = old.select(*METRIC_COLUMNS)
    keyed_old = old.filter(F.col("service").isNotNull())
    first_old = keyed_old.groupBy(*KEY).agg(
        F.min(F.struct("created_at", "id", "window_end")).alias("_keep"))
    fresh = new.select(*KEY, *MEASURES, *[F.col(c).alias(f"_new_{c}") for c in ("id", "window_end", "created_at")])
    updated = fresh.join(first_old, KEY, "left").select(
        F.coalesce(F.col("_keep.id"), F.col("_new_id")).alias("id"),
        "window_start",
        F.coalesce(F.col("_keep.window_end"), F.col("_new_window_end")).alias("window_end"),
        "service", *MEASURES,
        F.coalesce(F.col("_keep.created_at"), F.col("_new_created_at")).alias("created_at"),
    )
    untouched = old.join(fresh.select(*KEY), KEY, "left_anti")
    return updated.unionByName(untouched).select(*METRIC_COLUMNS)
