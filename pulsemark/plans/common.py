"""Shared plumbing of the jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsemark.functions import time as T
from pulsemark.session import checkpoint_dir, ensure_utc, run_folder
from pulsemark.sources import store as S
from pulsemark.sources.tables import Store, table_path


def open_store(spark: SparkSession, folder: str) -> Store:
    ensure_utc(spark)
    return Store(spark, folder)


def micros(as_of: datetime | int | None) -> int | None:
    if as_of is None or isinstance(as_of, int):
        return as_of
    return T.to_micros(as_of)


def created_at_col(as_of: datetime | int | None) -> Column:
    """The run's instant: `as_of` when given, else the query's current time."""
    m = micros(as_of)
    return T.instant(m) if m is not None else F.current_timestamp()


def stored_table(spark: SparkSession, folder: str, store: str | None, name: str) -> DataFrame:
    """A table as the store has it, or that of `folder` where the store has none."""
    ensure_utc(spark)
    there = store is not None and S.exists(spark, table_path(store, name))
    return Store(spark, store if there else folder).table(name)


def seeded_store(spark: SparkSession, folder: str, names: tuple[str, ...], store: str | None, purpose: str) -> str:
    """The store folder to write to, with the tables `names` in it: `store`, where
    missing tables are created empty and others are left as they are, or a new
    one with a copy of those in `folder` when `store` is None."""
    checkpoint_dir(spark)
    if store is not None:
        S.create_missing(spark, store, names)
        return store
    target = run_folder(spark, purpose)
    src = Store(spark, folder)
    for name in names:
        S.create(name, src.table(name), target)
    return target
