"""The click star: two fact feeds and eight dimensions as DataFrames.

A :class:`Star` is an immutable holder of the ten tables, read on first use from
a folder of Parquet tables, a catalog database, or given frames. Facts are held
as delivered; :attr:`Star.clicks` and :attr:`Star.visits` give the current rows
(latest delivery per fact key). A star built over tables that are already
current (written by the ingest jobs) skips that reduction.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from clickstar.schema import CLICKS, FACT_KEY, LOAD_TIME, SCHEMAS, VISITS
from clickstar.sources.conform import conform
from clickstar.sources.current_table import read_table
from clickstar.operators.dedup import latest_per_key


class Star:
    """The ten tables of the click star, read lazily."""

    def __init__(self, spark: SparkSession, loader, current: bool = False):
        self.spark = spark
        self._loader = loader
        self._current = current
        self._cache: dict[str, DataFrame] = {}

    # construction -----------------------------------------------------------
    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str, current: bool = False) -> "Star":
        """Tables stored as ``<folder>/<name>.parquet`` (a file or a partitioned folder).

        With ``current``, facts may also be tables kept by the ingest and
        streaming jobs (see :mod:`clickstar.sources.current_table`).
        """

        def load(name: str) -> DataFrame:
            if current and name in FACT_KEY:
                return read_table(spark, os.path.join(folder, f"{name}.parquet"), name)
            return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))

        return cls(spark, load, current)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None = None, current: bool = False) -> "Star":
        """Tables registered in the session catalog, optionally in one database."""

        def load(name: str) -> DataFrame:
            return spark.table(f"{database}.{name}" if database else name)

        return cls(spark, load, current)

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: Mapping[str, DataFrame], current: bool = False) -> "Star":
        """Tables given as DataFrames."""
        return cls(spark, lambda name: frames[name], current)

    @classmethod
    def of(cls, spark: SparkSession, source) -> "Star":
        """A star from a :class:`Star` (returned as is) or a folder path."""
        if isinstance(source, Star):
            return source
        return cls.from_parquet(spark, str(source))

    # tables -----------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        """The table as stored, conformed to its declared schema."""
        if name not in SCHEMAS:
            raise ValueError(f"unknown table {name!r}")
        if name not in self._cache:
            self._cache[name] = conform(self._loader(name), SCHEMAS[name], name)
        return self._cache[name]

    def current(self, name: str) -> DataFrame:
        """A fact's current rows: one per fact key, its latest delivery."""
        df = self.table(name)
        if self._current or name not in FACT_KEY:
            return df
        return latest_per_key(df, FACT_KEY[name], LOAD_TIME)

    def materialized(self) -> "Star":
        """A star whose current facts are computed once and written to the shared checkpoint folder.

        Use it when many reports run over the same star: the latest-delivery
        reduction then runs once instead of once per report. A star that is
        already current is returned as is.
        """
        if self._current:
            return self
        from clickstar.session import write_shared

        frames = {name: self.table(name) for name in SCHEMAS if name not in FACT_KEY}
        for name in FACT_KEY:
            frames[name] = write_shared(self.current(name), self.spark, f"current_{name}")
        return Star.from_frames(self.spark, frames, current=True)

    def windowed(self, name: str, scope) -> DataFrame:
        """A fact's current rows in a date window: reduced once, then filtered by ``scope``.

        A window keeps a large share of the rows, so reading the feed twice to
        find candidate keys, as :meth:`scoped` does, would not pay.
        """
        return scope(self.current(name))

    def scoped(self, name: str, scope) -> DataFrame:
        """A fact's current rows that satisfy ``scope`` (a function filtering a fact DataFrame).

        A click whose latest delivery is in scope has at least one delivery in
        scope, so only the keys with an in-scope delivery can qualify. Those
        keys are found with the scope pushed down to the delivery scan; all
        deliveries of just those keys are kept by a semi-join (a broadcast when
        they are few) and reduced; the scope is then applied to their current
        rows. The result is exactly the scoped current rows, but a selective
        scope no longer shuffles every delivery. Without a scope this is the
        plain reduction.
        """
        if self._current or name not in FACT_KEY:
            return scope(self.table(name))
        raw = self.table(name)
        in_scope = scope(raw)
        if in_scope is raw:
            return self.current(name)
        key = FACT_KEY[name]
        candidates = raw.join(in_scope.select(key), key, "left_semi")
        return scope(latest_per_key(candidates, key, LOAD_TIME, joined=True))

    @property
    def clicks(self) -> DataFrame:
        return self.current(CLICKS)

    @property
    def visits(self) -> DataFrame:
        return self.current(VISITS)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("dim") and name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)
