"""Tables kept up to date while their events arrive in batches.

Every batch is written to a folder of its own, named by its number, so writing it again
replaces it. The events are all folders together, each event once however often it was
delivered; the tables are plain aggregates of them. What a batch brings, late or repeated
events included, thus never depends on the order or the cut of the batches, and a run that
broke off is put right by repeating its last batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from scorelab.operators.parts import more_parts
from scorelab.sources.sinks import write_table

BATCH = "batch"


class EventStore:
    """Distinct events below ``root`` and the ``tables`` made from them.

    ``empty`` is a table of events without rows. Each entry of ``tables`` makes one table from
    the events; it stands in ``root`` under its name. ``keys`` may name columns, with what they are
    made from, that a table groups its events by: these reach it as columns, and equal ones
    together, so that finding repeats and making the table take one shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        empty: DataFrame,
        tables: Mapping[str, Callable[[DataFrame], DataFrame]],
        keys: Mapping[str, Mapping[str, Column]] | None = None,
    ):
        self.spark, self.root, self.tables, self.keys = spark, root.rstrip("/"), dict(tables), dict(keys or {})
        self._schemas = {
            name: make(empty.withColumns(dict(self.keys.get(name, {})))).schema for name, make in self.tables.items()
        }
        self._events = empty.schema
        # Until the first batch, everything can be read and is empty.
        empty.write.mode("ignore").parquet(f"{self.root}/events/{BATCH}=-1")
        for name, schema in self._schemas.items():
            spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{self.root}/{name}")

    def merge(self, events: DataFrame, batch_id: int) -> None:
        """Take in one batch and bring the tables up to date. Repeating a batch changes nothing."""
        self.add(events, batch_id)
        self.refresh()

    def add(self, events: DataFrame, batch_id: int) -> None:
        """Take in one batch and leave the tables as they are until :meth:`refresh`. When many
        batches follow each other, the tables so read all events once and not once a batch."""
        write_table(events.select(*self._events.names), f"{self.root}/events/{BATCH}={batch_id}")

    def refresh(self) -> None:
        """Bring the tables up to date with all batches."""
        for name, make in self.tables.items():
            write_table(make(self.events(self.keys.get(name))), f"{self.root}/{name}")

    def events(self, keys: Mapping[str, Column] | None = None) -> DataFrame:
        """Every event of all batches, once; with ``keys``, these as columns and equal ones together."""
        rows = self.spark.read.schema(self._events).option("basePath", f"{self.root}/events").parquet(f"{self.root}/events")
        rows = rows.select(*self._events.names)
        if keys:
            rows = rows.withColumns(dict(keys)).repartition(*more_parts(self.spark, rows.count()), *keys)
        return rows.distinct()

    def table(self, name: str) -> DataFrame:
        """A table as the last batch left it."""
        return self.spark.read.schema(self._schemas[name]).parquet(f"{self.root}/{name}")
