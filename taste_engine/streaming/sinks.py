"""A stored table that takes in batches once each and merges them on read.

Every batch is written to a folder of its own.  It counts from the moment that
its entry in the table's log is complete.  The entry's name holds the batch's
number and key, so a batch that comes again is recognised and skipped; its text
lists the folders that make up the table then.  So a batch or a read costs one
listing of the log and one small file, however many batches came before, and a
folder that an interrupted write left behind is never read.

The current table is the union of these folders, reduced by a function that
doesn't care about their order, like "later event wins" or a sum.  Neighbouring
batches are folded in tiers: ``FAN`` folders of one tier become one of the
next.  So reads open a few folders only, and a row is rewritten once for each
tier, which is as often as the number of batches can be divided by ``FAN``.
Folded folders are kept, never removed; ``live`` tells which are still read.
One writer at a time may use a table.
"""

import json
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taste_engine.sources.tables import list_files, read_text, write_text

# Folders of one tier that are folded into one of the next.
FAN = 8


class Part(NamedTuple):
    """A stored folder: the numbers of the first and last batch in it, its tier, and its name within the table."""

    first: int
    last: int
    tier: int
    name: str


class BatchLog:
    """Batches of rows with one schema under one folder; ``reduce`` merges them into the current table."""

    def __init__(self, path: str, schema: str, reduce: Callable[[DataFrame], DataFrame], fan: int = FAN):
        self.path = path.rstrip("/")
        self.schema = schema
        self.reduce = reduce
        self.fan = max(2, int(fan))

    def _entries(self, spark: SparkSession) -> list[str]:
        """Names of the log's entries, ``NUMBER.KEY``, in order."""
        return list_files(spark, f"{self.path}/log")

    def _parts(self, spark: SparkSession, entries: list[str]) -> list[Part]:
        return [Part(*part) for part in json.loads(read_text(spark, f"{self.path}/log/{entries[-1]}"))] if entries else []

    def keys(self, spark: SparkSession) -> list[str]:
        """Keys of the batches taken in so far, in order."""
        return [entry.split(".", 1)[1] for entry in self._entries(spark)]

    def live(self, spark: SparkSession) -> list[Part]:
        """The folders that make up the current table."""
        return self._parts(spark, self._entries(spark))

    def write(self, rows: DataFrame, key) -> None:
        """Take in a batch unless its key is known, and fold the tiers that it fills."""
        spark = rows.sparkSession
        entries = self._entries(spark)
        if str(key) in (entry.split(".", 1)[1] for entry in entries):
            return
        parts = self._parts(spark, entries)
        number = parts[-1].last + 1 if parts else 1
        parts.append(self._store(rows, number, number, 0, str(key)))
        while len(newest := parts[-self.fan :]) == self.fan and len({part.tier for part in newest}) == 1:
            merged = self.reduce(self._read(spark, newest))
            parts[-self.fan :] = [self._store(merged, newest[0].first, number, newest[0].tier + 1, "folded")]
        write_text(spark, f"{self.path}/log/{number:08d}.{key}", json.dumps(parts))

    def _store(self, rows: DataFrame, first: int, last: int, tier: int, label: str) -> Part:
        name = f"part={first:08d}-{last:08d}.{uuid.uuid4().hex}.{label}"
        rows.write.mode("errorifexists").option("compression", "zstd").parquet(f"{self.path}/{name}")
        return Part(first, last, tier, name)

    def _read(self, spark: SparkSession, parts: list[Part]) -> DataFrame:
        if not parts:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(*(f"{self.path}/{part.name}" for part in parts))

    def rows(self, spark: SparkSession) -> DataFrame:
        """The stored rows as they are, not reduced."""
        return self._read(spark, self.live(spark))

    def read(self, spark: SparkSession) -> DataFrame:
        """The current table."""
        return self.reduce(self.rows(spark))


def add_per_key(keys: list, values: list) -> Callable[[DataFrame], DataFrame]:
    """Merge tables of partial sums."""

    def reduce(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(c).cast(rows.schema[c].dataType).alias(c) for c in values])

    return reduce
