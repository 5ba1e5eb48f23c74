"""A stored table that keeps one row per key: the row with the latest version.

Every batch of changes is reduced to its latest row per key and stored beside the
table, without reading what is there.  A reader takes the latest row per key of the
table and its changes.  So the content depends on the rows alone: batches can come
in any order, or twice.

Once the changes outgrow the table, they are merged into a new version of it.
Each row is therefore rewritten a number of times that grows with the logarithm
of the table only, and a reader never handles more than twice the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import folder_bytes, numbered_folders


@dataclass(frozen=True)
class KeyedTable:
    """Where the table lies, and which columns are its key and its version.

    Versions compare column by column; null is the earliest.  Null is a key like any
    other.  Rows of equal key and version are ordered by their other columns, so
    that one of them is chosen whatever the order of arrival.
    """

    folder: str
    schema: T.StructType
    keys: tuple[str, ...]
    version: tuple[str, ...]

    def latest(self, rows: DataFrame) -> DataFrame:
        """The latest row of each key.  Every task reduces its own rows first, so a hot key doesn't pile up."""
        others = [name for name in self.schema.names if name not in (*self.keys, *self.version)]
        newest = rows.groupBy(*self.keys).agg(F.max(F.struct(*self.version, *others)).alias("_newest"))
        return newest.select(*self.keys, "_newest.*").select(*self.schema.names)

    def upsert(self, rows: DataFrame, batch: int) -> None:
        """Store a batch of changes; batches are numbered upwards, and the same batch can be stored again.

        A row older than the table's row for its key changes nothing.
        """
        spark = rows.sparkSession
        merged = self._merged(spark)
        if merged is not None and batch <= merged:
            return  # stored before, and part of the table since
        self.latest(rows).write.mode("overwrite").parquet(f"{self.folder}/changes/batch={batch}")
        if self._changed_bytes(spark, merged) > self._table_bytes(spark, merged):
            self.merge(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        """The current row of every key."""
        merged = self._merged(spark)
        paths = [f"{self.folder}/changes/batch={n}" for n in self._changes(spark, merged)]
        if merged is not None:
            paths.append(f"{self.folder}/merged/through={merged}")
        if not paths:
            return spark.createDataFrame([], self.schema)
        rows = spark.read.schema(self.schema).parquet(*paths)
        return rows if len(paths) == 1 else self.latest(rows)

    def merge(self, spark: SparkSession) -> None:
        """Write a new version of the table that holds all changes so far.

        Earlier versions stay where they are, since someone may still read them.
        """
        changes = self._changes(spark, self._merged(spark))
        if changes:
            self.read(spark).write.mode("overwrite").parquet(f"{self.folder}/merged/through={changes[-1]}")

    def _merged(self, spark: SparkSession) -> int | None:
        """The last batch that the newest version of the table holds."""
        return max(numbered_folders(spark, f"{self.folder}/merged", "through"), default=None)

    def _changes(self, spark: SparkSession, merged: int | None) -> list[int]:
        found = numbered_folders(spark, f"{self.folder}/changes", "batch")
        return [n for n in found if merged is None or n > merged]

    def _changed_bytes(self, spark: SparkSession, merged: int | None) -> int:
        return sum(folder_bytes(spark, f"{self.folder}/changes/batch={n}") for n in self._changes(spark, merged))

    def _table_bytes(self, spark: SparkSession, merged: int | None) -> int:
        return 0 if merged is None else folder_bytes(spark, f"{self.folder}/merged/through={merged}")
