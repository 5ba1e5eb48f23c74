"""Validity history of issuer records over successive loads.

Each load delivers all records again.  A record is a distinct combination of the
ten issuer columns; it is valid from the first load that holds it until the first
that doesn't, and may come back later.  The history is a stored table.  Adding a
load compares it with the records that are valid so far, and reads neither
earlier loads nor records that have ended.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import ISSUER_COLUMNS, ISSUER_SCHEMA
from ..session import numbered_folders, run_folder
from ..sources.files import load_table

_VALID = "valid_from date, valid_to date"
_SCHEMA = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in ISSUER_SCHEMA), _VALID])


@dataclass(frozen=True)
class RecordHistory:
    """A stored history; ``folder`` holds one folder per load.

    A load's folder has the records valid from that load on (``ended=false``), and those that
    ended with it (``ended=true``).  So the records valid now are those of the last folder.
    """

    folder: str

    def _loads(self, spark: SparkSession) -> list[int]:
        return numbered_folders(spark, self.folder, "load")

    def _valid(self, spark: SparkSession, load: int) -> DataFrame:
        return spark.read.schema(f"{_SCHEMA}, ended boolean").parquet(f"{self.folder}/load={load}").where("not ended").drop("ended")

    def add_load(self, records: DataFrame, load_date: dt.date) -> None:
        """Add the load of a date: new records begin, missing ones end, all others go on.

        Copies within the load count once, and null equals null.  Loads are added in
        order of date; adding the latest load again replaces it.
        """
        spark, number = records.sparkSession, int(load_date.strftime("%Y%m%d"))
        loads = self._loads(spark)
        if loads and number < loads[-1]:
            raise ValueError(f"the load of {load_date} is older than the latest load in the history")
        earlier = [load for load in loads if load < number]
        day = F.lit(load_date).cast("date")
        delivered = records.select(*ISSUER_COLUMNS, F.lit(None).cast("date").alias("since"), F.lit(True).alias("held"))
        if earlier:
            valid = self._valid(spark, earlier[-1])
            delivered = delivered.unionByName(valid.select(*ISSUER_COLUMNS, F.col("valid_from").alias("since"), F.lit(False).alias("held")))
        # Grouping matches nulls too, and combines copies in each task before the shuffle.
        judged = delivered.groupBy(*ISSUER_COLUMNS).agg(F.max("since").alias("since"), F.max("held").alias("held"))
        judged.select(
            *ISSUER_COLUMNS,
            F.coalesce("since", day).alias("valid_from"),
            F.when(~F.col("held"), day).alias("valid_to"),
            (~F.col("held")).alias("ended"),
        ).write.partitionBy("ended").mode("overwrite").parquet(f"{self.folder}/load={number}")

    def read(self, spark: SparkSession) -> DataFrame:
        """One row per record and unbroken run of loads: the ten columns, ``valid_from`` and ``valid_to``.

        ``valid_to`` is null for records that the latest load holds.
        """
        loads = self._loads(spark)
        if not loads:
            return spark.createDataFrame([], _SCHEMA)
        folders = [f"{self.folder}/load={load}" for load in loads]
        every = spark.read.schema(f"{_SCHEMA}, load int, ended boolean").option("basePath", self.folder).parquet(*folders)
        return every.where(F.col("ended") | (F.col("load") == loads[-1])).drop("load", "ended")


def add_loads(loads: DataFrame, history: RecordHistory) -> None:
    """Add every load of a table with a ``load_date``, which is read once."""
    spark = loads.sparkSession
    staged = run_folder(spark, "staged_loads")
    # One folder per load, so that each step below reads its own rows only.
    loads.select(*ISSUER_COLUMNS, "load_date").write.partitionBy("load_date").mode("overwrite").parquet(staged)
    stored = spark.read.schema(f"{_SCHEMA}, load_date date").parquet(staged)
    for row in stored.select("load_date").distinct().orderBy("load_date").collect():
        history.add_load(stored.where(F.col("load_date") == F.lit(row["load_date"])), row["load_date"])


def issuer_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each issuer record appeared, ended and came back, over all loads."""
    history = RecordHistory(f"{run_folder(spark, 'issuer_record_history')}/history")
    add_loads(load_table(spark, tables_dir, "issuer_loads"), history)
    return history.read(spark)


RECORD_HISTORY_SQL = """
WITH loads AS (
  SELECT load_date, row_number() OVER (ORDER BY load_date) AS k, lead(load_date) OVER (ORDER BY load_date) AS next_date
  FROM (SELECT DISTINCT load_date FROM issuer_loads)
),
held AS (SELECT DISTINCT * EXCLUDE (record_id) FROM issuer_loads),
runs AS (
  SELECT held.*, k, next_date,
    k - row_number() OVER (PARTITION BY IssuerId, IssuerId2, BusinessDate, StateCode, SourceName, NetworkName, NetworkURL,
                           custnum, MarketCoverage, DentalOnlyPlan ORDER BY k) AS run
  FROM held JOIN loads USING (load_date)
)
SELECT * EXCLUDE (run) FROM (
SELECT IssuerId, IssuerId2, BusinessDate, StateCode, SourceName, NetworkName, NetworkURL, custnum, MarketCoverage, DentalOnlyPlan, run,
       min(load_date) AS valid_from, nullif(arg_max(coalesce(next_date, DATE '9999-12-31'), k), DATE '9999-12-31') AS valid_to
FROM runs GROUP BY ALL)
"""
