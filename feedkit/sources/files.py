"""Readers for landed files and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.parsing import parse_date, parse_int
from ..schemas import MIXED_CSV_SCHEMA


# Streams read files this much older than the newest they have seen.  Spark's own
# default, a week, would skip files that are delivered late with their old date.
MAX_FILE_AGE = "36500d"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line: ``file_name`` (the file's path) and ``line``."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value").alias("line")
    )


def read_typed_csv(spark: SparkSession, path: str | list[str], schema: T.StructType, sep: str = ",") -> DataFrame:
    """CSV files with a header line each, bound to ``schema`` by position.

    Text that is no value of its column's type reads as NULL, and so do empty and
    missing fields; surplus fields are ignored.  Integers are a sign and digits, dates
    a real year-month-day with one or two digits for month and day.
    """
    # Fields are read as text and then parsed by the library's own rules, since the
    # reader accepts dates such as 2019-009-5.
    text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    fields = spark.read.option("lineSep", "\n").csv(path, schema=text, header=True, sep=sep, mode="PERMISSIVE", escape='"')
    parsers = {T.IntegerType(): parse_int, T.DateType(): parse_date}
    return fields.select(*[parsers.get(f.dataType, lambda c, f=f: F.col(c).try_cast(f.dataType))(f.name).alias(f.name) for f in schema])


def read_ragged_csv(spark: SparkSession, path: str, width: int = 5) -> DataFrame:
    """Headerless CSV as ``width`` string columns ``_c0``...; short rows padded with NULL."""
    schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
    return spark.read.csv(path, schema=schema, header=False, mode="PERMISSIVE", escape='"')


def parse_csv_line(line: F.Column | str, schema: T.StructType = MIXED_CSV_SCHEMA) -> F.Column:
    """Parse one CSV line held in a column into a struct, like the CSV file reader.

    Quoted fields may hold commas, empty fields are NULL, missing trailing
    fields are NULL and fields past the schema are ignored; nothing is trimmed.
    """
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return F.from_csv(F.col(line) if isinstance(line, str) else line, ddl, {"mode": "PERMISSIVE", "escape": '"'})


def read_word_list(spark: SparkSession, path: str, name: str = "stopword") -> DataFrame:
    """A text file as a one-column lookup table; lines are kept untrimmed."""
    return spark.read.text(path).toDF(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """A stored catalog table or temporary view."""
    return spark.table(name)


def stream_lines(
    spark: SparkSession,
    directory: str,
    max_files_per_trigger: int | None = 1,
    max_file_age: str = MAX_FILE_AGE,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Lines of text files arriving in ``directory``, as a stream.

    Columns: ``file_name`` (the file's path), ``arrived_at`` (the file's
    modification time, when it landed) and ``line``.  Files are taken oldest
    first; with ``max_files_per_trigger=1`` every file is its own micro-batch.
    ``max_bytes_per_trigger`` bounds micro-batches by size instead.
    Files present when the stream starts are read too, and so are files whose
    date is up to ``max_file_age`` older than the newest one's.
    """
    reader = spark.readStream.format("text").option("maxFileAge", max_file_age).option("lineSep", "\n")
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    elif max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(directory).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("line"),
    )
