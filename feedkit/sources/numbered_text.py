"""Text files read in byte ranges, each line with its number and its place in the file.

The data source ``numbered_text`` cuts files into ranges, so that one very large
file is read by many tasks.  A range gives the lines that start in it, with their
byte offsets and their numbers within the range.  ``read_numbered_lines`` stores what it
reads and adds the lines of a file's earlier ranges from there, so every file is read
once.
"""

from __future__ import annotations

import io
import json
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ..session import broadcast_if_small, run_folder

RANGE_BYTES = 128 * 1024 * 1024

# A batch of lines ends at either bound, so a task holds little more than its longest line.
BATCH_LINES = 10_000
BATCH_BYTES = 8 * 1024 * 1024

SCHEMA = "file_name string, range_start long, place long, byte_offset long, line string, header string"


@dataclass
class ByteRange(InputPartition):
    """The bytes ``start`` to ``end`` of a file, without ``end``."""

    path: str
    start: int
    end: int


def _opened(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    address = path if "://" in path else f"file://{path.removeprefix('file:')}"
    return pyarrow.fs.FileSystem.from_uri(quote(address, safe=":/@"))  # names may hold a percent sign


def _text(raw: bytes) -> str:
    """A line without its newline; bytes that are no UTF-8 become U+FFFD."""
    return raw.removesuffix(b"\n").decode("utf-8", "replace")


def lines_of_range(file: io.BufferedReader, start: int, end: int) -> Iterator[tuple[int, str, int]]:
    """``byte_offset, line, size`` of the lines that start in a range.  Only a newline ends a line."""
    offset = start
    if start:
        # A line starts here only if the byte before is a newline.
        file.seek(start - 1)
        offset += len(file.readline()) - 1
    while offset < end and (raw := file.readline()):
        yield offset, _text(raw), len(raw)
        offset += len(raw)


class NumberedTextReader(DataSourceReader):
    def __init__(self, paths: list[str], range_bytes: int):
        self.paths, self.range_bytes = paths, range_bytes

    def partitions(self) -> list[ByteRange]:
        ranges = []
        for path in self.paths:
            files, root = _opened(path)
            found = files.get_file_info(root)
            if found.type == pyarrow.fs.FileType.NotFound:
                raise FileNotFoundError(path)
            inside = files.get_file_info(pyarrow.fs.FileSelector(root, recursive=True)) if found.type == pyarrow.fs.FileType.Directory else [found]
            for info in inside:
                # Spark's own readers skip these names too.
                if info.type == pyarrow.fs.FileType.File and not info.base_name.startswith(("_", ".")):
                    name = path.removesuffix("/") + info.path.removeprefix(root.removesuffix("/"))
                    ranges += [ByteRange(name, at, min(at + self.range_bytes, info.size)) for at in range(0, info.size, self.range_bytes)]
        return ranges or [ByteRange("", 0, 0)]

    def read(self, partition: ByteRange) -> Iterator[pa.RecordBatch]:
        if partition.end == 0:
            return
        files, name = _opened(partition.path)
        with io.BufferedReader(files.open_input_file(name), 1024 * 1024) as file:
            header = _text(file.readline())
            file.seek(0)
            rows, held, place = [], 0, 0
            for offset, line, size in lines_of_range(file, partition.start, partition.end):
                rows.append((offset, line))
                held += size
                if len(rows) == BATCH_LINES or held >= BATCH_BYTES:
                    yield self._batch(partition, place, rows, header)
                    place += len(rows)
                    rows, held = [], 0
            if rows:
                yield self._batch(partition, place, rows, header)

    def _batch(self, partition: ByteRange, place: int, rows: list[tuple[int, str]], header: str) -> pa.RecordBatch:
        offsets, lines = zip(*rows, strict=True)
        n = len(rows)
        columns = [
            pa.array([partition.path] * n, pa.string()),
            pa.array([partition.start] * n, pa.int64()),
            pa.array(range(place, place + n), pa.int64()),
            pa.array(offsets, pa.int64()),
            pa.array(lines, pa.string()),
            pa.array([header] * n, pa.string()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["file_name", "range_start", "place", "byte_offset", "line", "header"])


class NumberedText(DataSource):
    """``spark.read.format("numbered_text")`` with the options ``paths`` (a JSON list) and ``range_bytes``."""

    @classmethod
    def name(cls) -> str:
        return "numbered_text"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema) -> NumberedTextReader:
        return NumberedTextReader(json.loads(self.options["paths"]), int(self.options.get("range_bytes", RANGE_BYTES)))


def read_numbered_lines(spark: SparkSession, paths: str | list[str], range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every line of the files in ``paths``: ``file_name, line_no, byte_offset, line, header``.

    ``paths`` are files or folders.  ``line_no`` counts from 1 and ``byte_offset`` from
    0; ``header`` is the file's first line.  Carriage returns belong to the line.  An
    empty file has no lines.  The result doesn't depend on ``range_bytes``.
    """
    spark.dataSource.register(NumberedText)
    listed = json.dumps([paths] if isinstance(paths, str) else list(paths))
    folder = f"{run_folder(spark, 'numbered_lines')}/scanned"
    spark.read.format("numbered_text").option("paths", listed).option("range_bytes", range_bytes).load().write.parquet(folder)
    scanned = spark.read.parquet(folder)
    earlier = Window.partitionBy("file_name").orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
    before = (  # one row per range
        scanned.groupBy("file_name", "range_start")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("file_name", "range_start", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    return scanned.join(broadcast_if_small(before), ["file_name", "range_start"]).select(
        "file_name", (F.col("before") + F.col("place") + 1).alias("line_no"), "byte_offset", "line", "header"
    )
