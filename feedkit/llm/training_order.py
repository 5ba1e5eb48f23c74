"""Token ids in training order: fixed-size records in shards that a trainer reads from front to back.

Documents become sequences of equal length.  A keyed Feistel permutation gives
every sequence its slot in the training order, without a shuffle of ids in
memory: the key alone says where each sequence goes and where it came from.
Record ``i`` of a shard starts at byte ``i * stride``, so a reader can resume at
any slot.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkit.llm.bpe import read_ranks
from feedkit.llm.token_counts import PRE_TOKENS
from feedkit.session import cut_lineage, run_folder
from feedkit.sources import load_table

LENGTH = 1024  # tokens in a sequence
SHARD_SEQUENCES = 4096
ROUNDS = 6

# Bytes of sequences that a task passes on at a time; all sequences of its input at once would fill the memory.
PASSED_BYTES = 2 * 1024 * 1024

# How hard sequences are compressed for their exchange, each on its own.
TOKENS_LEVEL = 3

# The tokenizer library matches several times faster without looking ahead.  That only
# matters where several spaces precede a word, the last of which belongs to the word;
# there, texts are cut before that last space.
_PLAIN = PRE_TOKENS.replace(r"\s+(?!\S)|", "")
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_may_need_cuts = re.compile(r"\s\s").search
_cuts = re.compile(f"[{_SPACE}]+(?=[{_SPACE}][^{_SPACE}])").finditer

SHARDS = pa.schema(
    {
        "shard": pa.int64(),
        "path": pa.string(),
        "first_slot": pa.int64(),
        "n_sequences": pa.int64(),
        "stride": pa.int32(),
        "doc_ids": pa.list_(pa.int64()),
    }
)

_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))


def permuted(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slot of every ``index`` below ``n``, by a permutation of ``range(n)`` that ``key`` selects.

    A Feistel network permutes the next power of four; a value that lands beyond
    ``n`` is permuted again until it falls below.
    """
    half = np.uint64(max(1, ((n - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = np.asarray(index, dtype=np.uint64).copy()
    away = np.arange(len(out))
    while len(away):
        left, right = out[away] >> half, out[away] & mask
        for r in range(ROUNDS):
            mixed = (right + np.uint64((key + r * 0x632BE59B) % 2**64)) * _MIX[0]
            mixed = (mixed ^ (mixed >> np.uint64(31))) * _MIX[1]
            left, right = right, left ^ ((mixed >> np.uint64(33)) & mask)
        out[away] = left << half | right
        away = away[out[away] >= n]
    return out.astype(np.int64)


def _encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    """The tokenizer for ``_ids``."""
    # Without any special string, the library would look for one at every character.
    return tiktoken.Encoding("ranks", pat_str=_PLAIN, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


def _ids(text: str | None, encoding: tiktoken.Encoding) -> np.ndarray:
    """The token ids of a text, in which special strings are ordinary text."""
    text = text or ""
    ends = [cut.end() for cut in _cuts(text)] if _may_need_cuts(text) else []
    parts = [encoding.encode_to_numpy(text[a:b], disallowed_special=()) for a, b in zip([0, *ends], [*ends, None], strict=True)]
    return np.concatenate(parts) if ends else parts[0]


def _token_counts(texts: pa.Array, encoding: tiktoken.Encoding, ranks: dict[bytes, int]) -> np.ndarray:
    """How many ids ``_ids`` gives for each text.

    An id never reaches over the beginning of a space that follows a word, so each
    distinct word of the texts is encoded once, together with the space before it.
    """
    texts = texts.fill_null("")
    counts = np.zeros(len(texts), dtype=np.int64)
    # A space amid other spaces may share an id with those before and after it.
    amid = pc.match_substring_regex(texts, f"[{_SPACE}] (?:[{_SPACE}]|$)").to_numpy(zero_copy_only=False)
    for i in np.flatnonzero(amid):
        counts[i] = len(_ids(texts[i].as_py(), encoding))
    if amid.all():
        return counts

    split = pc.split_pattern(texts.filter(pa.array(~amid)), " ")
    found = split.flatten().dictionary_encode()
    words, places = found.dictionary, found.indices.to_numpy()
    sizes = np.zeros(len(words), dtype=np.int64)
    joined = ~pc.match_substring_regex(words, f"^[{_SPACE}]|[{_SPACE}]$|^$").to_numpy(zero_copy_only=False)
    for i in np.flatnonzero(~joined):
        sizes[i] = len(_ids(f" {words[i]}", encoding))
    if joined.any():
        spaced = np.zeros(max(ranks.values()) + 1, dtype=bool)
        spaced[[rank for piece, rank in ranks.items() if piece.startswith(b" ")]] = True
        together = pc.binary_join(pa.ListArray.from_arrays([0, joined.sum()], words.filter(pa.array(joined))), " ")
        ids = _ids(f" {together[0]}", encoding)
        sizes[joined] = np.diff(np.flatnonzero(spaced[ids]), append=len(ids))

    starts = split.offsets.to_numpy()[:-1] - split.offsets[0].as_py()
    first = [len(_ids(words[place].as_py(), encoding)) for place in places[starts]]  # no space before these
    counts[~amid] = np.add.reduceat(sizes[places], starts) - sizes[places[starts]] + first
    return counts


def _cut(batch: pa.RecordBatch, encoding: tiktoken.Encoding, length: int, end: int) -> Iterator[tuple[list[int | None], list[bytes]]]:
    """The sequences of a batch and the document of each, in portions of about ``PASSED_BYTES``."""
    width = 2 if end < 2**16 else 4
    docs, made = [], []
    for doc, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
        ids = _ids(text.as_py(), encoding).astype(f"<u{width}")
        data = np.append(ids, np.full(length - len(ids) % length, end, dtype=ids.dtype)).tobytes()
        for i in range(0, len(data), length * width):
            docs.append(doc.as_py())
            made.append(data[i : i + length * width])
            if len(made) * length * width >= PASSED_BYTES:
                yield docs, made
                docs, made = [], []
    if made:
        yield docs, made


def training_order(docs: DataFrame, ranks: dict[bytes, int], key: int = 1, length: int = LENGTH) -> DataFrame:
    """``slot, doc_id, tokens``: every sequence with its place in the training order, from 0 without gaps.

    Null and empty texts give one sequence of end-of-text ids.  Repeated rows and rows
    without a ``doc_id`` are documents like any other.  Ids are unsigned and
    little-endian, of two bytes if the vocabulary allows, else of four.  Every document
    ends with one end-of-text id, the one after the last rank, which also fills its last
    sequence.  The documents are stored in the shared checkpoint folder, so that the
    numbers of their sequences hold even if an executor is lost.
    """
    return _ordered(cut_lineage(docs.select("doc_id", "text")), ranks, key, length)[0]


def _ordered(
    docs: DataFrame, ranks: dict[bytes, int], key: int = 1, length: int = LENGTH, compressed: bool = False
) -> tuple[DataFrame, int]:
    """The sequences with their slots, and how many there are.

    Documents are encoded twice, first to count their sequences and then to place them,
    since stored sequences would take about as much disk as the documents.  So ``docs``
    must come in the same parts whenever they are read.
    """
    docs, end = docs.select("doc_id", "text"), len(ranks)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        n = sum(int((_token_counts(batch.column("text"), encoding, ranks) // length + 1).sum()) for batch in batches)
        yield pa.RecordBatch.from_pydict({"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "n": [n]})

    sizes = {r.part: r.n for r in docs.mapInArrow(counted, "part int, n long").collect()}  # one row per part
    ends = dict(zip(sorted(sizes), np.cumsum([sizes[part] for part in sorted(sizes)]).tolist(), strict=True))
    total = sum(sizes.values())

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, press = _encoding(ranks), zstandard.ZstdCompressor(level=TOKENS_LEVEL).compress
        part = TaskContext.get().partitionId()
        last = ends.get(part, 0)
        at = last - sizes.get(part, 0)
        for docs, tokens in chain.from_iterable(_cut(batch, encoding, length, end) for batch in batches):
            places = np.arange(at, at + len(docs))
            at += len(docs)
            if at > last:
                break
            values = map(press, tokens) if compressed else tokens
            columns = [pa.array(permuted(places, total, key)), pa.array(docs, pa.int64()), pa.array(values, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["slot", "doc_id", "tokens"])
        if at != last:
            raise RuntimeError("the documents came in other parts when they were read again")

    return docs.mapInArrow(placed, "slot long, doc_id long, tokens binary"), total


@contextmanager
def _same_parts(spark: SparkSession) -> Iterator[None]:
    """Within it, a table is read in the same parts each time, even if executors come or go."""
    name = "spark.sql.leafNodeDefaultParallelism"
    before = spark.conf.get(name, None)
    spark.conf.set(name, before or str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)


def write_shards(
    ordered: DataFrame, total: int, folder: str, shard_sequences: int = SHARD_SEQUENCES, compressed: bool = False
) -> DataFrame:
    """Write the ``total`` sequences of ``training_order`` to ``shard-<number>.bin`` in a shared folder, ``shard_sequences`` to a file.

    Returns ``shard, path, first_slot, n_sequences, stride, doc_ids``, a row per file:
    the sequence of slot ``s`` lies at byte ``(s - first_slot) * stride``, and
    ``doc_ids`` says which document each sequence came from.  Without sequences there
    are no files.  ``compressed`` says that the tokens come as Zstandard values; files
    hold them plain.

    Every task writes a range of neighbouring shards, one sequence after the other.  A
    file appears under its name only when complete, so a task that runs again after a
    loss replaces it with the same bytes.
    """
    spark = ordered.sparkSession
    n_shards = -(-total // shard_sequences)
    tasks = max(1, min(n_shards, int(spark.conf.get("spark.sql.shuffle.partitions"))))

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = pyarrow.fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder.removeprefix('file:')}")
        files.create_dir(root)
        plain = zstandard.ZstdDecompressor().decompress if compressed else bytes
        sequences = (row for batch in batches for row in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True))
        for shard, rows in groupby(sequences, key=lambda row: row[0] // shard_sequences):
            name = f"shard-{shard:08d}.bin"
            draft = f"{root}/.{name}.{TaskContext.get().taskAttemptId()}"
            docs, stride = [], 0
            with files.open_output_stream(draft) as file:
                for _, doc, value in rows:
                    tokens = plain(value)
                    file.write(tokens)
                    docs.append(doc)
                    stride = len(tokens)
            files.move(draft, f"{root}/{name}")
            row = {"shard": shard, "path": f"{folder}/{name}", "first_slot": shard * shard_sequences, "n_sequences": len(docs), "stride": stride, "doc_ids": docs}
            yield pa.RecordBatch.from_pylist([row], SHARDS)

    # Slots have no gaps, so the range of each task is known without sampling.
    task = (F.floor(F.col("slot") / shard_sequences) * tasks / max(1, n_shards)).cast("int")
    report = (
        ordered.select("slot", "doc_id", "tokens")
        .repartitionById(tasks, task)
        .sortWithinPartitions("slot")
        .mapInArrow(written, "shard long, path string, first_slot long, n_sequences long, stride int, doc_ids array<long>")
    )
    return cut_lineage(report)  # so that the files are written once, however often the report is read


def training_shards(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as shards in training order, with the ranks of ``byte_bpe_50k.tiktoken``; returns the files.

    The files lie in a new folder under the shared checkpoint folder.
    ``tokenizer_dir`` is by default the folder that ``TOKENIZER_DIR`` names.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    with _same_parts(spark):
        ordered, total = _ordered(load_table(spark, tables_dir, "documents"), ranks, compressed=True)
        return write_shards(ordered, total, run_folder(spark, "shards"), compressed=True)
