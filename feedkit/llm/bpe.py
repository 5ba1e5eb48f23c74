"""Byte-level BPE encoding and decoding of whole texts.

Every distinct word of the corpus is encoded once: Spark's higher-order functions
fold the ranked merges over its bytes, looking ranks up in a literal map.  Blocks
of documents send the words they need and get the ids back, so neither words nor
ids are exchanged once per occurrence.  Decoding concatenates the ids' pieces.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from feedkit.llm import repeats
from feedkit.llm.token_counts import distinct_pre_tokens, pre_tokens
from feedkit.sources import load_table

# Bytes of text per block.  Larger blocks ask for fewer words in all, and hold more of them in memory.
BLOCK_BYTES = 4 * 1024 * 1024

# How hard texts are compressed for their exchange: a fifth smaller than at level 1.
TEXT_LEVEL = 5

# Words are sent in one value per shard; no UTF-8 text holds the byte between them.
WORD_LEVEL = 3
_GAP = b"\xff"

# Words of more bytes are long: they are cut where no merge can cross.
LONG = 64

# The rank map is kept as an array of small maps, since Spark searches a map from end to end.
_BUCKETS = 32_768


def read_ranks(path: str) -> dict[bytes, int]:
    """The pieces and ids of a ``.tiktoken`` file."""
    with open(path, "rb") as file:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, file)}


def _rank_map(ranks: dict[bytes, int]) -> Column:
    """The ranks of pieces in hexadecimal, as one literal."""
    buckets: list[dict[str, int]] = [{} for _ in range(_BUCKETS)]
    for piece, rank in ranks.items():
        key = piece.hex().upper()
        buckets[zlib.crc32(key.encode()) % _BUCKETS][key] = rank
    return F.from_json(F.lit(json.dumps(buckets, separators=(",", ":"))), "array<map<string,int>>")


def merged(word: Column, ranks: dict[bytes, int]) -> Column:
    """The ids of a binary ``word`` that is no piece itself.

    Each step of the fold joins the neighbours whose joint piece has the lowest rank,
    until no neighbours form a piece.
    """
    # Named once, since Spark keeps the texts of plans, with every literal, in the driver's memory.
    return _with(_rank_map(ranks), lambda known: _with(F.hex(word), lambda digits: _merged(digits, known)))


def _merged(digits: Column, known: Column) -> Column:
    """``merged`` for a word in hexadecimal, with the rank map as a column.

    Parts are given by where they start in ``digits``, and the ranks of all neighbours
    are kept, since a step changes only the two beside it.
    """

    def rank(start: Column, end: Column) -> Column:
        key = F.substring(digits, start, end - start)
        return F.try_element_at(F.get(known, (F.crc32(key) % _BUCKETS).cast("int")), key)

    def joined(starts: Column, ranks: Column, at: Column) -> Column:
        """The state after the part that starts at the ``at``-th place is joined to the one before."""
        left = rank(F.get(starts, at - 3), F.get(starts, at))
        right = rank(F.get(starts, at - 2), F.get(starts, at + 1))
        # Flattened, since Spark's concat is slow for arrays in a fold.
        kept = F.flatten(F.array(F.slice(starts, F.lit(1), at - 1), F.slice(starts, at + 1, F.size(starts))))
        around = F.flatten(F.array(F.slice(ranks, F.lit(1), at - 2), F.array(left, right), F.slice(ranks, at + 2, F.size(starts))))
        return F.struct(kept.alias("starts"), around.alias("ranks"))

    def step(state: Column, _: Column) -> Column:
        ranks = state["ranks"]
        # Null if no neighbours form a piece.
        lowest = F.array_position(ranks, F.array_min(ranks)).cast("int")
        return _with(lowest, lambda at: F.when(at.isNull(), state).otherwise(joined(state["starts"], ranks, at)))

    def parts(state: Column) -> Column:
        starts = state["starts"]
        return F.transform(F.slice(starts, F.lit(1), F.size(starts) - 1), lambda start, i: rank(start, F.get(starts, i + 1)))

    size = F.length(digits)
    starts = F.sequence(F.lit(1), size + 1, F.lit(2))  # with the end of the word
    # One for each start: null for the first and the last, which begin no part that has one before it.
    ranks = F.transform(starts, lambda start: F.when((start > 1) & (start < size), rank(start - 2, start + 2)))
    begin = F.struct(starts.alias("starts"), ranks.alias("ranks"))
    return F.aggregate(F.sequence(F.lit(2), size, F.lit(2)), begin, step, parts)


def cutter(ranks: dict[bytes, int]) -> Callable[[bytes], list[bytes]]:
    """Cuts a long word at every place that no piece spans which the word holds there.

    Merges only ever make such pieces, so none crosses a cut, and the parts can be
    encoded on their own.  Short words stay whole.
    """
    begun: set[bytes] = set()  # all beginnings of pieces, made when the first long word comes

    def cut(word: bytes) -> list[bytes]:
        if len(word) <= LONG:
            return [word]
        if not begun:
            begun.update(piece[:i] for piece in ranks for i in range(1, len(piece) + 1))
        parts, start, reach = [], 0, 1
        for i in range(len(word)):
            if i == reach:
                parts.append(word[start:i])
                start, reach = i, i + 1
            end = i + 2
            while end <= len(word) and word[i:end] in begun:
                if end > reach and word[i:end] in ranks:
                    reach = end
                end += 1
        return [*parts, word[start:]]

    return cut


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _taken(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Stretches of ``values`` in a row, each given by its start and size."""
    return values[np.arange(sizes.sum()) + np.repeat(starts - (sizes.cumsum() - sizes), sizes)]


def encode(docs: DataFrame, ranks: dict[bytes, int], with_decoded: bool = False) -> DataFrame:
    """``doc_id, ids`` for every document: its token ids as little-endian unsigned 32-bit integers.

    Null texts count as empty and have no ids.  Special strings are ordinary text.
    Rows without a ``doc_id`` are left out.  ``with_decoded`` adds the column that
    ``decode`` would, in the same pass.
    """
    cut, joined = cutter(ranks), decoder(ranks)
    blocks, n = repeats.in_blocks(docs, BLOCK_BYTES)
    kind = np.uint16 if max(ranks.values(), default=0) < 2**16 else np.uint32
    vocabulary, vocabulary_ids = pa.array(list(ranks), pa.binary()), np.array(list(ranks.values()), dtype="<u4")

    def compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, block = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("doc_id", "text", "block"))
            yield pa.RecordBatch.from_pydict(repeats.packed(block, ids, texts, level=TEXT_LEVEL))

    def split(texts: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """The distinct words of texts, the number of each occurrence's word, and where each text ends."""
        parts = list(map(pre_tokens, texts))
        found = pa.array(list(chain.from_iterable(parts)), pa.string()).dictionary_encode()
        return found.dictionary.cast(pa.binary()), found.indices.to_numpy(), np.cumsum([0, *map(len, parts)])

    def asking(words: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """The words that are no pieces themselves, always in the same order: their shards, where each shard begins, and the words."""
        new = words.filter(pc.invert(pc.is_in(words, vocabulary)))
        long = pc.greater(pc.binary_length(new), LONG)
        parts = {part for word in new.filter(long).to_pylist() for part in cut(word)} - ranks.keys()
        if parts:
            new = pa.concat_arrays([new.filter(pc.invert(long)), pa.array(list(parts), pa.binary())]).unique()
        new = new.take(pc.sort_indices(new))
        shard = np.fromiter(map(zlib.crc32, new.to_numpy(zero_copy_only=False)), dtype=np.int64, count=len(new)) % n
        order = np.argsort(shard, kind="stable")
        shards, starts = np.unique(shard[order], return_index=True)
        return shards, np.append(starts, len(new)), new.take(pa.array(order))

    def words(table: pa.Table) -> pa.Table:
        texts = [text for _, part in repeats.unpacked(table["packed"]) for text in part]
        shards, ends, asked = asking(pa.array(distinct_pre_tokens(texts), pa.string()).cast(pa.binary()))
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), asked), _GAP)
        packed = [zstandard.compress(part, WORD_LEVEL) for part in joined.to_pylist()]
        block = np.full(len(packed), table["key"][0].as_py(), dtype=np.int32)
        return pa.table({"shard": pa.array(shards, pa.int32()), "block": block, "packed": pa.array(packed, pa.binary())})

    def words_of(asked: pa.Table) -> Iterator[list[bytes]]:
        return (zstandard.decompress(value).split(_GAP) for value in asked["packed"].to_pylist())

    def distinct(table: pa.Table) -> pa.Table:
        found = list(set().union(*words_of(table)))
        return pa.table({"shard": np.full(len(found), table["shard"][0].as_py(), dtype=np.int32), "word": found})

    def answers(asked: pa.Table, encoded: pa.Table) -> pa.Table:
        ids = encoded["ids"].combine_chunks()
        places = {word: i for i, word in enumerate(encoded["word"].to_numpy())}
        ends, ids = ids.offsets.to_numpy(), ids.flatten().to_numpy().astype(kind)
        packed = []
        for part in words_of(asked):
            at = np.fromiter(map(places.__getitem__, part), dtype=np.int64, count=len(part))
            sizes = ends[at + 1] - ends[at]
            packed.append(repeats.pressed(sizes.astype(np.min_scalar_type(sizes.max())), _taken(ids, ends[at], sizes), level=WORD_LEVEL))
        return pa.table({"block": asked["block"], "shard": asked["shard"], "packed": pa.array(packed, pa.binary())})

    def assembled(texts: pa.Table, answered: pa.Table) -> pa.Table:
        blocks = repeats.unpacked(texts["packed"])
        docs = [doc for numbers, _ in blocks for doc in numbers.tolist()]
        words, places, ends = split([text for _, part in blocks for text in part])
        shards, _, asked = asking(words)
        answers = dict(zip(answered["shard"].to_pylist(), repeats.unpacked(answered["packed"]), strict=True))

        # All ids in a row: those of the vocabulary, then the answers.
        known = pa.concat_arrays([vocabulary, asked])
        sizes = np.concatenate([np.ones(len(vocabulary), dtype=np.int64), *(answers[shard][0] for shard in shards.tolist())])
        ids = np.concatenate([vocabulary_ids, *(answers[shard][1] for shard in shards.tolist())])
        starts = np.cumsum(sizes) - sizes
        at = pc.index_in(words, known)
        whole = at.fill_null(0).to_numpy()
        first, size, added, end = starts[whole], sizes[whole], [ids], len(ids)
        for i in np.flatnonzero(at.is_null()):  # the ids of words that were cut follow at the end
            parts = pc.index_in(pa.array(cut(words[i].as_py()), pa.binary()), known).to_numpy()
            added.append(_taken(ids, starts[parts], sizes[parts]))
            first[i], size[i] = end, len(added[-1])
            end += len(added[-1])

        size = size[places]
        encoded = _taken(np.concatenate(added), first[places], size).astype("<u4")
        out = repeats.binaries(encoded, np.append(0, np.cumsum(size))[ends])
        columns = {"doc_id": pa.array(docs, pa.int64()), "ids": out}
        if with_decoded:
            columns["decoded"] = pa.array(map(joined, out.to_pylist()), pa.binary())
        return pa.table(columns)

    texts = blocks.mapInArrow(compressed, "key int, packed binary").groupBy("key")
    asked = texts.applyInArrow(words, "shard int, block int, packed binary").groupBy("shard")
    encoded = asked.applyInArrow(distinct, "shard int, word binary").withColumn("ids", merged(F.col("word"), ranks))
    found = asked.cogroup(encoded.groupBy("shard")).applyInArrow(answers, "block int, shard int, packed binary")
    return texts.cogroup(found.groupBy("block")).applyInArrow(assembled, "doc_id long, ids binary" + ", decoded binary" * with_decoded)


def decoder(ranks: dict[bytes, int]) -> Callable[[bytes], bytes]:
    """Joins the pieces of ids, given as little-endian unsigned 32-bit integers."""
    pieces = np.empty(max(ranks.values(), default=-1) + 1, dtype=object)
    pieces[list(ranks.values())] = list(ranks)
    return lambda ids: b"".join(pieces[np.frombuffer(ids, dtype="<u4")])


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """The rows of ``encoded`` with a binary column ``decoded``: the pieces of the column ``ids`` in a row."""
    joined = decoder(ranks)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("decoded", pa.array(map(joined, batch.column("ids").to_pylist()), pa.binary()))

    return encoded.mapInArrow(decoded, StructType([*encoded.schema, StructField("decoded", BinaryType())]))


def round_trip(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document: ``doc_id, n_tokens, ids_sha256, decoded_sha256``.

    The ranks are those of ``byte_bpe_50k.tiktoken`` in ``tokenizer_dir``, by default
    the folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return encode(docs, ranks, with_decoded=True).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and checksums of every document, encoded and decoded again."""
    return round_trip(load_table(spark, tables_dir, "documents"))
