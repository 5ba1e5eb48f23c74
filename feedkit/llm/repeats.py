"""Find the few places of a corpus where texts can repeat each other, before comparing them exactly.

Both substring deduplications look for windows of equal length, of bytes or of
words, that occur in more than one document.  Every window picks an anchor, the
short gram inside it with the smallest hash.  Equal windows pick equal anchors,
so only windows whose anchor occurs in two documents need a closer look, and all
places with the same anchor can be compared in one shard.

Texts are handled in blocks of some megabytes.  The blocks are exchanged once and
read by every step.  What a block sends to a shard is free of repetition, so a
passage that half of all documents hold is sent once per block.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bytes of text in a block.  Every step holds one block, or as much of a shard, in memory.
BLOCK_BYTES = 2 * 1024 * 1024

# Values combined at a time by ``over``, few enough to stay in a processor's cache.
PART = 16 * 1024

_LOW = np.uint64(0xFFFFFFFF)
_MIX = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9))


@dataclass(frozen=True)
class Runs:
    """Neighbouring windows with the same anchor: all windows from ``first`` to ``last``."""

    anchor: np.ndarray  # 32 bits of the anchor's hash, then its shard
    first: np.ndarray
    last: np.ndarray
    doc: np.ndarray  # position of the document in the block


@dataclass(frozen=True)
class Windows:
    """How texts are compared: ``length`` units at a time, by anchors of ``gram`` units."""

    length: int
    gram: int

    def runs(self, codes: np.ndarray, sizes: np.ndarray, shards: int) -> Runs:
        """The windows of documents laid end to end; ``codes`` holds a number per unit, ``sizes`` the units per document."""
        ends = np.cumsum(sizes)
        if len(codes) < self.length:
            return Runs(*(np.zeros(0, dtype=t) for t in (np.uint64, np.int64, np.int64, np.int64)))
        grams = over(codes, self.gram, mixed)
        placed = (grams & ~_LOW) | np.arange(len(grams), dtype=np.uint64)
        lowest = over(placed, self.length - self.gram + 1, np.minimum)
        starts = np.flatnonzero(np.arange(self.length, len(codes) + 1) <= np.repeat(ends, sizes)[: len(lowest)])
        at = (lowest[starts] & _LOW).astype(np.int64)
        new = np.flatnonzero(np.diff(at, prepend=-1))
        first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1] if len(new) else starts
        anchor = (grams[at[new]] & ~_LOW) | grams[at[new]] % np.uint64(shards)
        return Runs(anchor, first, last, np.searchsorted(ends, first, side="right"))


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    c = a * _MIX[0] + b
    c ^= c >> np.uint64(32)
    c *= _MIX[1]
    c ^= c >> np.uint64(29)
    return c


def over(values: np.ndarray, n: int, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """``combine`` over every ``n`` neighbours, built from halves that may overlap."""
    if len(values) - n >= PART:
        return np.concatenate([over(values[i : i + PART + n - 1], n, combine) for i in range(0, len(values) - n + 1, PART)])
    done = 1
    while done < n:
        step = min(done, n - done)
        values = combine(values[:-step], values[step:])
        done += step
    return values


def binaries(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column whose row ``i`` holds the values from ``ends[i]`` to ``ends[i + 1]``."""
    offsets = pa.py_buffer((np.asarray(ends) * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, offsets, pa.py_buffer(np.ascontiguousarray(values))])


def pressed(*columns: np.ndarray, level: int = 1) -> bytes:
    """Columns in one compressed value."""
    return zstandard.compress(pickle.dumps(columns), level)


def packed(key: np.ndarray, *columns: np.ndarray, level: int = 1) -> dict[str, pa.Array]:
    """One row per distinct ``key``, with the matching part of all columns in one compressed value."""
    order = np.argsort(key, kind="stable")
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    parts = [pressed(*(column[part] for column in columns), level=level) for part in np.split(order, starts[1:])] if len(key) else []
    return {"key": pa.array(key[order[starts]], pa.int32()), "packed": pa.array(parts, pa.binary())}


def unpacked(column: pa.ChunkedArray) -> list[tuple[np.ndarray, ...]]:
    """The columns that each compressed value was made from."""
    return [pickle.loads(zstandard.decompress(value)) for value in column.to_pylist()]


def in_blocks(docs: DataFrame, block_bytes: int | None = None, *keep: str) -> tuple[DataFrame, int]:
    """``doc_id, text, block`` and the kept columns, with null texts as empty ones, and the number of blocks."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // (block_bytes or BLOCK_BYTES) + 1
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")
    text = F.coalesce("text", F.lit(""))
    return docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), text.alias("text"), block.alias("block"), *keep), blocks


def shared_anchors(blocks: DataFrame, runs: Callable[[pa.Table], Runs]) -> DataFrame:
    """Per block, the anchors that occur in more than one document anywhere: ``block, shard, anchors``."""

    def distinct(table: pa.Table) -> pa.Table:
        found = runs(table)
        shard = (found.anchor & _LOW).astype(np.int32)
        order = np.lexsort((found.doc, found.anchor, shard))
        anchor, doc, shard = found.anchor[order], found.doc[order], shard[order]
        new = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])) if len(anchor) else order
        last = np.append(new[1:], len(anchor)) - 1 if len(anchor) else order
        several = (doc[new] != doc[last]).astype(np.uint8)
        shards, starts = np.unique(shard[new], return_index=True)
        ends = np.append(starts, len(new))
        block = np.full(len(shards), table["block"][0].as_py(), dtype=np.int32)
        hashes = binaries((anchor[new] >> np.uint64(32)).astype(np.uint32), ends)
        return pa.table({"shard": shards, "block": block, "anchors": hashes, "several": binaries(several, ends)})

    def repeated(table: pa.Table) -> pa.Table:
        anchors, several = (np.frombuffer(b"".join(table[x].to_pylist()), t) for x, t in (("anchors", np.uint32), ("several", np.uint8)))
        _, which, blocks_with = np.unique(anchors, return_inverse=True, return_counts=True)
        wanted = ((blocks_with > 1) | (np.bincount(which, several) > 0))[which]
        sizes = [len(x) for x in table["several"].to_pylist()]
        ends = np.append(0, np.cumsum(wanted))[np.append(0, np.cumsum(sizes))]
        return pa.table({"block": table["block"], "shard": table["shard"], "anchors": binaries(anchors[wanted], ends)})

    return (
        blocks.groupBy("block")
        .applyInArrow(distinct, "shard int, block int, anchors binary, several binary")
        .groupBy("shard")
        .applyInArrow(repeated, "block int, shard int, anchors binary")
    )


def shared(runs: Runs, anchors: pa.Table) -> Runs:
    """The runs whose anchor is among those that ``shared_anchors`` found for the block."""
    hashes = [np.frombuffer(x, dtype=np.uint32).astype(np.uint64) for x in anchors["anchors"].to_pylist()]
    found = [h << np.uint64(32) | np.uint64(shard) for h, shard in zip(hashes, anchors["shard"].to_pylist(), strict=True)]
    wanted = np.isin(runs.anchor, np.concatenate(found)) if found else np.zeros(len(runs.anchor), dtype=bool)
    return Runs(runs.anchor[wanted], runs.first[wanted], runs.last[wanted], runs.doc[wanted])


def places(block: pa.Table, runs: Runs, ids: list[int], cut: Callable[[int, int, int], bytes | str]) -> pa.Table:
    """What a block sends to the shards: each distinct text of the runs with the first and last document that hold it.

    ``cut`` gives the text from the first to the last window of a run in a document.
    """
    seen: dict[bytes | str, list[int]] = {}
    for anchor, first, last, doc in zip(*(x.tolist() for x in (runs.anchor, runs.first, runs.last, runs.doc)), strict=True):
        seen.setdefault(cut(first, last, doc), [anchor & 0xFFFFFFFF, ids[doc], ids[doc]])[2] = ids[doc]
    shard, low, high = np.array(list(seen.values()), dtype=np.int64).reshape(-1, 3).T
    texts = np.empty(len(seen), dtype=object)
    texts[:] = list(seen)
    rows = packed(shard, texts, low, high - low)
    number = block["block"][0].as_py() if len(block) else 0
    return pa.table({"shard": rows["key"], "block": np.full(len(rows["key"]), number, dtype=np.int32), "packed": rows["packed"]})


PLACES = "shard int, block int, packed binary"
FOUND = "block int, packed binary"


def read_places(table: pa.Table) -> tuple[np.ndarray, list[bytes | str], np.ndarray, np.ndarray]:
    """What all blocks sent to a shard: block, text, first and last document."""
    parts = unpacked(table["packed"])
    block = np.repeat(table["block"].to_numpy(), [len(part[0]) for part in parts])
    texts, low, more = (np.concatenate(x) for x in zip(*parts, strict=True))
    return block, texts.tolist(), low, low + more


def covered(spans: list[tuple[int, int]], n: int) -> np.ndarray:
    """Which of ``n`` units lie in one of the spans, given as start and end."""
    steps = np.zeros(n + 1, dtype=np.int64)
    if spans:
        starts, ends = np.array(spans).T
        np.add.at(steps, starts, 1)
        np.add.at(steps, ends, -1)
    return steps[:n].cumsum() > 0
