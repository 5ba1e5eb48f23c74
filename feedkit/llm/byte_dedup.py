"""Remove 50-byte strings that an earlier document already holds, by sorting suffixes.

Places that may repeat are gathered by shard, and the suffixes of a shard are put
in order in two stages: those smaller than the suffix one byte on are sorted
directly, and a scan over the buckets of equal first bytes induces the place of
all others.  Neighbours in that order with a common prefix of 50 bytes are copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession

from feedkit.llm import repeats
from feedkit.sources import load_table

LENGTH = 50  # bytes
WINDOWS = repeats.Windows(LENGTH, gram=24)


def sorted_suffixes(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """The ``wanted`` starts of suffixes of the bytes ``text``, ordered by their first ``depth`` bytes.

    ``wanted`` is a mask over ``text``.  Suffixes that agree that far keep no
    particular order.
    """
    n = len(text)
    if not n:
        return np.zeros(0, dtype=np.int64)
    # A suffix is smaller than its successor if the next different byte is larger; the end counts as smallest.
    change = np.flatnonzero(text[1:] != text[:-1])
    next_change = np.append(0, np.cumsum(text[1:] != text[:-1]))
    rises = np.append(text[1:][change] > text[:-1][change], False)
    smaller = rises[next_change]
    needed = wanted.copy()
    ahead = np.flatnonzero(needed & ~smaller) + 1
    while len(ahead := ahead[ahead < n]):  # a larger suffix takes its place from the one after it
        ahead = ahead[~needed[ahead]]
        needed[ahead] = True
        ahead = ahead[~smaller[ahead]] + 1

    direct = np.flatnonzero(needed & smaller)
    padded = np.append(text, np.zeros(depth, dtype=np.uint8))
    keys = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]
    direct = direct[np.argsort(np.ascontiguousarray(keys).view(f"S{depth}").ravel(), kind="stable")]
    by_byte = np.searchsorted(text[direct], np.arange(257))
    larger = needed & ~smaller
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    if larger[n - 1]:
        induced[text[n - 1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        wave = np.concatenate([np.zeros(0, dtype=np.int64), *induced[byte]])
        bucket = [wave]
        while len(wave):  # runs of one byte follow each other within the bucket
            before = wave[wave > 0] - 1
            wave = before[larger[before] & (text[before] == byte)]
            bucket.append(wave)
        bucket.append(direct[by_byte[byte] : by_byte[byte + 1]])
        place = np.concatenate(bucket)
        out.append(place)
        before = place[place > 0] - 1
        before = before[larger[before] & (text[before] > byte)]
        before = before[np.argsort(text[before], kind="stable")]
        firsts, starts = np.unique(text[before], return_index=True)
        for first, group in zip(firsts, np.split(before, starts[1:]), strict=False):
            induced[first].append(group)
    order = np.concatenate(out)
    return order[wanted[order]]


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """How many of ``depth`` bytes each suffix shares with the one before it in ``order``; 0 for the first."""
    found = np.zeros(len(order), dtype=np.int64)
    padded = np.append(text, np.zeros(depth, dtype=np.uint8))
    windows = np.lib.stride_tricks.sliding_window_view(padded, depth)
    for i in range(1, len(order), 100_000):
        at = order[i - 1 : i + 100_000]
        differ = windows[at[1:]] != windows[at[:-1]]
        found[i : i + 100_000] = np.where(differ.any(axis=1), differ.argmax(axis=1), depth)
    return found


def _read(table: pa.Table, shards: int) -> tuple[pa.Table, bytes, np.ndarray, repeats.Runs]:
    """A block in order of ``doc_id``, its bytes, the bytes per document, and its windows."""
    table = table.sort_by("doc_id")
    data = b"".join(table["text"].cast(pa.binary()).to_pylist())
    sizes = pc.binary_length(table["text"]).to_numpy().astype(np.int64)
    return table, data, sizes, WINDOWS.runs(np.frombuffer(data, dtype=np.uint8).astype(np.uint64), sizes, shards)


def _marks(data: bytes, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """32 bits for each stretch of ``data``, made from its size and its first and last eight bytes.

    Equal stretches have equal marks, which are much cheaper than a hash of all bytes.
    """
    eight = np.ndarray(max(0, len(data) - 7), dtype="<u8", buffer=data, strides=(1,))
    ends = repeats.mixed(eight[start], eight[end - 8])
    return (repeats.mixed(ends, (end - start).astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)


def _owners(table: pa.Table) -> pa.Table:
    """For the windows of each fragment, the smallest document that holds them, where a later one does too."""
    block, fragments, low, high = repeats.read_places(table)
    sizes = np.array([len(x) for x in fragments])
    data = b"".join(fragments)
    text = np.frombuffer(data, dtype=np.uint8)
    row = np.repeat(np.arange(len(sizes)), sizes)
    starts = np.arange(len(text)) + LENGTH <= np.repeat(sizes.cumsum(), sizes)
    order = sorted_suffixes(text, starts, LENGTH)
    group = np.flatnonzero(common_prefixes(text, order, LENGTH) < LENGTH)
    owner = np.zeros(len(text), dtype=np.int64)
    owner[order] = np.repeat(np.minimum.reduceat(low[row[order]], group), np.diff(np.append(group, len(order))))

    at = np.flatnonzero(starts)
    new = np.flatnonzero(np.append(True, (np.diff(owner[at]) != 0) | (np.diff(row[at]) != 0)))
    first, last = at[new], at[np.append(new[1:], len(at)) - 1]
    useful = owner[first] < high[row[first]]
    first, last = first[useful], last[useful]
    ends = sizes.cumsum()
    rows, begin = row[first], (ends - sizes)[row[first]]
    keys = np.array([xxhash.xxh3_64_intdigest(x) for x in fragments], dtype=np.uint64)
    marks = _marks(data, ends - sizes, ends)
    found = repeats.packed(
        block[rows], marks[rows], keys[rows], (first - begin).astype(np.uint8), (last - begin).astype(np.uint8), owner[first]
    )
    return pa.table({"block": found["key"], "packed": found["packed"]})


def _cut(table: pa.Table, owners: pa.Table, shards: int) -> pa.Table:
    """Every document of a block without the bytes that an earlier document holds."""
    table, data, sizes, runs = _read(table, shards)
    ids = table["doc_id"].to_pylist()
    copies: dict[int, list[tuple[int, int, int]]] = {}
    marks = [np.zeros(0, dtype=np.uint32)]
    for marked, *part in repeats.unpacked(owners["packed"]):
        marks.append(marked)
        for key, *copy in zip(*(column.tolist() for column in part), strict=True):
            copies.setdefault(key, []).append(copy)
    spans = []
    if copies:
        likely = np.isin(_marks(data, runs.first, runs.last + LENGTH), np.concatenate(marks))
        for first, last, doc in zip(*(x[likely].tolist() for x in (runs.first, runs.last, runs.doc)), strict=True):
            for a, b, owner in copies.get(xxhash.xxh3_64_intdigest(data[first : last + LENGTH]), ()):
                if owner < ids[doc]:
                    spans.append((first + a, first + b + LENGTH))
    removed = repeats.covered(spans, len(data))
    ends = np.append(0, sizes.cumsum())
    kept = repeats.binaries(np.frombuffer(data, dtype=np.uint8)[~removed], np.append(0, np.cumsum(~removed))[ends])
    # A stretch also ends with its document.
    inner = removed[1:] & removed[:-1]
    inner[ends[(ends > 0) & (ends < len(data))] - 1] = False
    begin = np.flatnonzero(removed & ~np.append(False, inner)[: len(data)])
    end = np.flatnonzero(removed & ~np.append(inner, False)[: len(data)]) + 1
    before = ends[np.searchsorted(ends, begin, side="right") - 1]
    pairs = np.stack([begin - before, end - before], axis=1).ravel()
    stretches = pa.ListArray.from_arrays(np.arange(0, len(pairs) + 1, 2, dtype=np.int32), pa.array(pairs, pa.int64()))
    cuts = pa.ListArray.from_arrays(np.searchsorted(begin, ends).astype(np.int32), stretches)
    return pa.table([pa.array(ids, pa.int64()), pa.array(sizes), cuts, kept], ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, removed, kept``: each text without the 50-byte strings of documents with a smaller id.

    Texts are compared as UTF-8 bytes.  ``removed`` lists the start and end of
    every stretch cut out, ``kept`` holds the remaining bytes, which may begin or
    end inside a character.  Null texts count as empty.  Rows that share an id
    never remove each other's text; rows without an id are left out.
    """
    blocks, n = repeats.in_blocks(docs)
    texts = blocks.groupBy("block")

    def fragments(block: pa.Table, anchors: pa.Table) -> pa.Table:
        table, data, _, runs = _read(block, n)
        ids = table["doc_id"].to_pylist()
        return repeats.places(block, repeats.shared(runs, anchors), ids, lambda first, last, _: data[first : last + LENGTH])

    anchors = repeats.shared_anchors(blocks, lambda table: _read(table, n)[-1])
    sent = texts.cogroup(anchors.groupBy("block")).applyInArrow(fragments, repeats.PLACES)
    owners = sent.groupBy("shard").applyInArrow(_owners, repeats.FOUND)
    return texts.cogroup(owners.groupBy("block")).applyInArrow(
        lambda block, found: _cut(block, found, n), "doc_id long, n_bytes long, removed array<array<long>>, kept binary"
    )


def repeated_bytes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, with a checksum of what is left."""
    return remove_repeated_bytes(load_table(spark, tables_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) as n_removed",
        "cast(size(removed) as long) as n_spans",
        "sha2(kept, 256) as kept_sha256",
    )
