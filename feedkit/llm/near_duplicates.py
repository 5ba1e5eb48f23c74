"""Documents whose five-word shingles have a Jaccard similarity of at least 0.8, found with MinHash bands.

Every document has a short MinHash signature per band, here called a tree.
Documents that share the signature of a tree are neighbours.  All signatures have
the same length, the longest at which similar documents meet in some tree with
the target recall.  What met is then compared exactly.

Copies with the same shingles are represented by one of them.  Similar texts are
counted within tiles of documents, so no pair of documents is ever a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkit.llm.repeats import mixed, over
from feedkit.session import cut_lineage
from feedkit.sources import load_table

SHINGLE = 5  # words
SIMILARITY = 0.8
RECALL = 0.999
TREES = 16
DEPTH = 8  # MinHash values per tree

# Representatives on each side of a tile.  Groups beyond that are compared tile by tile.
TILE = 1_500

_FACTORS = np.random.default_rng(20).integers(0, 2**63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def prefix_length(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The longest prefix at which texts of this similarity meet in some tree with the wanted probability."""
    length = DEPTH
    while length > 1 and 1 - (1 - similarity**length) ** TREES < recall:
        length -= 1
    return length


def shingles(text: str | None) -> np.ndarray:
    """The sorted hashes of the distinct five-word shingles.

    A text of one to four words has one shingle of them all, a text without words none.
    """
    words = (text or "").encode("utf-8").split()
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    return np.unique(over(codes, min(SHINGLE, len(codes)), mixed)) if len(codes) else codes


def signature(values: np.ndarray, length: int) -> np.ndarray:
    """The first ``length`` MinHash values of every tree, one row per tree."""
    factors = _FACTORS.reshape(TREES, DEPTH)[:, :length].reshape(-1, 1)
    lowest = [
        (values[i : i + 4096] * factors >> np.uint64(32)).min(axis=1) for i in range(0, len(values), 4096)
    ]
    return np.min(lowest, axis=0).astype(">u4").reshape(TREES, length)


def _signatures(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, same, tries``: a checksum of the shingles, and the prefix in each tree; wordless texts are left out."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                if len(values := shingles(text)):
                    tries = [prefix.tobytes() for prefix in signature(values, length)]
                    rows.append((doc, xxhash.xxh3_128_digest(values.tobytes()), tries))
            columns = zip(*rows, strict=True) if rows else ((), (), ())
            kinds = (pa.int64(), pa.binary(), pa.list_(pa.binary()))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["doc_id", "same", "tries"])

    return docs.select("doc_id", "text").mapInArrow(signed, "doc_id long, same binary, tries array<binary>")


def _neighbours(prefixes: DataFrame) -> DataFrame:
    """Links ``a, b`` that tie together all documents with the same prefix in the same tree.

    The sorted prefixes are cut into ranges of equal size.  Documents are linked to
    the first of their prefix in their range; the ends of the ranges, a few rows
    each, tie together a prefix that spans several.
    """

    def linked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = last = None
        for batch in batches:
            key = list(zip(batch["tree"], batch["prefix"], strict=True))
            docs, out = batch["doc_id"].tolist(), []
            for prefix, doc in zip(key, docs, strict=True):
                if held is None or prefix != held[0]:
                    if last is None:
                        out.append((doc, doc, *prefix))
                    held = last = (prefix, doc)
                else:
                    out.append((doc, held[1], None, None))
            yield pd.DataFrame(out, columns=["a", "b", "tree", "prefix"])
        if held:
            yield pd.DataFrame([(held[1], held[1], *held[0])], columns=["a", "b", "tree", "prefix"])

    found = cut_lineage(
        prefixes.repartitionByRange("tree", "prefix", "doc_id")
        .sortWithinPartitions("tree", "prefix", "doc_id")
        .mapInPandas(linked, "a long, b long, tree int, prefix binary")
    )
    ends = found.where("prefix is not null")
    heads = ends.groupBy("tree", "prefix").agg(F.min("a").alias("head"))
    across = ends.join(heads, ["tree", "prefix"]).select("a", F.col("head").alias("b"))
    return found.where("prefix is null").select("a", "b").union(across).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``id, label``: for every document in the links ``a, b``, the smallest id it is connected with."""
    both = cut_lineage(links.union(links.select("b", "a")).distinct())
    labels = cut_lineage(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("id"), F.least("a", "b").alias("label")))
    while True:
        near = (
            both.join(labels.select(F.col("id").alias("b"), "label"), "b")
            .groupBy(F.col("a").alias("id"))
            .agg(F.min("label").alias("near"))
        )
        lower = labels.join(near, "id").select("id", F.col("label").alias("old"), F.least("label", "near").alias("via"))
        # A label is itself a document, whose own label may already be smaller.
        jump = labels.select(F.col("id").alias("via"), F.col("label").alias("next"))
        found = cut_lineage(lower.join(jump, "via").select("id", "old", F.least("via", "next").alias("label")))
        labels = found.select("id", "label")
        if found.where("label <> old").isEmpty():
            return labels


def _similar(table: pa.Table) -> pa.Table:
    """Exact comparison within a tile: documents similar to each representative, and links that span their classes."""
    docs, copies, chunk = (table[name].to_numpy() for name in ("id", "copies", "chunk"))
    sets = [np.frombuffer(x, dtype=np.uint64) for x in table["shingles"].to_pylist()]
    sizes = np.array([len(x) for x in sets])
    _, column, spread = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = spread[column] > 1
    row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.float32)
    width = 2048
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), dtype=np.float32)
        part[row[a:b], column[a:b] - start] = 1
        common += part @ part.T
    tile = table["tile"][0].as_py()
    similar = np.zeros(common.shape, dtype=bool)
    some = [slice(i, i + 256) for i in range(0, len(sets), 256)]  # rows at a time, to keep intermediate results small
    for rows in some:
        similar[rows] = common[rows] >= SIMILARITY * (sizes[rows, None] + sizes - common[rows]) - 1e-3
        if tile["low"] != tile["high"]:  # pairs within a chunk are compared in the chunk's own tile
            similar[rows] &= chunk[rows, None] != chunk
    np.fill_diagonal(similar, False)
    label = np.arange(len(sets))
    while True:
        near = np.concatenate([np.where(similar[rows], label, len(sets)).min(axis=1) for rows in some])
        lower = np.minimum(label, near)
        lower = lower[lower]
        if (lower == label).all():
            break
        label = lower
    n_links = np.concatenate([similar[rows] @ copies for rows in some]).astype(np.int64)
    return pa.table({"id": docs, "linked": docs[label], "n_links": n_links})


def one_row_each(docs: DataFrame) -> DataFrame:
    """The documents, with rows of the same id and text reduced to one; rows without an id are all kept."""
    ids = docs.where("doc_id is not null").groupBy("doc_id").count()
    repeated = cut_lineage(ids.where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return docs
    several = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).unionAll(several.select(docs.columns))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id, n_links`` for every document.

    ``n_links`` counts the other documents of similar text, ``class_id`` is the
    smallest id among all that are linked directly or through others.  Documents
    without words, null texts among them, are similar to none.  Repeated rows count
    as one document.  Rows without an id are left out.
    """
    docs = one_row_each(docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text"))
    signed = cut_lineage(_signatures(docs, prefix_length()))
    copies = cut_lineage(
        signed.groupBy("same").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("tries").alias("tries"))
    )
    prefixes = copies.select(F.col("id").alias("doc_id"), F.posexplode("tries").alias("tree", "prefix"))
    met = components(_neighbours(prefixes))

    chunks = met.groupBy("label").agg(F.ceil(F.count("*") / TILE).cast("int").alias("chunks"))
    placed = (
        met.join(chunks, "label")
        .join(copies.select("id", "copies"), "id")
        .withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks").cast("int"))
    )

    def with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([shingles(text).tobytes() for text in batch.column("text").to_pylist()], pa.binary())
            yield batch.drop_columns(["text"]).append_column("shingles", found)

    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    tiles = (
        docs.withColumnRenamed("doc_id", "id")
        .join(placed, "id")
        .select("id", "label", "copies", "chunk", "chunks", "text")
        .mapInArrow(with_shingles, "id long, label long, copies long, chunk int, chunks int, shingles binary")
        .withColumn("other", other)
        .withColumn("tile", F.struct("label", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high")))
    )
    compared = cut_lineage(tiles.groupBy("tile").applyInArrow(_similar, "id long, linked long, n_links long"))
    links = compared.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    classes = components(compared.where("id <> linked").select(F.col("id").alias("a"), F.col("linked").alias("b")))

    texts = copies.join(links, "id", "left").join(classes, "id", "left")
    members = signed.join(
        texts.select(
            "same",
            F.coalesce("label", "id").alias("class_id"),
            (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        ),
        "same",
    ).select("doc_id", "class_id", "n_links")
    return docs.select("doc_id").join(members, "doc_id", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, without those that are similar to one with a smaller id in their class.

    Of repeated rows one is kept.  Rows without an id are returned unchanged.
    """
    docs = one_row_each(docs)
    dropped = near_duplicate_classes(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies and the number of near copies of every document."""
    return near_duplicate_classes(load_table(spark, tables_dir, "documents"))
