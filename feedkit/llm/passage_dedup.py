"""Remove passages of 13 words that an earlier document already holds, by automata of recurring phrases.

Phrases that may recur are gathered by shard and confirmed there word by word.
Each block of documents then gets an Aho-Corasick automaton of the confirmed
phrases that matter to it, and its texts stream through the automaton, which
reports every occurrence.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkit.llm import repeats
from feedkit.sources import load_table

LENGTH = 13  # words
WINDOWS = repeats.Windows(LENGTH, gram=6)

# A word with the white space after it.
_WORD = re.compile(r"[^ \t-\r]+[ \t-\r]*")


def words_of(text: str) -> list[str]:
    """Runs of characters without ASCII white space, unchanged."""
    words = text.encode("utf-8").split()
    return b" ".join(words).decode("utf-8").split(" ") if words else []


def _read(table: pa.Table, shards: int) -> tuple[pa.Table, list[list[str]], repeats.Runs]:
    """A block in order of ``doc_id``, its words per document, and its windows."""
    table = table.sort_by("doc_id")
    texts = [words_of(text) for text in table["text"].to_pylist()]
    sizes = np.array([len(words) for words in texts], dtype=np.int64)
    codes = np.fromiter(
        (xxhash.xxh3_64_intdigest(word) for words in texts for word in words), dtype=np.uint64, count=int(sizes.sum())
    )
    return table, texts, WINDOWS.runs(codes, sizes, shards)


def _confirmed(table: pa.Table) -> pa.Table:
    """The parts of each phrase that a later document repeats, with the smallest document that holds them."""
    blocks, phrases, lows, highs = repeats.read_places(table)
    phrases = [phrase.split(" ") for phrase in phrases]
    owners: dict[tuple[str, ...], int] = {}
    for words, low in zip(phrases, lows.tolist(), strict=True):
        for i in range(len(words) - LENGTH + 1):
            window = tuple(words[i : i + LENGTH])
            owners[window] = min(low, owners.get(window, low))
    found = []
    for words, high, block in zip(phrases, highs.tolist(), blocks.tolist(), strict=True):
        held = [owners[tuple(words[i : i + LENGTH])] for i in range(len(words) - LENGTH + 1)]
        start = 0
        for i in range(1, len(held) + 1):
            if i == len(held) or held[i] != held[start]:
                if held[start] < high:
                    found.append((block, " ".join(words[start : i - 1 + LENGTH]), held[start]))
                start = i
    block, phrase, owner = np.array(found, dtype=object).reshape(-1, 3).T
    rows = repeats.packed(block.astype(np.int64), phrase, owner.astype(np.int64))
    return pa.table({"block": rows["key"], "packed": rows["packed"]})


def automaton(phrases: dict[str, int]) -> ahocorasick.Automaton:
    """Finds whole-word occurrences of phrases; a match gives the phrase's number of words and its owner."""
    found = ahocorasick.Automaton()
    for phrase, owner in phrases.items():
        found.add_word(f" {phrase} ", (phrase.count(" ") + 1, owner))
    if phrases:
        found.make_automaton()
    return found


def _cut(block: pa.Table, confirmed: pa.Table) -> pa.Table:
    """Every document of a block without the passages that an earlier document holds."""
    owners: dict[str, int] = {}
    for part in repeats.unpacked(confirmed["packed"]):
        for phrase, owner in zip(*(column.tolist() for column in part), strict=True):
            owners[phrase] = min(owner, owners.get(phrase, owner))
    phrases = automaton(owners)
    out = []
    for doc, text in zip(block["doc_id"].to_pylist(), block["text"].to_pylist(), strict=True):
        words = words_of(text)
        spans = []
        if owners and words:
            line = f" {' '.join(words)} "
            matches = [(end, n) for end, (n, owner) in phrases.iter(line) if owner < doc]
            if matches:
                spaces = np.flatnonzero(np.frombuffer(line.encode("utf-32-le"), dtype=np.uint32) == 32)
                ends, sizes = np.array(matches).T
                after = np.searchsorted(spaces, ends)
                spans = list(zip((after - sizes).tolist(), after.tolist(), strict=True))
        removed = repeats.covered(spans, len(words))
        if spans:
            pieces = _WORD.findall(text)
            text = "".join(piece for piece, gone in zip(pieces, removed.tolist(), strict=True) if not gone)
        out.append((doc, len(words), int(removed.sum()), text))
    columns = zip(*out, strict=True) if out else ((), (), (), ())
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
    cut = pa.table(list(map(pa.array, columns, kinds)), ["doc_id", "n_words", "n_removed", "text"])
    return cut.append_column("others", block["others"]) if "others" in block.column_names else cut


def remove_repeated_passages(docs: DataFrame, *keep: str) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: each text without the passages of documents with a smaller id.

    A passage is 13 or more words in a row; words are runs of characters without
    ASCII white space.  Kept words keep the white space after them.  Null texts
    count as empty.  Rows that share an id never remove each other's text; rows
    without an id are left out.  The columns to ``keep`` follow in a struct ``others``.
    """
    others = docs.select("doc_id", "text", *([F.struct(*keep).alias("others")] if keep else []))
    blocks, n = repeats.in_blocks(others, None, *others.columns[2:])
    texts = blocks.groupBy("block")

    def phrases(block: pa.Table, anchors: pa.Table) -> pa.Table:
        table, words, runs = _read(block, n)
        begins = np.cumsum([0, *map(len, words)]).tolist()

        def phrase(first: int, last: int, doc: int) -> str:
            return " ".join(words[doc][first - begins[doc] : last - begins[doc] + LENGTH])

        return repeats.places(block, repeats.shared(runs, anchors), table["doc_id"].to_pylist(), phrase)

    anchors = repeats.shared_anchors(blocks, lambda table: _read(table, n)[-1])
    sent = texts.cogroup(anchors.groupBy("block")).applyInArrow(phrases, repeats.PLACES)
    confirmed = sent.groupBy("shard").applyInArrow(_confirmed, repeats.FOUND)
    found = "doc_id long, n_words long, n_removed long, text string"
    if keep:
        found += f", others {others.schema['others'].dataType.simpleString()}"
    return texts.cogroup(confirmed.groupBy("block")).applyInArrow(_cut, found)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, after removing repeated passages from ``text``.

    Rows without an id are returned unchanged.
    """
    # The other columns go along with the text, as an id may occur in several rows.
    keep = [name for name in docs.columns if name not in ("doc_id", "text")]
    cut = remove_repeated_passages(docs, *keep).withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))
    columns = [F.col("others").getField(name).alias(name) if name in keep else F.col(name) for name in docs.columns]
    return cut.select(columns).unionAll(docs.where("doc_id is null"))


def _single_spaced(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"[ \t-\r]+", " "))


def repeated_passages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat earlier ones, with a checksum of the words that are left."""
    return remove_repeated_passages(load_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(_single_spaced(F.col("text")), 256).alias("kept_sha256")
    )
