"""Token counts of whole texts, without producing the token ids of any text.

A byte-level BPE tokenizer first splits a text into pre-tokens and encodes each
on its own, so a text's token count is the sum of its pre-tokens' counts.  Texts
are reduced to pre-token frequencies, every distinct pre-token meets its
frequencies in one partition, and the products are added up per document.
"""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from feedkit.llm.repeats import binaries
from feedkit.sources import load_table

# How the byte-level tokenizers split text.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Characters whose class is the same in every recent Unicode version.  Texts with
# others are split by the tokenizer library itself, which is slower.
_SETTLED = (("\x00", "\u0557"), ("\u2010", "\u2060"), ("\u20ac", "\u20ac"), ("\u3041", "\u3096"), ("\u4e00", "\u9fef"), ("\uac00", "\ud7a3"))

# A partition adds up this many (document, tokens) pairs before it passes sums on.
PENDING_PAIRS = 4_000_000

# A pre-token that more than one in FREQUENT documents of a batch hold goes to up to SPREAD
# tasks, each of which counts its tokens once.
FREQUENT = 8
SPREAD = 1024


def _settled_pattern() -> str:
    """``PRE_TOKENS`` for settled characters, with its classes spelled out as ranges.

    Python's own matcher takes ranges but no classes, and is more than twice as fast.
    """
    settled = " ".join("".join(map(chr, range(ord(first), ord(last) + 1))) for first, last in _SETTLED)

    def ranges(kind: str) -> str:
        return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in regex.findall(f"{kind}+", settled))

    letter, number, space = map(ranges, (r"\p{L}", r"\p{N}", r"\s"))
    return (
        rf" ?[{letter}]+| ?[{number}]+|'(?:[stmd]|re|ve|ll)| ?[^{space}{letter}{number}]+"
        rf"|[{space}]+(?![^{space}])|[{space}]+"
    )


_is_settled = re.compile(f"[{''.join(f'{first}-{last}' for first, last in _SETTLED)}]*").fullmatch
_find = re.compile(_settled_pattern()).findall
_library = pre_tokenizers.ByteLevel(add_prefix_space=False)


def pre_tokens(text: str) -> list[str]:
    """The parts of a text that a byte-level tokenizer encodes one by one."""
    if _is_settled(text):
        return _find(text)
    return [text[a:b] for _, (a, b) in _library.pre_tokenize_str(text)]


def _crowded_pattern() -> str:
    """Finds texts with unsettled characters, or with a space beside another or at either end."""
    settled = "".join(rf"\x{{{ord(first):x}}}-\x{{{ord(last):x}}}" for first, last in _SETTLED)
    space = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
    return f"[^{settled}]|^{space}|{space}$|{space} | {space}"


_CROWDED = _crowded_pattern()


def distinct_pre_tokens(texts: list[str]) -> set[str]:
    """The ``pre_tokens`` of all texts, each once.

    A single space begins a pre-token, so most texts can be cut there, and each distinct
    part is split once.
    """
    array = pa.array(texts, pa.string())
    crowded = pc.match_substring_regex(array, _CROWDED)
    found = set().union(*map(pre_tokens, array.filter(crowded).to_pylist()))
    parts = pc.split_pattern(array.filter(pc.invert(crowded)), " ")
    flat, starts = parts.flatten(), parts.offsets.to_numpy()[:-1] - parts.offsets[0].as_py()
    found.update(*map(pre_tokens, flat.take(pa.array(starts)).to_pylist()))  # no space before these
    spaced = np.ones(len(flat), dtype=bool)
    spaced[starts] = False
    distinct = flat.filter(pa.array(spaced)).unique()
    if len(distinct):
        found.update(pre_tokens(f" {pc.binary_join(pa.ListArray.from_arrays([0, len(distinct)], distinct), ' ')[0]}"))
    return found


def splitter(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """``pre_tokens``, but with the tokenizer's special strings as pre-tokens of their own."""
    special = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    around = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None

    def split(text: str) -> list[str]:
        if around is None or not any(token in text for token in special):
            return pre_tokens(text)
        return [p for i, part in enumerate(around.split(text)) for p in ([part] if i % 2 else pre_tokens(part))]

    return split


def _postings(ids: np.ndarray, texts: list[str | None], split: Callable[[str], list[str]]) -> pa.RecordBatch:
    """One row per distinct pre-token of a batch, with the documents that hold it and how often.

    Ids are stored as offsets from ``base`` in as few bytes as the batch needs,
    frequencies in one byte each; a frequency over 255 becomes several entries.
    """
    code: dict[str, int] = defaultdict(count().__next__)
    codes, times, sizes = [], [], np.zeros(len(texts), dtype=np.int64)
    for i, text in enumerate(texts):
        if text:
            found = Counter(split(text))
            codes.append(np.fromiter(map(code.__getitem__, found), dtype=np.int64, count=len(found)))
            times.append(np.fromiter(found.values(), dtype=np.int64, count=len(found)))
            sizes[i] = len(found)
    base = int(ids.min()) if len(ids) else 0
    span = int(ids.max()) - base if len(ids) else 0
    codes = np.concatenate([np.zeros(0, dtype=np.int64), *codes])
    times = np.concatenate([np.zeros(0, dtype=np.int64), *times])
    at = np.repeat(ids - base, sizes)

    entries = (times + 254) // 255
    last = entries.cumsum() - 1
    spread = np.full(int(entries.sum()), 255, dtype=np.uint8)
    spread[last] = times - 255 * (entries - 1)
    codes, at = np.repeat(codes, entries), np.repeat(at, entries)
    order = np.argsort(codes, kind="stable")
    held = np.bincount(codes, minlength=len(code))
    ends = np.concatenate([[0], held.cumsum()])
    # A pre-token that many documents hold is spread over several tasks.
    part = np.where(held * FREQUENT > len(ids), base % SPREAD, 0)

    return pa.RecordBatch.from_arrays(
        [
            pa.array(list(code), pa.string()),
            pa.array(np.full(len(code), base)),
            binaries(at[order].astype(f"<u{_width(span)}"), ends),
            binaries(spread[order], ends),
            pa.array(part.astype(np.int32)),
        ],
        ["piece", "base", "docs", "times", "part"],
    )


def _width(largest: int) -> int:
    """Bytes that hold every number up to ``largest``."""
    return next(width for width in (2, 4, 8) if largest < 256**width)


def _sums(pending: dict[int, list[tuple[np.ndarray, np.ndarray]]]) -> pa.RecordBatch:
    """One row per ``base``, with its documents and the sum of their tokens."""
    docs, tokens = [], []
    for entries in pending.values():
        found, where = np.unique(np.concatenate([at for at, _ in entries]), return_inverse=True)
        docs.append(found.astype(f"<u{_width(int(found[-1]))}").tobytes())
        tokens.append(np.bincount(where, np.concatenate([n for _, n in entries])).astype("<u4").tobytes())
    return pa.RecordBatch.from_arrays(
        [pa.array(list(pending), pa.int64()), pa.array(docs, pa.binary()), pa.array(tokens, pa.binary())],
        ["base", "docs", "tokens"],
    )


def _totals(table: pa.Table) -> pa.Table:
    """Tokens per document from all rows of one ``base``."""
    docs, tokens = table["docs"].to_pylist(), np.frombuffer(b"".join(table["tokens"].to_pylist()), dtype="<u4")
    sizes = [len(x) // 4 for x in table["tokens"].to_pylist()]
    at = np.concatenate([np.frombuffer(x, dtype=f"<u{len(x) // n}").astype(np.int64) for x, n in zip(docs, sizes, strict=True)])
    found, where = np.unique(at, return_inverse=True)
    return pa.table({"doc_id": found + table["base"][0].as_py(), "n_tokens": np.bincount(where, tokens).astype(np.int64)})


def count_tokens(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of whole texts, for the tokenizer with the given JSON definition.

    Null and empty texts have no tokens.  Rows that share a ``doc_id`` are added
    up into one; rows without a ``doc_id`` are left out.
    """
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")

    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = splitter(Tokenizer.from_str(tokenizer_json))
        for batch in batches:
            yield _postings(batch.column("doc_id").to_numpy(zero_copy_only=False), batch.column("text").to_pylist(), split)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        tokenizer = Tokenizer.from_str(tokenizer_json)
        counted: dict[str, int] = {}
        pending: dict[int, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
        pairs = 0
        for batch in batches:
            pieces = batch.column("piece").to_pylist()
            if len(counted) > PENDING_PAIRS:
                counted = {}
            new = list(set(pieces) - counted.keys())
            counted.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False)), strict=True))
            for piece, base, at, times in zip(pieces, *(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
                docs_with = np.frombuffer(at, dtype=f"<u{len(at) // len(times)}")
                pending[base].append((docs_with, np.frombuffer(times, dtype=np.uint8).astype(np.int64) * counted[piece]))
                pairs += len(times)
            if pairs > PENDING_PAIRS:
                yield _sums(pending)
                pending.clear()
                pairs = 0
        if pending:
            yield _sums(pending)

    sums = (
        docs.mapInArrow(postings, "piece string, base long, docs binary, times binary, part int")
        .repartition("piece", "part")
        .mapInArrow(products, "base long, docs binary, tokens binary")
        .groupBy("base")
        .applyInArrow(_totals, "doc_id long, n_tokens long")
        .groupBy("doc_id")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    sizes = docs.groupBy("doc_id").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).cast("long").alias("n_bytes"))
    return sizes.join(sums, "doc_id", "left").na.fill(0, ["n_tokens"])


def token_count_report(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 1024
) -> DataFrame:
    """Token counts of every document, and whether each is over ``limit`` tokens.

    The tokenizer is ``byte_bpe_50k.json`` in ``tokenizer_dir``, by default the
    folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        counts = count_tokens(load_table(spark, tables_dir, "documents"), file.read())
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
