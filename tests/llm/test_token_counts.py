"""Token counts equal those of the tokenizer library run on each whole text."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
import regex
from tokenizers import Tokenizer

from feedkit.llm import token_counts

TEXTS = [
    None,
    "",
    " ",
    "\n\n  \t x",
    "It's what they'll've said, isn't it?  Yes  ",
    "before <|endoftext|> after<|endoftext|><|endoftext|>  ",
    "<|endoftext",
    "!'s ''s 12ab ½ ²",
    "中文没有空格 и русский, ελληνικά",
    "՘࢏ new letters \U00011de0 ₏",
    "emoji 👩‍👩‍👧 ​ 　 end",
    "of " * 100_000,
    "x" * 5_000,
    "nul \x00 byte",
]


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def counted_whole(definition, text):
    return len(Tokenizer.from_str(definition).encode(text or "", add_special_tokens=False).ids)


def test_distinct_pre_tokens():
    """Made-up mixes of letters, marks and all kinds of spaces."""
    parts = ["a", "bc", "7", "'s", "'", "-", "é", "中", " ", " ", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "\u2003", "\u200b", "\U00011de0"]
    mixes = random.Random(1)
    for _ in range(2000):
        texts = ["".join(mixes.choices(parts, k=mixes.randrange(12))) for _ in range(mixes.randrange(4))]
        assert token_counts.distinct_pre_tokens(texts) == {part for text in texts for part in token_counts.pre_tokens(text)}, texts


def test_counts_equal_the_library(spark, definition):
    ids = [7 * i**8 for i in range(len(TEXTS))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in zip(ids, TEXTS, strict=True)], "doc_id long, text string, piece int")
    rows = {r.doc_id: r for r in token_counts.count_tokens(docs.repartition(3), definition).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in zip(ids, TEXTS, strict=True):
        assert rows[i].n_bytes == len((text or "").encode())
        assert rows[i].n_tokens == counted_whole(definition, text), repr(text)[:40]


def test_report_over_the_documents(spark, data_root, definition):
    tables = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = token_counts.token_count_report(spark, tables).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    tokenizer = Tokenizer.from_str(definition)
    for r in rows:
        n = len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_tokens, r.over_limit) == (n, n > 1024)


def test_repeated_missing_and_no_rows(spark, definition):
    docs = spark.createDataFrame([(1, "a b"), (1, "c"), (None, "d")], "doc_id long, text string")
    assert token_counts.count_tokens(docs, definition).collect() == [(1, 4, 3)]
    assert token_counts.count_tokens(docs.limit(0), definition).count() == 0


def test_frequent_pieces_are_spread(definition):
    """Each batch sends its frequent pre-tokens to a task chosen by the batch."""
    split = token_counts.splitter(Tokenizer.from_str(definition))
    parts = set()
    for start in (0, 1_000, 2_000):
        made = token_counts._postings(np.arange(start, start + 100), ["the" + chr(97 + i // 10) + " the " + chr(97 + i % 10) + chr(97 + i // 10) for i in range(100)], split)
        sent = dict(zip(made.column("piece").to_pylist(), made.column("part").to_pylist(), strict=True))
        parts.add(sent.pop(" the"))
        assert set(sent.values()) == {0}
    assert len(parts) == 3


def test_every_settled_character_is_split_by_its_class():
    settled = [chr(c) for first, last in token_counts._SETTLED for c in range(ord(first), ord(last) + 1)]
    text = "".join(c + after for c in settled for after in (" ", "a", "'s", "1", "\n \t"))
    assert re.findall(token_counts._settled_pattern(), text) == regex.findall(token_counts.PRE_TOKENS, text)
    assert token_counts._is_settled(text) and not token_counts._is_settled(text + "\u0558")
