"""Encoding equals the tiktoken library's, and decoding gives the texts back."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from feedkit.llm import bpe
from feedkit.llm.token_counts import PRE_TOKENS

TEXTS = [
    None,
    "",
    " ",
    "\n\n  \t x",
    "It's what they'll've said, isn't it?  Yes  ",
    "<|endoftext|> is ordinary text",
    "中文没有空格 и русский, ελληνικά ½ ²",
    "՘࢏ new letters \U00011de0 ₏",
    "emoji 👩‍👩‍👧 ​ 　 end",
    "of " * 50_000,
    "x" * 3_001,
    "-" * 777 + "abcabcabc" * 300,
    "nul \x00 byte <61><62>",
]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("plain", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})


def test_odd_texts(spark, ranks, library, monkeypatch):
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 50_000)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS * 2)] + [(None, "x", 1)], "doc_id long, text string, key int")
    rows = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, ranks), ranks).collect()}
    assert len(rows) == 2 * len(TEXTS)
    for i, text in enumerate(TEXTS * 2):
        assert np.frombuffer(rows[i].ids, dtype="<u4").tolist() == library.encode_ordinary(text or ""), repr(text)[:40]
        assert bytes(rows[i].decoded) == (text or "").encode()
    assert bpe.encode(docs.limit(0), ranks).count() == 0


def test_a_word_of_a_megabyte(spark, ranks, library):
    """Made-up words of random letters; the short ones lie around the length from which words are cut."""
    letters = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=1_000_000))
    texts = [letters, letters[:65], letters[:64]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in bpe.encode(docs, ranks).collect():
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == library.encode_ordinary(texts[row.doc_id])


def test_report_over_the_documents(spark, data_root, library):
    tables = f"{data_root}/sf0.01"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    rows = bpe.token_report(spark, tables).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for r in rows:
        ids = np.array(library.encode_ordinary(texts[r.doc_id]), dtype="<u4")
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_plan_names_the_ranks_once(spark, capsys):
    ranks = {bytes([i]): i for i in range(256)} | {b"zq": 256}
    words = spark.range(1).select(bpe.merged(F.to_binary(F.lit("azq"), F.lit("utf-8")), ranks).alias("ids"))
    words.explain(extended=True)
    analyzed = capsys.readouterr().out.split("== Analyzed Logical Plan ==")[1].split("== Optimized")[0]
    assert analyzed.count("7A71") == 1
    assert words.first().ids == [97, 256]
