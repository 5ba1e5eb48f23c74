"""Removal of repeated byte strings and passages, against a search of all windows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedkit.llm import byte_dedup, passage_dedup, repeats

ROWS = "doc_id long, text string, block int, anchor string"


def covered_plainly(docs, length):
    """For each document, the units covered by a window that starts in a document with a smaller id."""
    first = {}
    for doc, units in sorted(docs.items()):
        for i in range(len(units) - length + 1):
            first.setdefault(tuple(units[i : i + length]), doc)
    out = {}
    for doc, units in docs.items():
        gone = [False] * len(units)
        for i in range(len(units) - length + 1):
            if first[tuple(units[i : i + length])] < doc:
                gone[i : i + length] = [True] * length
        out[doc] = gone
    return out


def corpus():
    rng = random.Random(11)
    words = ["sand", "river", "é", "count", "中文", "a", "grains,", "of", "THE", "sea."]
    sentence = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [sentence(n) for n in (12, 13, 14, 40, 200)]
    texts = [None, "", " \n", "short", "a" * 3000, "b" + "a" * 2000, "a " * 900]
    for _ in range(60):
        parts = [sentence(rng.randint(0, 30)) for _ in range(3)]
        parts.insert(rng.randint(0, 3), rng.choice(shared))
        texts.append("\n".join(parts))
    texts += [texts[20]] * 3 + ["\t" + texts[21] + "  \x0b", sentence(20_000), shared[4]]
    rng.shuffle(texts)
    return {7 * i - 50: text for i, text in enumerate(texts)}


@pytest.fixture(params=[300, 1_000_000])
def docs(request, spark, monkeypatch):
    monkeypatch.setattr(repeats, "BLOCK_BYTES", request.param)
    return spark.createDataFrame([(i, t, 0, "x") for i, t in corpus().items()], ROWS)


def test_repeated_bytes(docs):
    data = {i: (t or "").encode() for i, t in corpus().items()}
    expected = covered_plainly(data, 50)
    rows = byte_dedup.remove_repeated_bytes(docs).collect()
    assert len(rows) == len(data)
    for r in rows:
        gone = expected[r.doc_id]
        assert r.n_bytes == len(gone)
        assert [any(a <= i < b for a, b in r.removed) for i in range(len(gone))] == gone if len(gone) < 5000 else True
        assert bytes(r.kept) == bytes(b for b, g in zip(data[r.doc_id], gone, strict=True) if not g)


def test_repeated_passages(docs):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in corpus().items()}
    expected = covered_plainly(words, 13)
    rows = passage_dedup.remove_repeated_passages(docs).collect()
    assert len(rows) == len(words)
    for r in rows:
        kept = [w for w, g in zip(words[r.doc_id], expected[r.doc_id], strict=True) if not g]
        assert (r.n_words, r.n_removed) == (len(words[r.doc_id]), sum(expected[r.doc_id]))
        assert re.findall(r"[^\x20\x09-\x0D]+", r.text) == kept


def test_every_row_keeps_its_columns(spark):
    text = " ".join(f"word{i}" for i in range(20))
    rows = [(1, text, 3, "a"), (1, text, 4, "b"), (2, "new " + text, 5, None), (None, text, 6, "c"), (None, None, 7, "d")]
    found = passage_dedup.without_repeated_passages(spark.createDataFrame(rows, ROWS))
    assert found.columns == ["doc_id", "text", "block", "anchor"]
    rows[2] = (2, "new ", 5, None)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(rows, key=str)


def test_reports_over_the_documents(spark, data_root):
    tables = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    data = {i: t.encode() for i, t in texts.items()}
    gone = covered_plainly(data, 50)
    for r in byte_dedup.repeated_bytes_report(spark, tables).collect():
        kept = bytes(b for b, g in zip(data[r.doc_id], gone[r.doc_id], strict=True) if not g)
        runs = len(re.findall("1+", "".join("01"[g] for g in gone[r.doc_id])))
        assert (r.n_removed, r.n_spans, r.kept_sha256) == (sum(gone[r.doc_id]), runs, hashlib.sha256(kept).hexdigest())
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t) for i, t in texts.items()}
    gone = covered_plainly(words, 13)
    for r in passage_dedup.repeated_passages_report(spark, tables).collect():
        kept = " ".join(w for w, g in zip(words[r.doc_id], gone[r.doc_id], strict=True) if not g)
        assert (r.n_removed, r.kept_sha256) == (sum(gone[r.doc_id]), hashlib.sha256(kept.encode()).hexdigest())


def test_other_columns_stay_and_empty_tables_work(spark, docs):
    out = passage_dedup.without_repeated_passages(docs)
    assert out.columns == docs.columns and out.count() == docs.count()
    empty = docs.limit(0)
    assert byte_dedup.remove_repeated_bytes(empty).count() == passage_dedup.remove_repeated_passages(empty).count() == 0
    blank = spark.createDataFrame([(1, None, 0, ""), (1, "", 0, "")], ROWS)
    assert {r.n_bytes for r in byte_dedup.remove_repeated_bytes(blank).collect()} == {0}


def test_only_stretches_that_may_repeat_are_hashed(monkeypatch):
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = letters(300)
    texts = {1: letters(40) + passage, 2: letters(20_000) + passage + letters(20_000), 3: "", 4: passage[100:] + passage}
    blocks = [pa.table({"doc_id": [doc], "text": [text], "block": pa.array([doc], pa.int32())}) for doc, text in texts.items()]
    sent = []
    for block in blocks:
        table, data, _, runs = byte_dedup._read(block, 1)
        sent.append(repeats.places(table, runs, table["doc_id"].to_pylist(), lambda first, last, _, data=data: data[first : last + 50]))
    owners = byte_dedup._owners(pa.concat_tables(sent))
    hashed = []
    whole = byte_dedup.xxhash.xxh3_64_intdigest
    monkeypatch.setattr(byte_dedup.xxhash, "xxh3_64_intdigest", lambda data: hashed.append(data) or whole(data))
    expected = covered_plainly({doc: text.encode() for doc, text in texts.items()}, 50)
    for block, (doc, text) in zip(blocks, texts.items(), strict=True):
        found = byte_dedup._cut(block, owners.filter(pc.equal(owners["block"], doc)), 1)
        assert found["kept"].to_pylist() == [bytes(b for b, gone in zip(text.encode(), expected[doc], strict=True) if not gone)]
    assert 0 < len(hashed) < 100


def test_removed_stretches_end_with_their_document(spark):
    text = "".join(random.Random(6).choices("abcdefgh ", k=80))
    docs = spark.createDataFrame([(i, text) for i in range(4)] + [(9, "")], "doc_id long, text string")
    rows = {r.doc_id: (r.removed, bytes(r.kept)) for r in byte_dedup.remove_repeated_bytes(docs).collect()}
    assert rows == {0: ([], text.encode())} | {i: ([[0, 80]], b"") for i in (1, 2, 3)} | {9: ([], b"")}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from([0, 1, 1, 2, 255]), max_size=60), st.data())
def test_suffix_order(values, data):
    text = np.array(values, dtype=np.uint8)
    wanted = np.array(data.draw(st.lists(st.booleans(), min_size=len(values), max_size=len(values))), dtype=bool)
    order = byte_dedup.sorted_suffixes(text, wanted, 8)
    assert sorted(order.tolist()) == np.flatnonzero(wanted).tolist()
    keys = [values[i : i + 8] for i in order]
    assert keys == sorted(keys)
