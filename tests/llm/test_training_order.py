"""Slots form a permutation, and shards give every document's tokens back."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from feedkit.llm import training_order
from feedkit.llm.bpe import read_ranks
from feedkit.llm.token_counts import PRE_TOKENS
from feedkit.session import run_folder


@pytest.mark.parametrize("n", [1, 2, 3, 5, 64, 1000, 4097])
def test_permutation(n):
    slots = training_order.permuted(np.arange(n), n, key=7)
    assert sorted(slots.tolist()) == list(range(n))
    if n > 60:
        assert (slots != np.arange(n)).mean() > 0.9
        assert slots.tolist() != training_order.permuted(np.arange(n), n, key=8).tolist()


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def sequences(ranks, text, length):
    """The text's sequences by the tokenizer library."""
    library = tiktoken.Encoding("plain", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
    ids = library.encode_ordinary(text or "")
    ids += [len(ranks)] * (length - len(ids) % length)
    return [np.array(ids[k : k + length], dtype="<u2").tobytes() for k in range(0, len(ids), length)]


def read_from(files, slot):
    """All sequences from a slot on, with their documents, as a trainer that resumes there reads them."""
    for file in sorted(files, key=lambda f: f.first_slot):
        if slot < file.first_slot + file.n_sequences:
            skipped = max(0, slot - file.first_slot)
            with open(file.path.removeprefix("file://").removeprefix("file:"), "rb") as shard:
                shard.seek(skipped * file.stride)
                for doc in file.doc_ids[skipped:]:
                    yield doc, shard.read(file.stride)
                assert not shard.read()


def test_shards_hold_every_document(spark, ranks):
    texts = [None, "", "short", "exactly " * 8, "long text, " * 5000, "<|endoftext|>", "short"] + [f"text {i}" for i in range(90)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(None, "no id", 0)] * 2, "doc_id long, text string, slot int").repartition(5)
    ordered = training_order.training_order(docs, ranks, length=8)
    files = training_order.write_shards(ordered, ordered.count(), run_folder(spark, "shards"), shard_sequences=100).collect()
    assert sorted(f.first_slot for f in files) == [100 * i for i in range(len(files))]
    assert sum(f.n_sequences < 100 for f in files) <= 1 and {f.stride for f in files} == {16}
    found = list(read_from(files, 0))
    expected = [(i, made) for i, text in [*enumerate(texts), (None, "no id"), (None, "no id")] for made in sequences(ranks, text, 8)]
    assert Counter(found) == Counter(expected)
    by_slot = {r.slot: (r.doc_id, bytes(r.tokens)) for r in ordered.collect()}
    assert found == [by_slot[slot] for slot in range(len(by_slot))]
    assert list(read_from(files, 250)) == found[250:]


def test_sequences_are_passed_on_in_small_portions(ranks):
    library = tiktoken.Encoding("plain", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
    texts = ["a b " * 1_000_000, None, *["short"] * 3000]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    portions = list(training_order._cut(batch, library, 1024, len(ranks)))
    assert max(sum(map(len, made)) for _, made in portions) <= training_order.PASSED_BYTES
    found = [row for docs, made in portions for row in zip(docs, made, strict=True)]
    expected = {text: sequences(ranks, text, 1024) for text in set(texts)}
    assert found == [(i, made) for i, text in enumerate(texts) for made in expected[text]]


def test_ids_equal_the_library_around_spaces(ranks):
    """Made-up mixes of letters, marks and all kinds of spaces."""
    library = tiktoken.Encoding("plain", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
    quick = training_order._encoding(ranks)
    parts = ["a", "bc", "7", "'s", "'", "-", "é", "中", " ", " ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", "\xa0", "\u2003", "\u3000", "\u200b", "<|endoftext|>"]
    mixes = random.Random(3)
    texts = [None, "", " ", "  ", *("".join(mixes.choices(parts, k=mixes.randrange(1, 30))) for _ in range(5000))]
    texts += [" ".join(mixes.choices(parts[:8], k=20)) for _ in range(500)]
    expected = [library.encode_ordinary(text or "") for text in texts]
    for text, ids in zip(texts, expected, strict=True):
        assert training_order._ids(text, quick).tolist() == ids, repr(text)
    for some in (slice(None), slice(1), slice(3, 4), slice(5, 9)):
        counts = training_order._token_counts(pa.array(texts[some], pa.string()), quick, ranks)
        assert counts.tolist() == [len(ids) for ids in expected[some]]


def test_sequences_are_not_stored_beside_the_shards(spark, data_root, tmp_path, monkeypatch):
    folders = []
    monkeypatch.setattr(training_order, "run_folder", lambda _, name: folders.append(str(tmp_path / name)) or folders[-1])
    files = training_order.training_shards(spark, f"{data_root}/sf0.001").collect()
    assert [os.path.basename(folder) for folder in folders] == ["shards"]
    stored = sum(os.path.getsize(os.path.join(at, name)) for at, _, names in os.walk(tmp_path) for name in names if name.endswith((".bin", ".parquet")))
    assert stored == sum(f.n_sequences * f.stride for f in files)
    assert spark.conf.get("spark.sql.leafNodeDefaultParallelism", None) is None


def test_documents_table(spark, data_root, ranks):
    tables = f"{data_root}/sf0.001"
    files = training_order.training_shards(spark, tables).collect()
    texts = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()]
    expected = Counter((i, made) for i, text in texts for made in sequences(ranks, text, training_order.LENGTH))
    found = list(read_from(files, 0))
    assert Counter(found) == expected
    assert list(read_from(files, len(found) // 2)) == found[len(found) // 2 :]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert training_order.write_shards(training_order.training_order(docs, {b"a": 0}), 0, run_folder(spark, "shards")).count() == 0
