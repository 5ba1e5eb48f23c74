"""Word pairs against plain counting, with messages long enough to be searched instead of expanded."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from feedkit.plans.word_pairs import frequent_pairs, possible_pairs


def counted_plainly(texts, stopwords, support):
    words = [{w for w in text.split(" ") if w not in stopwords} for text in texts]
    single = Counter(w for found in words for w in found)
    pairs = Counter(pair for found in words for pair in combinations(sorted(found), 2))
    return {
        (a, b): (n, pytest.approx(n * len(texts) / (single[a] * single[b])))
        for (a, b), n in pairs.items()
        if n >= 2 and n >= support * len(texts)
    }


@pytest.mark.parametrize("short", [0, 3, 8, 100])
def test_pairs_equal_plain_counting(spark, short):
    rng = random.Random(short)
    vocabulary = ["", "The", "the", "é", *(f"w{i}" for i in range(30))]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 4, 6, 30]))) for _ in range(200)]
    texts += [" ".join(vocabulary + [f"once{i}" for i in range(2_000)])] * 2
    chats = spark.createDataFrame([(t,) for t in texts], "Chat string")
    stopwords = spark.createDataFrame([("the",), ("the",), ("w1",)], "stopword string")
    found = frequent_pairs(chats, stopwords, support=0.06, short=short).collect()
    assert {(r.word_a, r.word_b): (r.messages, r.lift) for r in found} == counted_plainly(texts, {"the", "w1"}, 0.06)
    in_blocks = frequent_pairs(chats, stopwords, support=0.06, short=short, block=500).collect()
    assert Counter(in_blocks) == Counter(found)


def test_rare_pairs_stay_in_their_tasks(spark):
    rng = random.Random(5)
    texts = [sorted({0, 1, *rng.sample(range(2, 400), 10)}) for _ in range(4_000)]
    formed = Counter(pair for words in texts for pair in combinations(words, 2))
    messages = spark.createDataFrame([(words,) for words in texts], "words array<long>").repartition(4)
    possible = {divmod(r.pair, 400): r.messages for r in possible_pairs(messages, 400, 400, formed.total()).collect()}
    assert formed[0, 1] == 4_000 <= possible[0, 1]
    assert {pair for pair, n in formed.items() if n >= 400} <= set(possible)
    assert len(possible) < 10 < 50_000 < len(formed)


def test_no_messages(spark):
    chats, stopwords = spark.createDataFrame([], "Chat string"), spark.createDataFrame([], "stopword string")
    assert frequent_pairs(chats, stopwords).count() == 0
