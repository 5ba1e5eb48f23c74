"""Streaming jobs over small files written by the test, including restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from feedkit.plans import feeds
from feedkit.session import run_folder
from feedkit.sources.files import read_word_list
from feedkit.streaming import chat_stream, feed_stream

from .samples import BATCH1, BATCH2, FEED1, FEED2, feed_lines

ONCE = {"availableNow": True}
BASE = dt.datetime(2019, 10, 1, 6, 0, 0, tzinfo=dt.timezone.utc)


def land(folder: str, name: str, lines: list[str], minutes: float) -> str:
    """Write a file whose modification time is ``minutes`` after the base arrival."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))
    t = (BASE + dt.timedelta(minutes=minutes)).timestamp()
    os.utime(path, (t, t))
    return path


def scratch(spark, name):
    return run_folder(spark, name).removeprefix("file:")


def stopword_loader(path):
    return lambda spark: read_word_list(spark, path)


def run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_keyword_stream_replaces_outputs_per_batch(spark):
    root = scratch(spark, "test_chat_stream")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    sw = land(f"{root}/sw", "stopwords", ["my", "is", "the"], 0)
    land(landing, "chat1.txt", BATCH1, 1)
    land(landing, "chat2.txt", BATCH2, 2)
    land(landing, "chat3.txt", [], 3)  # an empty file changes nothing
    run(chat_stream.start_chat_keywords_stream(spark, landing, stopword_loader(sw), out, ckpt, ONCE, "tokens_t1", "streamdb"))
    assert [tuple(r) for r in chat_stream.latest_keywords(spark, out).collect()] == [("", 2)]
    assert spark.table("streamdb.tokens_t1").count() == 5
    audit = sorted(chat_stream.stream_audit(spark, out).collect(), key=lambda r: r["batch_id"])
    assert [(r["lines"], r["parsed"], r["tokens"], r["keywords"]) for r in audit] == [(3, 3, 7, 2), (1, 1, 5, 1)]


def test_keyword_stream_restart_and_changed_stopwords(spark):
    root = scratch(spark, "test_chat_restart")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    sw_dir = f"{root}/sw"
    sw = land(sw_dir, "stopwords", ["my", "is", "the"], 0)
    land(landing, "chat1.txt", BATCH1, 1)
    run(chat_stream.start_chat_keywords_stream(spark, landing, stopword_loader(sw), out, ckpt, ONCE, "tokens_t2", "streamdb"))
    assert sorted(map(tuple, chat_stream.latest_keywords(spark, out).collect())) == [("bill", 2), ("refund", 2)]
    # The list changes before the next file arrives; the next batch must use it.
    land(sw_dir, "stopwords", ["my", "is", "the", "bill"], 0)
    # Made-up chat line for the test.
    land(landing, "chat2.txt", ["9~bill bill more more~c"], 2)
    run(chat_stream.start_chat_keywords_stream(spark, landing, stopword_loader(sw), out, ckpt, ONCE, "tokens_t2", "streamdb"))
    assert [tuple(r) for r in chat_stream.latest_keywords(spark, out).collect()] == [("more", 2)]
    assert chat_stream.stream_audit(spark, out).count() == 2  # chat1 was not processed twice


def test_running_counts_survive_restart(spark):
    root = scratch(spark, "test_running")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    sw = spark.createDataFrame([("my",), ("is",), ("the",)], "stopword string")
    land(landing, "chat1.txt", BATCH1, 1)
    run(chat_stream.start_running_keywords(spark, landing, sw, out, ckpt, ONCE, state_partitions=2))
    land(landing, "chat2.txt", BATCH2, 2)
    run(chat_stream.start_running_keywords(spark, landing, sw, out, ckpt, ONCE, state_partitions=2))
    got = sorted(map(tuple, chat_stream.running_keyword_counts(spark, out).collect()))
    assert got == [("", 2), ("bill", 3), ("refund", 2)]
    from_state = sorted(map(tuple, chat_stream.running_keyword_counts(spark, out, ckpt).collect()))
    assert from_state == got


def test_local_checkpoints_hold_one_file_per_batch(spark):
    root = scratch(spark, "test_local_checkpoint")
    sw = spark.createDataFrame([("the",)], "stopword string")
    land(f"{root}/landing", "chat1.txt", BATCH1, 1)
    land(f"{root}/landing", "chat2.txt", BATCH2, 2)
    run(chat_stream.start_running_keywords(spark, f"{root}/landing", sw, f"{root}/out", f"{root}/ckpt", ONCE, state_partitions=2))
    for log in ("offsets", "commits"):
        assert sorted(name for name in os.listdir(f"{root}/ckpt/{log}") if name[0] != ".") == ["0", "1"]


def test_hourly_windows_follow_arrival_hours(spark):
    root = scratch(spark, "test_hourly")
    landing, out, ckpt = f"{root}/landing", f"{root}/out", f"{root}/ckpt"
    sw = spark.createDataFrame([("the",)], "stopword string")
    # Made-up chats: two files in the 06:00 hour, one in the 07:00 hour.
    land(landing, "a.txt", ["1~x y x~c"], 10)
    land(landing, "b.txt", ["2~y z~c"], 40)
    land(landing, "c.txt", ["3~x x~c"], 70)
    def hours(**kwargs):
        rows = chat_stream.hourly_keyword_counts(spark, out, **kwargs).collect()
        return sorted((r["window_start"].hour, r["chatkeywords"], r["occurance"]) for r in rows)

    run(chat_stream.start_hourly_keywords(spark, landing, sw, out, ckpt, ONCE))
    assert hours() == [(6, "x", 2), (6, "y", 2), (7, "x", 2)]
    assert hours(closed_only=True) == [(6, "x", 2), (6, "y", 2)]
    # After a restart, a later file moves on to the next hour, and a late one still counts in its own.
    land(landing, "d.txt", ["4~x w w~c"], 130)
    land(landing, "late.txt", ["5~z x~c"], 20)
    run(chat_stream.start_hourly_keywords(spark, landing, sw, out, ckpt, ONCE))
    assert hours() == [(6, "x", 3), (6, "y", 2), (6, "z", 2), (7, "x", 2), (8, "w", 2)]
    assert hours(closed_only=True) == [(6, "x", 3), (6, "y", 2), (6, "z", 2), (7, "x", 2)]


def test_small_chat_files_share_a_batch(spark):
    root = scratch(spark, "test_hourly_small")
    sw = spark.createDataFrame([("the",)], "stopword string")
    for i in range(5):  # made-up chats
        land(f"{root}/landing", f"{i}.txt", [f"{i}~x the y{i}~c"], 30 * i)
    run(chat_stream.start_hourly_keywords(spark, f"{root}/landing", sw, f"{root}/out", f"{root}/ckpt", ONCE))
    assert [name for name in os.listdir(f"{root}/out/latest") if name.endswith(".json") and name[0] != "."] == ["0.json"]
    found = sorted((r["window_start"].hour, r["chatkeywords"], r["occurance"]) for r in chat_stream.hourly_keyword_counts(spark, f"{root}/out").collect())
    assert found == [(6, "x", 2), (7, "x", 2)]


def test_feed_files_with_an_old_date_are_read_one_by_one(spark):
    root = scratch(spark, "test_old_feed_file")
    out, ckpt = f"{root}/out", f"{root}/ckpt"
    landing = {"feed1": f"{root}/landing/feed1", "feed2": f"{root}/landing/feed2"}
    land(landing["feed1"], "b.csv", FEED1, 1)
    land(landing["feed2"], "c.csv", FEED2, 2)
    run(feed_stream.start_feed_stream(spark, landing, out, ckpt, trigger=ONCE))
    assert len(os.listdir(f"{out}/merged".removeprefix("file:"))) == 2  # a batch per file
    before = feed_stream.ingested_rows(spark, out).count()
    land(landing["feed1"], "a.csv", FEED1, -60 * 24 * 400)
    run(feed_stream.start_feed_stream(spark, landing, out, ckpt, trigger=ONCE))
    assert feed_stream.ingested_rows(spark, out).count() > before


def test_feed_stream_equals_batch_ingest_and_restarts_cleanly(spark):
    root = scratch(spark, "test_feed_stream")
    out, ckpt = f"{root}/out", f"{root}/ckpt"
    landing = {"feed1": f"{root}/landing/feed1", "feed2": f"{root}/landing/feed2"}
    land(landing["feed1"], "f1.csv", FEED1, 1)
    os.makedirs(landing["feed2"], exist_ok=True)
    run(feed_stream.start_feed_stream(spark, landing, out, ckpt, trigger=ONCE))
    land(landing["feed2"], "f2.csv", FEED2, 2)
    run(feed_stream.start_feed_stream(spark, landing, out, ckpt, trigger=ONCE))
    run(feed_stream.start_feed_stream(spark, landing, out, ckpt, trigger=ONCE))  # nothing new
    expected = feeds.accepted_rows(feeds.classify_feed_lines(feed_lines(spark, {("feed1", "f1.csv"): FEED1, ("feed2", "f2.csv"): FEED2})))
    got = feed_stream.ingested_rows(spark, out)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    reasons = sorted(r["reason"] for r in feed_stream.quarantined_lines(spark, out).collect())
    assert reasons == ["empty_key", "field_count", "field_count"]


def test_feed_stream_finds_headers_of_large_multi_split_files(spark):
    root = scratch(spark, "test_feed_split")
    out, ckpt = f"{root}/out", f"{root}/ckpt"
    body = ["101,1,2019-10-01,AK,SRC1,Alpha,https://a.example,4001,Individual,Yes"] * 20000
    land(f"{root}/landing/feed1", "big.csv", ["IssuerId,x"] + body + ["IssuerId,x"], 1)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        run(feed_stream.start_feed_stream(spark, {"feed1": f"{root}/landing/feed1"}, out, ckpt, trigger=ONCE))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert feed_stream.ingested_rows(spark, out).count() == 20000
    assert feed_stream.quarantined_lines(spark, out).count() == 0
    assert feed_stream.ingested_rows(spark, out).where(F.col("IssuerId") != 101).count() == 0


def test_preview_stream_prints_batches(spark):
    root = scratch(spark, "test_preview")
    land(f"{root}/landing", "chat1.txt", BATCH1, 1)
    from feedkit.sources.files import stream_lines

    run(chat_stream.preview_stream(stream_lines(spark, f"{root}/landing"), 5, ONCE))
