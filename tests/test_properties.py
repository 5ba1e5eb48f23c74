"""Property tests: audit identities and idempotence on generated inputs.

All generated lines are made up for the tests.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedkit.functions import clean_text
from feedkit.operators.cleanse import accepted_rows
from feedkit.plans import chats, feeds
from feedkit.schemas import FEED_HEADER

from .samples import feed_lines

FIELD = st.sampled_from(["", " ", "7", "+7", "007", "2147483648", "7.5", "abc", "AK", "Net #1", '"A, B"', "é"])
DATE = st.sampled_from(["2019-10-01", "2019-9-5", "05-09-2019", "5/9/2019", "2019-02-30", "2019", ""])


@st.composite
def feed_line(draw):
    kind = draw(st.sampled_from(["row", "row", "row", "header", "blank", "spaces", "short", "long"]))
    if kind == "header":
        return FEED_HEADER
    if kind == "blank":
        return ""
    if kind == "spaces":
        return "   "
    fields = [draw(FIELD), draw(FIELD), draw(DATE)] + [draw(FIELD) for _ in range(7)]
    if kind == "short":
        fields = fields[: draw(st.integers(1, 9))]
    if kind == "long":
        fields.append(draw(FIELD))
    return ",".join(fields)


FEED_FILES = st.lists(feed_line(), min_size=0, max_size=25)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(f1=FEED_FILES, f2=FEED_FILES)
def test_feed_stage_identities_hold(spark, f1, f2):
    lines = feed_lines(spark, {("feed1", "a.csv"): [FEED_HEADER] + f1, ("feed2", "b.csv"): [FEED_HEADER] + f2})
    c = {(r["feed"], r["stage"]): r["rows"] for r in feeds.stage_count_table(feeds.classify_feed_lines(lines)).collect()}
    for f, body in (("feed1", f1), ("feed2", f2)):
        assert c[(f, "raw")] == len(body) + 1
        assert c[(f, "raw")] == sum(c[(f, s)] for s in ("header", "blank", "accepted", "rejected"))
    assert c[("merged", "merged")] == c[("feed1", "accepted")] + c[("feed2", "accepted")]
    assert c[("merged", "merged")] == c[("merged", "distinct")] + c[("merged", "surplus")]


@SETTINGS
@given(f1=FEED_FILES)
def test_dedupe_and_cleaning_are_idempotent(spark, f1):
    lines = feed_lines(spark, {("feed1", "a.csv"): [FEED_HEADER] + f1})
    distinct = accepted_rows(feeds.classify_feed_lines(lines)).distinct()
    assert distinct.distinct().count() == distinct.count()
    once = distinct.select(clean_text("NetworkName").alias("n"))
    assert once.select(clean_text("n").alias("n")).exceptAll(once).count() == 0


CHAT = st.lists(
    st.one_of(
        st.builds(lambda i, w, t: f"{i}~{w}~{t}", st.sampled_from(["1", "+2", " 3", "x", "", "4242"]),
                  st.sampled_from(["a b", "a  b", " the a ", "", "A,a\ta"]), st.sampled_from(["c", "C", "a", ""])),
        st.sampled_from(["", "~~~", "5~hello~", "6~a~b~c"]),
    ),
    max_size=20,
)


@SETTINGS
@given(lines=CHAT)
def test_chat_lines_are_parsed_or_rejected_and_tokens_add_up(spark, lines):
    rows = [(i, "f.txt", None, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id bigint, file_name string, arrived_at timestamp, line string")
    parsed = chats.parse_chat_lines(df)
    counts = parsed.agg(F.count_if(F.col("reject_reason").isNull()).alias("ok"), F.count(F.lit(1)).alias("n")).first()
    assert counts["n"] == len(lines)
    assert counts["ok"] + chats.chat_rejects(df).count() == len(lines)
    sw = spark.createDataFrame([("the",), ("",)], "stopword string")
    kept = chats.keyword_tokens(df, sw)
    per_token = kept.groupBy("chat_splits").count()
    total = per_token.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    assert total == kept.count()
