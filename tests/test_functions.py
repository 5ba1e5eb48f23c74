"""Column functions on hand-picked values, including malformed and NULL input."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedkit.functions import (
    clean_text,
    composite_key,
    parse_date,
    parse_decimal,
    parse_int,
    render_line,
    split_fields,
    tokenize,
    url_protocol,
)


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_split_keeps_or_drops_trailing_fields(spark):
    df = one_col(spark, ["a,b,,,", ",,,", "", "a,,b"])
    rows = df.select(
        F.size(split_fields("v", ",")).alias("keep"),
        F.size(split_fields("v", ",", keep_trailing=False)).alias("jvm"),
        F.size(split_fields("v", ",", keep_trailing=False, empty_line_fields=0)).alias("none"),
    ).collect()
    assert [tuple(r) for r in rows] == [(5, 2, 2), (4, 0, 0), (1, 1, 0), (3, 3, 3)]


def test_split_treats_separator_literally(spark):
    df = one_col(spark, ["a.b|c", "x~y~"])
    rows = df.select(split_fields("v", "|").alias("p"), split_fields("v", "~", keep_trailing=False).alias("t")).collect()
    assert rows[0]["p"] == ["a.b", "c"]
    assert rows[1]["t"] == ["x", "y"]


def test_parse_int_is_strict(spark):
    values = ["+7", "007", "-2147483648", " 7", "7 ", "7.5", "2147483648", "", "abc", "12\n", None]
    got = [r[0] for r in one_col(spark, values).select(parse_int("v")).collect()]
    assert got == [7, 7, -2147483648, None, None, None, None, None, None, None, None]


def test_parse_date_formats_and_impossible_dates(spark):
    values = ["2020-3-4", "2020-02-30", "2020", "04-03-2020", "4/3/2020", "2020-003-04", " 2020-3-4", None]
    rows = one_col(spark, values).select(
        parse_date("v").alias("iso"), parse_date("v", ("ymd", "dmy", "dmy_slash")).alias("any")
    ).collect()
    d = dt.date(2020, 3, 4)
    assert [r["iso"] for r in rows] == [d, None, None, None, None, None, None, None]
    assert [r["any"] for r in rows] == [d, None, None, d, d, None, None, None]


def test_parse_decimal_trims_spaces_only(spark):
    values = [" 45", "45.0", "-1", "n/a", "", "1e3", "\t5", None, ".5"]
    got = [r[0] for r in one_col(spark, values).select(parse_decimal("v")).collect()]
    assert got == [45.0, 45.0, -1.0, None, None, None, None, None, 0.5]


def test_clean_text_keeps_letters_digits_and_spaces(spark):
    values = ["Alpha (Net #1)", "Beta-Plus", "  ", "Çiina Ry & Co 100%", "٣ digits ½", None]
    got = [r[0] for r in one_col(spark, values).select(clean_text("v")).collect()]
    assert got == ["Alpha Net 1", "BetaPlus", "  ", "Çiina Ry  Co 100", "٣ digits ", None]
    twice = [r[0] for r in one_col(spark, values).select(clean_text(clean_text("v"))).collect()]
    assert twice == got


def test_url_protocol_is_case_sensitive_prefix(spark):
    values = ["https://a", "http://b", "httpx://c", "HTTPS://d", " https://e", "www.f", "", None]
    got = [r[0] for r in one_col(spark, values).select(url_protocol("v")).collect()]
    assert got == ["https", "http", "http", "noprotocal", "noprotocal", "noprotocal", "noprotocal", "noprotocal"]


def test_composite_key_is_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([(1, 2), (None, 3), (4, None)], "a int, b int")
    assert [r[0] for r in df.select(composite_key("a", "b")).collect()] == ["1 2", None, None]


def test_tokenize_keeps_empty_tokens_and_punctuation(spark):
    df = one_col(spark, ["bill  again  now", " a b ", "The refund,", ""])
    got = [r[0] for r in df.select(tokenize("v")).collect()]
    assert got == [["bill", "", "again", "", "now"], ["", "a", "b", ""], ["The", "refund,"], [""]]


def test_render_line_formats_values(spark):
    df = spark.createDataFrame([(5, dt.date(2019, 9, 5), "", None)], "i int, d date, s string, n string")
    assert df.select(render_line(["i", "d", "s", "n"])).first()[0] == "5,2019-09-05,,"
