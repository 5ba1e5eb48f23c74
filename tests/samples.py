"""Small hand-written inputs shared by the tests."""

from __future__ import annotations

import os

from feedkit.schemas import FEED_HEADER

# Invented feed files for the test, with the usual defects: a repeated header,
# a blank line, a short line, a quoted comma, an empty key and an extra field.
FEED1 = [
    FEED_HEADER,
    "101,1,2019-10-01,AK,SRC1,Alpha (Net #1),https://a.example,4001,Individual,Yes",
    "101,1,2019-10-01,AK,SRC1,Alpha (Net #1),https://a.example,4001,Individual,Yes",
    "102,2,2019-10-02,AL,SRC2,Beta-Plus,http://b.example,4002,Group,",
    "",
    FEED_HEADER,
    "103,3,2019-10-01,AK,SRC1,Gamma,,4003,Individual,No",
    "104,4,2019-10-01,AK",
    '105,5,2019-10-01,AK,SRC1,"Delta, Inc",HTTPS://d.example,4001,Group,No',
    "106,6,2019-10-03,AL,SRC2,Eta,https://h.example,4002,Group,No",
]
FEED2 = [
    FEED_HEADER,
    "101,1,01-10-2019,AK,SRC1,Alpha (Net #1),https://a.example,4001,Individual,Yes",
    ",6,02-10-2019,AL,SRC2,Epsilon,http://e.example,4002,Group,No",
    "107,7,02-10-2019,ZZ,SRC2,Zeta,www.z.example,4002,Group,No,extra",
]


def feed_lines(spark, files: dict[tuple[str, str], list[str]]):
    rows, line_id = [], 0
    for (feed, name), lines in files.items():
        for no, line in enumerate(lines, start=1):
            rows.append((line_id, name, feed, no, line))
            line_id += 1
    return spark.createDataFrame(rows, "line_id bigint, file_name string, feed string, line_no int, line string")


# Invented mixed file: two states around five customers, one without a
# profession and one without a last name.
MIXED = ["AK,Alaska", "4001,Ann,Lee,30,Pilot", "4002,Bo,Kim,50,Nurse", "4003,Cy,Roy,40,Pilot", "4004,Di,Fox,25,", "4005,Ed,,61,Chef", "AL,Alabama"]


# Invented chat lines for the test.
BATCH1 = ["1~my bill is wrong~c", "2~the bill is fixed~a", "3~The refund refund~c"]
BATCH2 = ["4~bill  again  now~c"]
STOPWORDS = ["my", "is", "the"]


def write_text(folder: str, name: str, lines: list[str]) -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path
