"""Numbered lines against plain reading, whatever the ranges in which a file is read."""

from __future__ import annotations

import os

import pytest

from feedkit.session import run_folder
from feedkit.sources.numbered_text import read_numbered_lines

# Made-up files: carriage returns, empty lines, a long line, no last newline, an empty file.
FILES = {
    "plain.csv": b"id,name\n1,a\n\n2,b\r\nid,name\n" + "3,é€\n".encode() * 5,
    "long line 100%.csv": b"h\n" + b"x" * 5_000 + b"\ny",
    "newlines.csv": b"\n" * 7,
    "empty.csv": b"",
    "broken.csv": b"a\xffb\nc",
}


def numbered_plainly(content: bytes):
    lines = content.split(b"\n")
    lines = lines[:-1] if lines[-1] == b"" else lines
    offset, rows = 0, []
    for number, line in enumerate(lines, start=1):
        rows.append((number, offset, line.decode("utf-8", "replace"), lines[0].decode("utf-8", "replace")))
        offset += len(line) + 1
    return rows


@pytest.fixture(scope="module")
def folder(spark):
    folder = run_folder(spark, "test_numbered_text")
    path = folder.removeprefix("file://").removeprefix("file:")
    os.makedirs(f"{path}/inner", exist_ok=True)
    for name, content in FILES.items():
        with open(f"{path}/inner/{name}", "wb") as file:
            file.write(content)
    with open(f"{path}/_SUCCESS", "wb") as file:
        file.write(b"not read\n")
    return folder


@pytest.mark.parametrize("range_bytes", [1, 3, 16, 1_000, 10**9])
def test_lines_equal_plain_reading(spark, folder, range_bytes):
    paths = folder if range_bytes > 3 else [f"{folder}/inner/{name}" for name in FILES if "long" not in name]
    rows = read_numbered_lines(spark, paths, range_bytes).collect()
    found = sorted((os.path.basename(r.file_name), *r[1:]) for r in rows)
    expected = sorted((name, *row) for name, content in FILES.items() if range_bytes > 3 or "long" not in name for row in numbered_plainly(content))
    assert found == expected
    assert all(r.file_name.startswith(folder) for r in rows)


def test_no_lines(spark, folder):
    assert read_numbered_lines(spark, f"{folder}/inner/empty.csv").count() == 0
    with pytest.raises(Exception, match="missing.csv"):
        read_numbered_lines(spark, f"{folder}/missing.csv")
