"""License notices inside documents, found by MinHash over short overlapping windows of text.

Windows of eight words are looked up by several one-value MinHash bands.  A
window that lies in an unchanged notice has the same shingles as the notice
there, so it always collides; one whose similarity is a half still collides with
a probability above 99 %.  A notice under eight words is one window of its own
length.  A retrieved notice is then verified by the exact share of its shingles
that the document holds.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedkit.llm.words import SHINGLE, shingle_hashes, word_hashes
from feedkit.sources import load_table

WINDOW_SHINGLES = 4  # of five words each, so a window is eight words long
BANDS = 8  # a window of similarity s is found with probability 1 - (1 - s) ** BANDS
CONTAINMENT = 0.8  # least share of a notice's shingles

# Notices by which public licenses are declared, worded as the licenses ask for.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "apache-2.0-header": (
        "Unless required by applicable law or agreed to in writing, software distributed under the License is"
        ' distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.'
    ),
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
        " Public License as published by the Free Software Foundation"
    ),
    "mit-short": "Released under the MIT License.",
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        " documentation files"
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met"
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted"
    ),
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0.",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
}


def _bands(width: int) -> int:
    """How many bands windows of ``width`` shingles need.

    A notice of fewer shingles than a full window must be held whole, and equal
    windows agree in every band.
    """
    return BANDS if width == WINDOW_SHINGLES else 1


def _windows(table: DataFrame, widths: set[int], *keep: str) -> DataFrame:
    """One row per window and band: ``width``, the MinHash value ``band`` and the kept columns."""
    # Rows instead of nested arrays, as Spark compiles these expressions but interprets functions over arrays.
    starts = F.explode(F.when(F.size("shingles") > 0, F.sequence(F.lit(0), F.size("shingles") - 1)))
    kinds = F.explode(F.array(*(F.struct(F.lit(w).alias("width"), F.lit(b).alias("n")) for w in sorted(widths) for b in range(_bands(w)))))
    placed = table.select(*keep, "shingles", starts.alias("start")).select("*", kinds.alias("kind"))
    width, n = F.col("kind.width"), F.col("kind.n")
    values = [F.when(width > i, F.xxhash64(F.get("shingles", F.col("start") + i), n)) for i in range(max(2, *widths))]
    band = F.when(F.col("start") + width <= F.size("shingles"), F.xxhash64(F.least(*values), width, n))
    return placed.select(*keep, width.alias("width"), band.alias("band"))


def _held(docs: DataFrame, notices: DataFrame, size: int, widths: set[int]) -> DataFrame:
    """Verified notices, all with shingles of ``size`` words and windows of one of the ``widths``."""
    templates = notices.select("license", "width", shingle_hashes(F.col("words"), size).alias("shingles"))
    texts = docs.select("doc_id", "row_text", shingle_hashes(F.col("words"), size).alias("shingles"))
    # Windows of one shingle are the shingles themselves, whose shares add up to the containment.
    kept = templates.select("license", F.col("width").alias("full"), F.size(F.array_distinct("shingles")).alias("n"), "shingles")
    looked_up = (
        _windows(kept, widths | {1}, "license", "full", "n")
        .where("band is not null and width in (1, full)")
        .select("license", "band", F.when(F.col("width") == 1, 1 / F.col("n")).otherwise(0.0).alias("share"), (F.col("width") == F.col("full")).alias("retrieved"))
        .distinct()
    )
    found = _windows(texts, widths | {1}, "doc_id", "row_text").select("doc_id", "row_text", "band").join(F.broadcast(looked_up), "band").distinct()
    return (
        found.groupBy("doc_id", "row_text", "license")
        .agg(F.round(F.sum("share"), 6).alias("containment"), F.max("retrieved").alias("retrieved"))
        .where(F.col("retrieved") & (F.col("containment") >= CONTAINMENT))
        .select("doc_id", "license", "containment")
    )


def find_notices(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """License notices per document: ``doc_id, license, containment``.

    ``containment`` is the share of the notice's distinct five-word shingles that
    the document holds; a notice under five words is one shingle.  ``notices`` is
    meant to be a list of some thousand short texts at most.  Notices and documents
    without words never match.  Rows that share a ``doc_id``, or have none, are
    searched one by one; of equal rows one is reported.
    """
    named = docs.sparkSession.createDataFrame(list(notices.items()), "license string, text string")
    length = F.size("words")
    templates = (
        named.select("license", word_hashes(F.col("text")).alias("words"))
        .where(length > 0)
        .withColumn("size", F.least(length, F.lit(SHINGLE)))
        .withColumn("width", F.least(length - F.col("size") + 1, F.lit(WINDOW_SHINGLES)))
    )
    widths = {SHINGLE: {WINDOW_SHINGLES}}
    for size, width in templates.select("size", "width").distinct().collect():
        widths.setdefault(size, set()).add(width)
    # The words are a column of their own, so that they are not split again for every shingle.
    texts = docs.select("doc_id", F.xxhash64("text").alias("row_text"), word_hashes(F.col("text")).alias("words"))
    found = [_held(texts, templates.where(F.col("size") == size), size, widths[size]) for size in sorted(widths)]
    return reduce(DataFrame.unionAll, found)


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices in every document."""
    return find_notices(load_table(spark, tables_dir, "documents"))
