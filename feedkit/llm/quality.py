"""Quality scores from gradient-boosted trees over statistics of each document's whole text."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from feedkit.llm import boosting
from feedkit.sources import load_table

# About this many labelled documents train the classifier.  Their statistics are
# a few megabytes, whatever the size of the corpus.
TRAINING_ROWS = 30_000

STATISTICS = 17  # numbers for each text

_BYTES = np.arange(256)
_BYTE_CLASSES = np.stack(
    [
        (_BYTES >= 65) & (_BYTES <= 90),  # upper case
        (_BYTES >= 97) & (_BYTES <= 122),  # lower case
        (_BYTES >= 48) & (_BYTES <= 57),  # digits
        np.isin(_BYTES, list(b" \t\r\n")),
        np.isin(_BYTES, list(b".,;:'\"()-?")),  # punctuation of prose
        np.isin(_BYTES, list(b"!")),
        np.isin(_BYTES, list(b"#*$%&|<>=_{}[]\\/^~@+`")),
        _BYTES >= 128,
    ]
).astype(float)


def statistics(texts: pd.Series) -> np.ndarray:
    """One row of numbers per text; a null text counts as empty.

    Shares of character classes, word and line lengths, and how far words and
    lines repeat.
    """
    rows = np.zeros((len(texts), STATISTICS))
    for row, text in zip(rows, texts, strict=True):
        if not text:
            continue
        data = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
        words = text.split()
        lines = [line for line in text.split("\n") if line.strip()]
        lengths = np.fromiter(map(len, words), dtype=float, count=len(words))
        n, distinct = max(len(words), 1), len(set(words))
        row[:8] = _BYTE_CLASSES @ np.bincount(data, minlength=256) / len(data)
        row[8:] = (
            np.log1p(len(data)),
            np.log1p(len(words)),
            lengths.mean() if len(words) else 0,
            lengths.max() if len(words) else 0,
            distinct / n,
            distinct / n**0.5,
            len(set(lines)) / max(len(lines), 1),
            len(words) / max(len(lines), 1),
            len(set(zip(words, words[1:], strict=False))) / n,
        )
    return rows


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a third of all, by checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> boosting.Forest:
    """Fit the classifier to labelled documents that are not held out.

    When more than ``training_rows`` labels qualify, the ids' hashes pick about
    that many of them.  Labels without a document, and null labels, are ignored.
    """
    usable = labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    share = training_rows / max(usable.count(), training_rows)
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    @pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series(list(statistics(texts)))

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", measured("text").alias("x"))
        .toPandas()
        .sort_values("doc_id")
    )
    x = np.array(rows["x"].tolist(), dtype=float).reshape(len(rows), STATISTICS)
    return boosting.fit(x, rows["quality"].to_numpy(dtype=float))


def score(text: Column, model: boosting.Forest) -> Column:
    """Probability that a text is of good quality; null and empty texts are scored too."""

    @pandas_udf("double")
    def predicted(texts: pd.Series) -> pd.Series:
        return pd.Series(model.predict(statistics(texts)))

    return predicted(text)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents, with all their columns, that score at least ``threshold``."""
    return docs.where(score(F.col("text"), train(docs, labels)) >= threshold)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document: ``doc_id, held_out, score, predicted``."""
    docs = load_table(spark, tables_dir, "documents")
    model = train(docs, load_table(spark, tables_dir, "labels"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
