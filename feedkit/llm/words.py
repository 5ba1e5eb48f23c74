"""Words of a text as arrays of hashes, for passage searches that stay inside Spark's own expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE = 5  # words in a shingle


def word_hashes(text: Column) -> Column:
    """One 64-bit hash per word, in order; case and punctuation don't matter.

    Words are runs of letters, marks and digits.  Null and wordless texts give an
    empty array.
    """
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+")
    return F.transform(F.filter(words, lambda word: word != ""), lambda word: F.xxhash64(word))


def shingle_hashes(words: Column, size: int = SHINGLE) -> Column:
    """One hash per shingle of ``size`` words of an array of word hashes, in order; shorter arrays give null."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1))
    return F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, size)))
