"""Column expressions over text: cleaning, classification, keys and tokens."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parsing import ColumnOrName, _col

# Everything but Unicode letters, Unicode decimal digits and the plain space.
SPECIAL_CHARS = r"[^\p{L}\p{Nd} ]"

# Label for URLs that start with neither protocol prefix.
NO_PROTOCOL = "noprotocal"


def clean_text(c: ColumnOrName, pattern: str = SPECIAL_CHARS) -> Column:
    """Remove every character matching ``pattern``; nothing is trimmed or folded.

    ``Alpha (Net #1)`` becomes ``Alpha Net 1``; NULL stays NULL.  Cleaning is
    idempotent.
    """
    return F.regexp_replace(_col(c), pattern, "")


def url_protocol(c: ColumnOrName, default: str = NO_PROTOCOL) -> Column:
    """``https`` or ``http`` by exact, case-sensitive prefix; else ``default``.

    ``httpx://a`` is ``http``; ``HTTPS://a``, `` https://a`` and NULL get the
    default.
    """
    c = _col(c)
    return F.when(c.startswith("https"), "https").when(c.startswith("http"), "http").otherwise(default)


def composite_key(*cols: ColumnOrName, sep: str = " ") -> Column:
    """The columns as decimal text joined by ``sep``; NULL when any is NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(sep))
        parts.append(_col(c).cast("string"))
    return F.concat(*parts)


def tokenize(c: ColumnOrName, sep: str = " ") -> Column:
    """Split on every single ``sep``, keeping empty tokens, case and punctuation."""
    return F.split(_col(c), re.escape(sep), -1)


def render_line(cols: list[ColumnOrName], sep: str = ",") -> Column:
    """Join values as text by ``sep``: dates as yyyy-MM-dd, NULL as empty."""
    return F.concat_ws(sep, *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


def register_text_cleaner(spark, name: str = "clean_text", pattern: str = SPECIAL_CHARS) -> str:
    """Register ``name(s STRING)`` for SQL, removing every character matching ``pattern``.

    It is a SQL function, not a Python UDF: Catalyst inlines its body, so
    queries using it keep whole-stage code generation.  Returns ``name``.
    """
    literal = pattern.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING "
        f"RETURN regexp_replace(s, '{literal}', '')"
    )
    return name
