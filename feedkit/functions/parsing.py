"""Column expressions that split and parse raw text strictly.

Every parse returns NULL instead of raising, so a bad value can be routed to a
reject table; ANSI mode can stay on.  Regex guards use ``\\A`` and ``\\z`` so a
trailing line terminator never slips through a ``$`` anchor.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A 32-bit integer written as an optional sign and ASCII digits, nothing else.
INT_PATTERN = r"\A[+-]?[0-9]+\z"

# A decimal number in plain notation: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# Date layouts the feeds deliver: a guard on the digit counts, then the parse
# pattern.  The parser itself rejects impossible dates such as 2019-02-30.
DATE_FORMATS = {
    "ymd": (r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z", "yyyy-M-d"),
    "dmy": (r"\A[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z", "d-M-yyyy"),
    "dmy_slash": (r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", "d/M/yyyy"),
    "mdy": (r"\A[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\z", "M-d-yyyy"),
    "mdy_slash": (r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", "M/d/yyyy"),
}


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(c: ColumnOrName, sep: str, keep_trailing: bool = True, empty_line_fields: int = 1) -> Column:
    """Split text on every occurrence of the literal separator ``sep``.

    ``keep_trailing=True`` keeps every field, so ``a,b,,,`` has 5 fields.
    ``keep_trailing=False`` drops trailing empty fields the way the JVM's
    ``String.split`` does: ``a,b,,,`` has 2 fields and a line of separators
    alone has none.  An empty line then has ``empty_line_fields`` fields, one
    empty field (as on the JVM) or none.
    """
    c = _col(c)
    esc = re.escape(sep)
    if keep_trailing:
        return F.split(c, esc, -1)
    stripped = F.regexp_replace(c, f"(?:{esc})+\\z", "")
    empty = F.array().cast("array<string>")
    on_empty_line = F.array(F.lit("")) if empty_line_fields == 1 else empty
    return (
        F.when(c == "", on_empty_line)
        .when(stripped == "", empty)
        .otherwise(F.split(stripped, esc, -1))
    )


def parse_int(c: ColumnOrName) -> Column:
    """Strict 32-bit integer: sign and digits only, in range; otherwise NULL."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("int"))


def parse_date(c: ColumnOrName, formats: tuple[str, ...] = ("ymd",)) -> Column:
    """A real calendar date in the first of ``formats`` that fits; otherwise NULL.

    Formats are keys of DATE_FORMATS: ``ymd`` (2019-9-5), ``dmy`` (05-09-2019),
    ``dmy_slash`` (5/9/2019), ``mdy`` (09-05-2019) and ``mdy_slash`` (9/5/2019);
    month and day take 1 or 2 digits, the year 4.
    """
    c = _col(c)
    parsed = [F.when(c.rlike(DATE_FORMATS[f][0]), F.try_to_date(c, DATE_FORMATS[f][1])) for f in formats]
    return parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)


def parse_decimal(c: ColumnOrName) -> Column:
    """A decimal number after removing surrounding spaces; other text is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
