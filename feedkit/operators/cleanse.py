"""Line-level cleansing of delimited feeds: headers, blanks, validation, rejects.

All rules run as one projection over the raw lines, so a feed is read once and
every line leaves with a ``stage`` (header, blank, accepted, rejected), a
``reject_reason`` and its typed values.  Accepted rows, rejects and audit
counts are then plain filters and aggregates over that one result.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.barrier import pinned
from ..functions.parsing import parse_date, parse_int, split_fields
from ..schemas import ISSUER_COLUMNS

HEADER, BLANK, ACCEPTED, REJECTED = "header", "blank", "accepted", "rejected"
FIELD_COUNT, EMPTY_KEY, BAD_VALUE = "field_count", "empty_key", "bad_value"


@dataclass(frozen=True)
class FeedRule:
    """How one feed's split lines are judged.

    ``exact_fields`` demands that many fields; otherwise ``min_fields`` is a
    lower bound and later fields are ignored.  ``key_required`` rejects an
    empty first field before anything else.  ``date_formats`` are tried in
    order for the business date.
    """

    exact_fields: int | None = 10
    min_fields: int = 10
    key_required: bool = False
    date_formats: tuple[str, ...] = ("ymd",)
    sep: str = ","
    columns: tuple[str, ...] = field(default=tuple(ISSUER_COLUMNS))


# Feed 1 is judged by its exact field count and carries ISO dates.
ARITY_RULE = FeedRule(exact_fields=10, key_required=False, date_formats=("ymd",))
# Feed 2 is judged by its key, tolerates extra fields and delivers day-first dates.
KEY_RULE = FeedRule(exact_fields=None, min_fields=10, key_required=True, date_formats=("ymd", "dmy", "dmy_slash"))

DEFAULT_FEED_RULES = {"feed1": ARITY_RULE, "feed2": KEY_RULE}


def file_headers(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no") -> DataFrame:
    """Each file's first line, as ``(file_name, header)``, exactly one per file.

    Should a file carry line 1 twice, the row with the smallest ``line_id``
    (or the smallest text, without ids) is its header, so the later join
    never repeats the file's lines.
    """
    order = "line_id" if "line_id" in lines.columns else "line"
    first = lines.where(F.col(line_no_col) == 1)
    return first.groupBy(file_col).agg(F.min_by("line", order).alias("header"))


def first_lines(lines: DataFrame) -> DataFrame:
    """Each file's first line, for lines read straight from text files.

    ``lines`` needs ``file_name``, ``block_start`` (the split's offset in its
    file) and ``_seq`` (a number increasing in read order, such as
    ``monotonically_increasing_id`` taken right after the scan).  A text
    split is read in order, so the smallest number among the rows of the
    split starting at offset 0 is line 1; nothing is sorted or shuffled.
    """
    return (
        lines.where(F.col("block_start") == 0)
        .groupBy("file_name")
        .agg(F.min_by("line", "_seq").alias("header"))
    )


def number_lines(lines: DataFrame, few_splits: bool = False) -> DataFrame:
    """Add ``line_no`` (1-based, per file) to lines read straight from text files.

    ``lines`` needs ``file_name``, ``block_start`` and ``_seq`` as for
    ``first_lines``.  A split's lines are read in order and numbered
    consecutively, so a line's number is the count of lines in the file's
    earlier splits plus its place in its own split.  Only the small table of
    splits (one row per split) is aggregated; the lines join it by split.
    ``few_splits`` says that this table is small, as for the few files of a stream's
    batch, which saves measuring it.
    """
    from pyspark.sql import Window

    from .joins import skew_safe_join

    splits = lines.groupBy("file_name", "block_start").agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy("file_name").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        F.concat_ws("#", "file_name", F.col("block_start").cast("string")).alias("_split"),
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
    )
    keyed = lines.withColumn("_split", F.concat_ws("#", "file_name", F.col("block_start").cast("string")))
    if few_splits:
        joined = keyed.join(F.broadcast(offsets), "_split")
    else:
        joined = skew_safe_join(keyed, offsets.withColumnRenamed("_split", "_split_key"), "_split", "_split_key", "inner")
    line_no = (F.col("_before") + F.col("_seq") - F.col("_first") + 1).cast("int")
    return joined.withColumn("line_no", line_no).drop("_split", "_first", "_before")


def attach_headers(lines: DataFrame, headers: DataFrame, file_col: str = "file_name") -> DataFrame:
    """Add each line's file header.

    The header table has one row per file; it is broadcast when proven small,
    and otherwise joined with the lines of very large files split across
    tasks (``skew_safe_join``).
    """
    from .joins import skew_safe_join

    h = headers.withColumnRenamed(file_col, "_header_file")
    return skew_safe_join(lines, h, file_col, "_header_file", "left")


def _typed_values(fields: Column, rule: FeedRule) -> list[Column]:
    """The ten issuer values under one rule: ids and date parsed, text as split."""
    f = [F.get(fields, i) for i in range(len(rule.columns))]
    return [parse_int(f[0]), parse_int(f[1]), parse_date(f[2], rule.date_formats)] + f[3:]


def _reject_reason(rule: FeedRule) -> Column:
    """The rule's reject reason from already computed columns, NULL when accepted."""
    n = F.col("n_fields")
    count_ok = (n == rule.exact_fields) if rule.exact_fields is not None else (n >= rule.min_fields)
    values_ok = F.col("IssuerId").isNotNull() & F.col("IssuerId2").isNotNull() & F.col("BusinessDate").isNotNull()
    reason = F.when(~count_ok, F.lit(FIELD_COUNT)).when(~values_ok, F.lit(BAD_VALUE))
    if rule.key_required:
        reason = F.when(F.get(F.col("_fields"), 0) == "", F.lit(EMPTY_KEY)).otherwise(reason)
    return reason


def classify_lines(
    lines: DataFrame,
    rules: dict[str, FeedRule] | None = None,
    feed_col: str = "feed",
) -> DataFrame:
    """Judge every line of a feed, keeping all input columns.

    ``lines`` needs ``line``, ``header`` (its file's first line) and
    ``feed_col``.  Adds ``stage``, ``reject_reason``, ``n_fields`` and the ten
    typed issuer columns (meaningful for accepted lines only).  A line equal
    to its file's header is a header copy wherever it occurs; an empty line
    is blank; a line of spaces is judged like any other.

    Each step refers to the columns of the step before, so a line is split
    once and each value parsed once.  ``stage`` is pinned, so a later filter
    on it reads the computed value instead of repeating the parse.
    """
    rules = rules or DEFAULT_FEED_RULES
    seps = {r.sep for r in rules.values()}
    if len(seps) != 1:
        raise ValueError("all feeds of one classification must share a separator")
    split = lines.withColumn("_fields", split_fields("line", seps.pop(), keep_trailing=True)).withColumn(
        "n_fields", F.size("_fields")
    )

    typed: list[Column] | None = None
    reason: Column | None = None
    for feed, rule in rules.items():
        is_feed = F.col(feed_col) == feed
        t = _typed_values(F.col("_fields"), rule)
        typed = [F.when(is_feed, c) for c in t] if typed is None else [prev.when(is_feed, c) for prev, c in zip(typed, t)]
        r = _reject_reason(rule)
        reason = F.when(is_feed, r) if reason is None else reason.when(is_feed, r)
    reason = reason.otherwise(F.lit("unknown_feed"))

    valued = split.withColumns(dict(zip(ISSUER_COLUMNS, typed)))
    line = F.col("line")
    stage = (
        F.when(line == F.col("header"), F.lit(HEADER))
        .when(line == "", F.lit(BLANK))
        .when(F.col("_reason").isNull(), F.lit(ACCEPTED))
        .otherwise(F.lit(REJECTED))
    )
    judged = valued.withColumn("_reason", reason).withColumn("stage", pinned(stage))
    marked = judged.withColumn("reject_reason", F.when(F.col("stage") == REJECTED, F.col("_reason")))
    return marked.drop("_fields", "_reason")


def accepted_rows(classified: DataFrame) -> DataFrame:
    """The typed issuer rows of accepted lines, repeats kept."""
    return classified.where(F.col("stage") == ACCEPTED).select(*ISSUER_COLUMNS)


def rejected_lines(classified: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no", "feed", "line")) -> DataFrame:
    """Lines no rule accepts, with their raw text and ``reason``."""
    return classified.where(F.col("stage") == REJECTED).select(
        *keep, F.col("reject_reason").alias("reason")
    )


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows with no NULL in any column; empty strings are values, not NULL."""
    return df.na.drop(how="any")


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly."""
    return df.where(F.col(col) == F.lit(value))


def slice_by_date(df: DataFrame, col: str, dates: list[str]) -> dict[str, DataFrame]:
    """One filtered DataFrame per date (ISO text)."""
    return {d: df.where(F.col(col) == F.lit(d).cast("date")) for d in dates}


# ----------------------------------------------------------------------------
# Building blocks for line-level cleansing of any delimited text.  Each takes
# and returns a DataFrame, so they chain with ``DataFrame.transform``.


def drop_header(lines: DataFrame, headers: DataFrame | None = None, header: str | None = None) -> DataFrame:
    """Remove every line equal to its file's header (or to one given ``header``)."""
    if header is not None:
        return lines.where(F.col("line") != F.lit(header))
    headers = headers if headers is not None else file_headers(lines)
    with_header = attach_headers(lines, headers)
    return with_header.where(F.col("header").isNull() | (F.col("line") != F.col("header"))).drop("header")


def drop_blank(lines: DataFrame) -> DataFrame:
    """Remove empty lines; lines of spaces stay."""
    return lines.where(F.length("line") > 0)


def with_fields(lines: DataFrame, sep: str = ",", keep_trailing: bool = True) -> DataFrame:
    """Add ``fields``: the line split at every ``sep``."""
    return lines.withColumn("fields", split_fields("line", sep, keep_trailing))


def require_arity(df: DataFrame, n: int) -> DataFrame:
    """Rows whose ``fields`` number exactly ``n``."""
    return df.where(F.size("fields") == n)


def arity_rejects(df: DataFrame, n: int) -> DataFrame:
    """Rows whose ``fields`` do not number ``n``, with reason ``field_count``."""
    return df.where(F.size("fields") != n).withColumn("reason", F.lit(FIELD_COUNT))


def require_key(df: DataFrame, i: int = 0) -> DataFrame:
    """Rows whose field ``i`` is present and not empty."""
    return df.where(F.get("fields", i) != "")


def key_rejects(df: DataFrame, i: int = 0) -> DataFrame:
    """Rows whose field ``i`` is empty or missing, with reason ``empty_key``."""
    return df.where(F.coalesce(F.get("fields", i) == "", F.lit(True))).withColumn("reason", F.lit(EMPTY_KEY))


def bind_fields(df: DataFrame, rule: FeedRule = ARITY_RULE) -> tuple[DataFrame, DataFrame]:
    """Typed issuer rows and rejects of already filtered lines, under one feed rule."""
    judged = classify_lines(df.withColumn("header", F.lit(None).cast("string")).withColumn("_feed", F.lit("x")), {"x": rule}, "_feed")
    return accepted_rows(judged), judged.where(F.col("stage") == REJECTED).drop("_feed", "header")


def apply_schema(df: DataFrame, schema) -> DataFrame:
    """Name columns by position and convert them to ``schema``'s types.

    Values that do not convert become NULL rather than failing the job.
    """
    named = df.toDF(*schema.fieldNames())
    return named.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def merge(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; repeats are kept."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def preview(df: DataFrame, n: int = 20, *order) -> DataFrame:
    """The first ``n`` rows, in ``order`` when given (a bounded top-n, not a full sort)."""
    return (df.orderBy(*order) if order else df).limit(n)
