"""The mixed customer and state file: one headerless CSV holding two record kinds.

Customer lines read ``id,first name,last name,age,profession``; state lines
read ``code,description``.  Two rules separate them:

- by field count, on the raw line split at every comma with trailing empty
  fields removed (5 fields is a customer, 2 a state, other lines neither);
- by missing values, on the line parsed as CSV into five string columns
  (all five present is a customer; the last three absent is a state).

Reports use the missing-value rule.  The two rules disagree on lines with an
empty middle field, six fields or a quoted comma, which ``demux_disagreement``
lists.  Input rows are ``(line_id, line)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.barrier import pinned
from ..functions.parsing import parse_decimal, split_fields
from ..schemas import MIXED_CSV_SCHEMA
from ..sources.files import load_table, parse_csv_line

CUSTOMER, STATE, NONE = "customer", "state", "none"
CSV_COLUMNS = MIXED_CSV_SCHEMA.fieldNames()


def _csv_columns(lines: DataFrame) -> DataFrame:
    """Every line with ``_c0`` to ``_c4`` parsed from it (all NULL for an empty line)."""
    parsed = lines.withColumn("_r", F.when(F.col("line") != "", parse_csv_line("line", MIXED_CSV_SCHEMA)))
    return parsed.select("*", *[F.col(f"_r.{c}").alias(c) for c in CSV_COLUMNS]).drop("_r")


def classify_mixed_lines(lines: DataFrame) -> DataFrame:
    """Every line with its CSV columns and ``kind`` by the missing-value rule.

    ``kind`` is ``customer``, ``state`` or ``none`` (empty lines are
    ``none``).  Each line is parsed once; ``kind`` is pinned so filters on it
    do not repeat the parse.
    """
    kind = F.when(F.col("line") == "", F.lit(NONE)).otherwise(kind_by_nulls())
    return _csv_columns(lines).withColumn("kind", pinned(kind))


def is_customer() -> Column:
    """All five CSV columns present."""
    cond = F.lit(True)
    for c in CSV_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def is_state() -> Column:
    """The last three CSV columns absent."""
    return F.col("_c2").isNull() & F.col("_c3").isNull() & F.col("_c4").isNull()


def kind_by_nulls() -> Column:
    return F.when(is_customer(), F.lit(CUSTOMER)).when(is_state(), F.lit(STATE)).otherwise(F.lit(NONE))


def arity_fields(line: str | Column = "line") -> Column:
    """The line's comma fields with trailing empty fields removed (an empty line has one)."""
    return split_fields(line, ",", keep_trailing=False, empty_line_fields=1)


def kind_by_arity(fields: Column) -> Column:
    n = F.size(fields)
    return F.when(n == 5, F.lit(CUSTOMER)).when(n == 2, F.lit(STATE)).otherwise(F.lit(NONE))


def customers(lines: DataFrame) -> DataFrame:
    """Complete customer records: ``line_id, _c0 .. _c4``."""
    return classify_mixed_lines(lines).where(F.col("kind") == CUSTOMER).select("line_id", *CSV_COLUMNS)


def states(lines: DataFrame) -> DataFrame:
    """State records: ``line_id, _c0`` (code), ``_c1`` (description)."""
    return classify_mixed_lines(lines).where(F.col("kind") == STATE).select("line_id", "_c0", "_c1")


# ----------------------------------------------------------------------------
# Published queries


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "cust_state_lines")


def customer_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete customer records of the mixed file."""
    return customers(_lines(spark, tables_dir))


def state_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State records of the mixed file."""
    return states(_lines(spark, tables_dir))


def custs_states_by_arity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of exactly 5 fields (customer) or 2 fields (state), with their fields."""
    with_fields = _lines(spark, tables_dir).withColumn("fields", arity_fields())
    kind = kind_by_arity(F.col("fields"))
    return with_fields.select("line_id", kind.alias("kind"), "fields").where(F.col("kind") != NONE)


def demux_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines the field-count rule and the missing-value rule classify differently.

    Both rules are per-line expressions, so this is one projection and a
    filter, with no join.
    """
    classified = classify_mixed_lines(_lines(spark, tables_dir))
    out = classified.select(
        "line_id", "line", pinned(kind_by_arity(arity_fields())).alias("by_arity"), F.col("kind").alias("by_nulls")
    )
    return out.where(F.col("by_arity") != F.col("by_nulls"))


def mixed_line_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that are neither a complete customer nor a state, with a reason."""
    classified = classify_mixed_lines(_lines(spark, tables_dir))
    reason = F.when(F.col("line") == "", F.lit("empty")).when(F.col("kind") == NONE, F.lit("incomplete"))
    return classified.select("line_id", "line", reason.alias("reason")).where(F.col("reason").isNotNull())


def duplicate_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids on two or more complete records, with how their values vary."""
    c = customers(_lines(spark, tables_dir))
    return (
        c.groupBy("_c0")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("_c1", "_c2", "_c3", "_c4").alias("distinct_records"),
            F.count_distinct("_c3").alias("distinct_ages"),
        )
        .where(F.col("records") >= 2)
    )


def customer_age_by_profession(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records, distinct customers and mean readable age per exact profession."""
    c = customers(_lines(spark, tables_dir))
    return c.groupBy(F.col("_c4").alias("profession")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("_c0").alias("customers"),
        F.avg(parse_decimal("_c3")).alias("avg_age"),
    )


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names).  The CSV parse is
# written for the quoting the mixed file uses: a whole field in double quotes
# holding at most one comma.

MIXED_FIELDS_SQL = """
WITH csv AS (
  SELECT line_id, line,
         list_transform(
           string_split(regexp_replace(regexp_replace(line, '"([^",]*),([^"]*)"', '\\1' || chr(1) || '\\2', 'g'), '"([^"]*)"', '\\1', 'g'), ','),
           lambda x: replace(x, chr(1), ',')) AS f
  FROM cust_state_lines WHERE line <> ''
),
cols AS (
  SELECT line_id, line, nullif(f[1], '') AS _c0, nullif(f[2], '') AS _c1, nullif(f[3], '') AS _c2,
         nullif(f[4], '') AS _c3, nullif(f[5], '') AS _c4
  FROM csv
),
customers AS (SELECT * FROM cols WHERE _c0 IS NOT NULL AND _c1 IS NOT NULL AND _c2 IS NOT NULL AND _c3 IS NOT NULL AND _c4 IS NOT NULL),
states AS (SELECT * FROM cols WHERE _c2 IS NULL AND _c3 IS NULL AND _c4 IS NULL),
arity AS (
  SELECT line_id, line,
         CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS fields
  FROM cust_state_lines
)
"""
_AGE_EXPR = "CASE WHEN regexp_full_match(trim(_c3), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN CAST(trim(_c3) AS DOUBLE) END"

COMPLETE_CUSTOMERS_SQL = MIXED_FIELDS_SQL + "SELECT line_id, _c0, _c1, _c2, _c3, _c4 FROM customers"
STATE_RECORDS_SQL = MIXED_FIELDS_SQL + "SELECT line_id, _c0, _c1 FROM states"
ARITY_KINDS_SQL = MIXED_FIELDS_SQL + """
SELECT line_id, CASE len(fields) WHEN 5 THEN 'customer' ELSE 'state' END AS kind, fields FROM arity WHERE len(fields) IN (5, 2)
"""
DEMUX_DISAGREEMENT_SQL = MIXED_FIELDS_SQL + """
SELECT * FROM (
  SELECT a.line_id, a.line,
         CASE len(a.fields) WHEN 5 THEN 'customer' WHEN 2 THEN 'state' ELSE 'none' END AS by_arity,
         CASE WHEN c.line_id IS NOT NULL THEN 'customer' WHEN s.line_id IS NOT NULL THEN 'state' ELSE 'none' END AS by_nulls
  FROM arity a LEFT JOIN customers c USING (line_id) LEFT JOIN states s USING (line_id)
) WHERE by_arity <> by_nulls
"""
MIXED_LINE_REJECTS_SQL = MIXED_FIELDS_SQL + """
SELECT l.line_id, l.line, CASE WHEN l.line = '' THEN 'empty' ELSE 'incomplete' END AS reason
FROM cust_state_lines l
WHERE l.line_id NOT IN (SELECT line_id FROM customers) AND l.line_id NOT IN (SELECT line_id FROM states)
"""
DUPLICATE_CUSTOMER_IDS_SQL = MIXED_FIELDS_SQL + """
SELECT _c0, count(*) AS records, count(DISTINCT (_c1, _c2, _c3, _c4)) AS distinct_records, count(DISTINCT _c3) AS distinct_ages
FROM customers GROUP BY _c0 HAVING count(*) >= 2
"""
PROFESSION_AGES_SQL = MIXED_FIELDS_SQL + f"""
SELECT _c4 AS profession, count(*) AS records, count(DISTINCT _c0) AS customers, avg({_AGE_EXPR}) AS avg_age
FROM customers GROUP BY _c4
"""
