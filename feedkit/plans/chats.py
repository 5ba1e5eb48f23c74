"""Chat keywords: parse ``Id~Chat~Type`` lines, tokenise, remove stop words, count repeats.

A chat line is split at every '~' with trailing empty fields removed; it
parses when at least three fields remain and the first is a strict 32-bit
integer.  Chats are split at every single space with empty tokens kept, and
tokens equal to a stop word (exact, case-sensitive, untrimmed) are removed.
A keyword is a token occurring more than once.  The same batch function
serves a whole table and each micro-batch of the chat stream.

Input rows are ``(line_id, file_name, arrived_at, line)``; the stop-word list
is ``(line_no, stopword)``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.barrier import pinned
from ..functions.parsing import parse_int, split_fields
from ..functions.text import tokenize
from ..operators import aggregate as agg
from ..operators.joins import exclude
from ..operators.sketches import heavy_hitters
from ..session import broadcast_if_small, run_folder
from ..sources.files import load_table
from ..sources.sinks import replace_table, write_json

TOKENS_DATABASE = "custdb"
TOKENS_TABLE = "joindfhive"


def parse_chat_lines(lines: DataFrame) -> DataFrame:
    """Add ``Id``, ``Chat``, ``Type`` and ``reject_reason`` (NULL when parsed).

    Reasons: ``field_count`` (fewer than three fields once trailing empty
    fields are removed; empty lines included), else ``bad_id``.  Fields after
    the third are ignored.  The line is split once; the reason is pinned so
    filters on it do not repeat the split.
    """
    fields = split_fields("line", "~", keep_trailing=False, empty_line_fields=0)
    split = lines.withColumn("_f", fields)
    typed = split.withColumns(
        {
            "Id": parse_int(F.get(F.col("_f"), 0)),
            "Chat": F.get(F.col("_f"), 1),
            "Type": F.get(F.col("_f"), 2),
            "_n": F.size("_f"),
        }
    )
    reason = F.when(F.col("_n") < 3, F.lit("field_count")).when(F.col("Id").isNull(), F.lit("bad_id"))
    return typed.withColumn("reject_reason", pinned(reason)).drop("_f", "_n")


def parsed_chats(lines: DataFrame) -> DataFrame:
    """Parsed lines only, all input columns plus ``Id, Chat, Type``."""
    return parse_chat_lines(lines).where(F.col("reject_reason").isNull()).drop("reject_reason")


def chat_rejects(lines: DataFrame) -> DataFrame:
    """Unparsable lines with their raw text and ``reason``.

    Keeps ``line_id`` and ``file_name`` when the input has them (landed files
    streamed from a folder carry no line id).
    """
    return chat_rejects_of(parse_chat_lines(lines))


def chat_rejects_of(judged: DataFrame) -> DataFrame:
    """The rejects of already judged lines (output of ``parse_chat_lines``)."""
    keep = [c for c in ("line_id", "file_name", "line") if c in judged.columns]
    return judged.where(F.col("reject_reason").isNotNull()).select(*keep, F.col("reject_reason").alias("reason"))


def all_tokens(chats: DataFrame, keep: tuple[str, ...] = ("Id",)) -> DataFrame:
    """One row per token occurrence (``chat_splits``), before stop-word removal."""
    return chats.select(*keep, F.explode(tokenize("Chat")).alias("chat_splits"))


def remove_stopwords(
    tokens: DataFrame, stopwords: DataFrame, col: str = "chat_splits", broadcast: bool | None = None
) -> DataFrame:
    """Tokens equal to no stop word (exact, case-sensitive, untrimmed).

    The list is broadcast after a size check unless ``broadcast`` says
    otherwise.
    """
    return exclude(tokens, col, stopwords, "stopword", broadcast=broadcast)


def keyword_tokens(
    lines: DataFrame, stopwords: DataFrame, keep: tuple[str, ...] = ("Id",), broadcast: bool | None = None
) -> DataFrame:
    """Parsed chat lines to kept tokens: ``keep`` columns plus ``chat_splits``."""
    return remove_stopwords(all_tokens(parsed_chats(lines), keep), stopwords, broadcast=broadcast)


def repeated_keywords(tokens: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Tokens (per ``keys``) occurring twice or more: ``chatkeywords, occurance``."""
    return agg.frequent_values(tokens, "chat_splits", 2, keys)


@dataclass
class ChatBatchResult:
    """Outputs of the keyword job over one batch of chat lines."""

    tokens: DataFrame
    keywords: DataFrame
    rejects: DataFrame


def chat_keyword_batch(lines: DataFrame, stopwords: DataFrame) -> ChatBatchResult:
    """The keyword job's transformations over one batch, without writing anything."""
    tokens = keyword_tokens(lines, stopwords)
    return ChatBatchResult(tokens, repeated_keywords(tokens), chat_rejects(lines))


def publish_tokens(tokens: DataFrame, table: str = TOKENS_TABLE, database: str = TOKENS_DATABASE, order_cols: tuple[str, ...] = ()) -> str:
    """Replace the catalog token table with ``Id, chat_splits`` ordered by ``Id``.

    Extra ``order_cols`` (such as the line id) refine the sort so that a very
    frequent ``Id`` spans several range partitions instead of one.
    """
    ordered = tokens.orderBy("Id", *order_cols).select("Id", "chat_splits")
    return replace_table(ordered, table, database)


# ----------------------------------------------------------------------------
# Published queries


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "chat_lines")


def _stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "stopword_lines").select("stopword")


def chat_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed chat records, one per parsed line."""
    return parsed_chats(_lines(spark, tables_dir)).select("line_id", "Id", "Chat", "Type")


def chat_parse_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unparsable chat lines with a reason."""
    return chat_rejects(_lines(spark, tables_dir))


def chat_customer_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed chats whose type is exactly ``c``."""
    return chat_parse(spark, tables_dir).where(F.col("Type") == "c").select("line_id", "Id", "Chat")


def chat_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept tokens of every chat, published to ``custdb.joindfhive`` ordered by ``Id`` and read back."""
    tokens = keyword_tokens(_lines(spark, tables_dir), _stopwords(spark, tables_dir), keep=("Id", "line_id"))
    name = publish_tokens(tokens, order_cols=("line_id",))
    return spark.table(name)


def chat_keywords_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated keywords over the whole chat table as one batch, also written as JSON."""
    tokens = keyword_tokens(_lines(spark, tables_dir), _stopwords(spark, tables_dir))
    keywords = repeated_keywords(tokens)
    folder = run_folder(spark, "chat_keywords_batch")
    write_json(keywords, f"{folder}/keywords")
    return spark.read.schema("chatkeywords string, occurance bigint").json(f"{folder}/keywords")


def chat_token_stopword_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token with the stop word it matches, by left outer lookup (NULL when none)."""
    tokens = all_tokens(parsed_chats(_lines(spark, tables_dir)))
    sw = broadcast_if_small(_stopwords(spark, tables_dir))
    return tokens.join(sw, tokens["chat_splits"] == sw["stopword"], "left").select("Id", "chat_splits", "stopword")


def chat_keywords_per_chat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens repeated within the same chat id."""
    tokens = keyword_tokens(_lines(spark, tables_dir), _stopwords(spark, tables_dir))
    return repeated_keywords(tokens, keys=("Id",))


def chat_keywords_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated tokens per exact chat type."""
    tokens = keyword_tokens(_lines(spark, tables_dir), _stopwords(spark, tables_dir), keep=("Type",))
    return repeated_keywords(tokens, keys=("Type",))


def chat_keywords_topk(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent kept tokens, ties by token in code-point order."""
    tokens = keyword_tokens(_lines(spark, tables_dir), _stopwords(spark, tables_dir))
    top = agg.top_share(tokens.withColumnRenamed("chat_splits", "chatkeywords"), "chatkeywords", k, count_name="occurance")
    return top.select("rank", "chatkeywords", "occurance")


def chat_keywords_distinct_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated keywords over distinct (Id, Chat, Type) records, so resends do not count twice."""
    chats = parsed_chats(_lines(spark, tables_dir)).select("Id", "Chat", "Type").distinct()
    tokens = remove_stopwords(all_tokens(chats), _stopwords(spark, tables_dir))
    return repeated_keywords(tokens)


def chat_keywords_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens with at least 0.1% of all token occurrences, counts within 0.01% (Misra-Gries)."""
    tokens = keyword_tokens(_lines(spark, tables_dir), _stopwords(spark, tables_dir))
    return heavy_hitters(tokens, "chat_splits", support=0.001, error=0.0001)


def chat_distinct_tokens_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact token rows and estimated distinct tokens (HLL sketch, ~0.8% error) per UTC arrival day."""
    tokens = keyword_tokens(_lines(spark, tables_dir), _stopwords(spark, tables_dir), keep=("arrived_at",))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("arrived_at") / 86400).cast("int"))
    return tokens.groupBy(day.alias("arrival_day")).agg(
        F.count(F.lit(1)).alias("tokens"),
        agg.approx_distinct("chat_splits").alias("distinct_tokens"),
    )


def batch_audit(lines: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Per arrival file: lines, parsed, rejected, kept tokens and repeated keywords.

    Each file is one micro-batch of the chat stream; grouping by file gives
    the same figures the stream records batch by batch, in one batch job.
    """
    parsed = parse_chat_lines(lines)
    per_file = parsed.groupBy("file_name").agg(
        F.max("arrived_at").alias("arrived_at"),
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reject_reason").isNull()).alias("parsed"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
    )
    tokens = remove_stopwords(
        all_tokens(parsed.where(F.col("reject_reason").isNull()), keep=("file_name",)), stopwords
    )
    per_token = tokens.groupBy("file_name", "chat_splits").agg(F.count(F.lit(1)).alias("_n"))
    token_stats = per_token.groupBy("file_name").agg(
        F.sum("_n").cast("bigint").alias("tokens"), F.count_if(F.col("_n") >= 2).alias("keywords")
    )
    return per_file.join(token_stats, "file_name", "left").select(
        "file_name",
        "arrived_at",
        "lines",
        "parsed",
        "rejected",
        F.coalesce("tokens", F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce("keywords", F.lit(0)).cast("bigint").alias("keywords"),
    )


def chat_batch_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-file audit of the chat stream's batches, computed over the whole table."""
    return batch_audit(_lines(spark, tables_dir), _stopwords(spark, tables_dir))


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names) stating what the
# chat queries return; tests compare the Spark results with it.

PARSED_CHATS_SQL = """
WITH split AS (
  SELECT line_id, file_name, arrived_at, line,
         CASE WHEN regexp_replace(line, '~+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '~+$', ''), '~') END AS f
  FROM chat_lines
),
judged AS (
  SELECT line_id, file_name, arrived_at, line, len(f) AS n,
         CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN try_cast(f[1] AS INTEGER) END AS Id,
         f[2] AS Chat, f[3] AS Type
  FROM split
),
parsed AS (SELECT * FROM judged WHERE n >= 3 AND Id IS NOT NULL),
all_tokens AS (SELECT p.*, u.t AS chat_splits FROM parsed p, unnest(string_split(p.Chat, ' ')) AS u(t)),
tokens AS (SELECT * FROM all_tokens WHERE NOT EXISTS (SELECT 1 FROM stopword_lines s WHERE s.stopword = all_tokens.chat_splits))
"""

CHAT_RECORDS_SQL = PARSED_CHATS_SQL + "SELECT line_id, Id, Chat, Type FROM parsed"
CHAT_REJECTS_SQL = PARSED_CHATS_SQL + """
SELECT line_id, file_name, line, CASE WHEN n < 3 THEN 'field_count' ELSE 'bad_id' END AS reason
FROM judged WHERE n < 3 OR Id IS NULL
"""
CUSTOMER_CHATS_SQL = PARSED_CHATS_SQL + "SELECT line_id, Id, Chat FROM parsed WHERE Type = 'c'"
KEPT_TOKENS_SQL = PARSED_CHATS_SQL + "SELECT Id, chat_splits FROM tokens"
REPEATED_KEYWORDS_SQL = PARSED_CHATS_SQL + "SELECT chat_splits AS chatkeywords, count(*) AS occurance FROM tokens GROUP BY 1 HAVING count(*) >= 2"
TOKEN_STOPWORD_LOOKUP_SQL = PARSED_CHATS_SQL + """
SELECT a.Id, a.chat_splits, s.stopword FROM all_tokens a LEFT JOIN stopword_lines s ON a.chat_splits = s.stopword
"""
KEYWORDS_PER_CHAT_SQL = PARSED_CHATS_SQL + "SELECT Id, chat_splits AS chatkeywords, count(*) AS occurance FROM tokens GROUP BY 1, 2 HAVING count(*) >= 2"
KEYWORDS_BY_TYPE_SQL = PARSED_CHATS_SQL + "SELECT Type, chat_splits AS chatkeywords, count(*) AS occurance FROM tokens GROUP BY 1, 2 HAVING count(*) >= 2"
TOP_KEYWORDS_SQL = PARSED_CHATS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY occurance DESC, chatkeywords) AS INTEGER) AS rank, chatkeywords, occurance
FROM (SELECT chat_splits AS chatkeywords, count(*) AS occurance FROM tokens GROUP BY 1)
ORDER BY occurance DESC, chatkeywords LIMIT 20
"""
DISTINCT_RECORD_KEYWORDS_SQL = PARSED_CHATS_SQL + """,
records AS (SELECT DISTINCT Id, Chat, Type FROM parsed),
rec_tokens AS (SELECT u.t AS chat_splits FROM records r, unnest(string_split(r.Chat, ' ')) AS u(t))
SELECT chat_splits AS chatkeywords, count(*) AS occurance FROM rec_tokens
WHERE NOT EXISTS (SELECT 1 FROM stopword_lines s WHERE s.stopword = rec_tokens.chat_splits)
GROUP BY 1 HAVING count(*) >= 2
"""
CHAT_FILE_AUDIT_SQL = PARSED_CHATS_SQL + """,
per_file AS (
  SELECT file_name, max(arrived_at) AS arrived_at, count(*) AS lines,
         count(*) FILTER (WHERE n >= 3 AND Id IS NOT NULL) AS parsed,
         count(*) FILTER (WHERE NOT (n >= 3 AND Id IS NOT NULL)) AS rejected
  FROM judged GROUP BY file_name
),
per_token AS (SELECT file_name, chat_splits, count(*) AS c FROM tokens GROUP BY 1, 2),
tok AS (SELECT file_name, sum(c) AS tokens, count(*) FILTER (WHERE c >= 2) AS keywords FROM per_token GROUP BY 1)
SELECT p.file_name, p.arrived_at, p.lines, p.parsed, p.rejected,
       CAST(coalesce(t.tokens, 0) AS BIGINT) AS tokens, CAST(coalesce(t.keywords, 0) AS BIGINT) AS keywords
FROM per_file p LEFT JOIN tok t USING (file_name)
"""
LAST_FILE_KEYWORDS_SQL = PARSED_CHATS_SQL + """,
last_file AS (SELECT file_name FROM chat_lines GROUP BY file_name ORDER BY max(arrived_at) DESC, file_name DESC LIMIT 1)
SELECT chat_splits AS chatkeywords, count(*) AS occurance FROM tokens
WHERE file_name = (SELECT file_name FROM last_file) GROUP BY 1 HAVING count(*) >= 2
"""
HOURLY_KEYWORDS_SQL = PARSED_CHATS_SQL + """
SELECT time_bucket(INTERVAL 1 HOUR, CAST(arrived_at AS TIMESTAMP)) AS window_start, chat_splits AS chatkeywords, count(*) AS occurance
FROM tokens GROUP BY 1, 2 HAVING count(*) >= 2
"""
