"""Declared schemas of the inputs and published outputs.

Column names keep the spellings the published tables have always used
(``protocal``, ``occurance``), since downstream readers select them by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The ten-column issuer record, bound by position, every column nullable.
ISSUER_SCHEMA = T.StructType(
    [
        T.StructField("IssuerId", T.IntegerType()),
        T.StructField("IssuerId2", T.IntegerType()),
        T.StructField("BusinessDate", T.DateType()),
        T.StructField("StateCode", T.StringType()),
        T.StructField("SourceName", T.StringType()),
        T.StructField("NetworkName", T.StringType()),
        T.StructField("NetworkURL", T.StringType()),
        T.StructField("custnum", T.StringType()),
        T.StructField("MarketCoverage", T.StringType()),
        T.StructField("DentalOnlyPlan", T.StringType()),
    ]
)
ISSUER_COLUMNS = ISSUER_SCHEMA.fieldNames()

# The feed files' header line: the declared column names joined by commas.
FEED_HEADER = ",".join(ISSUER_COLUMNS)

# Issuer rows after staging: renamed codes, composite key and load stamps.
STAGED_SCHEMA = T.StructType(
    [
        T.StructField("IssuerId", T.IntegerType()),
        T.StructField("IssuerId2", T.IntegerType()),
        T.StructField("issueridcomposite", T.StringType()),
        T.StructField("BusinessDate", T.DateType()),
        T.StructField("stcd", T.StringType()),
        T.StructField("srcnm", T.StringType()),
        T.StructField("NetworkName", T.StringType()),
        T.StructField("NetworkURL", T.StringType()),
        T.StructField("custnum", T.StringType()),
        T.StructField("MarketCoverage", T.StringType()),
        T.StructField("sysdt", T.DateType()),
        T.StructField("systs", T.TimestampType()),
    ]
)
STAGED_COLUMNS = STAGED_SCHEMA.fieldNames()

# Issuer rows joined to states and customers.
ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("IssuerId", T.IntegerType()),
        T.StructField("IssuerId2", T.IntegerType()),
        T.StructField("issueridcomposite", T.StringType()),
        T.StructField("mth", T.IntegerType()),
        T.StructField("yr", T.IntegerType()),
        T.StructField("stcd", T.StringType()),
        T.StructField("srcnm", T.StringType()),
        T.StructField("NetworkName", T.StringType()),
        T.StructField("cleannetworkname", T.StringType()),
        T.StructField("NetworkURL", T.StringType()),
        T.StructField("protocal", T.StringType()),
        T.StructField("custnum", T.StringType()),
        T.StructField("MarketCoverage", T.StringType()),
        T.StructField("curdt", T.DateType()),
        T.StructField("curts", T.TimestampType()),
        T.StructField("statedesc", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("profession", T.StringType()),
    ]
)

# The ranked segment report.
RANKED_SCHEMA = T.StructType(
    [
        T.StructField("seq_num", T.IntegerType()),
        T.StructField("Avgage", T.DoubleType()),
        T.StructField("countage", T.LongType()),
        T.StructField("statedesc", T.StringType()),
        T.StructField("protocal", T.StringType()),
        T.StructField("profession", T.StringType()),
    ]
)

# The mixed customer and state file, read as headerless CSV of five strings.
MIXED_CSV_SCHEMA = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(5)])

# A parsed chat record.
CHAT_SCHEMA = T.StructType(
    [
        T.StructField("Id", T.IntegerType()),
        T.StructField("Chat", T.StringType()),
        T.StructField("Type", T.StringType()),
    ]
)

# Published chat outputs.
TOKEN_SCHEMA = T.StructType(
    [T.StructField("Id", T.IntegerType()), T.StructField("chat_splits", T.StringType())]
)
KEYWORD_SCHEMA = T.StructType(
    [T.StructField("chatkeywords", T.StringType()), T.StructField("occurance", T.LongType())]
)
