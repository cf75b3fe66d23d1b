"""Declared schemas.

The event schema is fixed: eighteen nullable fields, the same for the JSON
payload, the lake files and the catalog table.  Declaring it (rather than
inferring it) keeps every reader stable when a micro-batch happens to lack a
field, and lets Parquet scans prune columns from the start.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eighteen event fields, in payload order, with their Spark types.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.StringType()),
        T.StructField("userId", T.StringType()),
        T.StructField("sessionId", T.IntegerType()),
        T.StructField("page", T.StringType()),
        T.StructField("auth", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("level", T.StringType()),
        T.StructField("itemInSession", T.IntegerType()),
        T.StructField("location", T.StringType()),
        T.StructField("userAgent", T.StringType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("firstName", T.StringType()),
        T.StructField("registration", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("song", T.StringType()),
        T.StructField("length", T.FloatType()),
    ]
)

EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# Published recommendations: one row per listener and rank.
RECOMMENDATION_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("rec_rank", T.IntegerType()),
        T.StructField("song", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("score", T.FloatType()),
    ]
)

# Records as a message topic delivers them (the layout of Spark's Kafka source).
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# An object listing: one row per stored file.
FILE_LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modificationTime", T.TimestampType()),
        T.StructField("length", T.LongType()),
    ]
)

# Rows produced by every data-quality gate.
GATE_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType()),
        T.StructField("observed", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)
