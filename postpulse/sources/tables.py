"""Readers for the post tables, with declared schemas.

Each table is one Parquet dataset ``<base>/<name>.parquet``. Reading with a
declared schema avoids a schema-inference pass over the files and makes a
drifted file fail loudly instead of silently changing types. Column pruning
and filters still reach the Parquet scan (``ReadSchema`` / ``PushedFilters``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STATUSES = T.StructType(
    [
        T.StructField("status_id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("reply_to_id", T.LongType()),
        T.StructField("retweet_of_id", T.LongType()),
    ]
)

FEED_MESSAGES = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("shard", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("payload", T.StringType()),
    ]
)

LABELLED_TWEETS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("polarity", T.IntegerType()),
        T.StructField("text", T.StringType()),
        T.StructField("ids", T.DoubleType()),
        T.StructField("date", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("user", T.StringType()),
    ]
)

ANNOTATION = T.StructType(
    [
        T.StructField("annotatorType", T.StringType()),
        T.StructField("begin", T.IntegerType()),
        T.StructField("end", T.IntegerType()),
        T.StructField("result", T.StringType()),
        T.StructField(
            "metadata",
            T.StructType(
                [
                    T.StructField("sentence", T.StringType()),
                    T.StructField("positive", T.StringType()),
                    T.StructField("negative", T.StringType()),
                ]
            ),
        ),
    ]
)

TWEET_ANNOTATIONS = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("annotated_at", T.TimestampType()),
        T.StructField("sentiment", T.ArrayType(ANNOTATION)),
    ]
)

LEXICON = T.StructType(
    [
        T.StructField("term", T.StringType()),
        T.StructField("polarity", T.StringType()),
    ]
)

WATCH_TERMS = T.StructType(
    [
        T.StructField("term_id", T.LongType()),
        T.StructField("term", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

SENTENCE_MODEL = T.StructType(
    [
        T.StructField("feature", T.StringType()),
        T.StructField("weight", T.IntegerType()),
    ]
)

SCHEMAS = {
    "statuses": STATUSES,
    "feed_messages": FEED_MESSAGES,
    "labelled_tweets": LABELLED_TWEETS,
    "tweet_annotations": TWEET_ANNOTATIONS,
    "lexicon": LEXICON,
    "watch_terms": WATCH_TERMS,
    "sentence_model": SENTENCE_MODEL,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base_dir`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "statuses")


def feed_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_messages")


def labelled_tweets(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "labelled_tweets")


def tweet_annotations(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "tweet_annotations")


def lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "lexicon")


def watch_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "watch_terms")


def sentence_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "sentence_model")
