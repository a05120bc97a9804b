"""A table stored as a folder of files streams like one stored as a single file."""

import os

import pytest
from pyspark.sql import functions as F

from postpulse.plans import reference_sql
from postpulse.registry import JOBS
from postpulse.sources import tables as tb
from tests.compare import assert_same, duck, duck_rows, spark_rows

NAMES = [
    "feed_health_stream",
    "feed_keyword_sentiment_stream",
    "feed_ingest_stream",
    "feed_keyword_collection",
    "hashtag_counts_stream",
    "feed_trending_hashtags_stream",
    "keyword_sentiment_stream",
    "keyword_sentiment_once",
    "rising_hashtags_stream",
    "sentiment_model_keyword_stream",
    "statuses_archive",
    "sentiment_summary_stream",
    "trending_hashtags_event_time",
    "trending_hashtags_stream",
    "stored_stream_summary",
    "watch_term_alerts",
    "watch_term_sentiment_stream",
]


@pytest.fixture(scope="module")
def in_folders(spark, sf0001, tmp_path_factory) -> str:
    """The tables, statuses and messages dealt over three files in no order of arrival."""
    base = tmp_path_factory.mktemp("folders")
    for file in os.listdir(sf0001):
        name = file.removesuffix(".parquet")
        if name in ("statuses", "feed_messages"):
            rows = tb.read_table(spark, sf0001, name)
            rows.repartition(3, F.xxhash64(rows.columns[0])).write.parquet(str(base / file))
        else:
            (base / file).symlink_to(os.path.join(sf0001, file))
    return str(base)


@pytest.mark.parametrize("name", NAMES)
def test_folder_of_files_streams_whole(spark, sf0001, in_folders, name):
    got = spark_rows(JOBS[name](spark, in_folders))
    if name in reference_sql.all_sql():
        assert_same(got, duck_rows(duck(sf0001), reference_sql.sql_for(name)), name)
    else:
        assert got
