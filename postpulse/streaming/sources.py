"""Stream sources with declared schemas.

A feed lands as files in a folder (Parquet here; JSON lines or a message bus
connector elsewhere). The file source reads new files in modification order;
``max_files_per_trigger`` bounds each micro-batch. A stream source always has a
declared schema: inference would have to read files before the query starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from postpulse.sources.tables import FEED_MESSAGES, SCHEMAS, STATUSES


def file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = 1,
) -> DataFrame:
    reader = spark.readStream.schema(schema).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def status_stream(spark: SparkSession, path: str, glob: str | None = None, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Statuses arriving as files under ``path`` (received_at order across files)."""
    return file_stream(spark, path, STATUSES, glob=glob, max_files_per_trigger=max_files_per_trigger)


def feed_stream(spark: SparkSession, path: str, glob: str | None = None, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Raw feed messages arriving as files under ``path`` (msg_offset order across files)."""
    return file_stream(spark, path, FEED_MESSAGES, glob=glob, max_files_per_trigger=max_files_per_trigger)


def table_stream(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` under ``base_dir`` as a stream that brings all its rows in one batch.

    The files of a table are in no order of arrival: read one by one, rows of later files
    would fall behind the watermark. The path is a pattern that only this table matches, as
    a stream source takes the plain path of a folder, but not that of a single file.
    """
    path = os.path.join(base_dir, "{" + f"{name}.parquet" + "}")
    return file_stream(spark, path, SCHEMAS[name], max_files_per_trigger=None)
