"""Exactly-once sinks for micro-batches.

``foreachBatch`` is at-least-once: after a failure Spark replays the last
batch with the same id. Each batch here is written to its own folder
``<path>/batch_id=<id>`` with overwrite, so a replay replaces the batch's
earlier attempt instead of adding to it, and readers see every batch once.
Stateless appends use Spark's file sink instead, which commits through its
own metadata log.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postpulse.sources.collections import JSON_TIMESTAMP_FORMAT

BATCH_COL = "batch_id"


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an available-now query has processed all input; re-raise its error."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def start_batches(
    stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str, trigger: str | None
) -> StreamingQuery:
    """Run ``step(batch, number)`` on every micro-batch; without a trigger interval, until
    all input is read."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step)
    return (writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)).start()


def batch_folder(path: str, batch_id: int) -> str:
    return os.path.join(path, f"{BATCH_COL}={batch_id}")


def write_batch(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows to its own folder, replacing an earlier attempt."""
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "json":
        writer = writer.option("timestampFormat", JSON_TIMESTAMP_FORMAT).option("ignoreNullFields", False)
    writer.save(batch_folder(path, batch_id))


def read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None, fmt: str = "parquet") -> DataFrame:
    """All rows written by :func:`write_batch` under ``path`` (with ``batch_id``)."""
    reader = spark.read.format(fmt)
    if schema is not None:
        full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType())])
        reader = reader.schema(full)
    if fmt == "json":
        reader = reader.option("timestampFormat", JSON_TIMESTAMP_FORMAT)
    return reader.load(path)


def read_one_batch(spark: SparkSession, path: str, batch_id: int, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """The rows one micro-batch wrote with :func:`write_batch`."""
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "json":
        reader = reader.option("timestampFormat", JSON_TIMESTAMP_FORMAT)
    return reader.load(batch_folder(path, batch_id))


def latest_per_key(updates: DataFrame, keys: list[str]) -> DataFrame:
    """From a log of per-batch updates, each key's row from its latest batch."""
    cols = [c for c in updates.columns if c not in keys and c != BATCH_COL]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(BATCH_COL)).alias("_v"))
    return latest.select(*keys, "_v.*")


def start_console(df: DataFrame, checkpoint: str, output_mode: str = "append", rows: int = 20, trigger: str | None = None):
    """Print each micro-batch of a streaming result to standard output (for watching a job)."""
    writer = (
        df.writeStream.format("console")
        .outputMode(output_mode)
        .option("numRows", rows)
        .option("truncate", False)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def compact_batches(
    spark: SparkSession,
    path: str,
    out_dir: str,
    time_col: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    rows_per_file: int = 5_000_000,
) -> DataFrame:
    """Fold the per-batch folders under ``path`` into one table at ``out_dir``, split by hour.

    A stream with a one-second trigger writes many small batch folders; this
    maintenance job rewrites them as a Parquet table partitioned by the UTC hour
    of ``time_col`` (files capped at ``rows_per_file`` rows), into a new folder,
    leaving the batch folders as they are. Returns the compacted table.
    """
    rows = read_batches(spark, path, schema, fmt).drop(BATCH_COL)
    hour = F.date_format(F.date_trunc("hour", time_col), "yyyy-MM-dd-HH")
    (
        rows.withColumn("hour", hour)
        .repartition("hour")
        .write.mode("errorifexists")
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy("hour")
        .parquet(out_dir)
    )
    return spark.read.parquet(out_dir).drop("hour")
