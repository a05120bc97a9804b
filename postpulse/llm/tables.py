"""Readers for the tables of the training-data jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.session import run_dir


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Table ``name`` in the folder ``tables``."""
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return read(spark, tables, "documents")


def stored(frame: DataFrame, job: str) -> DataFrame:
    """``frame`` written below the shared folder and read again. It cuts lineage as a
    checkpoint does, in a fraction of the space."""
    path = run_dir(frame.sparkSession, job)
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
