"""Document collections, CSV and JSON-lines files.

A *collection* is a named set of documents. On a cluster it is a folder of
Parquet or JSON-lines files; with a connector on the class path (a document
database, for instance) it is any ``spark.read.format(...)`` source. The
readers never infer a schema by sampling when one is declared.

CSV and JSON options here are chosen so that text survives a round trip
exactly: quotes, commas, tabs, newlines, outer spaces, Unicode, and empty
strings kept apart from nulls.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EVALUATION_CSV_SCHEMA = T.StructType(
    [
        T.StructField("text", T.StringType()),
        T.StructField("polarity", T.IntegerType()),
        T.StructField("label", T.StringType()),
        T.StructField("error", T.IntegerType()),
    ]
)

# Nulls are written as an unquoted empty field and empty strings as "". On
# read, an unquoted empty field comes back as the parser's null marker; this
# marker (a NUL character, which never occurs in post text) is mapped to null,
# so "" stays an empty string.
CSV_NULL_MARKER = "\u0000"

# Microsecond timestamps in JSON documents (the default keeps milliseconds).
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def scan_collection(
    spark: SparkSession,
    base_dir: str,
    name: str,
    schema: T.StructType | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read collection ``name``.

    ``fmt='parquet'`` or ``'json'`` reads ``<base_dir>/<name>.<fmt>``; any other
    format is handed to ``spark.read.format(fmt)`` with ``options`` and the
    collection name, for connectors such as a document database. Without
    ``schema`` the schema comes from the source (Parquet footers, or the
    connector's own inference).
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**options)
    if fmt in ("parquet", "json", "orc"):
        return reader.format(fmt).load(os.path.join(base_dir, f"{name}.{fmt}"))
    return reader.format(fmt).option("collection", name).load()


def column_by_position(df: DataFrame, position: int) -> str:
    """Name of the column at 1-based ``position``."""
    cols = df.columns
    if not 1 <= position <= len(cols):
        raise ValueError(f"no column at position {position}; the table has {len(cols)}")
    return cols[position - 1]


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as CSV with a header, in a form :func:`read_csv` reads back unchanged."""
    writer = (
        df.write.mode(mode)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by :func:`write_csv` with an explicit schema."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", CSV_NULL_MARKER)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def append_to_collection(
    df: DataFrame, base_dir: str, name: str, fmt: str = "json", options: dict[str, str] | None = None
) -> None:
    """Append ``df`` to collection ``name``, which :func:`scan_collection` reads with the
    same arguments: a folder of files, or a connector's own collection."""
    writer = df.write.mode("append").format(fmt).options(**(options or {}))
    if fmt == "json":
        writer = writer.option("timestampFormat", JSON_TIMESTAMP_FORMAT).option("ignoreNullFields", False)
    if fmt in ("parquet", "json", "orc"):
        writer.save(os.path.join(base_dir, f"{name}.{fmt}"))
    else:
        writer.option("collection", name).save()


def append_documents(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to a JSON-lines collection; nothing already stored is replaced."""
    write_documents(df, path, mode="append", partition_by=partition_by)


def write_documents(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode).option("timestampFormat", JSON_TIMESTAMP_FORMAT).option("ignoreNullFields", False)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.json(path)


def read_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a JSON-lines collection with a declared schema (partition columns dropped)."""
    df = (
        spark.read.schema(schema)
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .option("mode", "FAILFAST")
        .json(path)
    )
    return df.select(*[F.col(f.name) for f in schema.fields])
