"""Training-data jobs as functions of (spark, tables folder).

Each job runs one operator over its whole table and derives plain digest columns
from the operator's results, so that two runs can be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import (
    byte_bpe,
    decontamination,
    jaccard_join,
    language_id,
    license_scan,
    line_dedup,
    secret_scan,
    token_counts,
    token_files,
)
from postpulse.llm.tables import documents, read
from postpulse.llm.vocab import vocabulary_path
from postpulse.session import run_dir

#: Tokens that fit the context window of the smallest model served.
TOKEN_LIMIT = 512
END_OF_DOCUMENT = 2


def token_id_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write all documents as token-id files and report each from the files."""
    path = run_dir(spark, "token_id_files")
    token_files.write_token_files(
        documents(spark, tables), path, vocabulary_path("word_bpe_49k.json"), END_OF_DOCUMENT
    )
    docs = token_files.read_token_files(spark, path)
    return docs.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    counts = token_counts.count_tokens(
        documents(spark, tables), vocabulary_path("byte_bpe_50k.json")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def byte_bpe_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode every document; digests of its ids and decoded bytes."""
    ranks = vocabulary_path("byte_bpe_50k.tiktoken")
    return byte_bpe.encode_and_decode(documents(spark, tables), ranks).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Scan all documents for secrets with a new ledger; counts and spans of each."""
    versions = documents(spark, tables).select("doc_id", "text")
    found = secret_scan.scan_versions(versions, run_dir(spark, "secret_ledger"), path_col="doc_id")
    spans = F.array_join(
        F.transform("findings", lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ","
    )

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long")

    return found.select(
        F.col("path").alias("doc_id"),
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(spans, 256).alias("base_sha256"),
        spans.alias("spans"),
    )


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices of all documents: the short phrases with their places, and the
    labels of every licence found. The score is that of the surest notice."""
    scanned = license_scan.scan(documents(spark, tables))
    phrases = F.filter("found", lambda f: f["notice"] < len(license_scan.PHRASES))

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")

    return scanned.withColumn("phrases", phrases).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.col("phrases")["start"]).cast("long").alias("first_word"),
        F.array_max(F.col("phrases")["start"]).cast("long").alias("last_word"),
        labels(F.col("phrases")).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.col("found")["score"]), F.lit(0.0)).alias("score"),
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group all documents by exact Jaccard links on five-word shingles."""
    return jaccard_join.duplicate_groups(documents(spark, tables))


def site_boilerplate(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that spread over many sites."""
    return line_dedup.remove_widespread_lines(
        documents(spark, tables).select("doc_id", "source", "text")
    )


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """Every test item found in a document, edited copies included."""
    return decontamination.contaminated(documents(spark, tables), read(spark, tables, "benchmark"))


def held_out() -> Column:
    """A quarter of the documents, by the checksum of their id, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict every document's language after training on the labelled ones."""
    docs = documents(spark, tables)
    excerpts = language_id.labelled_excerpts(docs.where(~held_out()), "text", "lang")
    found = language_id.identify(docs, language_id.fit(excerpts))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "position_share")
