"""From raw documents to token ids for training, in five stages.

Each stage takes (spark, docs, tables folder) and returns what it keeps, with the
columns of ``documents``; the last one returns the encoded documents. ``run``
writes each stage as Parquet below the shared folder and reads it again, so that a
lost executor never costs more than the stage it worked on.

A null id is kept by every stage; repeated rows with one id stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm import byte_bpe, decontamination, jaccard_join, language_id, line_dedup
from postpulse.llm.tables import documents, read
from postpulse.llm.vocab import vocabulary_path
from postpulse.session import run_dir


#: Rows that a Python worker gets at once. Whole documents are long rows, and workers
#: that idle between stages keep the memory that their largest batch took.
ROWS_AT_ONCE = 1_000
#: The share of a text that one language makes up at least, and the characters from which
#: a text is long enough to tell.
LEAST_SCORE, ENOUGH_CHARS = 0.4, 200


def _send_fewer_rows(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_AT_ONCE)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents written in a language. Texts that are null or hold no letter go, and so do
    texts of some length that the network can't place, as noise or many languages in one; two
    languages side by side are fine.
    Where no document has a label, there is nothing to learn from and only the former go."""
    _send_fewer_rows(spark)
    net = language_id.fit(language_id.labelled_excerpts(docs, "text", "lang"))
    if not net.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    placed = F.struct(language_id.predicted(F.col("text"), net).alias("found"), F.char_length("text").alias("size"))
    # One expression, so that the network reads every text once.
    return docs.where(
        F.exists(
            F.array(placed),
            lambda p: (p["found"]["lang_pred"] != language_id.UNDETERMINED)
            & ((p["found"]["score"] >= LEAST_SCORE) | (p["size"] < ENOUGH_CHARS)),
        )
    )


def remove_site_boilerplate(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without the lines that spread over many sources."""
    return line_dedup.remove_widespread_lines(docs).withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    _send_fewer_rows(spark)
    groups = jaccard_join.duplicate_groups(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti")


def remove_test_items(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    _send_fewer_rows(spark)
    found = decontamination.contaminated(docs, read(spark, tables, "benchmark"))
    return docs.join(found.select("doc_id"), "doc_id", "left_anti")


def encode_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    _send_fewer_rows(spark)
    ranks = vocabulary_path("byte_bpe_50k.tiktoken")
    return byte_bpe.encode_and_decode(docs, ranks).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        "ids",
        F.col("decoded").cast("string").alias("text"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_site_boilerplate),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", remove_test_items),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    folder = run_dir(spark, "corpus_pipeline")
    docs = documents(spark, tables)
    for name, stage in STAGES:
        stage(spark, docs, tables).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
