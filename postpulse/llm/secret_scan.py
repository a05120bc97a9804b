"""Secret scans over every historical version of a set of paths.

Versions are content-addressed: each distinct text (a blob) is scanned once per
version of the rules, whatever number of paths hold it, and a ledger in the given
folder remembers which pairs are done. Findings are joined back to all paths.
Only built-in functions run over the texts.

Defined results: a null text counts as empty; a blob without findings has no row
in the findings; repeated rows stay repeated where paths are reported; a null
path keeps its findings in the ledger and is reported as null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates, left to right without overlaps; a candidate
    counts if its group ``group`` has at least ``least`` characters. ``hint`` is a
    cheaper pattern that every text with a finding matches."""

    kind: str
    pattern: str
    group: int
    least: int
    hint: str


RULES = (
    Rule(
        "assign",
        r"((?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+))",
        2,
        6,
        r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]",
    ),
    Rule("access", r"(AKIA[A-Z0-9]+)", 1, 20, r"AKIA[A-Z0-9]{16}"),
    Rule("hex", r"([0-9a-f]+)", 1, 24, r"[0-9a-f]{24}"),
)
RULES_VERSION = "2"

BLOBS = "blob string"
FINDINGS = "blob string, kind string, start int, end int"


def blob_id(text: Column) -> Column:
    """The content address of a text."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_versions(
    versions: DataFrame,
    ledger: str,
    path_col: str = "path",
    text_col: str = "text",
    rules: tuple[Rule, ...] = RULES,
    rules_version: str = RULES_VERSION,
) -> DataFrame:
    """Scan what the ledger does not know yet, then list findings per path.

    ``versions`` has one row per path and historical version. ``ledger`` is a
    folder that this function extends: ``scanned`` holds the blobs done and
    ``findings`` their secrets, both split by rule version. Returns one row per
    version: ``path``, ``blob`` and ``findings``, an array of (start, kind, end)
    in ascending order, offsets in characters and ends exclusive.
    """
    spark = versions.sparkSession
    rows = versions.select(
        F.col(path_col).alias("path"),
        blob_id(F.col(text_col)).alias("blob"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    done = _ledger(spark, f"{ledger}/scanned/rules={rules_version}", BLOBS)
    found = _ledger(spark, f"{ledger}/findings/rules={rules_version}", FINDINGS)
    # One row stands for each unseen blob; its path decides the task, so that the
    # copies of a very common text do not meet.
    unseen = (
        rows.groupBy("blob").agg(F.min("path").alias("path")).join(done, "blob", "left_anti")
    )
    texts = unseen.join(rows, (rows.path.eqNullSafe(unseen.path)) & (rows.blob == unseen.blob))
    new = find_secrets(texts.select(unseen.blob, "text"), rules).distinct()
    # Findings first: a run that ends between the two writes is scanned again.
    new.write.mode("append").parquet(f"{ledger}/findings/rules={rules_version}")
    unseen.select("blob").write.mode("append").parquet(f"{ledger}/scanned/rules={rules_version}")
    found = _ledger(spark, f"{ledger}/findings/rules={rules_version}", FINDINGS).distinct()
    order = F.create_map(*(F.lit(x) for i, r in enumerate(rules) for x in (r.kind, i)))
    per_blob = found.groupBy("blob").agg(
        F.array_sort(
            F.collect_list(F.struct("start", order[F.col("kind")].alias("rank"), "kind", "end"))
        ).alias("findings")
    )
    empty = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    return (
        rows.select("path", "blob")
        .join(per_blob, "blob", "left")
        .select("path", "blob", F.coalesce("findings", empty).alias("findings"))
    )


def find_secrets(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(blob, kind, start, end) of every secret in ``blobs`` (blob, text)."""
    likely = blobs.select(
        "blob",
        "text",
        F.filter(
            F.array(*(F.when(F.col("text").rlike(r.hint), F.lit(r.kind)) for r in rules)),
            lambda kind: kind.isNotNull(),
        ).alias("kinds"),
    ).where(F.size("kinds") > 0)
    per_kind = likely.select("blob", "text", F.explode("kinds").alias("kind"))

    def of_rule(value):
        return F.coalesce(*(F.when(F.col("kind") == r.kind, value(r)) for r in rules))

    # The texts between the matches and the matches themselves give the positions.
    cut = per_kind.select(
        "blob",
        "kind",
        of_rule(lambda r: F.split("text", r.pattern, -1)).alias("between"),
        of_rule(lambda r: F.regexp_extract_all("text", F.lit(r.pattern), F.lit(1))).alias("whole"),
        of_rule(lambda r: F.regexp_extract_all("text", F.lit(r.pattern), F.lit(r.group))).alias("part"),
        of_rule(lambda r: F.lit(r.least)).alias("least"),
    )
    matches = cut.select(
        "blob",
        "kind",
        "least",
        F.posexplode(
            F.arrays_zip(
                F.transform("between", F.char_length).alias("gap"),
                F.transform("whole", F.char_length).alias("size"),
                F.transform("part", F.char_length).alias("checked"),
            )
        ).alias("nth", "match"),
    )
    so_far = Window.partitionBy("blob", "kind").orderBy("nth")
    return (
        matches.withColumn("end", F.sum(F.expr("match.gap + coalesce(match.size, 0)")).over(so_far))
        .where("match.checked >= least")
        .select(
            "blob",
            "kind",
            F.expr("int(end - match.size)").alias("start"),
            F.col("end").cast("int").alias("end"),
        )
    )


def _ledger(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of the ledger; an empty one where nothing was written yet."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    exists = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    return spark.read.schema(schema).parquet(path) if exists else spark.createDataFrame([], schema)
