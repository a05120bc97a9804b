"""Streaming jobs: start functions and run-to-completion wrappers.

``start_*`` functions take a streaming DataFrame (see
:mod:`postpulse.streaming.sources`), an output folder and a checkpoint folder,
and return the running ``StreamingQuery``. Each query has its own checkpoint;
restarting with the same checkpoint and output resumes where the last run
stopped, without losing or repeating rows.

The functions of ``(spark, base_dir)`` read a table folder as a stream (its
files are picked up like a landing folder), run until all input is processed
and return the job's output table. Their output and state go to a fresh folder
below the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postpulse.functions import lexicon as lx
from postpulse.functions.annotations import first_label
from postpulse.functions.metrics import summary_rows
from postpulse.plans import feed as fd
from postpulse.plans.hashtags import top_tags_of_windows
from postpulse.plans.export import KEYWORD_ROW_SCHEMA
from postpulse.plans.keywords import WINDOW_LENGTH_S, WINDOW_SLIDE_S, with_windows
from postpulse.plans.sentences import annotate_sentences, weighted
from postpulse.session import run_dir
from postpulse.sources import tables as tb
from postpulse.streaming import pipelines as pl
from postpulse.streaming import sinks
from postpulse.functions.text import contains_literal, hashtags
from postpulse.streaming.recent import RecentPosts, closed, start_recent
from postpulse.streaming.sinks import run_to_end
from postpulse.streaming.sources import table_stream
from postpulse.streaming.stores import BatchCollection, StoredIds, stored_ids

TRENDING_TRIGGER = "1 second"
KEYWORD_TRIGGER = "300 seconds"
ARCHIVE_LATENESS_S = 7 * 86_400
LATEST_VIEW = "textWithSentiment"


def _writer(df: DataFrame, checkpoint: str, trigger: str | None, output_mode: str = "append"):
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if trigger is None:
        return w.trigger(availableNow=True)
    return w.trigger(processingTime=trigger)


# --- trending hashtags ----------------------------------------------------------


def start_trending_hashtags(
    statuses: DataFrame,
    out_dir: str,
    checkpoint: str,
    trigger: str | None = TRENDING_TRIGGER,
    k: int = 10,
    ts_col: str = "received_at",
    lateness_s: int = 0,
    length_s: int = 300,
    slide_s: int = 1,
) -> StreamingQuery:
    """Top k tags of every sliding window, written in the batch that closes the window.

    Each batch ranks the windows that its latest arrival has passed (by ``lateness_s``),
    from its own posts and those of the last ``length_s`` seconds.
    """

    def tagged(batch: DataFrame) -> DataFrame:
        return batch.select("status_id", ts_col, hashtags("text").alias("tags")).where(F.size("tags") > 0)

    def trending(posts: DataFrame, after: int, until: int) -> DataFrame:
        uses = posts.distinct().select(F.explode("tags").alias("tag"), F.col(ts_col).alias("ts"))
        return top_tags_of_windows(uses, length_s, slide_s, k, ends=(after, until))

    return start_recent(
        statuses, tagged, trending, out_dir, checkpoint, trigger, keep_s=length_s, ts_col=ts_col, lateness_s=lateness_s
    )


def read_trending(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_batches(spark, out_dir).select("window_end", "rank", "tag", "n")


def trending_hashtags_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Trending tags by arrival time from the statuses table read as a stream."""
    work = work_dir or run_dir(spark, "trending_hashtags_stream")
    source = table_stream(spark, base_dir, "statuses")
    run_to_end(start_trending_hashtags(source, f"{work}/out", f"{work}/checkpoint", trigger=None))
    return read_trending(spark, f"{work}/out")


def start_trending_event_time(
    statuses: DataFrame, out_dir: str, checkpoint: str, trigger: str | None = TRENDING_TRIGGER, lateness_s: int = 3600, k: int = 10
) -> StreamingQuery:
    """Trending by posting time; statuses arriving more than ``lateness_s`` late are ignored.

    The watermark on ``created_at`` trails by the allowed lateness, which bounds
    the window state; a window is written once no kept status can still fall in it.
    """
    delay = F.unix_micros("received_at") - F.unix_micros("created_at")
    kept = statuses.where(delay <= F.lit(lateness_s * 1_000_000))
    return start_trending_hashtags(kept, out_dir, checkpoint, trigger, k, ts_col="created_at", lateness_s=lateness_s)


def trending_hashtags_event_time_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Trending hashtags by posting time from the status stream, an hour of lateness allowed."""
    work = work_dir or run_dir(spark, "trending_hashtags_event_time")
    source = table_stream(spark, base_dir, "statuses")
    run_to_end(start_trending_event_time(source, f"{work}/out", f"{work}/checkpoint", trigger=None))
    return read_trending(spark, f"{work}/out")


# --- keyword sentiment ------------------------------------------------------------


def start_keyword_sentiment(
    statuses: DataFrame,
    lexicon: DataFrame,
    collection_dir: str,
    checkpoint: str,
    keyword: str = "Boston",
    trigger: str | None = KEYWORD_TRIGGER,
    view: str | None = LATEST_VIEW,
    scorer=None,
    ts_col: str = "received_at",
    salted: bool = False,
    lateness_s: int = 0,
) -> StreamingQuery:
    """Scored keyword matches stored once per closed 30-minute window.

    A window closes ``lateness_s`` after its end, so statuses may come that much behind
    the latest one and still be stored.

    Each micro-batch appends its rows, stamped with ``processed_at``, to the
    JSON document collection and republishes the latest closed window's rows
    (without the stamp) as the global temporary view ``view``, which is empty if that
    window has no match. Matches are scored once, before they are placed in their six
    windows.
    """
    matches = pl.keyword_arrivals(statuses, keyword, ts_col, lateness_s, salted)
    scored = pl.scored_matches(matches, lexicon, scorer)
    rows = pl.windowed_matches(scored, ts_col)

    def write(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("processed_at", F.current_timestamp())
        sinks.write_batch(stamped, collection_dir, batch_id, fmt="json")
        if view:
            # Windows close in order, so the latest closed window is in the batch
            # just written (if it has rows); only that batch's folder is read.
            closed = latest_closed_window(running[0], lateness_s) if running else None
            if closed is not None and closed != published:
                published[:] = closed
                written = sinks.read_one_batch(batch.sparkSession, collection_dir, batch_id, KEYWORD_COLLECTION_SCHEMA, fmt="json")
                rows = written.where(F.unix_seconds("window_end") == closed[0]).select("status_id", "text", "label")
                rows.createOrReplaceGlobalTempView(view)

    running: list[StreamingQuery] = []
    published: list[int] = []
    running.append(_writer(rows, checkpoint, trigger).foreachBatch(write).start())
    return running[0]


def latest_closed_window(query: StreamingQuery, lateness_s: int = 0) -> list[int] | None:
    """The end (in epoch seconds) of the last keyword window that the batch now running
    has closed: the latest event time of the batches before it. None before any."""
    progress = query.lastProgress
    times = (progress.eventTime if progress is not None else None) or {}
    behind = {"max": lateness_s, "watermark": 0}
    seen = [datetime.fromisoformat(times[k]).timestamp() - s for k, s in behind.items() if k in times]
    return [int(max(seen) // WINDOW_SLIDE_S * WINDOW_SLIDE_S)] if seen else None


KEYWORD_COLLECTION_SCHEMA = T.StructType(
    [
        T.StructField("status_id", T.LongType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("processed_at", T.TimestampType()),
    ]
)


def read_keyword_collection(spark: SparkSession, collection_dir: str) -> DataFrame:
    schema = KEYWORD_COLLECTION_SCHEMA
    return sinks.read_batches(spark, collection_dir, schema, fmt="json").select(*schema.fieldNames())


def keyword_sentiment_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None, keyword: str = "Boston") -> DataFrame:
    """Scored keyword matches stored per closed 30-minute window, from the status stream."""
    work = work_dir or run_dir(spark, "keyword_sentiment_stream")
    source = table_stream(spark, base_dir, "statuses")
    q = start_keyword_sentiment(source, tb.lexicon(spark, base_dir), f"{work}/collection", f"{work}/checkpoint", keyword, trigger=None)
    run_to_end(q)
    return read_keyword_collection(spark, f"{work}/collection")


def latest_window_stream_view(spark: SparkSession, base_dir: str, work_dir: str | None = None, keyword: str = "Boston") -> DataFrame:
    """The view the keyword stream publishes after its last batch."""
    keyword_sentiment_stream(spark, base_dir, work_dir, keyword)
    return spark.table(f"global_temp.{LATEST_VIEW}")


def stored_stream_summary(spark: SparkSession, base_dir: str, work_dir: str | None = None, keyword: str = "Boston") -> DataFrame:
    """The three summary metrics over the collection the keyword stream stored."""
    stored = keyword_sentiment_stream(spark, base_dir, work_dir, keyword)
    counts = stored.agg(
        F.count_if(F.col("label") == lx.POSITIVE).alias("pos"),
        F.count_if(F.col("label") == lx.NEGATIVE).alias("neg"),
    )
    return summary_rows(counts)


def start_keyword_once(
    statuses: DataFrame, lexicon: DataFrame, collection_dir: str, checkpoint: str, keyword: str = "Boston", trigger: str | None = KEYWORD_TRIGGER
) -> StreamingQuery:
    """Each keyword match stored once, scored and stamped; Spark's file sink commits exactly once."""
    scored = pl.scored_matches(pl.keyword_arrivals(statuses, keyword), lexicon)
    rows = scored.select("status_id", "text", "label", F.current_timestamp().alias("processed_at"))
    w = _writer(rows, checkpoint, trigger).format("json").option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    return w.start(collection_dir)


def keyword_sentiment_once(spark: SparkSession, base_dir: str, work_dir: str | None = None, keyword: str = "Boston") -> DataFrame:
    """Each keyword match stored once, scored, from the status stream."""
    from pyspark.sql import types as T

    work = work_dir or run_dir(spark, "keyword_sentiment_once")
    source = table_stream(spark, base_dir, "statuses")
    run_to_end(start_keyword_once(source, tb.lexicon(spark, base_dir), f"{work}/collection", f"{work}/checkpoint", keyword, trigger=None))
    schema = T.StructType(
        [
            T.StructField("status_id", T.LongType()),
            T.StructField("text", T.StringType()),
            T.StructField("label", T.StringType()),
            T.StructField("processed_at", T.TimestampType()),
        ]
    )
    return (
        spark.read.schema(schema).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(f"{work}/collection")
    )


# --- running counts -------------------------------------------------------------------


def start_hashtag_counts(statuses: DataFrame, out_dir: str, checkpoint: str, trigger: str | None = TRENDING_TRIGGER) -> StreamingQuery:
    """Running count per tag; each batch appends the counts it changed (update mode)."""
    from postpulse.functions.text import contains_literal, hashtags

    deduped = pl.distinct_arrivals(statuses)
    counts = deduped.select(F.explode(hashtags("text")).alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, out_dir, batch_id)

    return _writer(counts, checkpoint, trigger, "update").foreachBatch(write).start()


def read_hashtag_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current count table: each tag's count from the latest batch that changed it."""
    return sinks.latest_per_key(sinks.read_batches(spark, out_dir), ["tag"]).select("tag", "n")


def hashtag_counts_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Running hashtag counts kept up to date while statuses stream in."""
    work = work_dir or run_dir(spark, "hashtag_counts_stream")
    source = table_stream(spark, base_dir, "statuses")
    run_to_end(start_hashtag_counts(source, f"{work}/out", f"{work}/checkpoint", trigger=None))
    return read_hashtag_counts(spark, f"{work}/out")


def start_sentiment_summary(
    statuses: DataFrame, lexicon: DataFrame, out_dir: str, checkpoint: str, trigger: str | None = TRENDING_TRIGGER
) -> StreamingQuery:
    """The three summary metrics, rewritten after every micro-batch."""
    lex = lx.Lexicon.from_table(lexicon)
    deduped = pl.distinct_arrivals(statuses)
    labelled = deduped.select(lex.label("text").alias("label"))
    counts = labelled.agg(
        F.count_if(F.col("label") == lx.POSITIVE).alias("pos"),
        F.count_if(F.col("label") == lx.NEGATIVE).alias("neg"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(summary_rows(batch), out_dir, batch_id)

    return _writer(counts, checkpoint, trigger, "update").foreachBatch(write).start()


def sentiment_summary_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """The three summary metrics kept up to date while statuses stream in."""
    work = work_dir or run_dir(spark, "sentiment_summary_stream")
    source = table_stream(spark, base_dir, "statuses")
    run_to_end(start_sentiment_summary(source, tb.lexicon(spark, base_dir), f"{work}/out", f"{work}/checkpoint", trigger=None))
    return sinks.latest_per_key(sinks.read_batches(spark, f"{work}/out"), ["metric"]).select("metric", "value")


# --- archive and followed terms ----------------------------------------------------------


def start_statuses_archive(
    statuses: DataFrame,
    archive_dir: str,
    checkpoint: str,
    trigger: str | None = TRENDING_TRIGGER,
    salted: bool = False,
    lateness_s: int = ARCHIVE_LATENESS_S,
) -> StreamingQuery:
    """Each status once, in Parquet split by UTC day of posting; the file sink commits exactly once.

    Statuses may reach the stream up to ``lateness_s`` behind the latest one, as they
    do where several shards feed it; ids are remembered for that long.
    """
    deduped = pl.distinct_arrivals(statuses, delay_s=lateness_s, salted=salted).withColumn("day", F.to_date("created_at"))
    return _writer(deduped, checkpoint, trigger).format("parquet").partitionBy("day").start(archive_dir)


def statuses_archive(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Each streamed status archived once, split by posting day."""
    work = work_dir or run_dir(spark, "statuses_archive")
    source = table_stream(spark, base_dir, "statuses")
    run_to_end(start_statuses_archive(source, f"{work}/archive", f"{work}/checkpoint", trigger=None))
    return spark.read.parquet(f"{work}/archive").select(*tb.STATUSES.fieldNames())


def start_watch_term_sentiment(
    statuses: DataFrame, watch_terms: DataFrame, lexicon: DataFrame, out_dir: str, checkpoint: str, trigger: str | None = KEYWORD_TRIGGER
) -> StreamingQuery:
    """Per-term window counts, appended as each 30-minute window closes."""
    deduped = pl.distinct_arrivals(statuses)
    counts = pl.term_window_counts(deduped, watch_terms, lexicon)
    return _writer(counts, checkpoint, trigger).format("parquet").start(out_dir)


def watch_term_sentiment_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per-term window counts appended as windows close, from the status stream."""
    work = work_dir or run_dir(spark, "watch_term_sentiment_stream")
    source = table_stream(spark, base_dir, "statuses")
    q = start_watch_term_sentiment(
        source, tb.watch_terms(spark, base_dir), tb.lexicon(spark, base_dir), f"{work}/out", f"{work}/checkpoint", trigger=None
    )
    run_to_end(q)
    return spark.read.parquet(f"{work}/out")


# --- raw feed -------------------------------------------------------------------------------


def start_feed_ingest(
    messages: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    trigger: str | None = TRENDING_TRIGGER,
    follow: Callable[[DataFrame, DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Clean statuses, quarantined messages and delete notices from the message stream.

    Each batch is parsed once and stored under its number:

    * ``clean``: valid statuses whose id no earlier batch had, from their smallest offset.
      One row without an id carries the latest arrival of all messages: time goes on for
      readers of the table while only notices arrive;
    * ``quarantine``: rejected messages with their reason;
    * ``deletes``: the statuses that notices name.

    Ids are looked up in a stored table, so a redelivery counts once however late it comes
    and nothing but that table grows. ``follow(clean, deletes, number)`` runs at the end of
    every batch, with the rows that it stored.
    """
    seen = StoredIds(os.path.join(checkpoint_dir, "ids"))
    schema = T.StructType([*fd.ingest(messages).schema.fields])

    def step(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        parsed = fd.parse_messages(batch).persist()
        first = fd.first_statuses(parsed)
        new = first.join(seen.known(first, number), "status_id", "left_anti")
        time = parsed.agg(F.max("arrived_at").alias("arrived_at"))
        sinks.write_batch(new.unionByName(time, allowMissingColumns=True), f"{out_dir}/clean", number)
        clean = sinks.read_one_batch(spark, f"{out_dir}/clean", number, schema)
        seen.add(clean.where("status_id is not null"), number)
        rejected = parsed.where(F.col("kind") == "rejected").select("msg_offset", "reason")
        sinks.write_batch(rejected, f"{out_dir}/quarantine", number)
        deletes = parsed.where(F.col("is_delete") & F.col("deleted_id").isNotNull()).select(
            F.col("deleted_id").alias("status_id"), "msg_offset", "arrived_at"
        )
        sinks.write_batch(deletes, f"{out_dir}/deletes", number)
        if follow:
            follow(clean, deletes, number)
        parsed.unpersist()

    return sinks.start_batches(messages, step, os.path.join(checkpoint_dir, "feed"), trigger)


def read_clean_statuses(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_batches(spark, os.path.join(out_dir, "clean")).where("status_id is not null").select(*fd.STATUS_COLUMNS)


def feed_ingest_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Clean statuses ingested from the feed read as a stream."""
    work = work_dir or run_dir(spark, "feed_ingest_stream")
    source = table_stream(spark, base_dir, "feed_messages")
    run_to_end(start_feed_ingest(source, f"{work}/out", f"{work}/checkpoint", trigger=None))
    return read_clean_statuses(spark, f"{work}/out")


def clean_status_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean table as a stream of statuses (arrival time = ``received_at``)."""
    from postpulse.streaming.sources import file_stream
    from pyspark.sql import types as T

    schema = T.StructType(
        [f for f in tb.STATUSES.fields if f.name in ("status_id", "created_at", "user_id", "screen_name", "text", "lang", "reply_to_id")]
        + [T.StructField("first_offset", T.LongType()), T.StructField("arrived_at", T.TimestampType())]
    )
    clean = file_stream(spark, os.path.join(out_dir, "clean"), schema, max_files_per_trigger=None)
    return clean.withColumnRenamed("arrived_at", "received_at")


def feed_trending_hashtags_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    """Feed → clean statuses → trending tags by arrival time, as two chained streams."""
    work = work_dir or run_dir(spark, "feed_trending_hashtags_stream")
    source = table_stream(spark, base_dir, "feed_messages")
    run_to_end(start_feed_ingest(source, f"{work}/ingest", f"{work}/checkpoint/ingest", trigger=None))
    clean = clean_status_stream(spark, f"{work}/ingest")
    run_to_end(start_trending_hashtags(clean, f"{work}/out", f"{work}/checkpoint/trending", trigger=None))
    return read_trending(spark, f"{work}/out")


def feed_keyword_sentiment_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None, keyword: str = "Boston") -> DataFrame:
    """Feed → clean statuses → keyword matches per closed window, as two chained streams."""
    work = work_dir or run_dir(spark, "feed_keyword_sentiment_stream")
    source = table_stream(spark, base_dir, "feed_messages")
    run_to_end(start_feed_ingest(source, f"{work}/ingest", f"{work}/checkpoint/ingest", trigger=None))
    clean = clean_status_stream(spark, f"{work}/ingest")
    q = start_keyword_sentiment(
        clean, tb.lexicon(spark, base_dir), f"{work}/collection", f"{work}/checkpoint/keyword", keyword, trigger=None, view=None
    )
    run_to_end(q)
    return read_keyword_collection(spark, f"{work}/collection").select("status_id", "window_end", "text", "label")


def start_feed_keyword_collection(
    messages: DataFrame,
    scorer: Callable[[DataFrame], DataFrame],
    collection: BatchCollection,
    out_dir: str,
    checkpoint: str,
    keyword: str = "Boston",
    trigger: str | None = KEYWORD_TRIGGER,
) -> StreamingQuery:
    """Keyword matches of the raw feed, scored and stored per closed 30-minute window.

    ``scorer`` scores sentences (see :mod:`postpulse.plans.sentences`); a match has the label
    of its first one. A status that a delete notice names, before or after it arrives, has
    no rows: stored ones are removed in the batch that brings the notice. ``out_dir`` gets
    the tables of :func:`start_feed_ingest`.
    """
    recent = RecentPosts(os.path.join(checkpoint, "recent"), WINDOW_LENGTH_S, "arrived_at")
    deleted = StoredIds(os.path.join(checkpoint, "deleted"))

    def follow(clean: DataFrame, deletes: DataFrame, number: int) -> None:
        spark = clean.sparkSession
        newest = clean.agg(F.max(F.unix_micros("arrived_at"))).first()[0]
        deleted.add(deletes, number)
        matches = clean.where(contains_literal("text", keyword)).select("status_id", "arrived_at", "text")
        labelled = annotate_sentences(matches, scorer, ["status_id"]).select(
            "status_id", "arrived_at", "text", first_label("sentiment").alias("label")
        )
        posts, after, until = recent.add(labelled, newest, number)
        kept = posts.join(deleted.known(posts, number + 1), "status_id", "left_anti")
        collection.add(closed(with_windows(kept, "arrived_at"), after, until), number)
        if not deletes.isEmpty():
            collection.remove(deletes, f"{checkpoint}/removed/{sinks.BATCH_COL}={number}")
        recent.commit(spark, number)

    return start_feed_ingest(messages, out_dir, checkpoint, trigger, follow)


def keyword_row_collection(
    spark: SparkSession, path: str, fmt: str = "parquet", options: dict[str, str] | None = None
) -> BatchCollection:
    """The collection of keyword rows (status_id, window_end, text, label) at ``path``."""
    return BatchCollection(spark, path, KEYWORD_ROW_SCHEMA, ["status_id", "window_end"], fmt, options)


def feed_keyword_collection(
    spark: SparkSession, base_dir: str, work_dir: str | None = None, keyword: str = "Boston", fmt: str = "parquet"
) -> DataFrame:
    """Keyword matches of the raw feed in a stored collection, without deleted statuses."""
    work = work_dir or run_dir(spark, "feed_keyword_collection")
    source = table_stream(spark, base_dir, "feed_messages")
    collection = keyword_row_collection(spark, f"{work}/collection", fmt)
    scorer = weighted(tb.sentence_model(spark, base_dir))
    run_to_end(start_feed_keyword_collection(source, scorer, collection, f"{work}/feed", f"{work}/checkpoint", keyword, None))
    return collection.read(stored_ids(spark, f"{work}/checkpoint/deleted"))


def sentiment_model_keyword_stream(
    spark: SparkSession, base_dir: str, work_dir: str | None = None, keyword: str = "Boston", threshold: float = 0.6
) -> DataFrame:
    """The keyword stream labelled by the trained classifier, loaded once before the stream starts."""
    from postpulse import jobs as batch_jobs
    from postpulse.plans import model as md

    work = work_dir or run_dir(spark, "sentiment_model_keyword_stream")
    model = batch_jobs.train_saved_model(spark, base_dir, f"{work}/model")
    source = table_stream(spark, base_dir, "statuses")
    q = start_keyword_sentiment(
        source,
        tb.lexicon(spark, base_dir),
        f"{work}/collection",
        f"{work}/checkpoint",
        keyword,
        trigger=None,
        view=None,
        scorer=md.model_scorer(model, threshold),
    )
    run_to_end(q)
    return read_keyword_collection(spark, f"{work}/collection")
