"""Runnable jobs: each reads the tables under a folder and returns a lazy result.

Every function here takes ``(spark, base_dir, **params)``: ``base_dir`` holds
one Parquet dataset per table (``statuses.parquet``, ``lexicon.parquet``, ...).
Nothing is collected; the caller decides whether to show, write or count the
result. The command line (``python -m postpulse``) runs them by name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.plans import annotations as ann
from postpulse.plans import evaluation as ev
from postpulse.plans import hashtags as ht
from postpulse.plans import keywords as kw
from postpulse.plans import summary as sm
from postpulse.plans import validation as va
from postpulse.plans import vocabulary as vo
from postpulse.plans import feed as fd
from postpulse.plans import export as ex
from postpulse.functions import lexicon as lx
from postpulse.operators.dedup import distinct_statuses
from postpulse.sources import tables as tb
from postpulse.sources import collections as coll
from postpulse.session import run_dir

DEFAULT_MODEL = "tweet_sentiment_a"
DEFAULT_KEYWORD = "Boston"


# --- summaries ----------------------------------------------------------------


def sentiment_summary(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Negative count, positive count and percent positive of one model's annotations."""
    return sm.annotation_summary(tb.tweet_annotations(spark, base_dir), model)


def sentiment_summary_compat(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """The same summary with the two-decimal, truncated compatibility percent."""
    return sm.annotation_summary(tb.tweet_annotations(spark, base_dir), model, compat=True)


def corpus_sentiment_summary(
    spark: SparkSession, base_dir: str, collection: str = "labelled_tweets", model_dir: str | None = None
) -> DataFrame:
    """Summary over a document collection, scored with the lexicon or the model saved in ``model_dir``."""
    docs = coll.scan_collection(spark, base_dir, collection)
    if model_dir:
        from postpulse.plans import model as md

        return sm.scored_summary(docs, md.model_scorer(_load_model(model_dir)))
    return sm.lexicon_summary(docs, tb.lexicon(spark, base_dir))


def sentiment_summary_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary over distinct statuses scored with the lexicon."""
    return sm.status_summary(tb.statuses(spark, base_dir), tb.lexicon(spark, base_dir))


# --- scoring --------------------------------------------------------------------


def lexicon_annotate_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct status: positive hits, negative hits and the lexicon label."""
    posts = distinct_statuses(tb.statuses(spark, base_dir), ["text"])
    scored = lx.annotate(posts, tb.lexicon(spark, base_dir), with_hits=True)
    return scored.select("status_id", "positive_hits", "negative_hits", "label")


def score_by_position(spark: SparkSession, base_dir: str, collection: str = "labelled_tweets", position: int = 3) -> DataFrame:
    """Label array per document of a collection whose text column is given by position."""
    docs = coll.scan_collection(spark, base_dir, collection)
    return sm.score_by_position(docs, tb.lexicon(spark, base_dir), position)


# --- stored annotations -----------------------------------------------------------


def annotation_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentence labels of each stored annotation, in order."""
    return ann.annotation_labels(tb.tweet_annotations(spark, base_dir))


def first_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text and first sentence label of each annotated document."""
    return ann.first_labels(tb.tweet_annotations(spark, base_dir), tb.labelled_tweets(spark, base_dir))


def label_distribution(spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL) -> DataFrame:
    """Documents per distinct label array for one model, ranked."""
    return ann.label_distribution(tb.tweet_annotations(spark, base_dir), model)


def annotation_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per annotated sentence: offsets, label and positive confidence."""
    return ann.annotation_sentences(tb.tweet_annotations(spark, base_dir))


# --- evaluation -----------------------------------------------------------------------


def evaluation_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evaluated documents with their polarity, first label and error flag."""
    return ev.evaluation_rows(tb.tweet_annotations(spark, base_dir), tb.labelled_tweets(spark, base_dir))


def confidence_thresholds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy and coverage of each stored model, by the confidence at which neutral begins."""
    return ev.confidence_thresholds(tb.tweet_annotations(spark, base_dir), tb.labelled_tweets(spark, base_dir))


def accuracy_evaluation(
    spark: SparkSession, base_dir: str, csv_dir: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Accuracy per model; with ``csv_dir`` the kept rows are also written as CSV.

    The CSV holds text, polarity, label and error per model folder
    (``csv_dir/model=<name>``), with a header, in a form that reads back
    unchanged (see :func:`postpulse.sources.collections.write_csv`).
    """
    annotations = tb.tweet_annotations(spark, base_dir)
    labelled = tb.labelled_tweets(spark, base_dir)
    if csv_dir is not None:
        rows = ev.evaluation_rows(annotations, labelled)
        coll.write_csv(rows.select("model", "text", "polarity", "label", "error"), csv_dir, mode=mode, partition_by=["model"])
    return ev.model_accuracy(annotations, labelled)


def evaluation_csv_export(
    spark: SparkSession, base_dir: str, model: str = DEFAULT_MODEL, out_dir: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Write one model's evaluated rows as CSV and return them read back."""
    rows = ev.evaluation_rows(tb.tweet_annotations(spark, base_dir), tb.labelled_tweets(spark, base_dir), model)
    out = out_dir or run_dir(spark, "evaluation_csv")
    coll.write_csv(rows.select("text", "polarity", "label", "error"), out, mode=mode)
    return coll.read_csv(spark, out, coll.EVALUATION_CSV_SCHEMA)


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Annotated documents per model, true polarity and first label."""
    return ev.confusion_matrix(tb.tweet_annotations(spark, base_dir), tb.labelled_tweets(spark, base_dir))


def lexicon_accuracy_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy of the lexicon labels on the labelled corpus."""
    return ev.lexicon_accuracy(tb.labelled_tweets(spark, base_dir), tb.lexicon(spark, base_dir))


def model_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of shared documents on which two models' first labels agree."""
    return ev.model_agreement(tb.tweet_annotations(spark, base_dir))


# --- validation and feed ingest -------------------------------------------------------


def labelled_validate(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid labelled rows, typed; they and the rejected rows are written as tables to
    ``out_dir`` (default: a new folder below the shared one)."""
    raw = coll.scan_collection(spark, base_dir, "labelled_tweets", schema=tb.LABELLED_TWEETS)
    out = out_dir or run_dir(spark, "labelled_validate")
    va.write_validated(raw, out)
    return spark.read.parquet(f"{out}/clean")


def labelled_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled rows failing validation, with the first rule broken."""
    raw = coll.scan_collection(spark, base_dir, "labelled_tweets", schema=tb.LABELLED_TWEETS)
    return va.labelled_quarantine(raw)


def feed_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean statuses parsed from the raw feed; they, the rejected messages and the delete
    notices are written as tables to ``out_dir`` (default: a new folder below the shared
    one)."""
    msgs = tb.feed_messages(spark, base_dir)
    out = out_dir or run_dir(spark, "feed_ingest")
    fd.write_ingest(msgs, out)
    return fd.read_clean_table(spark, out)


def feed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed messages that are neither a valid status nor a notice, with the reason."""
    return fd.quarantine(tb.feed_messages(spark, base_dir))


def feed_apply_deletes(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingested statuses without those named by any delete notice.

    The clean, quarantine and notice tables are written to ``out_dir`` (default: a new
    folder below the shared one) and the deletes are applied to the stored clean table,
    which is returned.
    """
    msgs = tb.feed_messages(spark, base_dir)
    out = out_dir or run_dir(spark, "feed_apply_deletes")
    fd.write_ingest(msgs, out)
    fd.apply_stored_deletes(spark, out)
    return fd.read_clean_table(spark, out)


# --- hashtags ---------------------------------------------------------------------------


def hashtag_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per hashtag occurrence with its position in the status."""
    return ht.hashtag_occurrences(tb.statuses(spark, base_dir))


def hashtag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every hashtag over distinct statuses."""
    return ht.hashtag_counts(tb.statuses(spark, base_dir))


def hashtag_counts_approx(spark: SparkSession, base_dir: str, support: float = 0.001) -> DataFrame:
    """Counts of the hashtags holding at least a given share of all occurrences."""
    return ht.hashtag_counts_approx(tb.statuses(spark, base_dir), support)


def hashtag_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statuses holding each pair of different hashtags."""
    return ht.hashtag_pairs(tb.statuses(spark, base_dir))


def hashtag_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon classes and percent positive of the statuses using each hashtag."""
    return ht.hashtag_sentiment(tb.statuses(spark, base_dir), tb.lexicon(spark, base_dir))


def hashtag_reach_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct authors per posting hour and hashtag."""
    return ht.hashtag_reach_approx(tb.statuses(spark, base_dir))


def hashtag_sliding_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtag counts in every 300-second window ending each second."""
    return ht.hashtag_sliding_counts(tb.statuses(spark, base_dir))


def trending_hashtags(spark: SparkSession, base_dir: str, k: int = ht.TOP_K) -> DataFrame:
    """Top ten hashtags of every 300-second window ending each second."""
    return ht.trending_hashtags(tb.statuses(spark, base_dir), k=k)


def trending_hashtags_approx(spark: SparkSession, base_dir: str, eps: float = 0.01, k: int = ht.TOP_K) -> DataFrame:
    """Top k per sliding window, skipping tags whose count is within ``eps`` of the window total."""
    return ht.trending_hashtags_approx(tb.statuses(spark, base_dir), eps=eps, k=k)


def trending_now(spark: SparkSession, base_dir: str, view: str = "trending_now") -> DataFrame:
    """Top tags of the latest closed window, published as the session view ``view``."""
    return kw.publish_view(ht.trending_now(tb.statuses(spark, base_dir)), view)


def trending_hashtags_event_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trending hashtags by posting time, ignoring posts over an hour late."""
    return ht.trending_hashtags_event_time(tb.statuses(spark, base_dir))


def keyword_top_hashtags(spark: SparkSession, base_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """The ten hashtags used most in statuses mentioning the keyword."""
    return ht.keyword_top_hashtags(tb.statuses(spark, base_dir), keyword)


# --- keywords -----------------------------------------------------------------------------


def keyword_filter(spark: SparkSession, base_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Statuses whose text contains the keyword."""
    return kw.keyword_filter(tb.statuses(spark, base_dir), keyword)


def keyword_windows(spark: SparkSession, base_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """The six 30-minute windows holding each keyword match."""
    return kw.keyword_windows(tb.statuses(spark, base_dir), keyword)


def keyword_sentiment(spark: SparkSession, base_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Scored keyword matches in each 30-minute window, ending every 5 minutes, that holds them."""
    return kw.keyword_sentiment(tb.statuses(spark, base_dir), tb.lexicon(spark, base_dir), keyword)


def keyword_window_summary(spark: SparkSession, base_dir: str, keyword: str = DEFAULT_KEYWORD) -> DataFrame:
    """Lexicon classes of keyword matches per 30-minute window."""
    return kw.keyword_window_summary(tb.statuses(spark, base_dir), tb.lexicon(spark, base_dir), keyword)


def latest_window_view(
    spark: SparkSession, base_dir: str, keyword: str = DEFAULT_KEYWORD, view: str = "textWithSentiment"
) -> DataFrame:
    """Scored keyword matches of the latest closed window, published as a view."""
    rows = kw.latest_window_rows(tb.statuses(spark, base_dir), tb.lexicon(spark, base_dir), keyword)
    return kw.publish_view(rows, view)


def hourly_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon classes and percent positive per posting hour."""
    return sm.hourly_sentiment(tb.statuses(spark, base_dir), tb.lexicon(spark, base_dir))


def watch_term_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statuses containing each followed term."""
    return kw.watch_term_matches(tb.statuses(spark, base_dir), tb.watch_terms(spark, base_dir))


def watch_term_window_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon classes of each followed term's matches per 30-minute window."""
    return kw.watch_term_window_sentiment(
        tb.statuses(spark, base_dir), tb.watch_terms(spark, base_dir), tb.lexicon(spark, base_dir)
    )


def watch_term_topics(spark: SparkSession, base_dir: str, min_statuses: int = 5) -> DataFrame:
    """Words that come up with each followed term, how typical they are and their sentiment."""
    return vo.term_topics(
        tb.statuses(spark, base_dir), tb.watch_terms(spark, base_dir), tb.lexicon(spark, base_dir), min_statuses
    )


def lexicon_from_corpus(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, min_documents: int = 5, factor: float = 2
) -> DataFrame:
    """A sentiment lexicon learned from the labelled corpus, stored like the table ``lexicon``.

    The lexicon jobs read it where ``out_dir`` is their tables folder.
    """
    out = out_dir or run_dir(spark, "lexicon_from_corpus")
    vo.corpus_lexicon(tb.labelled_tweets(spark, base_dir), min_documents, factor).write.parquet(tb.table_path(out, "lexicon"))
    return spark.read.parquet(tb.table_path(out, "lexicon"))


# --- documents out --------------------------------------------------------------------------


def scored_status_export(
    spark: SparkSession, base_dir: str, out_dir: str | None = None, mode: str = "errorifexists"
) -> DataFrame:
    """Scored statuses written as JSON lines split by posting day, returned read back."""
    out = out_dir or run_dir(spark, "scored_status_export")
    return ex.scored_status_export(spark, tb.statuses(spark, base_dir), tb.lexicon(spark, base_dir), out, mode)


def collection_append(
    spark: SparkSession, base_dir: str, collection_dir: str | None = None, keyword: str = DEFAULT_KEYWORD
) -> DataFrame:
    """Append the keyword rows to a collection twice and read it back."""
    out = collection_dir or run_dir(spark, "collection_append")
    rows = kw.keyword_sentiment(tb.statuses(spark, base_dir), tb.lexicon(spark, base_dir), keyword)
    coll.append_documents(rows, out)
    coll.append_documents(rows, out)
    return coll.read_documents(spark, out, ex.KEYWORD_ROW_SCHEMA)


def keyword_sink_merge(
    spark: SparkSession, base_dir: str, collection_dir: str | None = None, keyword: str = DEFAULT_KEYWORD, batches: int = 3
) -> DataFrame:
    """Merge the keyword rows into a keyed collection in batches, as a whole and one batch again.

    The later merges change nothing: rows with a known key replace themselves.
    """
    out = collection_dir or run_dir(spark, "keyword_sink_merge")
    rows = kw.keyword_sentiment(tb.statuses(spark, base_dir), tb.lexicon(spark, base_dir), keyword)
    parts = [rows.where(F.pmod("status_id", F.lit(batches)) == part) for part in range(batches)]
    for part in (*parts, rows, parts[0]):
        ex.merge_by_key(spark, part, out, ["status_id", "window_end"])
    return ex.read_merged(spark, out)


# --- models ------------------------------------------------------------------------------------


def sentiment_model_train(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Train on the labelled corpus (held-out ids excluded), save, reload, label held-out rows."""
    from postpulse.plans import model as md

    path = model_dir or run_dir(spark, "sentiment_model")
    return md.train_and_label_held_out(tb.labelled_tweets(spark, base_dir), path)


def sentiment_model_accuracy(
    spark: SparkSession, base_dir: str, threshold: float = 0.6, model_dir: str | None = None
) -> DataFrame:
    """Accuracy of the trained model on held-out rows, neutral predictions dropped."""
    from postpulse.plans import model as md

    path = model_dir or run_dir(spark, "sentiment_model")
    return md.held_out_accuracy(tb.labelled_tweets(spark, base_dir), path, threshold)


def train_saved_model(spark: SparkSession, base_dir: str, model_dir: str | None = None):
    """Fit on every usable labelled row, save, and return the model loaded back."""
    from pyspark.ml import PipelineModel

    from postpulse.plans import model as md

    path = model_dir or run_dir(spark, "sentiment_model")
    md.train(tb.labelled_tweets(spark, base_dir)).write().overwrite().save(path)
    return PipelineModel.load(path)


def sentiment_model_score_statuses(
    spark: SparkSession, base_dir: str, threshold: float = 0.6, model_dir: str | None = None
) -> DataFrame:
    """(status_id, label, score) for every distinct status, from the trained model."""
    from postpulse.plans import model as md

    model = train_saved_model(spark, base_dir, model_dir)
    posts = distinct_statuses(tb.statuses(spark, base_dir), ["text"])
    return md.model_scorer(model, threshold)(posts).select("status_id", "label", "score")


def caller_model_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score distinct statuses with a caller-supplied Python model, keeping all columns.

    The model here is a plain function over an array of texts built from the
    lexicon table; any callable of that shape, or a Spark ML transformer,
    can be passed to :func:`postpulse.plans.model.score_with_caller_model`.
    """
    from postpulse.plans import model as md

    lex = lx.Lexicon.from_table(tb.lexicon(spark, base_dir))
    fn = md.lexicon_probability(set(lex.positive), set(lex.negative))
    posts = distinct_statuses(tb.statuses(spark, base_dir))
    return md.score_with_caller_model(posts, fn)


def sentence_scorer(spark: SparkSession, base_dir: str, model_dir: str | None = None):
    """The scorer of sentences: the stored weights of the table ``sentence_model``, or the
    Spark ML sentiment pipeline saved in ``model_dir``."""
    from pyspark.ml import PipelineModel

    from postpulse.plans import sentences as sn

    if model_dir is None:
        return sn.weighted(tb.sentence_model(spark, base_dir))
    return sn.fitted(PipelineModel.load(model_dir))


def pretrained_model_annotate(spark: SparkSession, base_dir: str, model_dir: str | None = None) -> DataFrame:
    """Sentence sentiment annotations for every labelled document and distinct status.

    Sentences are scored with the stored sentence model, or with a saved Spark ML sentiment
    pipeline that ``model_dir`` names.
    """
    from postpulse.plans import sentences as sn

    docs = sn.documents_from(tb.labelled_tweets(spark, base_dir), tb.statuses(spark, base_dir))
    return sn.annotate_sentences(docs, sentence_scorer(spark, base_dir, model_dir), ["source", "doc_id"])


def model_sentiment_summary(
    spark: SparkSession, base_dir: str, scorer: str = "stored", model_dir: str | None = None
) -> DataFrame:
    """The three summary metrics over the statuses, scored with any model.

    ``scorer`` is ``stored`` (sentences scored with the stored sentence model; a status
    counts in each class that one of its sentences has), ``trained`` (the same with a Spark
    ML pipeline, from ``model_dir`` or trained on the labelled corpus) or ``lexicon``.
    """
    from postpulse.plans import sentences as sn

    posts = distinct_statuses(tb.statuses(spark, base_dir), ["text"])
    if scorer == "lexicon":
        return sm.lexicon_summary(posts, tb.lexicon(spark, base_dir))
    if scorer == "trained":
        score = sn.fitted(train_saved_model(spark, base_dir)) if model_dir is None else sentence_scorer(spark, base_dir, model_dir)
    elif scorer == "stored":
        score = sentence_scorer(spark, base_dir)
    else:
        raise ValueError(f"no scorer {scorer!r}; there are stored, trained and lexicon")
    return sm.sentence_summary(posts, score)


def author_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon classes and percent positive per author."""
    return sm.author_sentiment(tb.statuses(spark, base_dir), tb.lexicon(spark, base_dir))


def author_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How influential each author is, by repeats from authors who are repeated themselves."""
    from postpulse.plans import authors

    return authors.author_influence(tb.statuses(spark, base_dir))


def retweet_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeats and repeating authors per repeated status."""
    return ht.retweet_counts(tb.statuses(spark, base_dir))


def mention_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mentions and mentioning statuses per handle."""
    return ht.mention_counts(tb.statuses(spark, base_dir))


def language_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon classes and percent positive per feed language."""
    return sm.language_sentiment(tb.statuses(spark, base_dir), tb.lexicon(spark, base_dir))


def conversation_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size, authors, time span and lexicon classes of every reply conversation."""
    return sm.conversation_sentiment(tb.statuses(spark, base_dir), tb.lexicon(spark, base_dir))
