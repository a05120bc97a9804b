"""Every runnable job by name: batch jobs and stream jobs run to completion."""

from __future__ import annotations

from postpulse import jobs
from postpulse.streaming import alerts, health
from postpulse.streaming import jobs as stream_jobs

JOBS = {
    "sentiment_summary": jobs.sentiment_summary,
    "sentiment_summary_compat": jobs.sentiment_summary_compat,
    "corpus_sentiment_summary": jobs.corpus_sentiment_summary,
    "sentiment_summary_statuses": jobs.sentiment_summary_statuses,
    "lexicon_annotate_statuses": jobs.lexicon_annotate_statuses,
    "score_by_position": jobs.score_by_position,
    "annotation_labels": jobs.annotation_labels,
    "first_label": jobs.first_label,
    "label_distribution": jobs.label_distribution,
    "annotation_sentences": jobs.annotation_sentences,
    "accuracy_evaluation": jobs.accuracy_evaluation,
    "evaluation_rows": jobs.evaluation_rows,
    "evaluation_csv_export": jobs.evaluation_csv_export,
    "confusion_matrix": jobs.confusion_matrix,
    "confidence_thresholds": jobs.confidence_thresholds,
    "lexicon_accuracy_evaluation": jobs.lexicon_accuracy_evaluation,
    "model_agreement": jobs.model_agreement,
    "labelled_validate": jobs.labelled_validate,
    "labelled_quarantine": jobs.labelled_quarantine,
    "feed_ingest": jobs.feed_ingest,
    "feed_quarantine": jobs.feed_quarantine,
    "feed_apply_deletes": jobs.feed_apply_deletes,
    "hashtag_extract": jobs.hashtag_extract,
    "hashtag_counts": jobs.hashtag_counts,
    "hashtag_counts_approx": jobs.hashtag_counts_approx,
    "hashtag_pairs": jobs.hashtag_pairs,
    "hashtag_sentiment": jobs.hashtag_sentiment,
    "hashtag_reach_approx": jobs.hashtag_reach_approx,
    "hashtag_sliding_counts": jobs.hashtag_sliding_counts,
    "trending_hashtags": jobs.trending_hashtags,
    "trending_hashtags_approx": jobs.trending_hashtags_approx,
    "trending_now": jobs.trending_now,
    "trending_hashtags_event_time": jobs.trending_hashtags_event_time,
    "keyword_top_hashtags": jobs.keyword_top_hashtags,
    "keyword_filter": jobs.keyword_filter,
    "keyword_windows": jobs.keyword_windows,
    "keyword_sentiment": jobs.keyword_sentiment,
    "keyword_window_summary": jobs.keyword_window_summary,
    "latest_window_view": jobs.latest_window_view,
    "hourly_sentiment": jobs.hourly_sentiment,
    "watch_term_matches": jobs.watch_term_matches,
    "watch_term_window_sentiment": jobs.watch_term_window_sentiment,
    "scored_status_export": jobs.scored_status_export,
    "collection_append": jobs.collection_append,
    "keyword_sink_merge": jobs.keyword_sink_merge,
    "sentiment_model_train": jobs.sentiment_model_train,
    "sentiment_model_accuracy": jobs.sentiment_model_accuracy,
    "sentiment_model_score_statuses": jobs.sentiment_model_score_statuses,
    "caller_model_score": jobs.caller_model_score,
    "pretrained_model_annotate": jobs.pretrained_model_annotate,
    "model_sentiment_summary": jobs.model_sentiment_summary,
    "author_sentiment": jobs.author_sentiment,
    "author_influence": jobs.author_influence,
    "retweet_counts": jobs.retweet_counts,
    "mention_counts": jobs.mention_counts,
    "language_sentiment": jobs.language_sentiment,
    "conversation_sentiment": jobs.conversation_sentiment,
    "trending_hashtags_stream": stream_jobs.trending_hashtags_stream,
    "trending_hashtags_event_time_stream": stream_jobs.trending_hashtags_event_time_stream,
    "keyword_sentiment_stream": stream_jobs.keyword_sentiment_stream,
    "latest_window_stream_view": stream_jobs.latest_window_stream_view,
    "keyword_sentiment_once": stream_jobs.keyword_sentiment_once,
    "stored_stream_summary": stream_jobs.stored_stream_summary,
    "hashtag_counts_stream": stream_jobs.hashtag_counts_stream,
    "sentiment_summary_stream": stream_jobs.sentiment_summary_stream,
    "statuses_archive": stream_jobs.statuses_archive,
    "watch_term_sentiment_stream": stream_jobs.watch_term_sentiment_stream,
    "feed_ingest_stream": stream_jobs.feed_ingest_stream,
    "feed_trending_hashtags_stream": stream_jobs.feed_trending_hashtags_stream,
    "feed_keyword_sentiment_stream": stream_jobs.feed_keyword_sentiment_stream,
    "feed_keyword_collection": stream_jobs.feed_keyword_collection,
    "watch_term_alerts": alerts.watch_term_alerts,
    "watch_term_topics": jobs.watch_term_topics,
    "lexicon_from_corpus": jobs.lexicon_from_corpus,
    "feed_health_stream": health.feed_health_stream,
    "rising_hashtags_stream": alerts.rising_hashtags_stream,
    "sentiment_model_keyword_stream": stream_jobs.sentiment_model_keyword_stream,
}
