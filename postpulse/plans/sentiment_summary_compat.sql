-- Metric rows with the percent truncated as the original job does.
WITH d AS (
  SELECT DISTINCT ON (_id) _id, list_transform(sentiment, lambda x: x.result) AS labels
  FROM tweet_annotations WHERE model = 'tweet_sentiment_a'
), c AS (
  SELECT CAST(count(*) FILTER (WHERE list_contains(labels, 'positive')) AS BIGINT) AS pos,
         CAST(count(*) FILTER (WHERE list_contains(labels, 'negative')) AS BIGINT) AS neg
  FROM d
), q AS (
  SELECT pos, neg, CASE WHEN (pos) + (neg) > 0 THEN CAST(floor((200 * (pos) + (pos) + (neg)) / (2 * ((pos) + (neg)))) AS BIGINT) END AS q FROM c
)
SELECT * FROM (
  SELECT 'Number_Negative_Sentiments' AS metric, neg AS value FROM q
  UNION ALL SELECT 'Number_positive_Sentiments', pos FROM q
  UNION ALL SELECT 'Percentage of Positive Sentiments',
         CAST(trunc((CAST(q AS DOUBLE) / CAST(100 AS DOUBLE)) * CAST(100 AS DOUBLE)) AS BIGINT) FROM q
)
