-- Three metric rows over one model's distinct annotated documents.
WITH d AS (
  SELECT DISTINCT ON (_id) _id, list_transform(sentiment, lambda x: x.result) AS labels
  FROM tweet_annotations WHERE model = 'tweet_sentiment_a'
), c AS (
  SELECT CAST(count(*) FILTER (WHERE list_contains(labels, 'positive')) AS BIGINT) AS pos,
         CAST(count(*) FILTER (WHERE list_contains(labels, 'negative')) AS BIGINT) AS neg
  FROM d
)
SELECT * FROM (
  SELECT 'Number_Negative_Sentiments' AS metric, neg AS value FROM c
  UNION ALL SELECT 'Number_positive_Sentiments', pos FROM c
  UNION ALL SELECT 'Percentage of Positive Sentiments', CASE WHEN (pos) + (neg) > 0 THEN CAST(floor((200 * (pos) + (pos) + (neg)) / (2 * ((pos) + (neg)))) AS BIGINT) END FROM c
)
