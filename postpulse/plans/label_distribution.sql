-- Documents per label array for one model, ranked.
WITH d AS (
  SELECT DISTINCT ON (_id) _id, list_transform(sentiment, lambda x: x.result) AS labels
  FROM tweet_annotations WHERE model = 'tweet_sentiment_a'
), g AS (SELECT labels, CAST(count(*) AS BIGINT) AS n FROM d GROUP BY labels)
SELECT labels, n,
       CAST(row_number() OVER (ORDER BY n DESC, labels IS NULL, array_to_string(labels, ',')) AS INTEGER) AS rank
FROM g
