-- One model's evaluated rows as written to CSV.
WITH a AS (SELECT DISTINCT ON (_id, model) _id, model, sentiment FROM tweet_annotations), r AS (
  SELECT a._id, a.model, l.text, l.polarity, a.sentiment[1].result AS label
  FROM a LEFT JOIN labelled_tweets l ON l._id = a._id
), kept AS (
  SELECT *, CAST(CASE WHEN (polarity = 0 AND label = 'negative') OR (polarity = 4 AND label = 'positive')
                      THEN 0 ELSE 1 END AS INTEGER) AS error
  FROM r WHERE label IS NOT NULL AND label <> 'neutral'
)
SELECT text, polarity, label, error FROM kept WHERE model = 'tweet_sentiment_a'
