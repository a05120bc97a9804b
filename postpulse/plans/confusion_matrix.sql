-- Documents per model, polarity and first label.
WITH a AS (SELECT DISTINCT ON (_id, model) _id, model, sentiment FROM tweet_annotations)
SELECT a.model, l.polarity, a.sentiment[1].result AS label, CAST(count(*) AS BIGINT) AS n
FROM a LEFT JOIN labelled_tweets l ON l._id = a._id
GROUP BY ALL
