-- Accuracy per model on non-neutral first labels.
WITH a AS (SELECT DISTINCT ON (_id, model) _id, model, sentiment FROM tweet_annotations), r AS (
  SELECT a._id, a.model, l.text, l.polarity, a.sentiment[1].result AS label
  FROM a LEFT JOIN labelled_tweets l ON l._id = a._id
), kept AS (
  SELECT *, CAST(CASE WHEN (polarity = 0 AND label = 'negative') OR (polarity = 4 AND label = 'positive')
                      THEN 0 ELSE 1 END AS INTEGER) AS error
  FROM r WHERE label IS NOT NULL AND label <> 'neutral'
), m AS (SELECT DISTINCT model FROM tweet_annotations),
agg AS (SELECT model, count(*) AS evaluated, sum(error) AS errors FROM kept GROUP BY model)
SELECT m.model, CAST(coalesce(evaluated, 0) AS BIGINT) AS evaluated, CAST(coalesce(errors, 0) AS BIGINT) AS errors,
       CASE WHEN coalesce(evaluated, 0) > 0 THEN 1 - errors / evaluated END AS accuracy
FROM m LEFT JOIN agg USING (model)
