-- Sentence labels per distinct annotation.
WITH a AS (SELECT DISTINCT ON (_id, model) _id, model, sentiment FROM tweet_annotations)
SELECT _id, model, list_transform(sentiment, lambda x: x.result) AS labels FROM a
