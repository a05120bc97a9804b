-- Text and first sentence label per distinct annotation.
WITH a AS (SELECT DISTINCT ON (_id, model) _id, model, sentiment FROM tweet_annotations)
SELECT a._id, a.model, l.text, a.sentiment[1].result AS label
FROM a LEFT JOIN labelled_tweets l ON l._id = a._id
