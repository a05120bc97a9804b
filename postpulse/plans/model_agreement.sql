-- Agreement of first labels per pair of models.
WITH a AS (SELECT DISTINCT ON (_id, model) _id, model, sentiment FROM tweet_annotations), f AS (SELECT _id, model, sentiment[1].result AS label FROM a)
SELECT x.model AS model_a, y.model AS model_b, CAST(count(*) AS BIGINT) AS shared,
       CAST(count(*) FILTER (WHERE x.label = y.label) AS BIGINT) AS agree,
       count(*) FILTER (WHERE x.label = y.label) / count(*) AS agreement
FROM f x JOIN f y ON x._id = y._id AND x.model < y.model
GROUP BY 1, 2
