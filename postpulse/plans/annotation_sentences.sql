-- One row per sentence of each distinct annotation.
WITH a AS (SELECT DISTINCT ON (_id, model) _id, model, sentiment FROM tweet_annotations), e AS (
  SELECT _id, model, unnest(sentiment) AS s, unnest(generate_series(0, len(sentiment) - 1)) AS sentence_no
  FROM a WHERE sentiment IS NOT NULL AND len(sentiment) > 0
)
SELECT _id, model, CAST(sentence_no AS INTEGER) AS sentence_no, s."begin" AS "begin", s."end" AS "end",
       s.result AS label, TRY_CAST(s.metadata.positive AS DOUBLE) AS positive_conf
FROM e
