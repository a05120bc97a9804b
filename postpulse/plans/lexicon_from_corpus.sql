-- Words at least twice as frequent in posts of one polarity as in those of the other.
WITH u AS (SELECT _id, polarity, text FROM labelled_tweets WHERE polarity IN (0, 4) AND text IS NOT NULL), w AS (
  SELECT DISTINCT _id, polarity, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z]+')) AS term
  FROM u
), totals AS (
  SELECT count(*) FILTER (WHERE polarity = 4) AS all_p, count(*) FILTER (WHERE polarity = 0) AS all_n FROM u
), c AS (
  SELECT term, count(*) FILTER (WHERE polarity = 4) AS p, count(*) FILTER (WHERE polarity = 0) AS n FROM w GROUP BY term
)
SELECT term, CASE WHEN p * all_n >= 2 * n * all_p THEN 'positive' ELSE 'negative' END AS polarity,
       p AS positive_documents, n AS negative_documents
FROM c, totals
WHERE p + n >= 5 AND all_p > 0 AND all_n > 0 AND (p * all_n >= 2 * n * all_p OR n * all_p >= 2 * p * all_n)
