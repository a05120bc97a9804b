-- Lexicon accuracy on the labelled corpus.
WITH scored_w AS (
  SELECT _id, unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^a-z]+')) AS word
  FROM labelled_tweets WHERE text IS NOT NULL
), scored_h AS (
  SELECT _id,
         count(*) FILTER (WHERE l.polarity = 'positive') AS pos,
         count(*) FILTER (WHERE l.polarity = 'negative') AS neg
  FROM scored_w JOIN lexicon l ON l.term = scored_w.word
  GROUP BY _id
), scored AS (
  SELECT t.*,
         CAST(coalesce(h.pos, 0) AS INTEGER) AS positive_hits,
         CAST(coalesce(h.neg, 0) AS INTEGER) AS negative_hits,
         CASE WHEN t.text IS NULL OR regexp_full_match(t.text, '\s*') THEN NULL
              WHEN coalesce(h.pos, 0) > coalesce(h.neg, 0) THEN 'positive'
              WHEN coalesce(h.pos, 0) < coalesce(h.neg, 0) THEN 'negative'
              ELSE 'neutral' END AS label
  FROM labelled_tweets t LEFT JOIN scored_h h USING (_id)
), kept AS (
  SELECT CASE WHEN (polarity = 0 AND label = 'negative') OR (polarity = 4 AND label = 'positive') THEN 0 ELSE 1 END AS error
  FROM scored WHERE label IS NOT NULL AND label <> 'neutral'
)
SELECT CAST(count(*) AS BIGINT) AS evaluated, CAST(coalesce(sum(error), 0) AS BIGINT) AS errors,
       CASE WHEN count(*) > 0 THEN 1 - coalesce(sum(error), 0) / count(*) END AS accuracy
FROM kept
