-- Lexicon summary over every labelled document.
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
), c AS (
  SELECT CAST(count(*) FILTER (WHERE label = 'positive') AS BIGINT) AS pos,
         CAST(count(*) FILTER (WHERE label = 'negative') AS BIGINT) AS neg FROM scored
)
SELECT * FROM (
  SELECT 'Number_Negative_Sentiments' AS metric, neg AS value FROM c
  UNION ALL SELECT 'Number_positive_Sentiments', pos FROM c
  UNION ALL SELECT 'Percentage of Positive Sentiments', CASE WHEN (pos) + (neg) > 0 THEN CAST(floor((200 * (pos) + (pos) + (neg)) / (2 * ((pos) + (neg)))) AS BIGINT) END FROM c
)
