-- Lexicon classes per author.
WITH s AS (SELECT DISTINCT ON (status_id) * FROM statuses), scored_w AS (
  SELECT status_id, unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^a-z]+')) AS word
  FROM s WHERE text IS NOT NULL
), scored_h AS (
  SELECT status_id,
         count(*) FILTER (WHERE l.polarity = 'positive') AS pos,
         count(*) FILTER (WHERE l.polarity = 'negative') AS neg
  FROM scored_w JOIN lexicon l ON l.term = scored_w.word
  GROUP BY status_id
), scored AS (
  SELECT t.*,
         CAST(coalesce(h.pos, 0) AS INTEGER) AS positive_hits,
         CAST(coalesce(h.neg, 0) AS INTEGER) AS negative_hits,
         CASE WHEN t.text IS NULL OR regexp_full_match(t.text, '\s*') THEN NULL
              WHEN coalesce(h.pos, 0) > coalesce(h.neg, 0) THEN 'positive'
              WHEN coalesce(h.pos, 0) < coalesce(h.neg, 0) THEN 'negative'
              ELSE 'neutral' END AS label
  FROM s t LEFT JOIN scored_h h USING (status_id)
), g AS (
  SELECT screen_name, count(*) AS statuses,
         count(*) FILTER (WHERE label = 'positive') AS positive, count(*) FILTER (WHERE label = 'negative') AS negative,
         count(*) FILTER (WHERE label = 'neutral') AS neutral, count(*) FILTER (WHERE label IS NULL) AS unlabelled
  FROM scored GROUP BY screen_name
)
SELECT screen_name, CAST(statuses AS BIGINT) AS statuses, CAST(positive AS BIGINT) AS positive, CAST(negative AS BIGINT) AS negative,
       CAST(neutral AS BIGINT) AS neutral, CAST(unlabelled AS BIGINT) AS unlabelled, CASE WHEN (positive) + (negative) > 0 THEN CAST(floor((200 * (positive) + (positive) + (negative)) / (2 * ((positive) + (negative)))) AS BIGINT) END AS pct_positive
FROM g
