-- Scored Boston matches of the latest closed 30-minute window.
WITH s AS (SELECT DISTINCT ON (status_id) * FROM statuses), e AS (SELECT CAST(floor(max(epoch_us(received_at)) / 300000000) AS BIGINT) * 300 AS e FROM statuses),
w AS (SELECT s.* FROM s, e WHERE contains(text, 'Boston') AND epoch_us(received_at) >= (e.e - 1800) * 1000000 AND epoch_us(received_at) < e.e * 1000000),
scored_w AS (
  SELECT status_id, unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^a-z]+')) AS word
  FROM w WHERE text IS NOT NULL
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
  FROM w t LEFT JOIN scored_h h USING (status_id)
)
SELECT status_id, text, label FROM scored
