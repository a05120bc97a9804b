-- The collection after two appends holds every keyword row twice.
WITH s AS (SELECT DISTINCT ON (status_id) * FROM statuses), scored_w AS (
  SELECT status_id, unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^a-z]+')) AS word
  FROM (SELECT * FROM s WHERE contains(text, 'Boston')) WHERE text IS NOT NULL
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
  FROM (SELECT * FROM s WHERE contains(text, 'Boston')) t LEFT JOIN scored_h h USING (status_id)
), kwin AS (
  SELECT scored.*, to_timestamp((CAST(floor(epoch_us(received_at) / 300000000) AS BIGINT) + k) * 300) AS window_end
  FROM scored CROSS JOIN range(1, 7) r(k)
)
SELECT status_id, window_end, text, label FROM kwin
UNION ALL
SELECT status_id, window_end, text, label FROM kwin
