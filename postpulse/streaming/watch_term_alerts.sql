-- Half hours in which the percent positive of a followed term differs from the half hour before by 20 points.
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
), m AS (
  SELECT w.term_id, scored.* FROM watch_terms w JOIN scored ON contains(scored.text, w.term)
), mw AS (
  SELECT m.*, to_timestamp((CAST(floor(epoch_us(received_at) / 300000000) AS BIGINT) + k) * 300) AS window_end
  FROM m CROSS JOIN range(1, 7) r(k)
), g AS (
  SELECT term_id, window_end, count(*) AS matches, count(*) FILTER (WHERE label = 'positive') AS positive,
         count(*) FILTER (WHERE label = 'negative') AS negative, count(*) FILTER (WHERE label = 'neutral') AS neutral
  FROM mw GROUP BY 1, 2
), p AS (
  SELECT term_id, window_end,
         CAST(floor((200 * positive + positive + negative) / (2 * (positive + negative))) AS BIGINT) AS pct
  FROM g WHERE positive + negative >= 10
)
SELECT term_id, b.window_end, a.pct AS pct_before, b.pct AS pct_now, b.pct - a.pct AS change
FROM p a JOIN p b USING (term_id)
WHERE b.window_end = a.window_end + INTERVAL 1800 SECOND AND abs(b.pct - a.pct) >= 20
  AND b.window_end <= (SELECT max(received_at) FROM statuses)
