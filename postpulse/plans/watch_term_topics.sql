-- Words in at least five statuses of a followed term, with their classes and lift.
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
), texts AS (SELECT * FROM scored WHERE text IS NOT NULL), held AS (
  SELECT DISTINCT status_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-z]+')) AS word
  FROM texts
), t AS (SELECT word, count(*) AS n FROM held GROUP BY word), mt AS (SELECT term_id, count(*) AS n FROM m GROUP BY term_id), p AS (
  SELECT term_id, word, count(*) AS statuses, count(*) FILTER (WHERE label = 'positive') AS positive,
         count(*) FILTER (WHERE label = 'negative') AS negative
  FROM m JOIN held USING (status_id) GROUP BY ALL HAVING count(*) >= 5
)
SELECT term_id, word, statuses, positive, negative,
       (statuses / mt.n) / (t.n / (SELECT count(*) FROM texts)) AS lift
FROM p JOIN mt USING (term_id) JOIN t USING (word)
