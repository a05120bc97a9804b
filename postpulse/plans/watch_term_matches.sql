-- Followed terms and the statuses containing them.
WITH s AS (SELECT DISTINCT ON (status_id) * FROM statuses)
SELECT w.term_id, s.status_id FROM watch_terms w JOIN s ON contains(s.text, w.term)
