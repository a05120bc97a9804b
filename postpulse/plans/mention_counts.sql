-- Mentions and mentioning statuses per lower-cased handle.
WITH s AS (SELECT DISTINCT ON (status_id) * FROM statuses), m AS (
  SELECT status_id, unnest(regexp_extract_all(text, '@([A-Za-z0-9_]+)', 1)) AS h FROM s WHERE text IS NOT NULL
)
SELECT translate(h, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS handle, CAST(count(*) AS BIGINT) AS mentions,
       CAST(count(DISTINCT status_id) AS BIGINT) AS statuses
FROM m GROUP BY 1
