-- Tags used by at least three authors in five minutes, three times the average of the twelve windows before.
WITH s AS (SELECT DISTINCT ON (status_id) * FROM statuses), uses AS (
  SELECT DISTINCT user_id, CAST(floor(epoch_us(received_at) / 300000000) AS BIGINT) + 1 AS e,
         unnest(list_filter(string_split(text, ' '), lambda p: starts_with(p, '#'))) AS tag
  FROM s WHERE text IS NOT NULL
), n AS (SELECT tag, e, count(*) AS authors FROM uses GROUP BY ALL), both_ AS (
  SELECT a.tag, a.e, a.authors, CAST(coalesce(sum(b.authors), 0) AS BIGINT) AS authors_before
  FROM n a LEFT JOIN n b ON b.tag = a.tag AND b.e BETWEEN a.e - 12 AND a.e - 1 GROUP BY ALL
)
SELECT to_timestamp(e * 300) AS window_end, tag, authors, authors_before FROM both_
WHERE authors >= 3 AND 12 * authors >= 3 * authors_before AND to_timestamp(e * 300) <= (SELECT max(received_at) FROM statuses)
