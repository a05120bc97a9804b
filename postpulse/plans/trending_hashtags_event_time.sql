-- Trending by posting time; statuses over an hour late ignored; only final windows.
WITH s0 AS (SELECT DISTINCT ON (status_id) * FROM statuses),
s AS (SELECT * FROM s0 WHERE epoch_us(received_at) - epoch_us(created_at) <= 3600000000),
occ AS (SELECT status_id, received_at, created_at, user_id, text, unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag FROM s WHERE text IS NOT NULL), p AS (
  SELECT tag, CAST(floor(epoch_us(created_at) / 1000000) AS BIGINT) AS p FROM occ
), sc AS (
  SELECT p + k AS e, tag, CAST(count(*) AS BIGINT) AS n FROM p CROSS JOIN range(1, 301) r(k) GROUP BY 1, 2
), rk AS (
  SELECT e, CAST(row_number() OVER (PARTITION BY e ORDER BY n DESC, tag) AS INTEGER) AS rank, tag, n FROM sc
), lim AS (SELECT max(epoch_us(created_at)) AS m FROM s)
SELECT to_timestamp(e) AS window_end, rank, tag, n FROM rk, lim WHERE rank <= 10 AND e * 1000000 <= lim.m - 3600000000
