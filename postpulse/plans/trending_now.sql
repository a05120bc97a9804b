-- Top ten tags of the latest closed window.
WITH s AS (SELECT DISTINCT ON (status_id) * FROM statuses), e AS (SELECT CAST(floor(max(epoch_us(received_at)) / 1000000) AS BIGINT) AS e FROM statuses),
w AS (SELECT s.* FROM s, e WHERE epoch_us(received_at) >= (e.e - 300) * 1000000 AND epoch_us(received_at) < e.e * 1000000),
occ AS (SELECT unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag FROM w WHERE text IS NOT NULL),
c AS (SELECT tag, CAST(count(*) AS BIGINT) AS n FROM occ GROUP BY tag),
rk AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, tag) AS INTEGER) AS rank, tag, n FROM c)
SELECT to_timestamp(e.e) AS window_end, rank, tag, n FROM rk, e WHERE rank <= 10
