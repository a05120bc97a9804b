-- Top ten tags of statuses mentioning Boston.
WITH s AS (SELECT DISTINCT ON (status_id) * FROM statuses), occ AS (SELECT unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag FROM s WHERE contains(text, 'Boston')),
c AS (SELECT tag, CAST(count(*) AS BIGINT) AS n FROM occ GROUP BY tag),
rk AS (SELECT CAST(row_number() OVER (ORDER BY n DESC, tag) AS INTEGER) AS rank, tag, n FROM c)
SELECT * FROM rk WHERE rank <= 10
