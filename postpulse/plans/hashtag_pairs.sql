-- Statuses holding both tags of a pair.
WITH s AS (SELECT DISTINCT ON (status_id) * FROM statuses), d AS (SELECT DISTINCT status_id, unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag FROM s WHERE text IS NOT NULL)
SELECT x.tag AS tag_a, y.tag AS tag_b, CAST(count(*) AS BIGINT) AS n
FROM d x JOIN d y ON x.status_id = y.status_id AND x.tag < y.tag
GROUP BY 1, 2
