-- Occurrences per tag.
WITH s AS (SELECT DISTINCT ON (status_id) * FROM statuses), occ AS (SELECT status_id, received_at, created_at, user_id, text, unnest(list_filter(string_split(text, ' '), lambda x: starts_with(x, '#'))) AS tag FROM s WHERE text IS NOT NULL)
SELECT tag, CAST(count(*) AS BIGINT) AS n FROM occ GROUP BY tag
