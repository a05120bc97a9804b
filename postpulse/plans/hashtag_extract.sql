-- One row per tag occurrence (position in the split on spaces).
WITH s AS (SELECT DISTINCT ON (status_id) * FROM statuses), e AS (
  SELECT status_id, unnest(string_split(text, ' ')) AS tag, unnest(generate_series(0, len(string_split(text, ' ')) - 1)) AS position
  FROM s WHERE text IS NOT NULL
)
SELECT status_id, CAST(position AS INTEGER) AS position, tag FROM e WHERE starts_with(tag, '#')
