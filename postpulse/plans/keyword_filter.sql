-- Statuses whose text contains Boston.
WITH s AS (SELECT DISTINCT ON (status_id) * FROM statuses)
SELECT status_id, text FROM s WHERE contains(text, 'Boston')
