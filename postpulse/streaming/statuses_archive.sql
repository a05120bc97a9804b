-- The archive holds each status once, all columns unchanged.
SELECT DISTINCT ON (status_id) * FROM statuses
