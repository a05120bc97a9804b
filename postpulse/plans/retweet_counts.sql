-- Repeats and repeating authors per repeated status.
WITH s AS (SELECT DISTINCT ON (status_id) * FROM statuses)
SELECT retweet_of_id AS status_id, CAST(count(*) AS BIGINT) AS retweets, CAST(count(DISTINCT user_id) AS BIGINT) AS retweeters
FROM s WHERE retweet_of_id IS NOT NULL GROUP BY retweet_of_id
