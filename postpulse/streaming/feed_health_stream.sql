-- Per five minutes of arrival: what the feed delivered, rejected, repeated and delayed.
WITH m AS (
  SELECT msg_offset, arrived_at, shard, payload,
         CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS j
  FROM feed_messages
), p AS (
  SELECT *,
    j IS NOT NULL AND (json_exists(j, '$.delete') OR json_exists(j, '$.limit')) AS is_notice,
    CASE WHEN json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT)
         WHEN json_type(j, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.id'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS status_id,
    coalesce(json_extract_string(j, '$.extended_tweet.full_text'), json_extract_string(j, '$.text')) AS full_text,
    CASE WHEN regexp_full_match(json_extract_string(j, '$.created_at'),
              '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d\d \d\d:\d\d:\d\d \+0000 \d{4}')
         THEN try_strptime(json_extract_string(j, '$.created_at'), '%a %b %d %H:%M:%S +0000 %Y') END AS created_local
  FROM m
), t AS (
  SELECT *, CASE WHEN j IS NULL THEN 'unparsable'
                 WHEN is_notice THEN NULL
                 WHEN status_id IS NULL THEN 'no_id'
                 WHEN full_text IS NULL THEN 'no_text'
                 WHEN created_local IS NULL THEN 'bad_created_at' END AS reason
  FROM p
), k AS (
  SELECT *, reason IS NULL AND NOT is_notice AS valid FROM t
), f AS (
  SELECT *, valid AND msg_offset = min(msg_offset) FILTER (WHERE valid) OVER (PARTITION BY status_id) AS is_first FROM k
)
SELECT to_timestamp((CAST(floor(epoch_us(arrived_at) / 300000000) AS BIGINT) + 1) * 300) AS window_end, count(*) AS messages,
       count(*) FILTER (WHERE is_first) AS statuses, count(*) FILTER (WHERE valid AND NOT is_first) AS copies,
       count(*) FILTER (WHERE is_notice) AS notices, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE is_first AND epoch_us(arrived_at) - epoch_us(created_local) > 300000000) AS late,
       count(DISTINCT shard) AS shards
FROM f GROUP BY 1 HAVING window_end <= (SELECT max(arrived_at) FROM feed_messages)
