-- Clean statuses minus those named by any delete notice.
WITH m AS (
  SELECT msg_offset, arrived_at, payload,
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
), ok AS (
  SELECT DISTINCT ON (status_id) status_id, timezone('UTC', created_local) AS created_at,
         TRY_CAST(json_extract_string(j, '$.user.id') AS BIGINT) AS user_id,
         json_extract_string(j, '$.user.screen_name') AS screen_name,
         full_text AS text, json_extract_string(j, '$.lang') AS lang,
         TRY_CAST(json_extract_string(j, '$.in_reply_to_status_id') AS BIGINT) AS reply_to_id,
         msg_offset AS first_offset, arrived_at
  FROM t WHERE reason IS NULL AND NOT is_notice
  ORDER BY status_id, msg_offset
), del AS (
  SELECT coalesce(
           CASE WHEN json_type(j, '$.delete.status.id') IN ('UBIGINT', 'BIGINT')
                  OR (json_type(j, '$.delete.status.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.delete.status.id'), '[0-9]+'))
                THEN TRY_CAST(json_extract_string(j, '$.delete.status.id') AS BIGINT) END,
           CASE WHEN regexp_full_match(json_extract_string(j, '$.delete.status.id_str'), '[0-9]+')
                THEN TRY_CAST(json_extract_string(j, '$.delete.status.id_str') AS BIGINT) END) AS status_id
  FROM t WHERE j IS NOT NULL AND json_exists(j, '$.delete')
)
SELECT * FROM ok WHERE status_id NOT IN (SELECT status_id FROM del WHERE status_id IS NOT NULL)
