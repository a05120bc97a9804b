-- Each Boston match in its six 30-minute windows.
WITH s AS (SELECT DISTINCT ON (status_id) * FROM statuses), mt AS (SELECT * FROM s WHERE contains(text, 'Boston')), kwin AS (
  SELECT mt.*, to_timestamp((CAST(floor(epoch_us(received_at) / 300000000) AS BIGINT) + k) * 300) AS window_end
  FROM mt CROSS JOIN range(1, 7) r(k)
)
SELECT status_id, window_end FROM kwin
