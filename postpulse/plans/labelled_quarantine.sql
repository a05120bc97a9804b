-- Labelled rows failing validation, with the first broken rule.
WITH v AS (
  SELECT *, CASE WHEN regexp_full_match(date, '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) (Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) \d\d \d\d:\d\d:\d\d (PDT|PST) \d{4}')
          THEN try_strptime(substr(date, 5, 15) || ' ' || substr(date, 25, 4), '%b %d %H:%M:%S %Y') END AS local_ts FROM labelled_tweets
), r0 AS (
  SELECT *, local_ts + CASE substr(date, 21, 3) WHEN 'PDT' THEN INTERVAL 7 HOUR ELSE INTERVAL 8 HOUR END AS utc_ts FROM v
), r AS (
  SELECT *, CASE WHEN polarity IS NULL OR polarity NOT IN (0, 2, 4) THEN 'bad_polarity'
                 WHEN text IS NULL OR regexp_full_match(text, '\s*') THEN 'blank_text'
                 WHEN local_ts IS NULL OR strftime(local_ts, '%a') <> substr(date, 1, 3) THEN 'bad_date' END AS reason
  FROM r0
)
SELECT _id, reason FROM r WHERE reason IS NOT NULL
