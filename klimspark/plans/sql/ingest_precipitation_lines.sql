-- Valid precipitation feed lines parsed into typed readings.
WITH l AS (
  SELECT line_id, list_transform(string_split(regexp_replace(line, '\r\z', ''), ';'), lambda x: trim(x)) AS f
  FROM feed_lines WHERE feed = 'precipitation-readings.csv'
), p AS (
  SELECT line_id, len(f) AS nf, f[1] AS st, f[3] AS tm, f[4] AS val, f[5] AS q,
         CASE WHEN regexp_full_match(f[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(f[2], '%Y-%m-%d') AS DATE) END AS d,
         TRY_CAST(substr(f[3], 1, 2) AS INTEGER) AS hh, TRY_CAST(substr(f[3], 4, 2) AS INTEGER) AS mm,
         TRY_CAST(substr(f[3], 7, 2) AS INTEGER) AS ss
  FROM l
)
SELECT line_id, st AS station_id, d AS obs_date, CAST(hh * 3600 + mm * 60 + ss AS INTEGER) AS obs_second,
       CASE WHEN val = '' THEN NULL ELSE CAST(val AS DOUBLE) END AS value, NULLIF(q, '') AS quality
FROM p
WHERE nf >= 5 AND st <> '' AND d IS NOT NULL
  AND regexp_full_match(tm, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND ((hh <= 23 AND mm <= 59 AND ss <= 59) OR (hh = 24 AND mm = 0 AND ss = 0))
  AND (val = '' OR regexp_full_match(val, '[+-]?[0-9]+(\.[0-9]+)?'))
