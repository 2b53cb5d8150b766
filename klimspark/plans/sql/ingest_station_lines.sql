-- Valid station list lines parsed into typed station rows.
WITH l AS (
  SELECT line_id, list_transform(string_split(regexp_replace(line, '\r\z', ''), ';'), lambda x: trim(x)) AS f
  FROM feed_lines WHERE feed = 'stations.csv'
)
SELECT line_id, f[1] AS station_id, f[2] AS name,
       CASE WHEN f[3] = '' THEN NULL ELSE CAST(f[3] AS DOUBLE) END AS height,
       CASE WHEN f[4] = '' THEN NULL ELSE CAST(f[4] AS DOUBLE) END AS latitude,
       CASE WHEN f[5] = '' THEN NULL ELSE CAST(f[5] AS DOUBLE) END AS longitude
FROM l
WHERE len(f) >= 5 AND f[1] <> ''
  AND (f[3] = '' OR regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?'))
  AND (f[4] = '' OR regexp_full_match(f[4], '[+-]?[0-9]+(\.[0-9]+)?'))
  AND (f[5] = '' OR regexp_full_match(f[5], '[+-]?[0-9]+(\.[0-9]+)?'))
