-- Every delivered airport row, decoded, defaulted and tagged with its first failing rule.
SELECT
  airport_id, name, city, country, iata, icao, latitude, longitude, altitude, timezone,
  CASE WHEN airport_id IS NULL OR airport_id < 0 THEN dst
       WHEN dst = 'E' THEN 'Europe'
       WHEN dst = 'A' THEN 'US/Canada'
       WHEN dst = 'S' THEN 'South America'
       WHEN dst = 'O' THEN 'Australia'
       WHEN dst = 'Z' THEN 'New Zealand'
       ELSE 'Unknown'
  END AS dst,
  CASE WHEN airport_id IS NULL OR airport_id < 0 THEN tz_database
       WHEN tz_database IS NULL OR tz_database = chr(92) || 'N' THEN 'IST'
       ELSE tz_database
  END AS tz_database,
  type, source,
  feed_day AS load_date, file_name, arrived_at,
  CASE WHEN airport_id IS NULL THEN 'null_id'
       WHEN airport_id < 0 THEN 'negative_id'
       WHEN name IS NULL THEN 'missing_name'
       WHEN city IS NULL THEN 'missing_city'
       WHEN country IS NULL THEN 'missing_country'
  END AS rule
FROM airport_feed
