-- Every delivered aircraft-type row tagged with its first failing rule.
SELECT
  name, iata_code, icao_code,
  feed_day AS load_date, file_name, arrived_at,
  CASE WHEN name IS NULL THEN 'missing_name'
       WHEN iata_code IS NULL THEN 'missing_iata_code'
       WHEN icao_code IS NULL THEN 'missing_icao_code'
  END AS rule
FROM plane_feed
