-- Every delivered carrier row, derived and tagged with its first failing rule.
SELECT
  airline_id,
  name,
  CASE WHEN airline_id IS NULL OR airline_id < 0 THEN alias
       WHEN name IS NULL THEN NULL
       ELSE array_to_string(list_transform(string_split(name, ' '), lambda w: substr(w, 1, 1)), '')
  END AS alias,
  iata, icao, callsign, country, active,
  feed_day AS load_date, file_name, arrived_at,
  CASE WHEN airline_id IS NULL THEN 'null_id'
       WHEN airline_id < 0 THEN 'negative_id'
       WHEN name IS NULL THEN 'missing_name'
       WHEN iata IS NULL THEN 'missing_iata'
       WHEN country IS NULL THEN 'missing_country'
  END AS rule
FROM airline_feed
