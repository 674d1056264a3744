-- Every delivered route row tagged with its first failing rule.
SELECT
  airline, airline_id, src_airport, src_airport_id, dest_airport, dest_airport_id,
  codeshare, stops, equipment,
  feed_day AS load_date, file_name, arrived_at,
  CASE WHEN airline IS NULL THEN 'missing_airline'
       WHEN src_airport IS NULL THEN 'missing_src_airport'
       WHEN dest_airport IS NULL THEN 'missing_dest_airport'
  END AS rule
FROM route_feed
