-- Every distinct region record with its name as city.
SELECT region_id, region_name AS city, ingestion_time FROM regions_parsed
