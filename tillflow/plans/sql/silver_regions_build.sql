-- Latest region name per region id.
SELECT region_id, region_name FROM region_dim
