SELECT md5(ifnull(location_id, '_null_')) AS location_sk, * FROM stg_locations
