-- Per supply code, the last value that a listing gave to each field.
SELECT coalesce(cups, '') AS row_key,
    arg_max(account, listing_id) AS nif,
    arg_max(distributor_code, listing_id) AS distributor_code,
    arg_max(point_type, listing_id) AS point_type,
    arg_max(valid_date_from, listing_id) AS valid_date_from,
    arg_max(valid_date_to, listing_id) AS valid_date_to,
    arg_max(address, listing_id) AS address,
    arg_max(postal_code, listing_id) AS postal_code,
    count(*) AS n_listings
FROM supplies
GROUP BY 1
