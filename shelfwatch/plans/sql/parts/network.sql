-- The number of active stores.
SELECT count(*) AS n_active FROM store_points WHERE isactive
