SELECT id_storepoint, count(*) AS n_products FROM $active_assortment GROUP BY ALL
