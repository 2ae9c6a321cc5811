SELECT id_product, name_product, count(*) AS n_stores FROM $active_assortment GROUP BY ALL
