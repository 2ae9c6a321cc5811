SELECT date_from, date_to, id_product,
       100 * (1 - sum(lost_micros)::DOUBLE / 1e6 / (epoch(date_to - date_from) * n_active)) AS psb
FROM $store_availability_by_window, $network
GROUP BY date_from, date_to, id_product, n_active
