SELECT id_productitem, date_start, max(date_end) AS date_end
FROM sale_history
WHERE coalesce(date_end >= date_start, true)
GROUP BY ALL
