SELECT DISTINCT date_from, date_to, id_product, date_event AS date_start, least(next_event, date_to) AS date_end,
       instock_count
FROM $hub_timeline
JOIN windows ON date_event < date_to AND coalesce(next_event, date_to) >= date_from
WHERE instock_count < quantum
