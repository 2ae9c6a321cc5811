-- windows: report_days
SELECT id_productitem, date_from::DATE AS stock_day, id_product, id_storepoint,
       arg_max(instock_count, (date_event, event.id)) AS closing_level, max(date_event) AS last_event,
       count(*) FILTER (date_event >= date_from) AS n_events
FROM stock_history event
JOIN product_items item ON item.id = id_productitem
JOIN windows ON date_event < date_to
WHERE instock_count IS NOT NULL
GROUP BY ALL
