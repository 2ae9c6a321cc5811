-- What approx_busiest_items estimates.
SELECT id_productitem, date_event::DATE AS event_day, id_storepoint,
       sum(count(*)) OVER (PARTITION BY id_storepoint, event_day)::BIGINT AS store_events, count(*) AS item_events
FROM stock_history JOIN product_items item ON item.id = id_productitem
GROUP BY 1, 2, 3
QUALIFY 100 * item_events >= store_events AND item_events >= 10
