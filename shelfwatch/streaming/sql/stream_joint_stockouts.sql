WITH hub AS (
    SELECT *
    FROM $hub_timeline
    QUALIFY row_number() OVER (PARTITION BY id_product, date_event ORDER BY id DESC) = 1
),
store AS (
    SELECT *
    FROM $store_timeline JOIN $active_assortment USING (id_product, id_storepoint)
    WHERE instock_count < quantum
)
SELECT store.id, store.id_product, id_storepoint, store.date_event, hub.id AS hub_id, hub.date_event AS hub_date
FROM store ASOF JOIN hub ON hub.id_product = store.id_product AND store.date_event >= hub.date_event
WHERE hub.instock_count < hub.quantum
