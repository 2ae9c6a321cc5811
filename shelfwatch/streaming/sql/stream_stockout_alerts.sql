WITH switches AS (
    SELECT id, id_product, id_storepoint, date_event, instock_count < quantum AS is_out
    FROM $store_timeline JOIN $active_assortment USING (id_product, id_storepoint)
    WHERE instock_count IS NOT NULL
    QUALIFY is_out <> lag(is_out, 1, false) OVER (PARTITION BY id_product, id_storepoint ORDER BY id)
)
SELECT id AS open_id, id_product, id_storepoint, date_event AS opened_at,
       lead(id) OVER timeline AS close_id, lead(date_event) OVER timeline AS closed_at
FROM switches
WINDOW timeline AS (PARTITION BY id_product, id_storepoint ORDER BY id)
QUALIFY is_out
