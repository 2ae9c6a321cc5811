-- An item's units are numbered as they come in and as they go out; every lot is compared with every fall.
WITH changes AS (
    SELECT event.id, id_productitem, id_product, date_event, id_type,
           greatest(instock_count, 0)::BIGINT - greatest(lag(instock_count) OVER timeline, 0) AS change
    FROM stock_history event JOIN product_items item ON item.id = id_productitem
    WHERE instock_count IS NOT NULL
    WINDOW timeline AS (PARTITION BY id_productitem ORDER BY date_event, event.id)
), numbered AS (
    SELECT *, (sum(abs(change)) OVER alike)::BIGINT AS high, high - abs(change) AS low
    FROM changes
    WINDOW alike AS (PARTITION BY id_productitem, sign(change) ORDER BY date_event, id)
), takings AS (
    SELECT lot.*, fall.id_type AS taken_as, fall.date_event AS taken_at, fall.high >= lot.high AS takes_last,
           if(fall.id IS NULL, 0, least(lot.high, fall.high) - greatest(lot.low, fall.low)) AS taken
    FROM (FROM numbered WHERE change > 0) lot
    LEFT JOIN (FROM numbered WHERE change < 0) fall
        ON fall.id_productitem = lot.id_productitem AND fall.low < lot.high AND lot.low < fall.high
), shelf_lives AS (
    SELECT id_product, round(min(shelf_days) * 86400)::HUGEINT * 1000000 AS shelf_micros
    FROM $shelf_life_days
    GROUP BY id_product
)
SELECT id, id_productitem, date_event AS opened_at, change AS units,
       sum(if(taken_as = 1, taken, 0))::BIGINT AS units_sold,
       sum(if(taken_as = 3, taken, 0))::BIGINT AS units_written_off,
       (change - sum(taken))::BIGINT AS units_left,
       any_value(taken_at) FILTER (takes_last) AS emptied_at,
       if(shelf_micros IS NULL, NULL, sum(
           if(taken_as = 1 AND epoch_us(taken_at) - epoch_us(date_event) > shelf_micros, taken, 0)
       ))::BIGINT AS units_sold_expired
FROM takings LEFT JOIN shelf_lives USING (id_product)
GROUP BY id, id_productitem, date_event, change, shelf_micros
