-- Halves are rounded away from zero in whole-number arithmetic.
WITH on_sale AS (
    SELECT date_from, id_product, n_active, (epoch_us(date_to) - epoch_us(date_from))::HUGEINT * n_active AS whole,
           sign(sum(micros)) * ((abs(sum(micros)) * 10000 * 2 + whole) // (2 * whole)) AS hundredths
    FROM $sale_share_by_store_and_window, $network
    GROUP BY date_from, date_to, id_product, n_active
),
ticks AS (
    SELECT date_from, id_product, sum(ab_hundredths) AS ab_sum FROM $tick_share_by_store_and_window GROUP BY ALL
)
SELECT date_from, id_product, hundredths / 100 AS pv_ab, ab_sum / 100 / n_active AS ab_share,
       hundredths * n_active - ab_sum AS remaining,
       if(remaining < 0, 0, (2 * remaining + n_active) // (2 * n_active)) / 100 AS pv
FROM on_sale LEFT JOIN ticks USING (date_from, id_product)
