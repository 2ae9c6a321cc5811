WITH levels AS (
    SELECT id_product, id_storepoint, sum(
        greatest(instock_count, 0)::HUGEINT
            * greatest(epoch_us(least(next_event, date_to)) - epoch_us(greatest(date_event, date_from)), 0)
    ) / any_value(epoch_us(date_to) - epoch_us(date_from)) AS weighted_level
    FROM $item_changes, windows
    GROUP BY ALL
)
SELECT id_product, id_storepoint, coalesce(weighted_level, 0) AS mean_level, units_sold,
       56 * mean_level / nullif(units_sold, 0) AS cover_days, 0.8 * shortest AS usable_days,
       cover_days > usable_days AS at_risk
FROM $lost_demand_estimate
LEFT JOIN levels USING (id_product, id_storepoint)
LEFT JOIN (SELECT id_product, min(shelf_days) AS shortest FROM $shelf_life_days GROUP BY ALL) USING (id_product)
