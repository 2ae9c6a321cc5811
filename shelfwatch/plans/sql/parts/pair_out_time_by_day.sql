-- Every assortment pair and day reported on with the microseconds of its store episodes in that day.
SELECT id_product, id_storepoint, name_product, date_from::DATE AS stock_day,
       coalesce(sum(epoch_us(least(episode_end, date_to)) - epoch_us(greatest(episode_start, date_from)))
           FILTER (episode_start < date_to AND episode_end > date_from), 0) AS out_micros
FROM $active_assortment LEFT JOIN $store_outage_episodes USING (id_product, id_storepoint), $report_days
GROUP BY ALL
