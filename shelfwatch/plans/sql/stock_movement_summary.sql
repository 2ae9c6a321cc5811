SELECT id_product, date_trunc('week', date_event)::DATE AS week_start, count(*) AS n_events,
       sum(sold)::BIGINT AS units_sold, sum(received)::BIGINT AS units_received,
       sum(written_off)::BIGINT AS units_written_off, sum(change)::BIGINT AS net_change
FROM $item_changes
GROUP BY ALL
