SELECT id_product, id_storepoint, count(spell_start) AS n_spells,
       coalesce(sum(epoch_us(spell_end) - epoch_us(spell_start)), 0) / 1e6 AS covered_seconds,
       100 * covered_seconds / epoch(date_to - date_from) AS sale_share
FROM $active_assortment LEFT JOIN $sale_spells USING (id_product, id_storepoint), windows
GROUP BY id_product, id_storepoint, date_from, date_to
