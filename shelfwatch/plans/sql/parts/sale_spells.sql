-- The unbroken stretches of the window in which a pair was on sale.
WITH cut AS (
    SELECT DISTINCT id_product, id_storepoint,
           greatest(date_start, date_from) AS opens, least(date_end, date_to) AS closes
    FROM $eligible_sales, windows
    WHERE opens < closes
),
marked AS (
    SELECT *, coalesce(opens > max(closes) OVER (
        PARTITION BY id_product, id_storepoint ORDER BY opens, closes ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS is_first
    FROM cut
)
SELECT id_product, id_storepoint, min(opens) AS spell_start, max(closes) AS spell_end
FROM (
    SELECT *, sum(is_first::INT) OVER (PARTITION BY id_product, id_storepoint ORDER BY opens, closes) AS spell
    FROM marked
)
GROUP BY id_product, id_storepoint, spell
