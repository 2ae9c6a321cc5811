-- Usable time is compared in hours and tenths, so that a value on a limit is exactly on it.
SELECT id_product, hours / 24 AS shelf_days,
       CASE WHEN 8 * hours < 3 * 240 THEN 2 WHEN 8 * hours < 15 * 240 THEN 2.5 WHEN 8 * hours < 30 * 240 THEN 3
            ELSE 3.5 END::DOUBLE AS cap
FROM (
    SELECT id_product, if(unit_hours IS NULL, 9999 * 24, shelflife::BIGINT * unit_hours) AS hours
    FROM storage_conditions
    LEFT JOIN (VALUES (8, 8760), (9, 730), (10, 24), (11, 1), (12, 24)) AS units(id_shelflifewunit, unit_hours)
        USING (id_shelflifewunit)
)
