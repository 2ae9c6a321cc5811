-- windows: run_window
SELECT id_product, k, format(
    'update tdistributionproviderproducts set purchase_correctioncoef = {} where id_product = {};',
    coalesce(regexp_replace(k::VARCHAR, '\.0\z', ''), ''), id_product
) AS request
FROM $correction_by_run
