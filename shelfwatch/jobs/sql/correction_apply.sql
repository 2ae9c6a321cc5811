-- windows: run_window
SELECT id, id_product, offer.purchase_correctioncoef AS previous_coef,
       coalesce(k, offer.purchase_correctioncoef) AS purchase_correctioncoef, k IS NOT NULL AS updated
FROM provider_products offer
LEFT JOIN (SELECT id_product, min(k) AS k FROM $correction_by_run GROUP BY ALL) USING (id_product)
