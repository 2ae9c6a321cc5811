-- The hub events of known products with their largest quantum, their rank by id and the next one's time.
SELECT event.id, offer.id_product, date_event, instock_count, coalesce(largest, 1) AS quantum,
       row_number() OVER timeline AS position, lead(date_event) OVER timeline AS next_event
FROM hub_history event
JOIN provider_products offer ON offer.id = event.id_providerproduct
LEFT JOIN (SELECT id_product, max(coalesce(quantum, 1)) AS largest FROM $hub_unit_quantum GROUP BY ALL)
    USING (id_product)
WHERE offer.id_product IN (SELECT id FROM products)
WINDOW timeline AS (PARTITION BY offer.id_product ORDER BY event.id)
