WITH RECURSIVE links AS (
    SELECT product_a AS here, product_b AS there FROM $co_outage_pairs
    UNION ALL
    SELECT product_b, product_a FROM $co_outage_pairs
),
reachable(id_product, other) AS (
    SELECT here, here FROM links
    UNION
    SELECT id_product, there FROM reachable JOIN links ON here = other
)
SELECT id_product, min(other) AS cluster_id, count(*) OVER (PARTITION BY min(other)) AS cluster_size
FROM reachable
GROUP BY id_product
