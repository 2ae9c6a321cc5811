SELECT date_from, id_product, sum(amount) AS ordered, sum(fact) AS delivered,
       100 * delivered / nullif(ordered, 0) AS supply
FROM $order_lines JOIN windows ON date_due >= date_from AND date_due < date_to
GROUP BY date_from, id_product
