-- The problems of each shipment link.
WITH tested AS (
    SELECT link.shipment_id, link.order_item_id,
           shipment.shipment_id IS NULL AS no_shipment, line.order_item_id IS NULL AS no_item,
           count(*) OVER (PARTITION BY link.shipment_id, link.order_item_id) > 1 AS repeated,
           link.order_id <> line.order_id AS link_order,
           shipment.order_id <> line.order_id AS shipment_order,
           invoice.order_id <> line.order_id AS invoice_order,
           shipment_date < date_order_placed AS before_order
    FROM shipment_items link
    LEFT JOIN shipments shipment ON shipment.shipment_id = link.shipment_id
    LEFT JOIN invoices invoice ON invoice.invoice_number = shipment.invoice_number
    LEFT JOIN order_items line ON line.order_item_id = link.order_item_id
    LEFT JOIN customer_orders head ON head.order_id = line.order_id
)
SELECT DISTINCT shipment_id, order_item_id, problem
FROM tested UNPIVOT (holds FOR problem IN (COLUMNS(* EXCLUDE (shipment_id, order_item_id))))
WHERE holds
