-- The shipments that carry an order line.
SELECT shipment_id, order_id AS shipment_order_id, invoice_number, shipment_tracking_number
FROM shipments
WHERE shipment_id IN (SELECT shipment_id FROM shipment_items JOIN order_items USING (order_item_id))
