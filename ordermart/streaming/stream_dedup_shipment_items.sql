-- One record per existing shipment and order line scanned into it.
SELECT DISTINCT shipment_id, order_item_id, shipments.order_id AS shipment_order_id, shipment_date,
       shipment_tracking_number
FROM shipment_items JOIN shipments USING (shipment_id)
