-- The declared rules that each staged product row breaks.
SELECT DISTINCT stage_id, product_id, reasons = '' AS accepted, reasons
FROM (
    SELECT stage_id, product_id, concat_ws(',',
        if(length(rtrim(product_color, ' ')) > 50, 'length:product_color', NULL),
        if(length(rtrim(product_description, ' ')) > 100, 'length:product_description', NULL),
        if(length(rtrim(product_name, ' ')) > 100, 'length:product_name', NULL),
        if(length(rtrim(product_size, ' ')) > 10, 'length:product_size', NULL),
        if(length(rtrim(product_type_code, ' ')) > 10, 'length:product_type_code', NULL),
        if(product_color IS NULL, 'null:product_color', NULL),
        if(product_id IS NULL, 'null:product_id', NULL),
        if(product_name IS NULL, 'null:product_name', NULL),
        if(product_price IS NULL, 'null:product_price', NULL),
        if(product_type_code IS NULL, 'null:product_type_code', NULL)
    ) AS reasons
    FROM staging_products
)
