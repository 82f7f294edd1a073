"""Declared schemas of the order-processing extracts and of the two change feeds."""

SCHEMAS = {
    "order_items": """
        order_item_id bigint, order_id bigint, product_id bigint, order_item_status_code string,
        order_item_quantity int, order_item_price decimal(19,4)""",
    "customer_orders": """
        order_id bigint, customer_id bigint, order_status_code string,
        date_order_placed timestamp_ntz, order_details string""",
    "products": """
        product_id bigint, product_type_code string, product_name string,
        product_price decimal(19,4), product_color string, product_size string,
        product_description string""",
    "customers": """
        customer_id bigint, organisation_or_person string, organisation_name string,
        gender string, first_name string, middle_initial string, last_name string,
        email_address string, login_name string, login_password string, phone_number string,
        address_line1 string, address_line2 string, address_line3 string, address_line4 string,
        town_city string, county string, country string""",
    "customer_payment_methods": """
        customer_payment_id bigint, customer_id bigint, payment_method_code string,
        credit_card_number string, payment_method_details string""",
    "invoices": """
        invoice_number bigint, order_id bigint, invoice_status_code string,
        invoice_date timestamp_ntz""",
    "payments": """
        payment_id bigint, invoice_number bigint, payment_amount decimal(19,4),
        payment_date timestamp_ntz""",
    "shipments": """
        shipment_id bigint, order_id bigint, invoice_number bigint,
        shipment_tracking_number string, shipment_date timestamp_ntz,
        other_shipment_details string""",
    "shipment_items": "shipment_id bigint, order_item_id bigint, order_id bigint",
    "ref_codes": "code_set string, code string, description string",
    "staging_customers": """
        stage_id bigint, batch_at timestamp_ntz, changed_at timestamp_ntz, customer_id bigint,
        organisation_or_person string, organisation_name string, gender string,
        first_name string, middle_initial string, last_name string, email_address string,
        login_name string, login_password string, phone_number string, address_line1 string,
        address_line4 string, town_city string, county string, country string,
        credit_card_number string, customer_payment_id bigint, payment_method_code string,
        payment_method_description string""",
    "staging_products": """
        stage_id bigint, batch_at timestamp_ntz, changed_at timestamp_ntz, product_id bigint,
        product_type_code string, product_name string, product_price decimal(19,4),
        product_color string, product_size string, product_description string""",
}

# A later full extract of these tables is delivered alongside the originals, with this name prefix.
LATER_EXTRACT_PREFIX = "later_"
REEXTRACTED_TABLES = ("order_items", "customer_orders", "invoices", "payments")
SCHEMAS |= {LATER_EXTRACT_PREFIX + name: SCHEMAS[name] for name in REEXTRACTED_TABLES}

# The row ID column of each table. Feed rows with the same stage_id are duplicates.
ROW_ID_COLUMNS = {
    "order_items": "order_item_id",
    "customer_orders": "order_id",
    "products": "product_id",
    "customers": "customer_id",
    "customer_payment_methods": "customer_payment_id",
    "invoices": "invoice_number",
    "payments": "payment_id",
    "shipments": "shipment_id",
    "staging_customers": "stage_id",
    "staging_products": "stage_id",
}
