"""Initial loads of the customer, product, shipment and invoice-payment dimensions.

A dimension contains the members referenced by the staged order lines. They can be extracted from
the staging table or, to skip staging, from the source tables using semi joins. A standalone load
assigns new surrogate keys, so it is rejected once a fact table references the existing ones.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import min_by, struct

from ordermart.model import (
    ACCOUNT_COLUMNS,
    CUSTOMERS,
    FACT_LOADS,
    INVOICE_PAYMENTS,
    NEXT_FACT_KEY,
    NO_PAYMENT_ID,
    NOT_AVAILABLE,
    ORDERS,
    PAYMENT_METHOD_COLUMNS,
    PRODUCT_COLUMNS,
    PRODUCTS,
    SHIPMENTS,
    StarTable,
)
from ordermart.operators.codes import decode
from ordermart.operators.joins import left_join_many, lookup, filter_referenced
from ordermart.operators.keys import pre_deduplicate
from ordermart.plans.publishing import (
    KeyIntegrityError,
    validate_and_publish,
    write_with_surrogate_keys,
)
from ordermart.sources.hot_edges import HotEdges, prepare_shipment_links
from ordermart.sources.mart import Mart
from ordermart.sources.tables import SourceTables, Tables


def load_dim_customers(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load one current row, with a surrogate key, per customer that has an order line.

    Each row includes the customer's stored payment method with the lowest id. Values that violate
    a constraint are loaded unchanged and reported in `quality/dim_customers`.
    """
    return _load_dimension(Mart(spark, target), CUSTOMERS, SourceTables(spark, source))


def load_dim_products(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load one current row, with a surrogate key, per product that has an order line.

    Unknown type codes become null and missing sizes become 'N/A'. Values that violate a constraint
    are loaded unchanged and reported in `quality/dim_products`.
    """
    return _load_dimension(Mart(spark, target), PRODUCTS, SourceTables(spark, source))


def load_dim_shipments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load one row, with a surrogate key, per shipment that contains an order line.

    The order and invoice references are taken from the shipment record without validation.
    """
    return _load_dimension(Mart(spark, target), SHIPMENTS, SourceTables(spark, source))


def load_dim_invoice_payments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load one row, with a surrogate key, per invoice and payment for orders that have lines.

    An invoice with no payments gets one row with payment id 0.
    """
    return _load_dimension(
        Mart(spark, target), INVOICE_PAYMENTS, SourceTables(spark, source)
    )


def prepare_customers(tables: Tables) -> DataFrame:
    """Return every account with its first stored payment method, if any."""
    methods = _select_first_payment_method(
        tables["customer_payment_methods"].drop("payment_method_details")
    )
    decoded = decode(methods, tables["ref_codes"], "payment_method")
    accounts = tables["customers"].join(decoded, "customer_id", "left")
    return accounts.select("customer_id", *ACCOUNT_COLUMNS, *PAYMENT_METHOD_COLUMNS)


def prepare_products(tables: Tables) -> DataFrame:
    """Return every product with its resolved type code and a placeholder for a missing size."""
    products = decode(tables["products"], tables["ref_codes"], "product_type")
    return products.select("product_id", *PRODUCT_COLUMNS).fillna(
        {"product_size": NOT_AVAILABLE}
    )


def get_orders_with_lines(tables: Tables) -> DataFrame:
    return filter_referenced(
        tables["customer_orders"], tables["order_items"], "order_id"
    )


def get_matched_shipment_links(tables: Tables) -> DataFrame:
    """Return the shipment links that reference an existing order line."""
    return prepare_shipment_links(tables).join(
        tables["order_items"], "order_item_id", "left_semi"
    )


def build_reset_markers(loaded_tables: Iterable[StarTable]) -> dict[str, None]:
    """Marks that say that freshly keyed tables continue no earlier history, keys or loads."""
    markers_by_table = {
        CUSTOMERS: [CUSTOMERS.history],
        PRODUCTS: [PRODUCTS.history],
        ORDERS: [NEXT_FACT_KEY, FACT_LOADS],
    }
    return {
        marker: None
        for table in loaded_tables
        for marker in markers_by_table.get(table, [])
    }


def _load_dimension(mart: Mart, table: StarTable, tables: Tables) -> DataFrame:
    if ORDERS.name in mart:
        raise KeyIntegrityError(
            f"the fact uses the keys of {table.label}; reload the whole star"
        )
    written = {
        table: write_with_surrogate_keys(mart, table, FROM_SOURCES[table](tables))
    }
    validate_and_publish(mart, written, build_reset_markers(written))
    return mart.read(table.name)


def _select_first_payment_method(df: DataFrame) -> DataFrame:
    """Return each customer's row with the lowest payment method id, which may be null."""
    value_cols = [name for name in df.columns if name != "customer_id"]
    first_row = min_by(struct(*value_cols), struct("customer_payment_id")).alias(
        "first"
    )
    customers = df.dropna(subset="customer_id").groupBy("customer_id").agg(first_row)
    return customers.select("customer_id", "first.*")


def _get_customers_with_orders(tables: Tables) -> DataFrame:
    return filter_referenced(
        prepare_customers(tables), get_orders_with_lines(tables), "customer_id"
    )


def _get_ordered_products(tables: Tables) -> DataFrame:
    return filter_referenced(
        prepare_products(tables), tables["order_items"], "product_id"
    )


def _get_shipments_with_lines(tables: Tables) -> DataFrame:
    shipments = filter_referenced(
        tables["shipments"], get_matched_shipment_links(tables), "shipment_id"
    )
    return shipments.withColumnRenamed("order_id", "shipment_order_id")


def _get_invoice_payments(tables: Tables) -> DataFrame:
    orders = get_orders_with_lines(tables).select("order_id")
    invoices = lookup(tables["invoices"], orders, "order_id", "left_semi")
    payments = tables["payments"].select("invoice_number", "payment_id")
    invoice_payments = left_join_many(
        invoices, payments, "invoice_number", HotEdges(tables).payments
    )
    decoded = decode(invoice_payments, tables["ref_codes"], "invoice_status")
    return decoded.fillna({"payment_id": NO_PAYMENT_ID})


def _extract_staged_members(staged: DataFrame, key: str, *columns: str) -> DataFrame:
    """Select dimension columns from staging, pre-deduplicated to about one order line per key."""
    members = staged.select(key, *columns, "order_item_id").dropna(subset=key)
    return pre_deduplicate(members, key, "order_item_id")


def _extract_staged_customers(staged: DataFrame) -> DataFrame:
    accounts = _extract_staged_members(
        staged, "customer_id", *ACCOUNT_COLUMNS, *PAYMENT_METHOD_COLUMNS
    )
    return _select_first_payment_method(accounts)


def _extract_staged_products(staged: DataFrame) -> DataFrame:
    return _extract_staged_members(staged, "product_id", *PRODUCT_COLUMNS).distinct()


def _extract_staged_shipments(staged: DataFrame) -> DataFrame:
    shipments = staged.dropna(subset="shipment_id").selectExpr(
        "shipment_id",
        "shipment_order_id",
        "shipment_invoice_number AS invoice_number",
        "shipment_tracking_number",
    )
    return shipments.distinct()


def _extract_staged_invoice_payments(staged: DataFrame) -> DataFrame:
    invoice_payments = staged.dropna(subset="invoice_number").selectExpr(
        "invoice_number",
        "invoice_order_id AS order_id",
        "rsc_invoice_status_code AS invoice_status_code",
        "payment_id",
        "invoice_status_description",
    )
    return invoice_payments.fillna({"payment_id": NO_PAYMENT_ID}).distinct()


FROM_SOURCES: dict[StarTable, Callable[[Tables], DataFrame]] = {
    CUSTOMERS: _get_customers_with_orders,
    PRODUCTS: _get_ordered_products,
    SHIPMENTS: _get_shipments_with_lines,
    INVOICE_PAYMENTS: _get_invoice_payments,
}
FROM_STAGING: dict[StarTable, Callable[[DataFrame], DataFrame]] = {
    CUSTOMERS: _extract_staged_customers,
    PRODUCTS: _extract_staged_products,
    SHIPMENTS: _extract_staged_shipments,
    INVOICE_PAYMENTS: _extract_staged_invoice_payments,
}
