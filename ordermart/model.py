"""Star schema table definitions: columns, types, lengths, defaults and constraints."""

from dataclasses import dataclass

from ordermart.functions.money import MONEY
from ordermart.operators.constraints import Field

# Sentinel values that downstream users filter on. The exact values are part of the data contract.
NOT_AVAILABLE = "N/A"
NOT_AN_ORGANISATION = "Not Organization"
NO_CARD = "Pain in Check"
NO_PAYMENT_ID = 0
NO_PAYMENT_DATE = "1900-01-01"
OPEN_END = "2999-12-31"
OPEN_END_OF_REVISED_PRODUCT = "2999-12-30"

# Inclusive date range of the standard calendar.
CALENDAR_DAYS = ("2016-01-01", "2016-12-30")

STAGING_TABLE = "staging/order_lines"

# Markers that store the fact table's next surrogate key and the list of loads appended to it.
NEXT_FACT_KEY = "fact/orders/next_key"
FACT_LOADS = "fact/orders/loads"


@dataclass(frozen=True)
class StarTable:
    """A dimension or fact table definition, with its surrogate key and business key."""

    name: str
    key: str
    business_key: tuple[str, ...]
    fields: tuple[Field, ...] = ()
    first_key: int = 1

    @property
    def subject(self) -> str:
        """The table name without its layer prefix, e.g. 'customers'."""
        return self.name.partition("/")[2]

    @property
    def label(self) -> str:
        """The table name used in reports, e.g. 'dim_customers'."""
        return self.name.replace("/", "_")

    @property
    def history(self) -> str:
        """The name of the history table, for a versioned dimension."""
        return self.companion("history")

    @property
    def has_rules(self) -> bool:
        return any(field.breaches for field in self.fields)

    def companion(self, layer: str) -> str:
        """Return the corresponding table name in another layer, e.g. 'staging/customers'."""
        return f"{layer}/{self.subject}"

    def field(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]


ACCOUNT_FIELDS = (
    Field("organisation_or_person", length=1, allowed=("O", "P")),
    Field("organisation_name", length=50, default=NOT_AN_ORGANISATION),
    Field("gender", length=10, default=NOT_AVAILABLE),
    Field("first_name", length=50, default=NOT_AVAILABLE),
    Field("middle_initial", length=50, default=NOT_AVAILABLE),
    Field("last_name", length=50, default=NOT_AVAILABLE),
    Field("email_address", length=50),
    Field("login_name", length=50),
    Field("login_password", length=25),
    Field("phone_number", length=50),
    Field("address_line1", length=50),
    Field("address_line4", length=50, default=NOT_AVAILABLE),
    Field("town_city", length=50, required=True),
    Field("county", length=50, required=True),
    Field("country", length=50, required=True),
)
PAYMENT_METHOD_FIELDS = (
    Field("credit_card_number", length=50, default=NO_CARD),
    Field("customer_payment_id", "bigint", default=0),
    Field("payment_method_code", length=4, required=True),
    Field("payment_method_description", length=50),
)
PRODUCT_FIELDS = (
    Field("product_type_code", length=10, required=True),
    Field("product_name", length=100, required=True),
    Field("product_price", MONEY, required=True),
    Field("product_color", length=50, required=True),
    Field("product_size", length=10, default=NOT_AVAILABLE),
    Field("product_description", length=100),
)
VALIDITY_FIELDS = (
    Field("is_current", "boolean", default=True),
    Field("end_date", "timestamp_ntz", default=OPEN_END),
)

ACCOUNT_COLUMNS = tuple(field.name for field in ACCOUNT_FIELDS)
PAYMENT_METHOD_COLUMNS = tuple(field.name for field in PAYMENT_METHOD_FIELDS)
PRODUCT_COLUMNS = tuple(field.name for field in PRODUCT_FIELDS)

CUSTOMERS = StarTable(
    "dim/customers",
    key="customer_key",
    business_key=("customer_id",),
    fields=(
        Field("customer_id", "bigint", required=True),
        *ACCOUNT_FIELDS,
        *PAYMENT_METHOD_FIELDS,
        *VALIDITY_FIELDS,
    ),
)
PRODUCTS = StarTable(
    "dim/products",
    key="product_key",
    business_key=("product_id",),
    fields=(
        Field("product_id", "bigint", required=True),
        *PRODUCT_FIELDS,
        *VALIDITY_FIELDS,
    ),
)
SHIPMENTS = StarTable(
    "dim/shipments",
    key="shipment_key",
    business_key=("shipment_id",),
    fields=(
        Field("shipment_id", "bigint"),
        Field("shipment_order_id", "bigint"),
        Field("invoice_number", "bigint"),
        Field("shipment_tracking_number", length=25),
    ),
)
INVOICE_PAYMENTS = StarTable(
    "dim/invoice_payments",
    key="invoice_payment_key",
    business_key=("invoice_number", "payment_id"),
    fields=(
        Field("invoice_number", "bigint"),
        Field("order_id", "bigint"),
        Field("invoice_status_code", length=50),
        Field("payment_id", "bigint", default=NO_PAYMENT_ID),
        Field("invoice_status_description", length=50),
    ),
)
DATES = StarTable("dim/date", key="date_key", business_key=("date",))

# The fact table stores each dimension's business key alongside its surrogate key. Business keys
# are stable across versions, so grouping by customer or product needs no join.
ORDERS = StarTable(
    "fact/orders",
    key="fact_key",
    first_key=0,
    business_key=("order_item_id", "shipment_id", "invoice_number", "payment_id"),
    fields=(
        Field("customer_key", "bigint"),
        Field("product_key", "bigint"),
        Field("invoice_payment_key", "bigint"),
        Field("shipment_key", "bigint"),
        Field("date_key", "int"),
        Field("order_id", "bigint"),
        Field("order_item_id", "bigint"),
        Field("customer_id", "bigint"),
        Field("product_id", "bigint"),
        Field("shipment_id", "bigint"),
        Field("invoice_number", "bigint"),
        Field("payment_id", "bigint"),
        Field("order_item_quantity", "int"),
        Field("order_item_price", MONEY),
        Field("payment_amount", MONEY),
        Field("order_details", length=100),
        Field("date_order_placed", "timestamp_ntz"),
        Field("payment_date", "timestamp_ntz"),
        Field("shipment_date", "timestamp_ntz"),
        Field("invoice_date", "timestamp_ntz"),
    ),
)
