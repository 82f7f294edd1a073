"""Detect skew in one-to-many relationships: keys with too many child rows for one task."""

from functools import cached_property, partial

from pyspark.sql import DataFrame

from ordermart.operators.repeats import count_copies
from ordermart.operators.sizing import has_hot_key
from ordermart.session import run_concurrently
from ordermart.sources.tables import Tables

LINK_COLUMNS = ("shipment_id", "order_item_id")


class HotEdges:
    """Hot key checks for each relationship, evaluated on first access and cached."""

    def __init__(self, tables: Tables):
        self._tables = tables

    def probed(self, *check_names: str) -> "HotEdges":
        """Eagerly run the named checks concurrently and return self."""
        spark = self._tables["order_items"].sparkSession
        run_concurrently(spark, *(partial(getattr, self, name) for name in check_names))
        return self

    @cached_property
    def lines(self) -> bool:
        """Whether order lines are skewed on `order_id`, including null keys."""
        return has_hot_key(self._tables["order_items"], "order_id", nulls=True)

    @cached_property
    def invoices(self) -> bool:
        """Whether invoices are skewed on `order_id`."""
        return has_hot_key(self._tables["invoices"], "order_id")

    @cached_property
    def payments(self) -> bool:
        """Whether payments are skewed on `invoice_number`."""
        return has_hot_key(self._tables["payments"], "invoice_number")

    @cached_property
    def billing(self) -> bool:
        """Whether either payments or invoices are skewed."""
        return self.payments or self.invoices

    @cached_property
    def methods(self) -> bool:
        """Whether stored payment methods are skewed on `customer_id`."""
        return has_hot_key(self._tables["customer_payment_methods"], "customer_id")

    @cached_property
    def shipments(self) -> bool:
        """Whether shipment links are skewed on `order_item_id`."""
        return has_hot_key(self._tables["shipment_items"], "order_item_id")

    @cached_property
    def cargo(self) -> bool:
        """Whether shipment links are skewed on `shipment_id`."""
        return has_hot_key(self._tables["shipment_items"], "shipment_id")

    @cached_property
    def link_copies(self) -> bool:
        """Whether any shipment link has enough duplicates to be a hot key."""
        return self.shipments and has_hot_key(
            self._tables["shipment_items"], *LINK_COLUMNS
        )


def prepare_shipment_links(
    tables: Tables, hot_edges: HotEdges | None = None
) -> DataFrame:
    """Return order line to shipment links for joining. Each row represents `copies` source rows."""
    links = tables["shipment_items"].select(*LINK_COLUMNS)
    return count_copies(links, (hot_edges or HotEdges(tables)).link_copies)
