"""Create a small, referentially consistent sample of the source for test loads."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from ordermart.operators.joins import lookup, union_all, filter_referenced
from ordermart.operators.repeats import count_copies, repeat_rows
from ordermart.session import run_concurrently
from ordermart.sources.hot_edges import HotEdges
from ordermart.sources.schemas import ROW_ID_COLUMNS
from ordermart.sources.storage import new_temp_path
from ordermart.sources.tables import SourceTables

# (table, sampled upstream table, join key) in dependency order. Steps in a wave run concurrently.
WAVES = (
    (
        ("order_items", "customer_orders", "order_id"),
        ("invoices", "customer_orders", "order_id"),
        ("customers", "customer_orders", "customer_id"),
    ),
    (
        ("products", "order_items", "product_id"),
        ("shipment_items", "order_items", "order_item_id"),
        ("payments", "invoices", "invoice_number"),
        ("customer_payment_methods", "customers", "customer_id"),
    ),
    (("shipments", "shipment_items", "shipment_id"),),
)


def sample_linked_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    rate: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write a deterministic sample of orders and their related rows, and return the sampled IDs.

    `target` can then be used as a source folder for loading the mart. It must not already contain
    the tables. At a given rate, selection depends only on the seed and the order ID.
    """
    tables = SourceTables(spark, source)
    output_path = target or new_temp_path(spark, "sample")
    sampled_tables = SourceTables(spark, output_path)

    def write_table(name: str, df: DataFrame) -> None:
        df.select(*tables[name].columns).write.parquet(f"{output_path}/{name}.parquet")

    def copy_related_rows(name: str, upstream: str, join_key: str) -> None:
        if join_key == ROW_ID_COLUMNS.get(name):
            write_table(
                name,
                filter_referenced(tables[name], sampled_tables[upstream], join_key),
            )
        elif name == "shipment_items" and HotEdges(tables).link_copies:
            links = lookup(
                count_copies(tables[name]),
                sampled_tables[upstream],
                join_key,
                "left_semi",
            )
            write_table(name, repeat_rows(links, "copies", hot=True))
        else:
            write_table(
                name,
                lookup(tables[name], sampled_tables[upstream], join_key, "left_semi"),
            )

    hash_fraction = shiftrightunsigned(xxhash64(lit(seed), "order_id"), 11) / 2**53
    run_concurrently(
        spark,
        partial(
            write_table,
            "customer_orders",
            tables["customer_orders"].filter(hash_fraction < rate),
        ),
        partial(write_table, "ref_codes", tables["ref_codes"]),
    )
    for wave in WAVES:
        run_concurrently(spark, *(partial(copy_related_rows, *step) for step in wave))

    table_names = ["customer_orders", *(name for wave in WAVES for name, _, _ in wave)]
    return union_all(
        sampled_tables[name].selectExpr(
            f"'{name}' AS table_name", f"{ROW_ID_COLUMNS[name]} AS row_id"
        )
        for name in table_names
        if name in ROW_ID_COLUMNS
    )
