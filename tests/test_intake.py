"""Tests for data ingestion: CSV extracts, quarantine, masking and sampling."""

import hashlib
import math
from itertools import product

import pytest

from ordermart.quality.quarantine import import_orders, quarantine_customer_rows
from ordermart.session import override_settings
from ordermart.sources.extract import write_extract
from ordermart.sources.mart import Mart
from ordermart.sources.masking import MASKED_FEED, mask_customer_secrets
from ordermart.sources.sampling import sample_linked_orders
from ordermart.sources.schemas import ROW_ID_COLUMNS
from ordermart.sources.tables import SourceTables
from tests.support import LOW_HOT_KEY_LIMITS, Source, sort_rows, collect_sorted_rows

HEADER = "order_id,customer_id,order_status_code,date_order_placed,order_details"


def test_extract_round_trip_is_lossless(spark, source, tmp_path):
    # Synthetic strings built from tokens that commonly break CSV parsers.
    tokens = [
        "",
        " ",
        ",",
        '"',
        '""',
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "\0",
        "#",
        "NULL",
        "é🙂",
    ]
    tokens += ["\N{BYTE ORDER MARK}", "\N{LINE SEPARATOR}", "\\N"]
    texts = [None, "x" * 300_000, *map("".join, product(tokens, repeat=3))]
    timestamps = [
        None,
        "2016-03-13 02:30",
        "2016-12-31 23:59:59.999999",
        "0001-01-01 00:00:00.000001",
    ]
    orders = [
        {
            "order_id": n - 2**62,
            "order_status_code": texts[n // 2],
            "date_order_placed": timestamps[n % len(timestamps)],
            "order_details": text,
        }
        for n, text in enumerate(texts)
    ]
    orders_df = SourceTables(spark, source.add(customer_orders=orders).path)[
        "customer_orders"
    ]
    write_extract(orders_df.repartition(3), str(tmp_path / "extract"))
    imported_df = import_orders(spark, str(tmp_path / "extract"))
    assert imported_df.count() == len(orders)
    assert (
        collect_sorted_rows(
            orders_df.exceptAll(imported_df.drop("accepted")), "order_details"
        )
        == []
    )


def test_invalid_and_malformed_records_are_quarantined(spark, tmp_path, target):
    # These test records are deliberately malformed.
    malformed = ["three,,,,", "4,,,next Tuesday,", "5,1", "6,,,,too,many"]
    records = [HEADER, f"1,,,,{'🙂' * 100}   ", f"2,,,,{'x' * 101}", *malformed]
    (tmp_path / "orders.csv").write_text("\n".join(records) + "\n", encoding="utf-8")
    import_orders(spark, str(tmp_path / "orders.csv"), target)

    mart = Mart(spark, target)
    accepted_df = mart.read("accepted/customer_orders")
    assert (accepted_df.columns, collect_sorted_rows(accepted_df, "order_id")) == (
        HEADER.split(","),
        [(1,)],
    )
    quarantined_rows = collect_sorted_rows(
        mart.read("quarantine/customer_orders"), "reasons", "unreadable_record"
    )
    assert [(reasons, text and text.strip()) for reasons, text in quarantined_rows] == [
        ("length:order_details", None),
        *(("unreadable", record) for record in sorted(malformed)),
    ]


def test_every_feed_row_is_accepted_unchanged_or_quarantined(
    spark, mixed_source, target
):
    quarantine_customer_rows(spark, mixed_source.path, target)
    mart = Mart(spark, target)
    feed_df = SourceTables(spark, mixed_source.path)["staging_customers"]
    accepted_df = mart.read("accepted/customers")
    quarantined_df = mart.read("quarantine/customers")
    assert not accepted_df.isEmpty() and not quarantined_df.isEmpty()
    assert collect_sorted_rows(
        accepted_df.unionByName(quarantined_df.drop("reasons"))
    ) == collect_sorted_rows(feed_df.distinct())
    assert quarantined_df.filter("reasons = ''").isEmpty()


def test_masked_feed_contains_no_plaintext_secrets(spark, source, target):
    # The password and card number are fake test values.
    secrets = {"login_password": "pässword ", "credit_card_number": "0000-1111-2222"}
    source.add(staging_customers=[{"stage_id": 1, "batch_at": "2016-02-01", **secrets}])
    mask_customer_secrets(spark, source.path, target, salt="pepper")
    (row,) = Mart(spark, target).read(MASKED_FEED).collect()
    assert not set(secrets.values()) & set(row)
    assert row.password_digest == hashlib.sha256("pepperpässword ".encode()).hexdigest()
    assert row.card_last4 == "2222"


@pytest.mark.parametrize("limits", [{}, LOW_HOT_KEY_LIMITS], ids=["even", "hot"])
def test_sample_contains_exactly_the_rows_related_to_sampled_orders(
    spark, mixed_source, target, limits
):
    with override_settings(spark, limits):
        sampled_ids = collect_sorted_rows(
            sample_linked_orders(spark, mixed_source.path, target, rate=0.3)
        )
    order_ids = ", ".join(
        str(row_id) for table, row_id in sampled_ids if table == "customer_orders"
    )
    order_filter = f"order_id IN ({order_ids})"
    item_filter = (
        f"order_item_id IN (SELECT order_item_id FROM order_items WHERE {order_filter})"
    )
    customer_filter = (
        f"customer_id IN (SELECT customer_id FROM customer_orders WHERE {order_filter})"
    )
    table_filters = {
        "customer_orders": order_filter,
        "order_items": order_filter,
        "invoices": order_filter,
        "customers": customer_filter,
        "customer_payment_methods": customer_filter,
        "products": f"product_id IN (SELECT product_id FROM order_items WHERE {order_filter})",
        "payments": f"invoice_number IN (SELECT invoice_number FROM invoices WHERE {order_filter})",
        "shipment_items": item_filter,
        "shipments": f"shipment_id IN (SELECT shipment_id FROM shipment_items WHERE {item_filter})",
        "ref_codes": "true",
    }
    expected_ids = []
    for table, condition in table_filters.items():
        expected = sort_rows(mixed_source.rows(f"FROM {table} WHERE {condition}"))
        assert collect_sorted_rows(SourceTables(spark, target)[table]) == expected
        expected_ids += [(table, row[0]) for row in expected if table in ROW_ID_COLUMNS]
    assert sampled_ids == sorted(expected_ids)


def test_sample_has_expected_size_and_depends_only_on_seed(spark, source, tmp_path):
    def collect_sample(dataset, seed):
        return collect_sorted_rows(sample_linked_orders(spark, dataset.path, seed=seed))

    orders = [{"order_id": 10 * n} for n in range(10_000)]
    reversed_source = Source.empty(tmp_path / "backwards").add(
        customer_orders=orders[::-1]
    )
    sample = collect_sample(source.add(customer_orders=orders), seed=1)
    assert len(sample) == pytest.approx(1000, abs=1.2 * math.sqrt(len(orders)))
    assert (
        sample
        == collect_sample(reversed_source, seed=1)
        != collect_sample(source, seed=2)
    )
