"""Generate small source tables that cover the edge cases the sources may contain.

Only ids are unique and non-null. All other columns are sampled from small value pools, so that
nulls, ties, duplicates, dangling foreign keys and boundary dates occur in many combinations.
"""

import random
from datetime import timedelta

from ordermart.sources.schemas import (
    REEXTRACTED_TABLES,
    LATER_EXTRACT_PREFIX,
    ROW_ID_COLUMNS,
)
from tests.support import parse_timestamp, get_source_columns

ROW_COUNTS = {
    "order_items": 240,
    "customer_orders": 60,
    "products": 12,
    "customers": 30,
    "customer_payment_methods": 30,
    "invoices": 60,
    "payments": 120,
    "shipments": 60,
    "shipment_items": 200,
    "staging_customers": 150,
    "staging_products": 100,
}
TABLES_WITH_DUPLICATES = ("shipment_items", "staging_customers", "staging_products")
DANGLING_IDS = [-(2**62), 2**62]

TIMESTAMPS = [
    "2015-12-31 23:59:59.999999",
    "2016-01-01",
    "2016-03-13 02:30",
    "2016-07-01",
    "2016-07-01 02:00",
    "2016-09-01",
    "2016-10-01",
    "2016-12-30 23:59:59.999999",
    "2016-12-31",
    "2017-01-01",
]
DELAYS = [
    *[timedelta(0)] * 3,
    timedelta(seconds=600),
    timedelta(seconds=600, microseconds=1),
    timedelta(days=30),
    timedelta(days=30, microseconds=1),
]
BATCH_TIMESTAMPS = [
    "2016-01-01",
    "2016-03-13 02:30",
    "2016-07-01 02:00",
    "2016-07-01 02:00:00.25",
]

AMOUNTS = ["0", "0.0001", "9.99", "9.99", "-9.99", "33.3333", "1234567.8901"]
QUANTITIES = [0, 1, 1, 3, -2, 2**31 - 1]
# All names, addresses, passwords and card numbers here are synthetic test data.
TEXTS = ["", "  ", "Ann", "ann ", " ANN", "Anne", "N/A", "NULL", "Zoë", "Жанна"]
TEXTS += ["🙂" * 50, "x" * 101]
CHOICES = {
    "organisation_or_person": ["O", "P", "p ", " P", "", "Org"],
    "email_address": [
        "a@example.com",
        " A@example.com",
        "",
        *(f"{c}@example.com" for c in "bcde"),
    ],
    "phone_number": [
        "555-0100",
        "(555) 0100",
        "none",
        *(f"555-01{n}" for n in range(10, 30)),
    ],
    "credit_card_number": [
        "0000-1111-2222",
        "000011112222",
        "1234",
        "12345",
        "",
        "9" * 51,
    ],
    "address_line1": ["1 Test Road", " 1 test road ", ""],
    "town_city": ["Exampleton", "EXAMPLETON ", "y" * 50 + "  "],
    "product_type_code": [
        "BOOKS",
        "books ",
        "OFFICE",
        " OFFICE",
        "OPEN",
        "NOT A KNOWN TYPE",
    ],
    "order_status_code": ["OPEN", "open ", "COMPLETE", "PAID", ""],
    "order_item_status_code": [
        "OPEN",
        "RETURNED",
        "returned ",
        "CANCELLED",
        "cancelled",
        "LOST",
    ],
    "invoice_status_code": ["ISSUED", "PAID", "paid ", "VOID", "void", "z" * 51],
    "payment_method_code": ["CARD", "card", "BANK", "COD  ", "CRYPTO"],
}


def generate_edge_case_tables(seed):
    """Generate rows for every table except the code table. Ids never collide with sample data."""
    rng = random.Random(seed)
    ids = {
        ROW_ID_COLUMNS[table]: [
            -n if n % 2 == 0 else 2**60 + 41 * n for n in range(count)
        ]
        for table, count in ROW_COUNTS.items()
        if table not in TABLES_WITH_DUPLICATES
    }

    def generate_value(column, dtype):
        if column == "batch_at":
            return rng.choice(BATCH_TIMESTAMPS)
        if rng.random() < 0.12:
            return None
        if column in ids:
            hot_keys = ids[column][:2] * (len(ids[column]) // 8)
            return rng.choice(ids[column] + hot_keys + DANGLING_IDS)
        if dtype == "timestamp_ntz":
            return parse_timestamp(rng.choice(TIMESTAMPS)) + rng.choice(DELAYS)
        numeric_choices = {"decimal": AMOUNTS, "int": QUANTITIES}
        return rng.choice(numeric_choices.get(dtype) or CHOICES.get(column, TEXTS))

    def generate_rows(table):
        column_types, rows = get_source_columns(table), []
        for n in range(ROW_COUNTS[table]):
            row = {
                column: generate_value(column, dtype)
                for column, dtype in column_types.items()
            }
            if rows and rng.random() < 0.5:
                # Near-duplicates of earlier rows simulate small updates, reverts and double postings.
                changed_columns = {rng.choice(list(column_types)), "batch_at"}
                row |= {
                    c: v
                    for c, v in rng.choice(rows).items()
                    if c not in changed_columns
                }
            if table in ROW_ID_COLUMNS:
                id_column = ROW_ID_COLUMNS[table]
                row[id_column] = ids[id_column][n] if id_column in ids else -n
            elif None in (row["shipment_id"], row["order_item_id"]):
                continue
            rows.append(row)
        if table in TABLES_WITH_DUPLICATES:
            rows += rng.sample(rows, 20) + [rng.choice(rows)] * 40
        return rows

    def generate_later_extract(table):
        """Keep most rows unchanged; update one column in some, delete some, copy some to new ids."""
        column_types = get_source_columns(table)
        id_column = ROW_ID_COLUMNS[table]
        rows = []
        for row in tables[table]:
            column = rng.choice(list(column_types)[1:])
            random_draw = rng.random()
            if random_draw < 0.9:
                rows.append(
                    row | {column: generate_value(column, column_types[column])}
                    if random_draw < 0.3
                    else row
                )
            if random_draw > 0.8:
                rows.append(row | {id_column: 2**50 + len(rows)})
        return rows

    tables = {table: generate_rows(table) for table in ROW_COUNTS}
    return tables | {
        LATER_EXTRACT_PREFIX + table: generate_later_extract(table)
        for table in REEXTRACTED_TABLES
    }
