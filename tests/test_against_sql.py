"""Check every job that has reference SQL against it, on both typical and edge-case rows."""

import pytest

from ordermart.cli import jobs
from tests.support import SQL_FILES, assert_matches_sql

# Tables and join keys that trigger the alternative plan in jobs with hot-key handling.
JOIN_KEYS = [
    ("payments", "invoice_number"),
    ("customer_payment_methods", "customer_id"),
    ("shipment_items", "shipment_id", "order_item_id"),
]


@pytest.mark.parametrize("job", SQL_FILES)
def test_job_matches_reference_sql(spark, mixed_source, job):
    assert_matches_sql(jobs()[job](spark, mixed_source.path), mixed_source, job)


@pytest.mark.parametrize(
    "job",
    [
        "check_not_null",
        "profile_text_columns",
        "stage_join_coverage",
        "daily_backlog",
        "stream_invoice_payments",
    ],
)
def test_job_handles_empty_tables(spark, source, job):
    assert_matches_sql(jobs()[job](spark, source.path), source, job, may_be_empty=True)
