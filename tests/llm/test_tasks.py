"""Test the mechanisms that limit memory usage in Python tasks."""

from ordermart.llm import bpe, queries
from ordermart.llm.tasks import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    map_groups,
    map_partitions,
    group_batch_limit,
)
from ordermart.session import override_settings
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import collect_sorted_rows


def get_max_batch_size(spark):
    df = spark.range(3_000, numPartitions=1).selectExpr(
        "rpad(string(id), 10000) AS text"
    )
    sizes_df = map_partitions(
        df, lambda batches: ([[batch.nbytes]] for batch in batches), "size long"
    )
    return max(row.size for row in sizes_df.collect())


def test_batches_respect_default_and_session_byte_limits(spark):
    assert 0.9 * BATCH_BYTES < get_max_batch_size(spark) < 1.1 * BATCH_BYTES
    with override_settings(spark, {BATCH_BYTES_SETTING: "100000"}):
        assert get_max_batch_size(spark) < 120_000


def test_single_worker_round_trip_matches_encode_then_decode(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, "a, b " * 150_000, *EDGE_CASE_TEXTS]
    ).coalesce(1)
    vocabulary = queries.standard_vocabulary()
    expected_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    assert collect_sorted_rows(
        bpe.round_trip(docs_df, vocabulary)
    ) == collect_sorted_rows(expected_df)


def test_group_uses_single_batch_unless_session_overrides_limit(spark):
    df = spark.range(1_200).selectExpr(
        "id DIV 1200 AS key", "rpad(string(id), 10000) AS text"
    )

    def count_batches(max_bytes):
        with override_settings(
            spark, {BATCH_BYTES_SETTING: str(max_bytes)}
        ), group_batch_limit(spark):
            return (
                map_groups(
                    df, "key", lambda table: [[table["text"].num_chunks]], "n long"
                )
                .first()
                .n
            )

    assert count_batches(BATCH_BYTES) == 1
    assert count_batches(BATCH_BYTES + 1) == 2
