import pytest
from pyspark.sql.functions import col, rand

from ordermart.operators.keys import (
    key_report,
    next_key,
    pre_deduplicate,
    filter_unlisted,
    with_listed_flag,
    with_member_key,
    with_surrogate_key,
)
from ordermart.session import override_settings
from ordermart.sources.storage import materialize
from tests.support import (
    assert_gap_free,
    get_final_plan,
    sort_rows,
    collect_sorted_rows,
    count_shuffled_rows,
)

KEY = ["parent", "child"]


def skewed_keys(spark):
    """Return dense, sparse, negative and null IDs, with a third of the rows sharing one parent."""
    return spark.range(3000, numPartitions=3).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id + 100 ELSE -id * 1000000007 END AS parent",
        "if(id % 3 = 0, id, NULL) AS child",
        "string(id % 5) AS month",
    )


def test_surrogate_keys_are_gap_free_and_preserve_rows(spark):
    df = skewed_keys(spark)
    keyed_df = with_surrogate_key(df, "key", KEY, first=2**40)
    assert keyed_df.dtypes[0] == ("key", "bigint")
    assert_gap_free(keyed_df, "key", 2**40)
    assert collect_sorted_rows(keyed_df.drop("key")) == collect_sorted_rows(df)


def test_surrogate_keys_are_independent_of_row_order_and_partition_count(spark):
    df = skewed_keys(spark)
    expected = collect_sorted_rows(with_surrogate_key(df, "key", KEY))
    with override_settings(spark, {"spark.sql.shuffle.partitions": "2500"}):
        shuffled_df = df.repartition(7).sortWithinPartitions(rand(1))
        assert (
            collect_sorted_rows(with_surrogate_key(shuffled_df, "key", KEY)) == expected
        )


def test_surrogate_keys_are_stable_when_shuffle_output_is_lost(spark):
    keyed_df = with_surrogate_key(skewed_keys(spark), "key", KEY)
    before = sorted(keyed_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(keyed_df.collect()) == before


def test_surrogate_keys_are_assigned_in_load_order(spark):
    loads = ["0", "1", "without rows", "2", "3", "4"]
    keyed_df = with_surrogate_key(
        skewed_keys(spark), "key", KEY, 0, col("month"), loads
    )
    keys, months = zip(*collect_sorted_rows(keyed_df, "key", "month"))
    assert list(keys) == list(range(3000))
    assert list(months) == sorted(months)


def test_key_assignment_computes_and_shuffles_input_once(spark):
    plan = get_final_plan(with_surrogate_key(skewed_keys(spark), "key", KEY))
    assert plan.count("Range (") == 1
    assert "ReusedExchange" in plan
    assert "SinglePartition" not in plan


def test_next_key_returns_start_value_for_empty_table(spark):
    assert next_key(spark.range(0), "id", first=1) == 1
    assert next_key(spark.range(5), "id", first=1) == 5


def test_key_report_counts_bad_keys_and_orphans(spark):
    def make_keys_df(*values):
        return spark.createDataFrame([(value,) for value in values], "key bigint")

    foreign_keys = [(1, 5), (1, None), (64, None), (65, None), (-1, None), (None, None)]
    report_df = key_report(
        {
            "sound": make_keys_df(-1, 1, 63, 64),
            "damaged": make_keys_df(1, 1, 1, None, 2),
            "empty": make_keys_df(),
        },
        spark.createDataFrame(foreign_keys, "sound bigint, empty bigint"),
    )
    key_columns = ["table_name", "row_count", "min_key", "max_key", "bad_keys"]
    assert collect_sorted_rows(report_df, *key_columns) == [
        ("damaged", 5, 1, 2, 3),
        ("empty", 0, None, None, 0),
        ("sound", 4, -1, 64, 0),
    ]
    reference_columns = [
        "table_name",
        "used_members",
        "linked_rows",
        "unlinked_rows",
        "orphan_keys",
    ]
    assert collect_sorted_rows(report_df, *reference_columns) == [
        ("damaged", 0, 0, 0, 0),
        ("empty", 0, 1, 5, 1),
        ("sound", 3, 5, 1, 1),
    ]


@pytest.mark.parametrize(
    "listed", [[], [0, 63, 63, 64, 4095, 4096, 7777, None], [-1, 1, 2**40]]
)
def test_membership_check_distinguishes_adjacent_keys(spark, listed):
    values = [
        None,
        -1,
        0,
        1,
        62,
        63,
        64,
        65,
        4095,
        4096,
        4096,
        4097,
        9000,
        2**40,
        2**40 + 1,
    ]
    df, listed_df = (
        spark.createDataFrame(list(zip(keys)), "key long") for keys in (values, listed)
    )
    expected = [(value, value is not None and value in listed) for value in values]
    assert collect_sorted_rows(with_listed_flag(df, listed_df, "key")) == expected
    assert collect_sorted_rows(filter_unlisted(df, listed_df, "key")) == [
        (v,) for v, is_listed in expected if not is_listed
    ]


@pytest.mark.parametrize(
    ("later_members", "most_blocks", "is_shuffled"),
    [([], 100, False), ([(50, 2)], 100, True), ([(50, 3)], 100, True), ([], 2, True)],
    ids=["freshly keyed", "keyed out of order", "repeated id", "too many blocks"],
)
def test_large_dimension_key_lookup_matches_plain_join(
    spark, monkeypatch, later_members, most_blocks, is_shuffled
):
    monkeypatch.setattr("ordermart.operators.sizing.BROADCAST_BYTES", 0)
    monkeypatch.setattr("ordermart.operators.keys._BROADCAST_BLOCKS", most_blocks)
    ids = [None, -(2**63), -64, -1, 0, 3, 63, *range(128, 192), 2**40, 2**63 - 1]
    keyed_df = with_surrogate_key(
        spark.createDataFrame(list(zip(ids)), "id long"), "key", ["id"]
    )
    dimension_df = materialize(
        keyed_df.union(spark.createDataFrame(later_members, "key long, id long"))
    )
    lookup_ids = [*ids, -2, 1, 2, 3, 62, 64, 2**40 + 1]
    fact_df = spark.createDataFrame(list(enumerate(lookup_ids)), "line int, id long")
    joined_df = with_member_key(fact_df, dimension_df, "key", ["id"])
    columns = ("line", "id", "key")
    assert collect_sorted_rows(joined_df, *columns) == collect_sorted_rows(
        fact_df.join(dimension_df, "id", "left"), *columns
    )
    assert bool(count_shuffled_rows(joined_df, "line")) == is_shuffled


def test_pre_deduplicate_reduces_duplicates_and_keeps_all_distinct_rows(spark):
    duplicate_rows = [(1, "a", None, tag) for tag in range(10, 500)]
    unique_rows = [
        (1, None, "a", 600),
        (1, "", "a", -7),
        (2, "a", None, None),
        (None, "a", None, 2**62),
    ]
    df = spark.createDataFrame(
        duplicate_rows + unique_rows, "id long, x string, y string, tag long"
    )
    # The largest tag maps to 64 and collides with that tag, so one extra duplicate is retained.
    expected = sort_rows(row[:3] for row in duplicate_rows[:2] + unique_rows)
    assert collect_sorted_rows(pre_deduplicate(df, "id", "tag")) == expected
