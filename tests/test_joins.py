from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from ordermart.operators.joins import (
    as_of_join,
    left_join_many,
    lookup,
    with_group_aggregates,
)
from ordermart.operators.sizing import (
    HOT_KEY_ROWS_SETTING,
    broadcast_if_small,
    has_hot_key,
)
from ordermart.session import override_settings
from ordermart.sources.storage import materialize
from tests.support import get_final_plan, collect_sorted_rows

# These settings make a few thousand rows behave like a table that is far too large to broadcast.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a materialized DataFrame in which a third of the rows have key 0."""
    ids_df = spark.range(60_000, numPartitions=6)
    return materialize(
        ids_df.selectExpr("if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload")
    )


@pytest.mark.parametrize("key_type", ["bigint", "string"])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_plain_join(spark, how, key_type):
    def make_df(value_col, keys):
        df = spark.createDataFrame(
            [(k, n) for n, k in enumerate(keys)], f"k long, {value_col} int"
        )
        return df.withColumn("k", col("k").cast(key_type))

    left_df = make_df("a", [None, 0, 1, 1, -(2**63)])
    right_df = make_df("b", [None, 1, 1, 2, -(2**63)])
    assert collect_sorted_rows(
        lookup(left_df, right_df, "k", how)
    ) == collect_sorted_rows(left_df.join(right_df, "k", how))


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_skew_join_applies_when_adjacent_operators_share_the_key(
    spark, skewed, key_type
):
    df = skewed.withColumn("key", col("key").cast(key_type))
    with override_settings(spark, LARGE_TABLE_SETTINGS):
        with_count_df = lookup(df, df.groupBy("key").count(), "key")
        with_max_df = lookup(
            with_count_df, df.groupBy("key").agg(F.max("payload").alias("top")), "key"
        )
        plan = get_final_plan(
            with_max_df.groupBy("key").agg(expr("count_if(payload - count < top)"))
        )
    assert plan.count("skew=true") == 2


@pytest.mark.parametrize("hot", [False, True])
def test_left_join_keeps_unmatched_rows_once(spark, hot):
    parents_df = spark.createDataFrame([(None,), (1,), (2,), (2,)], "k long")
    children_df = spark.createDataFrame(
        [(None, 6), (1, 7), (1, 7), (3, 8)], "k long, v long"
    )
    joined_df = left_join_many(parents_df, children_df, "k", hot)
    assert collect_sorted_rows(joined_df) == [
        (None, None),
        (1, 7),
        (1, 7),
        (2, None),
        (2, None),
    ]


def test_group_aggregates_avoid_window_for_hot_keys(spark):
    df = spark.createDataFrame([(1, 2), (1, 3), (2, None)], "k long, v long")
    plain_df, hot_key_df = (
        with_group_aggregates(df, "k", {"s": F.sum("v")}, hot) for hot in (False, True)
    )
    assert (
        collect_sorted_rows(plain_df)
        == collect_sorted_rows(hot_key_df)
        == [(1, 2, 5), (1, 3, 5), (2, None, None)]
    )
    assert "Window" not in get_final_plan(hot_key_df)


def test_as_of_join_includes_period_start_and_excludes_end(spark):
    periods_df = spark.createDataFrame(
        [(1, None, 10, "first"), (1, 10, None, "second"), (2, 10, None, "late")],
        "k long, valid_from int, valid_to int, name string",
    )
    df = spark.createDataFrame(
        [(1, None), (1, 9), (1, 10), (2, None), (2, 9)], "k long, t int"
    )
    names = [
        name for _, _, name in collect_sorted_rows(as_of_join(df, periods_df, "k", "t"))
    ]
    assert names == ["first", "first", "second", None, None]


def test_as_of_join_buckets_long_histories_without_changing_result(spark):
    contiguous = [
        (1, *bounds) for bounds in pairwise([None, *range(0, 1_000, 2), None])
    ]
    with_gaps = [(2, start, start + 1) for start in range(0, 900, 3)]
    with_empty_periods = [
        (3, *bounds) for bounds in pairwise([*sorted([*range(60)] * 2), None])
    ]
    periods = [
        (*period, number)
        for number, period in enumerate(contiguous + with_gaps + with_empty_periods)
    ]
    periods_df = spark.createDataFrame(
        periods, "k long, valid_from int, valid_to int, number int"
    )
    events = [(k, t) for k in (None, 1, 2, 3, 4) for t in (None, *range(-1, 1_001))]
    df = spark.createDataFrame(events, "k long, t int")
    plain_df, bucketed_df = (
        as_of_join(df, periods_df, "k", "t", max_periods) for max_periods in (1, 501)
    )
    assert bucketed_df.columns == plain_df.columns
    assert collect_sorted_rows(bucketed_df) == collect_sorted_rows(plain_df)
    assert "_era" in get_final_plan(bucketed_df) and "_era" not in get_final_plan(
        plain_df
    )


def test_has_hot_key_distinguishes_skewed_from_uniform_keys(spark, skewed):
    assert not has_hot_key(skewed, "key")
    with override_settings(
        spark, {**LARGE_TABLE_SETTINGS, HOT_KEY_ROWS_SETTING: "1000"}
    ):
        assert has_hot_key(skewed, "key")
        assert not has_hot_key(skewed, "key", "payload")


def test_hot_key_is_detected_regardless_of_compression_ratio(spark):
    duplicates_df = materialize(
        spark.range(1_000_000).selectExpr("7L AS key", "bigint(NULL) AS none")
    )
    assert has_hot_key(duplicates_df, "key")
    assert has_hot_key(duplicates_df, "none", nulls=True) and not has_hot_key(
        duplicates_df, "none"
    )


def test_only_small_tables_are_broadcast(spark):
    df = spark.range(10)
    with override_settings(spark, LARGE_TABLE_SETTINGS):
        assert "Broadcast" in get_final_plan(
            df.join(broadcast_if_small(spark.range(50)), "id")
        )
        large_df = broadcast_if_small(spark.range(2_000_000))
        assert "Broadcast" not in get_final_plan(df.join(large_df, "id"))
