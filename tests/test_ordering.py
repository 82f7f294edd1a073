import random
from decimal import Decimal
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col

from ordermart.operators.ordering import label_runs, number_rows, running_totals
from ordermart.operators.quantiles import exact_quantiles
from ordermart.operators.repeats import COPIES_PER_CHUNK, repeat_rows
from ordermart.session import override_settings
from tests.support import sort_rows, collect_sorted_rows


@pytest.fixture(autouse=True)
def many_slices(spark):
    """Prevent Spark from coalescing small test datasets into a single partition."""
    settings = {
        "spark.sql.shuffle.partitions": "23",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with override_settings(spark, settings):
        yield


def test_rows_are_numbered_in_order_across_partitions(spark):
    ids = random.Random(1).sample(range(-(2**40), 2**40), 500)
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    assert collect_sorted_rows(number_rows(df, "n", ["id"], first=10)) == list(
        enumerate(sorted(ids), 10)
    )
    assert collect_sorted_rows(number_rows(df.limit(0), "n", ["id"])) == []


def test_running_totals_are_exact_across_partitions(spark):
    rng = random.Random(2)
    amounts = [Decimal(rng.randint(-(10**22), 10**22)) / 10000 for _ in range(200)]
    df = spark.createDataFrame(
        list(enumerate(amounts)), "id bigint, amount decimal(38,4)"
    )
    totals_df = running_totals(df, ["id"], {"so_far": col("amount")})
    assert collect_sorted_rows(totals_df, "id", "so_far") == list(
        enumerate(accumulate(amounts))
    )


@pytest.mark.parametrize("hot", [False, True])
def test_runs_are_labelled_within_and_across_partitions(spark, hot):
    rng = random.Random(3)
    rows = []
    for key, runs in ((1, 1), (2, 30), (3, 2)):
        for _ in range(runs):
            value = rng.choice([None, "a", "b"])
            rows += [
                (key, len(rows) + n, value) for n in range(rng.choice([1, 1, 2, 60]))
            ]

    expected = []
    for _, key_rows in groupby(rows, lambda row: row[0]):
        runs = [list(run) for _, run in groupby(key_rows, lambda row: row[2])]
        starts = [run[0][1] for run in runs] + [None]
        for n, run in enumerate(runs):
            expected += [(*row, n + 1, starts[n], starts[n + 1]) for row in run]

    df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "key long, step long, value string"
    )
    labelled_df = label_runs(df, ["key"], ["step"], col("value"), hot)
    actual = collect_sorted_rows(
        labelled_df, *df.columns, "run_no", "run_start.step", "next_run_start.step"
    )
    assert actual == expected


def test_exact_quantiles_match_nearest_rank_method(spark):
    rng = random.Random(4)
    groups = {
        None: [rng.randint(-(10**12), 10**12) for _ in range(301)],
        "close": [10**15 + rng.randint(0, 50) for _ in range(100)],
        "equal": [0] * 40,
        "single": [-5],
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "top": 100}
    expected = [
        (
            name,
            len(v),
            *(sorted(v)[-(-p * len(v) // 100) - 1] for p in percentiles.values()),
        )
        for name, v in groups.items()
    ]
    df = spark.createDataFrame(rows, "name string, amount bigint")
    assert collect_sorted_rows(
        exact_quantiles(df, ["name"], "amount", percentiles)
    ) == sort_rows(expected)


@pytest.mark.parametrize("hot", [False, True])
def test_repeat_rows_handles_counts_above_chunk_size(spark, hot):
    counts = [(1, 1), (2, COPIES_PER_CHUNK), (3, 2 * COPIES_PER_CHUNK + 1)]
    repeated_df = repeat_rows(
        spark.createDataFrame(counts, "id long, copies long"), "copies", hot
    )
    assert collect_sorted_rows(repeated_df) == [
        (i, n + 1) for i, copies in counts for n in range(copies)
    ]
