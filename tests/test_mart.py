from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from ordermart.session import run_concurrently
from ordermart.sources.mart import Mart
from ordermart.sources.storage import (
    CHECKPOINT_SETTING,
    new_temp_path,
    materialize,
    release,
    get_run_folder,
)
from tests.support import collect_sorted_rows


def test_writes_are_invisible_until_committed(spark, mart):
    changes = {name: mart.write(name, spark.range(2)) for name in ("area/a", "area/b")}
    assert "area/a" not in Mart(spark, mart.root)
    mart.commit(changes, marks={"done": [1]})
    reopened = Mart(spark, mart.root)
    assert [reopened.read(name).count() for name in changes] == [2, 2]
    assert reopened.mark("done") == [1]


def test_failed_write_leaves_published_table_unchanged(spark, mart):
    mart.publish("area/a", spark.range(3))
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('bad row'), id) AS id"
    )
    with pytest.raises(Exception, match="bad row"):
        mart.publish("area/a", failing_df)
    assert Mart(spark, mart.root).read("area/a").count() == 3


def test_table_can_be_overwritten_from_its_own_snapshot(spark, mart):
    before_df = mart.publish("area/a", spark.range(3))
    after_df = mart.publish("area/a", before_df.filter("id > 0"))
    assert (before_df.count(), after_df.count()) == (3, 2)


def test_added_partitions_overwrite_only_matching_partitions(spark, mart):
    parity = expr("string(id % 2)")
    mart.commit(add={"area/a": mart.write("area/a", spark.range(4), parity)})
    mart.commit(add={"area/a": mart.write("area/a", spark.range(7, 8), parity)})
    assert collect_sorted_rows(mart.read("area/a")) == [(0,), (2,), (7,)]


def test_stale_writer_cannot_overwrite_newer_commit(spark, mart):
    stale_writer = Mart(spark, mart.root)
    mart.commit(marks={"by": "first"})
    with pytest.raises(FileExistsError):
        stale_writer.commit(marks={"by": "second"})
    assert Mart(spark, mart.root).mark("by") == "first"


def test_unused_folders_lists_only_replaced_folders_without_deleting_them(spark, mart):
    mart.publish("area/a", spark.range(1))
    (old_folder,) = mart["area/a"].parts.values()
    mart.commit({"area/a": mart.write("area/a", spark.range(2), expr("string(id)"))})
    assert mart.unused_folders() == [f"{mart.root}/{old_folder}"]
    assert Path(mart.root, old_folder).exists()


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        urlparse(file).path.startswith(urlparse(checkpoint_dir).path) for file in files
    )
    assert Mart(spark).root.startswith(checkpoint_dir)


def test_release_deletes_only_intermediate_results_of_current_run(spark, mart):
    materialized_df = materialize(spark.range(3))
    published_df = mart.publish("area/a", spark.range(3))
    files = [Path(urlparse(file).path) for file in materialized_df.inputFiles()]
    assert all(
        file.is_relative_to(urlparse(get_run_folder(spark)).path) for file in files
    )
    release(published_df, materialized_df.select("id"))
    assert published_df.count() == materialized_df.count() == 3
    release(materialized_df)
    assert files and not any(file.exists() for file in files)


def test_temp_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        new_temp_path(SimpleNamespace(conf={}, sparkContext=context), "scratch")


def test_run_concurrently_raises_after_other_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


@pytest.mark.parametrize("label", [None, "all"])
def test_dictionary_encoding_applies_to_strings_but_not_ids(spark, mart, label):
    df = spark.range(1_000, numPartitions=1).selectExpr(
        "id DIV 10 AS id", "'OPEN' AS status"
    )
    mart.write("area/a", df, lit(label) if label else None)
    (file,) = Path(mart.root).rglob("*.parquet")
    row_group = pq.read_metadata(file).row_group(0)
    assert [row_group.column(n).has_dictionary_page for n in range(2)] == [False, True]
