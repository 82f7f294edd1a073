"""File system helpers and materialization of intermediate results on shared storage."""

import tempfile
import uuid
from functools import cache
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


class Folder:
    """A folder on any Hadoop-compatible file system accessible to Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this folder."""
        statuses = self._fs.globStatus(self._new_path(self._path, pattern)) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small text file atomically. An existing file is never overwritten."""
        temp_path = self._new_path(self._path, f"draft-{uuid.uuid4().hex}")
        target_path = self._new_path(self._path, name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())


def get_run_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`, used only during the run."""
    base_path = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        base_path = _create_local_temp_folder()
    return f"{base_path.rstrip('/')}/run-{spark.sparkContext.applicationId}"


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the run folder."""
    return f"{get_run_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the
    result supports column pruning and gives the optimizer accurate size statistics.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, "scratch")
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. They must not be read again.

    Other DataFrames are ignored, so only folders created by this run are ever deleted.
    """
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            spark = df.sparkSession
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
            hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
                hadoop_path, True
            )


@cache
def _create_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="ordermart-")
