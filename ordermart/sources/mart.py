"""Parquet storage for the mart, with staged writes and atomic commits.

Parquet has no transactions, so data is never modified in place. Every write goes to a new folder,
and a commit adds a small numbered manifest listing each table's folders. Readers never see a
partial commit, and an interrupted job leaves the last commit intact.
"""

import json
import logging
import threading
import uuid
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ordermart.model import ORDERS
from ordermart.sources.storage import Folder, new_temp_path

_log = logging.getLogger(__name__)

_PART = "part"
_CODEC = "zstd"
# IDs and timestamps have high cardinality, so they compress better without dictionary encoding.
_PLAIN_TYPES = ("bigint", "timestamp_ntz")
_WRITE_ID_DIGITS = 32


@dataclass(frozen=True)
class Written:
    """Metadata for written data: its schema and named partition paths relative to the mart root."""

    schema: StructType
    parts: Mapping[str, str]

    def only(self, *part_names: str) -> "Written":
        return Written(
            self.schema, {k: v for k, v in self.parts.items() if k in part_names}
        )

    def without(self, *part_names: str) -> "Written":
        return Written(
            self.schema, {k: v for k, v in self.parts.items() if k not in part_names}
        )

    def labelled(self, *partition_values: str) -> "Written":
        """Select partitions by the values they were written with, ignoring their current names."""
        suffixes = tuple(f"/{_PART}={value}" for value in partition_values)
        return Written(
            self.schema, {k: v for k, v in self.parts.items() if v.endswith(suffixes)}
        )

    def renamed(self, suffix: str) -> "Written":
        """Suffix the partition names so they can be added without replacing existing partitions."""
        return Written(self.schema, {f"{k}{suffix}": v for k, v in self.parts.items()})

    def plus(self, other: "Written") -> "Written":
        return Written(self.schema, {**self.parts, **other.parts})

    def emptied(self) -> "Written":
        return Written(self.schema, {})


class Mart:
    """The tables under a root folder, as of the latest commit. Supports one writer job at a time.

    Tables are named `<area>/<table>`. If `root` is omitted, a new mart is created under
    `spark.checkpoint.dir`.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_temp_path(spark, "mart")
        self._commits = Folder(spark, f"{self.root}/commits")
        self._committing = threading.Lock()
        commit_files = self._commits.names("*.json")
        self._state = {"number": 0, "tables": {}, "marks": {}}
        if commit_files:
            self._state = json.loads(self._commits.read_text(commit_files[-1]))

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"]

    def __getitem__(self, name: str) -> Written:
        table = self._state["tables"][name]
        return Written(StructType.fromJson(table["schema"]), table["parts"])

    @property
    def commits(self) -> int:
        """The number of commits made to the mart."""
        return self._state["number"]

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a progress marker that a job committed together with its tables."""
        return self._state["marks"].get(name, default)

    def read(self, table: str | Written) -> DataFrame:
        """Read a published table by name, or the output of a possibly uncommitted write."""
        written = self[table] if isinstance(table, str) else table
        if not written.parts:
            columns = [lit(None).cast(f.dataType).alias(f.name) for f in written.schema]
            return self.spark.range(0).select(*columns)
        paths = [f"{self.root}/{path}" for path in written.parts.values()]
        return self.spark.read.schema(written.schema).parquet(*paths)

    def read_labelled(self, name: str, partition_col: str) -> DataFrame:
        """Read a table with its partition values in `partition_col`, enabling partition pruning."""
        written = self[name]
        paths_by_write = defaultdict(list)
        for path in written.parts.values():
            paths_by_write[path.partition(f"/{_PART}=")[0]].append(
                f"{self.root}/{path}"
            )
        df = self.read(written.emptied()).withColumn(_PART, lit(None).cast("string"))
        for base_path, paths in paths_by_write.items():
            reader = self.spark.read.schema(df.schema).option(
                "basePath", f"{self.root}/{base_path}"
            )
            df = df.unionByName(reader.parquet(*paths))
        return df.withColumnRenamed(_PART, partition_col)

    def write(
        self, name: str, df: DataFrame, partition_expr: Column | None = None
    ) -> Written:
        """Write data for a table without committing it.

        If `partition_expr` is given, one folder per value is written in a single pass, so that
        partitions can be published or replaced individually. Its values must be non-null and
        contain only letters, digits and hyphens.
        """
        write_id = uuid.uuid4().hex
        relative_path = f"{name}/{write_id}"
        output_path = f"{self.root}/{relative_path}"
        plain_encoded_cols = (
            column for column, dtype in df.dtypes if dtype in _PLAIN_TYPES
        )
        options = {
            f"parquet.enable.dictionary#{column}": "false"
            for column in plain_encoded_cols
        }
        if partition_expr is None:
            df.write.options(**options).parquet(output_path, compression=_CODEC)
            return Written(df.schema, {write_id: relative_path})
        writer = df.withColumn(_PART, partition_expr).write.partitionBy(_PART)
        writer.options(**options).parquet(output_path, compression=_CODEC)
        partition_dirs = Folder(self.spark, output_path).names(f"{_PART}=*")
        parts = {
            entry.removeprefix(f"{_PART}="): f"{relative_path}/{entry}"
            for entry in partition_dirs
        }
        return Written(df.schema, parts)

    def commit(
        self,
        replace: Mapping[str, Written] | None = None,
        add: Mapping[str, Written] | None = None,
        marks: Mapping[str, Any] | None = None,
    ) -> None:
        """Publish all given changes atomically.

        `replace` overwrites whole tables. `add` adds partitions to tables, replacing any with
        the same name. The commit fails if another job has committed in the meantime.
        """
        with self._committing:
            changed_tables = dict(replace or {})
            for name, written in (add or {}).items():
                changed_tables[name] = (
                    self[name].plus(written) if name in self else written
                )
            entries = {
                name: {
                    "schema": written.schema.jsonValue(),
                    "parts": dict(written.parts),
                }
                for name, written in changed_tables.items()
            }
            state = {
                "number": self._state["number"] + 1,
                "tables": {**self._state["tables"], **entries},
                "marks": {**self._state["marks"], **(marks or {})},
            }
            self._commits.create_text(f"{state['number']:012d}.json", json.dumps(state))
            self._state = state
        _log.info(
            "commit %d of %s: %s",
            state["number"],
            self.root,
            ", ".join(sorted(changed_tables)),
        )

    def declare(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if name not in self:
            self.commit({name: Written(schema, {})})

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and return the committed table."""
        self.commit(replace={name: self.write(name, df)})
        return self.read(name)

    def create_views(self) -> None:
        """Register every table as a temporary view, e.g. `fact/orders` as `fact_orders`.

        The orders fact view has an extra `order_month` column ('2016-07') for partition pruning.
        """
        for name in self._state["tables"]:
            is_fact = name == ORDERS.name
            df = self.read_labelled(name, "order_month") if is_fact else self.read(name)
            df.createOrReplaceTempView(name.replace("/", "_"))

    def unused_folders(self) -> list[str]:
        """List folders orphaned by replaced tables and failed writes. The mart never deletes them.

        They are safe to delete once no job is writing and no reader is using an earlier commit.
        """
        partition_paths = (
            path for name in self._state["tables"] for path in self[name].parts.values()
        )
        referenced_paths = {path.partition(f"/{_PART}=")[0] for path in partition_paths}
        write_paths = Folder(self.spark, self.root).names(
            "*/*/" + "[0-9a-f]" * _WRITE_ID_DIGITS
        )
        return [
            f"{self.root}/{path}"
            for path in write_paths
            if path not in referenced_paths
        ]
