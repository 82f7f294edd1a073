"""Test helpers for building small source datasets and comparing results."""

import re
import shutil
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import from_arrow_type

import ordermart
from ordermart.operators.sizing import HOT_KEY_ROWS_SETTING
from ordermart.session import override_settings
from ordermart.sources.mart import Mart
from ordermart.sources.schemas import SCHEMAS

SQL_FILES = {
    path.stem: path for path in sorted(Path(ordermart.__file__).parent.glob("*/*.sql"))
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal": pa.decimal128(19, 4),
}

# With these settings, the skewed keys in the edge-case tables are treated as hot keys.
LOW_HOT_KEY_LIMITS = {HOT_KEY_ROWS_SETTING: "1", "spark.sql.shuffle.partitions": "300"}

parse_timestamp = datetime.fromisoformat


def get_source_columns(table):
    """Return a mapping of column name to data type for a source table."""
    return dict(re.findall(r"(\w+) (\w+)", SCHEMAS[table]))


class Source:
    """A directory of source tables. Each append to a table writes a new Parquet file."""

    def __init__(self, source_dir):
        self.path = str(source_dir)

    @classmethod
    def empty(cls, source_dir):
        return cls(source_dir).add(**{name: [] for name in SCHEMAS})

    def add(self, **tables):
        """Append dict rows. Omitted columns are null; timestamps and decimals may be strings."""
        for name, rows in tables.items():
            column_types = get_source_columns(name)
            schema = pa.schema(
                [(column, ARROW_TYPES[dtype]) for column, dtype in column_types.items()]
            )
            typed_rows = [
                {c: _coerce_value(value, column_types[c]) for c, value in row.items()}
                for row in rows
            ]
            pq.write_table(
                pa.Table.from_pylist(typed_rows, schema), self._new_file(name)
            )
        return self

    def add_file(self, table_name, file_path):
        shutil.copyfile(file_path, self._new_file(table_name))

    def query(self, sql):
        """Run SQL in DuckDB over the tables and return an Arrow table."""
        with duckdb.connect() as conn:
            for name in SCHEMAS:
                table_path = Path(self.path, f"{name}.parquet")
                file_pattern = (
                    table_path / "*.parquet" if table_path.is_dir() else table_path
                )
                conn.sql(f"CREATE VIEW {name} AS FROM read_parquet('{file_pattern}')")
            return conn.sql(sql).to_arrow_table()

    def rows(self, sql):
        return _to_tuples(self.query(sql))

    def _new_file(self, table_name):
        table_dir = Path(self.path, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        return table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"


def collect_sorted_rows(df, *columns):
    """Collect the rows of a DataFrame as sorted tuples, nulls first."""
    return sort_rows(map(tuple, df.select(*(columns or df.columns)).collect()))


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(result_df, source, job_name, may_be_empty=False):
    """Assert that a result's columns, types and rows match the job's reference SQL file.

    The reference SQL omits surrogate keys whose assignment order is unspecified.
    """
    expected = source.query(SQL_FILES[job_name].read_text(encoding="utf-8"))
    expected_columns = expected.column_names
    assert [
        c for c in result_df.columns if c in expected_columns or not c.endswith("_key")
    ] == expected_columns
    expected_types = {
        f.name: from_arrow_type(f.type, True).simpleString() for f in expected.schema
    }
    assert (
        dict(result_df.select(*expected_columns).dtypes) == expected_types
    ), f"{result_df.dtypes} instead of {expected_types}"
    assert len(expected) or may_be_empty, "the input gives nothing to compare"
    expected_rows = [
        tuple(
            pytest.approx(v, rel=1e-9, abs=1e-12) if isinstance(v, float) else v
            for v in row
        )
        for row in sort_rows(_to_tuples(expected))
    ]
    actual_rows = collect_sorted_rows(result_df, *expected_columns)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row, f"{row} instead of {expected_row}"


def assert_gap_free(df, key, start):
    keys = [value for (value,) in collect_sorted_rows(df, key)]
    assert keys == list(range(start, start + len(keys))), f"{key} has gaps or repeats"


def get_final_plan(df):
    """Execute a DataFrame and return its final adaptive (AQE) physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df):
    """Execute a DataFrame and count the rows its Parquet scans output after data skipping."""
    with override_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (
        n for n in map(leaves.apply, range(leaves.size())) if "parquet" in n.nodeName()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_shuffled_rows(df, column):
    """Execute a DataFrame and return the row count of each shuffle that includes `column`."""
    with override_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df = df.select("*")
        df.collect()
    nodes = [df._jdf.queryExecution().executedPlan()]
    counts = []
    while nodes:
        node = nodes.pop()
        nodes.extend(map(node.children().apply, range(node.children().size())))
        if node.nodeName() == "Exchange" and column in node.schema().fieldNames():
            counts.append(node.metrics().apply("shuffleRecordsWritten").value())
    return counts


@contextmanager
def crash_at_commit(is_fatal, after=False):
    """Inject and expect a failure before or after the first commit whose marks satisfy `is_fatal`."""
    original_commit = Mart.commit

    def commit_with_injected_failure(mart, replace=None, add=None, marks=None):
        should_fail = is_fatal(marks or {})
        if after or not should_fail:
            original_commit(mart, replace, add, marks)
        if should_fail:
            raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Mart, "commit", commit_with_injected_failure)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def _to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _coerce_value(value, dtype):
    if value is not None and dtype == "decimal":
        return Decimal(value)
    return (
        parse_timestamp(value)
        if isinstance(value, str) and dtype == "timestamp_ntz"
        else value
    )
