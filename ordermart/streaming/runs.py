"""Mart tables stored as LSM-style sorted runs to keep small streaming appends cheap.

Each batch is appended as a new part. Existing data is rewritten only by compaction, which merges
the newest parts once their combined size is comparable to the preceding part. This keeps both the
part count and write amplification logarithmic. Parts are sorted by key, so reads can use Parquet
statistics to skip key ranges that are not in the batch.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, shiftright

from ordermart.sources.mart import Mart, Written

# Above this many ranges, planning the filter costs more than it saves, so wider ranges are used.
_MAX_RANGES = 200
_RANGE_BITS = range(0, 64, 4)


@dataclass(frozen=True)
class SortedRuns:
    """A table stored as runs sorted by an integer `key`. `settle` removes superseded rows."""

    name: str
    key: str
    settle: Callable[[DataFrame], DataFrame] = lambda df: df

    def read(self, mart: Mart) -> DataFrame:
        """Return the current rows, excluding superseded versions."""
        return self.settle(mart.read(self.name))

    def matching(self, mart: Mart, df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in `df`, without applying `settle`."""
        keys_df = df.select(self.key).dropna().distinct()
        stored_df = mart.read(self.name)
        if not mart[self.name].parts:
            return stored_df
        pruned_df = stored_df.filter(_build_or_predicate(self._ranges(keys_df)))
        return pruned_df.join(keys_df, self.key, "left_semi").select(*stored_df.columns)

    def extended(self, mart: Mart, df: DataFrame) -> Written:
        """Append `df` as a new run, compacting if needed, and return the full table to commit."""
        if self.name not in mart:
            return self._write(mart, df)
        table = mart[self.name]
        parts_to_compact, total_rows = [], 0
        for part in reversed(table.parts):
            if parts_to_compact and _parse_part_size(part) > 2 * total_rows:
                break
            parts_to_compact = [*parts_to_compact, part]
            total_rows = total_rows + _parse_part_size(part)
        if len(parts_to_compact) > 1:
            compacted = self._write(
                mart, self.settle(mart.read(table.only(*parts_to_compact)))
            )
            table = table.without(*parts_to_compact).plus(compacted)
        return table.plus(self._write(mart, df))

    def _write(self, mart: Mart, df: DataFrame) -> Written:
        # The secondary sort on the row hash lets a hot key span multiple range partitions.
        run = mart.write(self.name, df.orderBy(self.key, F.hash(*df.columns)))
        row_count = mart.read(run).count()
        return run.renamed(f":{row_count}") if row_count else run.emptied()

    def _ranges(self, keys_df: DataFrame) -> list[str]:
        """Build predicates covering all keys with the narrowest aligned ranges, up to about `_MAX_RANGES`."""
        key = self.key
        count_exprs = (
            approx_count_distinct(shiftright(key, bits), 0.1) for bits in _RANGE_BITS
        )
        estimates = zip(_RANGE_BITS, keys_df.agg(*count_exprs).first())
        bits = next(bits for bits, count in estimates if count <= _MAX_RANGES)
        range_ids = keys_df.select(shiftright(key, bits)).distinct().collect()
        return [
            f"{key} >= {n << bits} AND {key} <= {((n + 1) << bits) - 1}"
            for (n,) in range_ids
        ]


def _parse_part_size(part: str) -> int:
    return int(part.rpartition(":")[2])


def _build_or_predicate(conditions: Sequence[str]) -> str:
    """Combine conditions with OR in a balanced tree, since a chain would be too deep to plan."""
    if len(conditions) < 2:
        return conditions[0] if conditions else "false"
    middle = len(conditions) // 2
    return f"({_build_or_predicate(conditions[:middle])}) OR ({_build_or_predicate(conditions[middle:])})"
