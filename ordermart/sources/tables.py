"""Batch and streaming readers for the source tables, using their declared schemas."""

from collections import ChainMap
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from ordermart.sources.schemas import REEXTRACTED_TABLES, LATER_EXTRACT_PREFIX, SCHEMAS

Tables = Mapping[str, DataFrame]

# Process a backlog in micro-batches of this size to limit the work lost if a stream is interrupted.
BYTES_PER_BATCH = 512 * 1024**3


class SourceTables(Tables):
    """The tables in a source folder, each a Parquet file or folder named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = self._spark.read.schema(SCHEMAS[name])
            self._opened[name] = reader.parquet(f"{self._folder}/{name}.parquet")
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream that processes each file once."""
        reader = self._spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
        # The file stream source rejects a single-file path but accepts a glob that matches it.
        return reader.parquet(f"{self._folder}/{{{name}.parquet}}")


def with_later_extract(tables: Tables) -> Tables:
    """Return `tables` with each re-extracted table replaced by its later extract."""
    return ChainMap(
        {name: tables[LATER_EXTRACT_PREFIX + name] for name in REEXTRACTED_TABLES},
        tables,
    )
