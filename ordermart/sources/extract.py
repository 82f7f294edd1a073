"""Read and write lossless CSV extracts of source tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from ordermart.sources.schemas import SCHEMAS

CORRUPT_RECORD_COLUMN = "unreadable_record"

# RFC 4180: quotes inside a value are doubled. Null is an empty field and an empty string is "".
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    # Defaults to NUL, which the reader would then drop from quoted values.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_extract(df: DataFrame, path: str) -> None:
    """Write a DataFrame as a CSV extract. The output path must not already exist."""
    df.write.options(**CSV_OPTIONS).csv(path)


def read_extract(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a CSV extract using the table's declared schema.

    Malformed records keep their raw text in `unreadable_record`. Values may contain line breaks,
    so files are not splittable and each is read by one task; deliver large tables as many files.
    """
    reader = spark.read.schema(
        f"{SCHEMAS[table_name]}, {CORRUPT_RECORD_COLUMN} string"
    ).options(**CSV_OPTIONS)
    return reader.csv(
        path,
        multiLine=True,
        enforceSchema=False,
        columnNameOfCorruptRecord=CORRUPT_RECORD_COLUMN,
        # Spark parses any string equal to this option as null, even if it is quoted. A random
        # sentinel ensures that only empty unquoted fields become null.
        nullValue=uuid.uuid4().hex,
    )
