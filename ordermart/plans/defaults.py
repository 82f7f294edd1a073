"""Apply column defaults to feeds that provide only some of a dimension's columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ordermart.model import StarTable
from ordermart.operators.constraints import conform_to_schema
from ordermart.operators.joins import union_all


def union_feeds(table: StarTable, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Conform all feeds to the table's schema and union them, tagging each row with its `feed`.

    Missing columns get their declared defaults; explicit nulls are preserved.
    """
    return union_all(
        conform_to_schema(df, table.fields).withColumn("feed", lit(name))
        for name, df in feeds.items()
    )
