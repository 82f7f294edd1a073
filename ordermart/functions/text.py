"""Text helpers matching the source database's collation, which ignores case and trailing spaces.

The SQL templates are for rules that span dozens of columns, where Spark parses SQL far faster than
Python can build the equivalent Column expressions.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace

AS_CODE_SQL = "upper(rtrim({}))"
FOLDED_SQL = "lower(rtrim({}))"
STORED_LENGTH_SQL = "length(rtrim({}))"


def normalize_code(column: str) -> Column:
    """Uppercase a code and trim trailing spaces to match the code tables."""
    return expr(AS_CODE_SQL.format(column))


def normalize_text(column: str) -> Column:
    """Lowercase text and trim trailing spaces for comparison."""
    return expr(FOLDED_SQL.format(column))


def extract_digits(value: Column | str) -> Column:
    """Strip everything except the digits 0-9, e.g. from a phone or card number."""
    return regexp_replace(value, "[^0-9]", "")


def quote_sql_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
