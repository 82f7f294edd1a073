"""Code lookups against reference tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordermart.functions.text import normalize_code
from ordermart.operators.sizing import broadcast_if_small


def decode(df: DataFrame, codes: DataFrame, code_set: str) -> DataFrame:
    """Replace `<code_set>_code` with the canonical code and add `<code_set>_description`.

    Matching ignores case and trailing spaces in the input code. Both columns are null if the code
    is not in the code set.
    """
    code_col = f"{code_set}_code"
    reference = codes.filter(col("code_set") == code_set).selectExpr(
        "code AS _listed", f"description AS {code_set}_description"
    )
    joined = df.join(
        broadcast_if_small(reference),
        normalize_code(code_col) == col("_listed"),
        "left",
    )
    return joined.withColumn(code_col, col("_listed")).drop("_listed")
