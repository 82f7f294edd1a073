"""Column definitions with defaults and constraints, which Parquet itself cannot enforce."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, expr, lit

from ordermart.functions.text import AS_CODE_SQL, STORED_LENGTH_SQL, quote_sql_literal


@dataclass(frozen=True)
class Field:
    """A column definition in a table schema."""

    name: str
    type: str = "string"
    length: int | None = None
    required: bool = False
    default: str | int | bool | None = None
    allowed: tuple[str, ...] = ()

    @property
    def breaches(self) -> dict[str, str]:
        """SQL predicates that detect constraint violations, keyed by constraint type.

        As in a database, null violates only the NOT NULL constraint.
        """
        conditions = {}
        if self.required:
            conditions["null"] = f"{self.name} IS NULL"
        if self.length:
            conditions["length"] = (
                f"{STORED_LENGTH_SQL.format(self.name)} > {self.length}"
            )
        if self.allowed:
            allowed_values = ", ".join(map(quote_sql_literal, self.allowed))
            conditions["check"] = (
                f"{AS_CODE_SQL.format(self.name)} NOT IN ({allowed_values})"
            )
        return conditions


def conform_to_schema(df: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Select and cast columns by name to match the schema, as a SQL INSERT would.

    Missing columns take their defaults. Existing columns keep their values, including nulls.
    """
    input_types = dict(df.dtypes)

    def conform_column(field: Field) -> Column | str:
        if field.name not in input_types:
            return lit(field.default).cast(field.type).alias(field.name)
        if input_types[field.name] != field.type:
            return col(field.name).cast(field.type)
        return field.name

    return df.select(*map(conform_column, fields))


def violated_rules(fields: Iterable[Field]) -> Column:
    """Return a row's sorted violations, e.g. 'length:gender,null:county', or '' if it has none."""
    rules = {
        f"{kind}:{f.name}": condition
        for f in fields
        for kind, condition in f.breaches.items()
    }
    reasons = (
        expr(f"if({rules[reason]}, '{reason}', NULL)") for reason in sorted(rules)
    )
    return concat_ws(",", *reasons)


def find_violations(
    df: DataFrame, fields: Iterable[Field], id_cols: Iterable[str]
) -> DataFrame:
    """Return the identifying columns and `reasons` for each row that violates a constraint."""
    reasons = violated_rules(fields).alias("reasons")
    return df.select(*id_cols, reasons).filter("reasons <> ''")
