"""Helpers for defining columns as SQL expressions."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

LiteralValue = str | int | float | None

# Spark substitutes ${...} anywhere in SQL text, so the dollar sign is escaped too.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def literal(value: LiteralValue) -> str:
    """Render a Python value as a SQL literal. Floats become doubles with no loss of precision."""
    if value is None:
        return "null"
    if isinstance(value, str):
        return f"'{value.translate(_ESCAPES)}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    return str(value)


def literal_list(values: Iterable[LiteralValue]) -> str:
    """Render comma-separated literals for use in `in (...)` and `array(...)`."""
    return ", ".join(map(literal, values))


def quote_identifier(name: str) -> str:
    """Quote and escape an arbitrary column name."""
    return "`" + name.replace("`", "``") + "`"


def lookup(
    key: str, mapping: Mapping[LiteralValue, LiteralValue], default: LiteralValue = None
) -> str:
    """Look up `key` in a small constant `mapping`, falling back to `default` for null or missing keys."""
    if not mapping:
        return literal(default)
    entries = literal_list(item for entry in mapping.items() for item in entry)
    return f"coalesce(try_element_at(map({entries}), {key}), {literal(default)})"


def with_columns(input_df: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns."""
    return input_df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def aggregate(
    input_df: DataFrame, group_cols: Sequence[str], **expressions: str
) -> DataFrame:
    """Group by `group_cols` and compute the named aggregate expressions."""
    return input_df.groupBy(*group_cols).agg(
        *(expr(f"{sql} as {name}") for name, sql in expressions.items())
    )


def filter_by_values(
    input_df: DataFrame, **allowed_values: Iterable[LiteralValue] | None
) -> DataFrame:
    """Keep rows where each named column has one of its allowed values. None disables that column's filter."""
    for column, values in allowed_values.items():
        if values is not None:
            input_df = input_df.filter(col(column).isin(list(values)))
    return input_df
