"""Small helpers shared by the other column functions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, when

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name or SQL expression to a ``Column``. A ``Column`` is returned unchanged."""
    return expr(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def alias_columns(expressions: Mapping[str, ColumnLike]) -> list[Column]:
    """Alias each expression with its mapping key, for use in ``select`` or ``agg``."""
    return [
        expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def assign_band(
    value: ColumnLike, bands: Mapping[str, tuple[float, float]], default: str
) -> Column:
    """Return the label of the first band whose inclusive bounds contain the value, or ``default`` if null or unmatched."""
    value = as_column(value)
    matches = [
        when(value.between(low, high), label) for label, (low, high) in bands.items()
    ]
    return coalesce(*matches, lit(default))


def count_distinct_keys(columns: Sequence[str]) -> str:
    """Build a SQL aggregate that counts distinct key values, treating null as a value."""
    if len(columns) == 1:
        return (
            f"(count(DISTINCT {columns[0]}) + int(count_if({columns[0]} IS NULL) > 0))"
        )
    return f"count(DISTINCT struct({', '.join(columns)}))"


def make_unique_column_name(df: DataFrame, name: str, *other_dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df`` or ``other_dfs``."""
    existing_names = {
        column.lower() for frame in (df, *other_dfs) for column in frame.columns
    }
    while name in existing_names:
        name = f"_{name}"
    return name
