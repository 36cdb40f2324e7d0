"""Apply multiple SQL expressions to a DataFrame in one step."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def named(expressions: Mapping[str, str]) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in expressions.items()]


def listed(items: Iterable[object]) -> str:
    return ", ".join(map(str, items))


def array_of(expressions: Iterable[str]) -> str:
    return f"array({listed(expressions)})"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def add_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns. All expressions are evaluated against the original input columns."""
    columns = {quoted(name): quoted(name) for name in df.columns}
    columns.update(
        {quoted(name): f"{sql} AS {quoted(name)}" for name, sql in expressions.items()}
    )
    return df.selectExpr(*columns.values())


def aggregate(
    df: DataFrame, keys: Sequence[str], expressions: Mapping[str, str]
) -> DataFrame:
    """Group by `keys` and compute one column per aggregate expression. With no keys, return a single row."""
    agg_struct = expr(f"struct({listed(named(expressions))}) AS _totals")
    return df.groupBy(*keys).agg(agg_struct).select(*keys, "_totals.*")


def unpivot_by_name(
    df: DataFrame,
    id_cols: Sequence[str],
    name: str,
    fields: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Unpivot each wide row into one row per entry of `fields`, with the entry's key in column `name`."""
    structs = (
        f"struct('{key}' AS {name}, {listed(named(values))})"
        for key, values in fields.items()
    )
    return df.selectExpr(*id_cols, f"inline({array_of(structs)})")
