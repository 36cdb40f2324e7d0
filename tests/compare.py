"""Compare a Spark result with the result of a DuckDB statement."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spindlecast.queries import get_all_queries

TABLES = (
    "smart_logs",
    "smart_test_logs",
    "smart_daily",
    "smart_csv_lines",
    "smart_monthly_lines",
    "fault_tags",
    "fault_tags_extra",
    "saved_trees",
    "feature_manifest",
)


def collect_sql_statements() -> dict[str, str]:
    """Map each query name to the `<NAME>_SQL` constant in its module, skipping queries without one."""
    statements = {
        name: query.__globals__.get(f"{name.upper()}_SQL")
        for name, query in get_all_queries().items()
    }
    return {name: statement for name, statement in statements.items() if statement}


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.sql(
                    f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return connection.sql(statement).to_arrow_table()


def _flatten_and_sort(table: pa.Table) -> pa.Table:
    """Flatten arrays into one column per element and sort the rows, using floating-point columns as the last keys."""
    columns = {}
    for name, column in zip(table.column_names, table.columns):
        if pa.types.is_list(column.type):
            columns[f"{name}.size"] = sizes = pc.list_value_length(column)
            columns.update(
                {
                    f"{name}[{i}]": pc.list_element(column, i)
                    for i in range(pc.max(sizes).as_py() or 0)
                }
            )
        else:
            columns[name] = column
    sort_keys = sorted(
        columns, key=lambda name: pa.types.is_floating(columns[name].type)
    )
    return pa.table(columns).sort_by(
        [(pc.field(name), "ascending") for name in sort_keys]
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _flatten_and_sort(actual)
    expected = _flatten_and_sort(expected)
    assert actual.column_names == expected.column_names
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), name
