"""Shared test helpers for locating test data, querying it with DuckDB and comparing results."""

import os
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridmarket.statements import with_shared_relations


def supplied(scale: str) -> str:
    """Return the path of the supplied test dataset for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_statement(sql: str, data_dir: str) -> pa.Table:
    """Run a self-contained SQL statement in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query that may reference the shared relations, such as ``readings``."""
    return run_statement(with_shared_relations(query + "\n"), data_dir)


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def read_csv_lines(directory: Path | str) -> tuple[set[str], list[str]]:
    """Return the distinct header lines of a CSV export and its data lines in file name order."""
    parts = [
        path.read_text().splitlines()
        for path in sorted(Path(directory).glob("part-*.csv"))
    ]
    return {lines[0] for lines in parts}, [
        line for lines in parts for line in lines[1:]
    ]


def list_data_files(directory: Path | str) -> set[Path]:
    """List part files recursively. Spark generates new file names on every write, so a rewrite changes this set."""
    return set(Path(directory).rglob("part-*"))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-8,
) -> None:
    """Assert equal schemas and rows, ignoring row order. Null and NaN differ; other floats match within ``tolerance``."""
    actual, expected = (
        _sort_table(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_list(left.type):
            assert pc.list_value_length(left).equals(
                pc.list_value_length(right)
            ), f"lengths of {name} differ"
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"nulls of {name} differ"
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), tolerance, tolerance, err_msg=name
            )
        else:
            assert left.equals(right), f"values of {name} differ"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            field.name,
            (
                f"list of {field.type.value_type}"
                if pa.types.is_list(field.type)
                else str(field.type)
            ),
        )
        for field in table.schema
    ]


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first so that floating-point error cannot reorder rows with distinct keys."""
    fields = [field for field in table.schema if not pa.types.is_list(field.type)]
    fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])
