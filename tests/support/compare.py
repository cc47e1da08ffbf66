"""Results as plain Python, and what DuckDB computes from the same tables."""

from functools import cache
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from pickwise.plans.index import load_sql
from pickwise.sources.schemas import INPUT_TABLES


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """The given columns or all of them as sorted tuples, nulls first."""
    found = [tuple(row) for row in frame.select(*columns or "*").collect()]
    return sorted(found, key=lambda row: [(value is not None, value) for value in row])


def collect_as_dict(frame: DataFrame, key: str, value: str) -> dict:
    """One column by another, which must be unique."""
    found = frame.select(key, value).collect()
    assert len(dict(found)) == len(found)
    return dict(found)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """The result of DuckDB SQL over the tables of a data folder."""
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = Path(data_dir) / f"{table}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


@cache
def stated(name: str, data_dir: str) -> pd.DataFrame:
    """A table computed by its SQL statement, as input for a brute-force check."""
    return run_sql(load_sql(name), data_dir).to_pandas()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """The same columns, types and rows in any order, with doubles equal up to their last digits."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    doubles = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact = [name for name in actual.column_names if name not in doubles]
    order = [(name, "ascending") for name in exact + doubles]
    actual, expected = actual.sort_by(order), expected.sort_by(order)
    for found, wanted in zip(
        actual.select(exact).to_pylist(), expected.select(exact).to_pylist()
    ):
        assert found == wanted, f"{found} should be {wanted}"
    for name in doubles:
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
        )
