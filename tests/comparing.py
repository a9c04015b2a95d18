"""Single-machine reference implementations and assertion helpers for comparing results."""

import math
import os
from pathlib import Path

import duckdb
import numpy as np

from rinkline.plans.sql import get_query_sql
from rinkline.sources.schemas import TABLE_SCHEMAS


def run_reference_query(name, data_dir):
    """Run the named query's SQL definition and return the result as a DuckDB relation."""
    return run_sql(get_query_sql(name), data_dir)


def run_sql(sql, data_dir):
    connection = duckdb.connect()
    for table in {
        *TABLE_SCHEMAS,
        *(path.stem for path in Path(data_dir).glob("*.parquet")),
    }:
        path = f"{data_dir}/{table}.parquet"
        files = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection.sql(sql)


def assert_matches_reference_query(df, name, data_dir):
    assert_matches_sql(df, get_query_sql(name), data_dir)


def assert_matches_sql(df, sql, data_dir):
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall())


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order and floating-point rounding."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert all(
            _values_match(a, b) for a, b in zip(row, expected_row, strict=True)
        ), f"{row} instead of {expected_row}"


def values(df, *columns):
    """Collect `columns` (all columns by default) as tuples in ascending order."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def pairwise_auc(scores, labels):
    """Return the AUC as the fraction of correctly ranked (goal, non-goal) pairs, counting ties as half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
    return a == b


def _sort_key(row):
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        round(value, 9) for value in row if isinstance(value, float)
    ]
