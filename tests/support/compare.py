"""Helpers for comparing Spark results with DuckDB queries over the same files."""

import json
import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(data_dir, sql):
    """Run SQL with the tables in ``data_dir`` as views, and return the rows as dictionaries."""
    with duckdb.connect() as db:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            db.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(db.sql(sql)).to_pylist()


def collect_rows(df):
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_by_key(df, key, *columns):
    """Return ``{key: value}`` for one column, or ``{key: (values)}`` for several."""
    rows = df.select(key, *columns).collect()
    result = {row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows}
    assert len(result) == len(rows), f"{key} is not unique"
    return result


def _sort_rows(rows):
    """Normalize the ``form_data`` JSON in place and return the rows sorted."""
    for row in rows:
        if row.get("form_data") is not None:
            row["form_data"] = json.dumps(json.loads(row["form_data"]), sort_keys=True)

    def sort_key(row):
        values = row.values()
        non_floats = [repr(value) for value in values if not isinstance(value, float)]
        return non_floats, [value for value in values if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def _values_equal(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected and type(actual) is type(expected)


def assert_same_rows(actual, expected):
    """Assert that two row lists are equal, ignoring order and floating-point rounding error."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        _sort_rows(actual), _sort_rows(expected), strict=True
    ):
        assert list(actual_row) == list(expected_row)
        mismatches = {
            k: (actual_row[k], expected_row[k])
            for k in actual_row
            if not _values_equal(actual_row[k], expected_row[k])
        }
        assert not mismatches, actual_row


def assert_matches_sql(df, data_dir, sql):
    assert_same_rows(collect_rows(df), run_sql(data_dir, sql))
