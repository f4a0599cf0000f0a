"""Test helpers for comparing results, overriding Spark config and simulating job interruptions."""

from collections import Counter
from contextlib import contextmanager
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa

from cancelmart import sql_specs
from cancelmart.operators import skew
from cancelmart.plans.lookups import HOT_LOOKUPS_SETTING, JOIN_ORDER
from cancelmart.sources.schemas import SCHEMAS
from cancelmart.storage import Table

# Config overrides that force small tables through the code paths for large tables with hot keys.
NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
ALWAYS_SKEWED = {
    skew.FACTOR_SETTING: "0",
    skew.MIN_ROWS_SETTING: "0",
    HOT_LOOKUPS_SETTING: ",".join(lookup.prefix for lookup in JOIN_ORDER),
}


class Stopped(Exception):
    """Raised to simulate a process terminating mid-job."""


def run_duckdb_query(location, sql):
    """Run SQL in DuckDB over the input tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{location}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, location, spec_name):
    """Assert that a DataFrame matches the columns, types and rows returned by the named SQL spec."""
    assert_same_rows(
        df.toArrow(), run_duckdb_query(location, sql_specs.build_statement(spec_name))
    )


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, including duplicates."""
    assert {c.name: c.type for c in actual.schema} == {
        c.name: c.type for c in expected.schema
    }

    float_cols = [
        column.name for column in actual.schema if pa.types.is_floating(column.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    actual_rows = Counter(_to_tuples(actual, exact_cols))
    expected_rows = Counter(_to_tuples(expected, exact_cols))
    assert (
        list(actual_rows - expected_rows)[:3],
        list(expected_rows - actual_rows)[:3],
    ) == ([], []), exact_cols
    sort_keys = [(name, "ascending") for name in (*exact_cols, *float_cols)]
    for column in float_cols:
        arrays = (
            table.sort_by(sort_keys)[column].to_numpy() for table in (actual, expected)
        )
        np.testing.assert_allclose(*arrays, rtol=1e-9, atol=1e-12, err_msg=column)
        assert actual[column].null_count == expected[column].null_count


def _to_tuples(table, columns):
    return zip(*(table[name].to_pylist() for name in columns), strict=True)


def values(df, *columns):
    """Collect the given columns as a sorted list of tuples, or of scalars for a single column."""
    rows = sorted(
        (tuple(row) for row in df.select(*columns).collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def final_plan(df):
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


@contextmanager
def settings(spark, changes):
    original_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping_at(table_name, *, after=False):
    """Raise Stopped just before a table's written data is committed, or just after if `after` is set."""
    original_finish = Table.finish

    def interrupting_finish(table, *args, **kwargs):
        if after or table.name != table_name:
            original_finish(table, *args, **kwargs)
        if table.name == table_name:
            raise Stopped(table_name)

    with patch.object(Table, "finish", interrupting_finish):
        yield
