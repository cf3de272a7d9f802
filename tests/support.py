"""Test helpers for building small inputs and comparing results."""

import json
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from garrigue.sources.files import HadoopPath
from garrigue.sources.output import JobOutput
from garrigue.sources.tables import SCHEMAS
from garrigue.statements import build_statement

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset):
    return date(2020, 1, 1) + timedelta(days=int(offset))


def arrow_schema(column_types):
    return pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in column_types.items()]
    )


def create_df(spark, ddl, rows):
    """Create a DataFrame from a DDL schema string and row tuples."""
    column_types = dict(column.split() for column in ddl.split(","))
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], arrow_schema(column_types)
    )
    return spark.createDataFrame(table, ddl)


def write_tables(data_dir, **tables):
    """Append a Parquet file to each named input table. Columns omitted from row dicts are null."""
    for name, rows in tables.items():
        if not isinstance(rows, pa.Table):
            rows = pa.Table.from_pylist(rows, arrow_schema(SCHEMAS[name]))
        path = Path(data_dir) / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(rows, path / f"part-{len(list(path.iterdir())):03d}.parquet")
    return str(data_dir)


def load_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet")


def run_sql(data_dir, sql):
    """Run DuckDB SQL against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in SCHEMAS:
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def run_statement(data_dir, name):
    """Run the named SQL statement and return the result as an Arrow table."""
    return run_sql(data_dir, build_statement(name))


def collect_tuples(df, *columns):
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that two DataFrames or Arrow tables match, ignoring row and column order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    left, right = (
        _sort_rows(table, exact_cols, float_cols) for table in (actual, expected)
    )
    pd.testing.assert_frame_equal(
        left[exact_cols], right[exact_cols], check_dtype=False, check_exact=True
    )
    for name in float_cols:
        values = (pdf[name].to_numpy(float, na_value=np.nan) for pdf in (left, right))
        np.testing.assert_allclose(*values, rtol=tolerance, atol=1e-11, err_msg=name)
        assert actual[name].null_count == expected[name].null_count, name


def _sort_rows(table, exact_cols, float_cols):
    pdf = table.to_pandas(integer_object_nulls=True)
    for name in (name for name in exact_cols if name.endswith("_json")):
        pdf[name] = pdf[name].map(
            lambda text: json.dumps(json.loads(text)), na_action="ignore"
        )
    sort_keys = pdf[exact_cols].join(pdf[float_cols].astype(float).round(6))
    return pdf.loc[sort_keys.sort_values(exact_cols + float_cols).index].reset_index(
        drop=True
    )


def read_report(spark, out_dir, job):
    """Return the metrics from a job's report."""
    report = JobOutput(spark, out_dir, job).document("report").load()
    return {name: value for name, value in report.items() if name != "folders"}


def stored(spark, out_dir, job, table):
    return JobOutput(spark, out_dir, job).table(table).read()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable(df):
    plan = get_executed_plan(df)
    assert not [
        node for node in ("Cartesian", "NestedLoop", "BatchEvalPython") if node in plan
    ]


def intercept_writes(spark, callback):
    """Return a context manager that calls ``callback`` with each DataFrame being written."""
    df_class = type(spark.range(0))
    original_write = df_class.write.fget
    return patch.object(
        df_class, "write", property(lambda df: callback(df) or original_write(df))
    )


@contextmanager
def stopped_before_publishing(table, nth=1):
    """Fail a table's nth write after its data files are written but before it is committed."""
    original_create_text = HadoopPath.create_text
    attempts = []

    def create_text_or_fail(directory, name, text):
        if f"/{table}/" in directory.path:
            attempts.append(name)
            if len(attempts) == nth:
                raise OSError("stopped by the test")
        original_create_text(directory, name, text)

    with patch.object(HadoopPath, "create_text", create_text_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def setting(spark, name, value):
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        (
            spark.conf.unset(name)
            if previous_value is None
            else spark.conf.set(name, previous_value)
        )
