"""Helpers for building Spark SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def literal(value: str | float) -> str:
    """Format a string or double as a SQL literal that round-trips exactly."""
    if isinstance(value, str):
        # Escape the opening brace to prevent Spark's ${...} variable substitution.
        return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"
    return f"({float(value)!r}D)"


def to_sql_literals(values: Iterable[str | float]) -> str:
    """Format values as comma-separated SQL literals, for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(literal, values))


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(columns: Iterable[str]) -> str:
    """Build a predicate that is true when all the columns are non-null."""
    return (
        "("
        + (" AND ".join(f"{column} IS NOT NULL" for column in columns) or "true")
        + ")"
    )


def to_columns(*exprs: str) -> list[Column]:
    """Convert SQL expressions to columns, for methods like ``agg`` that don't take SQL strings."""
    return [F.expr(expr) for expr in exprs]


def with_column_evaluated_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column via a generator so that downstream filters do not re-evaluate it."""
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")


def with_exprs(df: DataFrame, exprs: Mapping[str, str]) -> DataFrame:
    """Add or replace columns like ``withColumns``, using SQL expression strings."""
    return (
        df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})
        if exprs
        else df
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid launching Spark tasks."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: list(values) for name, values in zip(struct_type.names, zip(*rows))
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
