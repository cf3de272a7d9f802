"""Schemas and readers for input tables: ``NAME.parquet`` files or directories in ``data_dir``."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from garrigue.columns import CORE_MEASURES, MEASURES, QUALITY_FLAGS, UNUSED_MEASURES
from garrigue.sources.files import HadoopPath


def _columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    return dict.fromkeys(names, data_type)


# The columns required by the jobs. Tables may contain additional columns.
SCHEMAS: dict[str, dict[str, str]] = {
    "station_days": {
        "row_id": "bigint",
        **_columns_of_type(
            "string",
            "dep",
            "poste",
            "date_txt",
            *MEASURES,
            *UNUSED_MEASURES,
            *QUALITY_FLAGS,
        ),
    },
    "weather_files": {
        "file_id": "bigint",
        **_columns_of_type("string", "dep", "file_name"),
        "fetched_at": "timestamp_ntz",
        "file_text": "string",
    },
    "stations": {
        **_columns_of_type("string", "poste", "dep", "nom"),
        "poste_ouvert": "boolean",
        **_columns_of_type("double", "latitude", "longitude"),
    },
    "commune_weather": {
        "code_insee": "string",
        **_columns_of_type("int", "annee", "mois", "jour"),
        **_columns_of_type("double", *CORE_MEASURES),
    },
    "town_days": {
        "row_id": "bigint",
        **_columns_of_type("string", "dep", "ville"),
        "obs_date": "date",
        **_columns_of_type("double", "latitude", "longitude"),
        "feux": "int",
        **_columns_of_type("double", *MEASURES),
    },
    "fires": {
        "numero": "bigint",
        "annee": "int",
        **_columns_of_type(
            "string", "departement", "code_insee", "nom_commune", "date_alerte"
        ),
        "surface_m2": "bigint",
        **_columns_of_type("string", "nature", "commentaire"),
    },
    "fire_exports": {
        "export_id": "bigint",
        "file_name": "string",
        "skip_lines": "int",
        "file_text": "string",
    },
    "geocoder_replies": {
        "reply_id": "bigint",
        **_columns_of_type("string", "dep", "ville", "reply_text"),
    },
    "rescue_sites": _columns_of_type("string", "nom", "latitude", "longitude"),
    "communes": _columns_of_type("string", "code_insee", "code_postal", "commune"),
    "town_coords": {
        "ville": "string",
        **_columns_of_type("double", "latitude", "longitude"),
    },
    "web_files": _columns_of_type("string", "file_name", "file_kind", "file_text"),
}

# A Parquet file up to this size is usually one row group, which only one task can read.
_ROW_GROUP_BYTES = 128 << 20


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return HadoopPath(spark, table_path(data_dir, name)).exists()


def get_declared_schema(name: str, columns: Iterable[str] | None = None) -> str:
    """Return a table's schema as a DDL string, optionally restricted to ``columns``."""
    return ", ".join(
        f"{column} {SCHEMAS[name][column]}" for column in columns or SCHEMAS[name]
    )


def read_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
    optional_columns: Sequence[str] = (),
    spread: bool = False,
) -> DataFrame:
    """Read ``columns`` (default: all declared columns) and any ``optional_columns`` present.

    Raises ``SchemaError`` on a schema mismatch before processing any data. Set ``spread`` for jobs
    with heavy per-row text parsing: a table stored as one small file is then repartitioned across
    all cores. Other tables are not shuffled.
    """
    path = table_path(data_dir, name)
    df = spark.read.parquet(path)
    actual_types = dict(df.dtypes)
    selected_columns = [
        *(columns or SCHEMAS[name]),
        *(column for column in optional_columns if column in actual_types),
    ]
    _validate_columns(name, selected_columns, actual_types)
    selected_df = df.selectExpr(*selected_columns)
    return repartition_single_file(selected_df, path) if spread else selected_df


def repartition_single_file(df: DataFrame, path: str) -> DataFrame:
    """Repartition a small single-file table across all cores by its first column."""
    spark = df.sparkSession
    hadoop_path = HadoopPath(spark, path)
    if hadoop_path.is_folder() or hadoop_path.size() > _ROW_GROUP_BYTES:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism, df[0])


def _validate_columns(
    name: str, required_columns: Sequence[str], actual_types: dict[str, str]
) -> None:
    missing_columns = [
        column for column in required_columns if column not in actual_types
    ]
    if missing_columns:
        raise SchemaError(
            f"Table {name} lacks the column(s) {', '.join(missing_columns)}."
        )
    type_mismatches = [
        f"{column} is {actual_types[column]}, not {SCHEMAS[name][column]}"
        for column in required_columns
        if _type_family(actual_types[column]) != _type_family(SCHEMAS[name][column])
    ]
    if type_mismatches:
        raise SchemaError(f"In table {name}, {'; '.join(type_mismatches)}.")


def _type_family(data_type: str) -> str:
    return {"int": "bigint", "timestamp": "timestamp_ntz"}.get(data_type, data_type)


def fingerprint(spark: SparkSession, data_dir: str, *names: str) -> str:
    """Return a short hash that changes when these tables' files are added, removed or rewritten."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([table_path(data_dir, name) for name in names])
    summary_df = files_df.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    )
    return hashlib.sha256(repr(tuple(summary_df.first())).encode()).hexdigest()[:16]
